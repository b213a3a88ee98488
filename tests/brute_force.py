"""Single-machine reference implementations used to verify the distributed models."""

import math
import re
from collections import Counter
from functools import cache

import numpy as np

from tallyfit.sources.tables import CONCRETE_FEATURES, LABELS
from tests.support import read_rows


def finite(*values):
    return all(value is not None and math.isfinite(value) for value in values)


def sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(margins / 2)


def add_intercept(x):
    return np.column_stack([x, np.ones(len(x))])


def descent_path(x, y, n_steps, step_size, inverse_link=lambda margins: margins):
    """Return the coefficients (intercept last) initially and after each full-batch gradient step."""
    x = add_intercept(x)
    history = [np.zeros(x.shape[1])]
    for _ in range(n_steps):
        history.append(
            history[-1] - step_size * x.T @ (inverse_link(x @ history[-1]) - y) / len(y)
        )
    return history


def log_loss(margins, y):
    return float(np.mean(np.logaddexp(0, margins) - y * margins))


def auc(scores, y):
    """Compute ROC AUC by comparing every positive example with every negative example."""
    scores, y = np.asarray(scores), np.asarray(y)
    positives = scores[y == 1, None]
    negatives = scores[None, y == 0]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


def folds(n_rows):
    return np.minimum(np.arange(n_rows) // (n_rows // 5), 4)


def least_squares(x, y):
    return np.linalg.lstsq(x, y)[0]


def fold_errors(x, y):
    fold_ids = folds(len(y))
    fold_weights = [least_squares(x[fold_ids != f], y[fold_ids != f]) for f in range(5)]
    return [
        float(np.abs(x @ weights - y)[fold_ids == f].mean())
        for f, weights in enumerate(fold_weights)
    ]


def load_specimens(folder):
    """Return valid specimens' features, strengths and plant ids in row id order, and the total row count."""
    rows = sorted(read_rows(folder, "concrete_train"), key=lambda row: row["row_id"])
    columns = [*CONCRETE_FEATURES, "strength"]
    valid_rows = [row for row in rows if finite(*map(row.get, columns))]
    values = np.array([[row[name] for name in columns] for row in valid_rows])
    return (
        values[:, :-1],
        values[:, -1],
        np.array([row["plant_id"] for row in valid_rows]),
        len(rows),
    )


def strength_predictions(folder):
    weights = least_squares(*load_specimens(folder)[:2])
    rows = read_rows(folder, "concrete_test")
    features_by_id = {
        row["row_id"]: [row[name] for name in CONCRETE_FEATURES] for row in rows
    }
    return {
        row_id: float(weights @ x) if finite(*x) else None
        for row_id, x in features_by_id.items()
    }


def is_valid(vector, dim=3):
    return vector is not None and len(vector) == dim and finite(*vector)


def examples(folder, label_col):
    """Return the features and labels of valid rows in id order, and the invalid row count."""
    validators = {
        "label": finite,
        "soft_label": lambda y: 0 <= y <= 1,
        "outcome": (0, 1).__contains__,
    }
    rows = sorted(read_rows(folder, "feature_rows"), key=lambda row: row["row_id"])
    valid_rows = [
        row
        for row in rows
        if is_valid(row["features"])
        and finite(row[label_col])
        and validators[label_col](row[label_col])
    ]
    x, y = (
        np.array([row[name] for row in valid_rows], float)
        for name in ("features", label_col)
    )
    return x, y, len(rows) - len(valid_rows)


def tokens(text):
    words = re.findall(r"[a-z0-9_]+", (text or "").lower())
    return [
        word
        for word in words
        if word not in ("http", "https", "amp", "rt", "t", "c", "the")
    ]


@cache
def murmur3(term):
    """Return the signed MurmurHash3 x86-32 hash of a term, using seed 42."""

    def rotate_left(value, bits):
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    data, state = term.encode(), 42
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor % 2**32
    return state - 2**32 * (state >= 2**31)


def word_counts(folder):
    rows = read_rows(folder, "comments_train")
    return Counter(word for row in rows for word in tokens(row["comment_text"]))


def tfidf(folder, n_buckets):
    """Return dense train and test TF-IDF matrices and their buckets (training document frequency >= 5)."""
    train, test = (
        [
            Counter(murmur3(word) % n_buckets for word in tokens(row["comment_text"]))
            for row in read_rows(folder, table)
        ]
        for table in ("comments_train", "comments_test")
    )
    doc_freq = Counter(bucket for counts in train for bucket in counts)
    active_buckets = sorted(bucket for bucket, count in doc_freq.items() if count >= 5)
    idf = np.log(
        [(len(train) + 1) / (doc_freq[bucket] + 1) for bucket in active_buckets]
    )
    tf = [
        [[counts.get(b, 0) for b in active_buckets] for counts in rows]
        for rows in (train, test)
    ]
    return tf[0] * idf, tf[1] * idf, active_buckets


def penalised_minimiser(x, y, penalty=0.3):
    """Fit logistic regression by Newton's method, with an L2 penalty on standardised weights."""
    ridge = np.append(penalty * x.var(axis=0, ddof=1), 0)
    x, coefficients = add_intercept(x), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = sigmoid(x @ coefficients)
        gradient = x.T @ (p - y) / len(y) + ridge * coefficients
        if np.abs(gradient).max() < 1e-11:
            return coefficients
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge)
        coefficients -= np.linalg.solve(hessian, gradient)
    raise AssertionError("Newton's method did not converge")


@cache
def exact_probabilities(folder, n_buckets=1000):
    """Return, per label, the reference model's probabilities by test comment id and its training labels."""
    x_train, x_test, _ = tfidf(folder, n_buckets)
    test_ids = [row["id"] for row in read_rows(folder, "comments_test")]
    train_rows = read_rows(folder, "comments_train")
    results = {}
    for label in LABELS:
        valid_indices = [
            i for i, row in enumerate(train_rows) if row[label] in ("0", "1")
        ]
        y = np.array([float(train_rows[i][label]) for i in valid_indices])
        if len(set(y)) == 2:
            probabilities = sigmoid(
                add_intercept(x_test) @ penalised_minimiser(x_train[valid_indices], y)
            ).tolist()
        else:
            probabilities = [float(y[0]) if valid_indices else None] * len(test_ids)
        results[label] = dict(zip(test_ids, probabilities)), y
    return results


def labelled_pairs(folder):
    """Return the label rows that match a test comment and have a ``toxic`` value of 0 or 1."""
    test_ids = {row["id"] for row in read_rows(folder, "comments_test")}
    label_rows = read_rows(folder, "comments_test_labels")
    return [
        row
        for row in label_rows
        if row["id"] in test_ids and row["toxic"] in ("0", "1")
    ]


def exact_quality(folder, n_buckets):
    """Return ``(label, n_train, n_test, n_positive, auc)`` for each label's reference model."""
    metrics = []
    for label, (probability_by_id, y_train) in exact_probabilities(
        folder, n_buckets
    ).items():
        label_rows = [row for row in labelled_pairs(folder) if row[label] in ("0", "1")]
        y_test = [int(row[label]) for row in label_rows]
        scores = [probability_by_id[row["id"]] for row in label_rows]
        roc_auc = auc(np.round(scores, 12), y_test) if len(set(y_train)) == 2 else None
        metrics.append((label, len(y_train), len(label_rows), sum(y_test), roc_auc))
    return metrics
