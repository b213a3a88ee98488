"""A quality classifier: ordinal cumulative-link regression on hashed text features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    lit,
    size,
    sqrt,
    try_divide,
    xxhash64,
)

from tallyfit.functions.matrices import RowBatch
from tallyfit.llm.rows import (
    bounded_sample,
    unused_column_name,
    select_texts_with_id,
    deduplicate_by_id,
)
from tallyfit.llm.words import (
    hash_integers,
    to_list_array,
    list_parent_indices,
    get_batch_slices,
    split_batches,
    split_terms,
    split_words,
)
from tallyfit.ml.optimize import minimize
from tallyfit.sources.storage import checkpointed

_EXAMPLE_SCHEMA = "doc_id bigint, grade int, features array<int>, values array<float>"

_FEATURE_BITS = 31
# Term prefixes are also features, so that rare forms of a word share learned weights.
_STEM_LENGTHS = (4, 6)
# A term's value saturates at one occurrence per this many terms and scales linearly below that.
# This keeps long texts from accumulating extreme scores through length alone.
_FULL_RATE = 400
# A word attribute emits one feature for each threshold that its share of a text's words reaches.
_SHARE_BIN_EDGES = np.array([0.05, 0.1, 0.2, 0.4, 0.8])
# Character classes for a word's first and last byte. All other bytes are symbols (class 0).
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,",
)
_CLASS_OF_BYTE = np.array(
    [
        sum(n for n, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
        for byte in range(256)
    ]
)

# A feature is selected only if its association with the grade exceeds this z-score.
_MIN_Z_SCORE = 3.5
# Smooths the L1 penalty at zero so that a gradient-based optimizer can minimize it.
_SMOOTHING = 0.05
# Weight of one featureless pseudo-example per grade, which keeps unseen grades' thresholds finite.
_PRIOR_EXAMPLES = 0.1


@dataclass(frozen=True)
class OrdinalModel:
    """Proportional odds model: ``P(grade >= k) = sigmoid(score - thresholds[k - 1])``.

    All grades share one score, the dot product of ``weights`` and the text's ``features`` values.
    """

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def rate(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add or replace the ``expected_grade``, ``tail_probability`` and ``keep`` columns.

        ``tail_probability`` is ``P(grade >= min_grade)``, and ``keep`` is true if it is at least
        ``min_probability``. Each row is scored independently on its full text, so ids and
        duplicates have no effect. A null text or one with no words gets grade 0 with probability 1.
        """
        score_col = unused_column_name(docs, "score")
        tail_probs = [
            self._tail(col(score_col), grade)
            for grade in range(len(self.thresholds) + 1)
        ]
        predictions = {
            "expected_grade": sum(tail_probs[1:]),
            "tail_probability": tail_probs[min_grade],
            "keep": tail_probs[min_grade] >= min_probability,
        }
        return (
            docs.withColumn(score_col, self._score())
            .withColumns(predictions)
            .drop(score_col)
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``rate`` would flag as ``keep``, without adding columns."""
        return docs.where(self._tail(self._score(), min_grade) >= min_probability)

    def _tail(self, score: Column, grade: int) -> Column:
        if grade == 0:
            return lit(1.0)
        return coalesce(
            1 / (1 + exp(float(self.thresholds[grade - 1]) - score)), lit(0.0)
        )

    def _score(self) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            feature_index = pd.Index(self.features)
            weights = np.append(self.weights, 0)
            scores = []
            for batch_slice in get_batch_slices(texts):
                features, values, offsets = extract_text_features(texts[batch_slice])
                weighted = weights[feature_index.get_indexer(features)] * values
                sums = np.bincount(
                    list_parent_indices(offsets), weighted, len(offsets) - 1
                ).astype(float)
                scores.append(pa.array(sums, mask=np.diff(offsets) == 0))
            return pa.concat_arrays(scores)

        return arrow_udf(score, "double")(col("text").cast("string"))


def fit_ordinal(
    docs: DataFrame,
    labels: DataFrame,
    n_grades: int,
    max_examples: int = 20_000,
    max_features: int = 2048,
    l1_penalty: float = 0.5,
) -> OrdinalModel:
    """Fit a model on up to ``max_examples`` ``labels`` (``doc_id`` and a zero-based ``grade``).

    Spark extracts the features and selects up to ``max_features`` that are associated with the
    grade. The reduced model is then fitted on the driver, regularized by ``l1_penalty``. Labels
    that are null or out of range, or whose text is missing or has no words, are ignored. A document
    with multiple labels takes its lowest grade. With no training examples, the model assigns the
    top grade to every text that has words.
    """
    valid_labels = labels.where(
        col("grade").between(0, n_grades - 1) & col("doc_id").isNotNull()
    )
    grades = valid_labels.groupBy("doc_id").agg(
        F.min(col("grade").cast("int")).alias("grade")
    )
    sample = broadcast(bounded_sample(grades, "doc_id", max_examples))

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            *arrays, offsets = extract_text_features(batch["text"])
            columns = [
                batch["doc_id"],
                batch["grade"],
                *(to_list_array(arr, offsets) for arr in arrays),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "grade", "features", "values"]
            )

    examples = select_texts_with_id(docs).join(sample, "doc_id")
    examples = examples.mapInArrow(featurize, _EXAMPLE_SCHEMA)
    examples = deduplicate_by_id(examples, xxhash64("features", "values"))
    examples = checkpointed(examples.where(size("features") > 0))
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if not grade_counts:
        return OrdinalModel(
            np.zeros(0, np.int32), np.zeros(0), np.full(n_grades - 1, -np.inf)
        )
    features = _select_features(examples, grade_counts, max_features)

    def index_selected_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, values = (
                batch[name].flatten().to_numpy() for name in ("features", "values")
            )
            col_indices = pd.Index(features).get_indexer(hashes).astype(np.int32)
            selected = np.flatnonzero(col_indices >= 0)
            ends = np.cumsum(batch["features"].value_lengths().to_numpy())
            offsets = np.searchsorted(selected, np.append(0, ends))
            list_arrays = [
                to_list_array(arr[selected], offsets) for arr in (col_indices, values)
            ]
            yield pa.record_batch(
                [*batch.columns[:2], *list_arrays], names=batch.schema.names
            )

    table = (
        examples.mapInArrow(index_selected_features, _EXAMPLE_SCHEMA)
        .toArrow()
        .sort_by("doc_id")
    )
    return OrdinalModel(features, *_fit(table, len(features), n_grades, l1_penalty))


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int], max_features: int
) -> np.ndarray:
    """Select the features whose count in any grade deviates most from chance, ranked by z-score."""
    n_examples = sum(grade_counts.values())
    doc_freq = count("*")
    z_scores = [lit(0.0)]
    for grade, grade_count in grade_counts.items():
        prior = grade_count / n_examples
        deviation = F.abs(count_if(col("grade") == grade) - doc_freq * prior) - 0.5
        variance = prior * (1 - prior) * doc_freq * (1 - doc_freq / n_examples)
        z_scores.append(try_divide(deviation, sqrt(variance)))
    by_feature = examples.select("grade", explode("features").alias("feature")).groupBy(
        "feature"
    )
    scored = by_feature.agg(greatest(*z_scores).alias("evidence"))
    ranked = scored.where(col("evidence") > _MIN_Z_SCORE).orderBy(
        desc("evidence"), "feature"
    )
    return ranked.limit(max_features).toArrow()["feature"].to_numpy()


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened feature hashes, their values (capped at 1) and the offsets of each text.

    Features cover terms, stems, the share of words that start or end with each character class,
    and the share of words that repeat the previous word.
    """
    terms = split_terms(texts, _STEM_LENGTHS)
    words = split_words(texts)
    row_indices, n_classes = list_parent_indices(words.bounds), len(_BYTE_CLASSES) + 1
    is_repeat = np.zeros(len(row_indices), np.intp)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    byte_classes = [
        _CLASS_OF_BYTE[words.data[indices]]
        for indices in (words.starts, words.ends - 1)
    ]
    counts = np.hstack(
        [
            np.bincount(
                row_indices * n_classes + attribute, minlength=len(texts) * n_classes
            ).reshape(-1, n_classes)
            for attribute in (*byte_classes, is_repeat)
        ]
    )
    shares = counts / np.maximum(np.diff(words.bounds), 1)[:, None]
    attribute_rows, attributes, bins = np.nonzero(
        shares[:, :, None] >= _SHARE_BIN_EDGES
    )

    # Term features get even hashes, and word attribute features get odd ones.
    term_hashes = [
        hashes + 2 * i for i, hashes in enumerate([terms.hashes, *terms.stems])
    ]
    hashes = np.append(
        np.concatenate(term_hashes) & -2, hash_integers(attributes, bins) | 1
    )
    row_indices = np.append(
        np.tile(list_parent_indices(terms.bounds), 1 + len(terms.stems)), attribute_rows
    )
    keys = np.sort(row_indices << _FEATURE_BITS | hashes & (2**_FEATURE_BITS - 1))
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, frequencies = keys[group_starts], np.diff(group_starts, append=len(keys))
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    length_scale = np.repeat(
        _FULL_RATE / np.diff(terms.bounds).clip(1), np.diff(offsets)
    )
    values = np.minimum(frequencies * length_scale + (keys & 1), 1).astype(np.float32)
    return (keys & (2**_FEATURE_BITS - 1)).astype(np.int32), values, offsets


def ordinal_loss(
    scores: np.ndarray,
    grades: np.ndarray,
    thresholds: np.ndarray,
    sample_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted negative log-likelihood and its score and threshold gradients."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - edges[grades]
    upper_margin = edges[grades + 1] - scores
    log_tail = -np.logaddexp(0, -lower_margin)
    log_cdf = -np.logaddexp(0, -upper_margin)
    gap_factor = -np.expm1(-np.diff(edges))[grades]
    loss = -(sample_weights * (log_tail + log_cdf + np.log(gap_factor))).sum()
    lower_term, upper_term = (
        sample_weights * (1 / gap_factor - np.exp(log_p))
        for log_p in (log_tail, log_cdf)
    )
    edge_grad = np.bincount(grades, lower_term, len(edges)) - np.bincount(
        grades + 1, upper_term, len(edges)
    )
    return loss, upper_term - lower_term, edge_grad[1:-1]


class _SparseMatrix:
    """Sparse feature matrix that is multiplied in row blocks to limit memory use."""

    def __init__(self, examples: pa.Table, width: int):
        self._blocks = [
            RowBatch(
                width,
                *(batch[name].flatten().to_numpy() for name in ("values", "features")),
                batch["features"].value_lengths().to_numpy(),
            )
            for batch in examples.to_batches(max_chunksize=500)
        ]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.hstack([block.times(weights[None])[0] for block in self._blocks])

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        block_weights = np.split(
            row_weights, np.cumsum([len(block.lengths) for block in self._blocks])
        )
        return sum(
            block.weighted_sums(x[None])[0]
            for block, x in zip(self._blocks, block_weights)
        )


def _fit(
    examples: pa.Table, n_weights: int, n_grades: int, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds on examples with zero-based feature indices."""
    grades = examples["grade"].to_numpy()
    matrix = _SparseMatrix(examples, n_weights)
    sample_weights = np.append(np.ones(len(grades)), np.full(n_grades, _PRIOR_EXAMPLES))
    grades = np.append(grades, np.arange(n_grades))

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack ``[weights, first threshold, log threshold gaps]`` into weights and thresholds."""
        increments = np.append(
            params[n_weights], np.exp(np.clip(params[n_weights + 1 :], -30, 30))
        )
        return params[:n_weights], np.cumsum(increments)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        scores = np.append(matrix.times(weights), np.zeros(n_grades))
        loss, score_grad, threshold_grad = ordinal_loss(
            scores, grades, thresholds, sample_weights
        )
        smooth_abs = np.hypot(weights, _SMOOTHING)
        weight_grad = matrix.weighted_sums(score_grad)
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        gradient = np.append(
            weight_grad + l1_penalty * weights / smooth_abs, increment_grad
        )
        return loss + l1_penalty * smooth_abs.sum(), gradient

    grade_cdf = (
        np.cumsum(np.bincount(grades, sample_weights))[:-1] / sample_weights.sum()
    )
    log_odds = np.log(grade_cdf / (1 - grade_cdf))
    initial_params = np.concatenate(
        [np.zeros(n_weights), log_odds[:1], np.log(np.diff(log_odds))]
    )
    feature_sums = matrix.weighted_sums(sample_weights)
    curvature = np.append(feature_sums, np.full(n_grades - 1, len(grades))) / 100 + 1
    return unpack(
        minimize(objective, initial_params, curvature, max_iter=300, tolerance=0.01)
    )
