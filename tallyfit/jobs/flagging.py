"""Comment classifiers with per-label decision thresholds tuned on a labeled holdout set."""

from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, desc, lit, struct

from tallyfit.functions.sql_text import quoted
from tallyfit.functions.vectors import array_literal
from tallyfit.jobs.toxicity import CommentSets
from tallyfit.ml.comment_models import (
    Featurizer,
    HashedTfIdf,
    label_probabilities,
    per_label,
    training_rows,
)
from tallyfit.operators.ranking import number_rows
from tallyfit.session import repartition_for_parallelism
from tallyfit.sources.comment_files import with_binary_labels
from tallyfit.sources.storage import checkpointed
from tallyfit.sources.tables import create_small_dataframe, store_result

_THRESHOLD_SCHEMA = (
    "position int, label string, n_test bigint, n_positive bigint, threshold double, "
    "true_positives bigint, false_positives bigint, f1 double"
)


def train_flagger(
    comments: CommentSets,
    scored_if: str,
    model_dir: str,
    featurizer: Featurizer = HashedTfIdf(),
) -> DataFrame:
    """Fit a classifier per label, tune its decision threshold, and save both to ``model_dir``.

    A test row is used for a label if that label and the column ``scored_if`` are both 0 or 1. The
    threshold is the predicted probability that maximizes F1 on those rows, with ties going to the
    higher probability. It is null if the training or test rows are missing a class. Returns the
    saved thresholds, one row per label.
    """
    # Alias label columns by position inside the model to support arbitrary label names.
    label_aliases = [str(position) for position in range(len(comments.labels))]
    label_cols = [
        col(quoted(label)).alias(alias)
        for label, alias in zip(comments.labels, label_aliases)
    ]
    train_df = comments.train.select("id", "comment_text", *label_cols)
    model = featurizer.fit(training_rows(train_df, label_aliases), label_aliases)
    model.stages.save(f"{model_dir}/model")

    is_scored = col(quoted(scored_if)).cast("string").isin("0", "1")
    scored_labels = comments.judgements.filter(is_scored).select("id", *label_cols)
    test_labels = with_binary_labels(scored_labels, label_aliases)
    scores = model.stages.transform(
        repartition_for_parallelism(comments.test.select("id", "comment_text"))
    )
    labeled_scores = scores.select("id", *model.classifier.output_columns()).join(
        test_labels, "id"
    )
    outcomes = labeled_scores.select(
        per_label(label_aliases, probability="{}_probability", outcome="{}")
    )
    class_counts, best_thresholds = _find_best_thresholds(outcomes, len(label_aliases))

    rows = []
    for position, (label, (n_positive, n_negative)) in enumerate(
        zip(comments.labels, class_counts)
    ):
        has_both_classes = (
            n_positive and n_negative and model.classifier.saw_both_classes(position)
        )
        threshold_stats = best_thresholds[position] if has_both_classes else [None] * 4
        rows.append(
            (position, label, n_positive + n_negative, n_positive, *threshold_stats)
        )
    thresholds = create_small_dataframe(
        train_df.sparkSession, rows, _THRESHOLD_SCHEMA
    ).coalesce(1)
    return store_result(thresholds, f"{model_dir}/thresholds").drop("position")


def flag_comments(comments: DataFrame, model_dir: str) -> DataFrame:
    """Score and flag comments using only the model and thresholds saved in ``model_dir``.

    Returns ``probability`` and ``flagged`` for each ``id`` and ``label``. Labels with a null
    threshold are never flagged. Supports streaming DataFrames.
    """
    thresholds = comments.sparkSession.read.parquet(f"{model_dir}/thresholds")
    scores = label_probabilities(PipelineModel.load(f"{model_dir}/model"), comments)
    indexed_scores = scores.select(
        "id", col("label").cast("int").alias("position"), "probability"
    )
    flagged = coalesce(col("probability") >= col("threshold"), lit(False)).alias(
        "flagged"
    )
    return indexed_scores.join(broadcast(thresholds), "position").select(
        "id", "label", "probability", flagged
    )


def _find_best_thresholds(
    outcomes: DataFrame, n_labels: int
) -> tuple[list[tuple], dict[int, tuple]]:
    """Return each label's class counts and its best threshold with TP count, FP count and F1.

    Cumulative counts over all labels' distinct probabilities are computed in sorted range
    partitions to avoid a single-task bottleneck.
    """
    classes = {"hits": 1, "false_alarms": 0}
    score_counts = checkpointed(
        outcomes.filter(col("outcome").isNotNull())
        .groupBy(col("label").cast("int").alias("position"), "probability")
        .agg(
            *(
                count_if(col("outcome") == value).alias(name)
                for name, value in classes.items()
            )
        )
    )
    label_totals = score_counts.groupBy("position").agg(*map(F.sum, classes)).collect()
    counts_by_position = {position: tuple(values) for position, *values in label_totals}
    class_counts = [
        counts_by_position.get(position, (0, 0)) for position in range(n_labels)
    ]

    sort_order = ["position", desc("probability")]
    position_col = col("position")
    cumulative_counts = number_rows(
        score_counts, sort_order, "point", accumulated=list(classes)
    ).rows
    true_positives, false_positives = (
        col(name) - array_literal([0, *accumulate(totals)], "bigint")[position_col]
        for name, totals in zip(classes, zip(*class_counts))
    )
    n_positive = array_literal([counts[0] for counts in class_counts], "bigint")[
        position_col
    ]
    f1 = 2 * true_positives / (true_positives + false_positives + n_positive)
    best_thresholds = cumulative_counts.groupBy("position").agg(
        F.max(struct(f1, "probability", true_positives, false_positives))
    )
    return class_counts, {
        position: (*stats, f1) for position, (f1, *stats) in best_thresholds.collect()
    }
