"""Least-squares regression job: cross-validate, fit and score CSV input, and write predictions."""

import logging
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyfit.operators import least_squares
from tallyfit.operators.usable import RowCounts, row_count_aggregates
from tallyfit.session import cached
from tallyfit.sources import numeric_csv

logger = logging.getLogger(__name__)


class RegressionReport(NamedTuple):
    """The fitted model and its error metrics, test set row counts, and the saved predictions."""

    validation: least_squares.CrossValidation
    test_tally: RowCounts
    predictions: DataFrame

    def predictions_with_errors(self) -> DataFrame:
        """Return the predictions with ``train_mae`` and ``cv_mae`` (mean MAE across folds)."""
        return self.predictions.withColumns(
            {
                "train_mae": lit(self.validation.train_mae),
                "cv_mae": lit(fmean(fold.mae for fold in self.validation.folds)),
            }
        )


def run_regression(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str,
    *,
    by_line: bool = False,
    replace: bool = False,
) -> RegressionReport:
    """Run five-fold cross-validation, fit on all rows, and write a prediction per test row.

    Training lines contain a unique row id, any number of features and the label; test lines omit
    the label. With ``by_line``, the files have no id column and rows are identified by line number.
    Invalid training rows are reported and dropped; invalid test rows are reported and get an empty
    prediction. Row counts and error metrics are logged and returned. An existing output is
    rejected before any work is done, unless every run that writes to it sets ``replace``.
    """
    output_path = numeric_csv.resolve_output_path(spark, output_path, replace)
    n_fields = numeric_csv.count_fields(spark, test_path)
    features = [f"x{i}" for i in range(n_fields if by_line else n_fields - 1)]
    if not features or numeric_csv.count_fields(spark, train_path) != n_fields + 1:
        raise ValueError(
            "training lines must hold the fields of test lines, and then the label"
        )

    train = numeric_csv.read_numeric_csv(
        spark, train_path, [*features, "label"], by_line=by_line
    )
    with cached(train):
        if not by_line and train.filter(col("row_id").isNotNull()).isEmpty():
            raise ValueError(
                "no usable rows: none starts with an id; try by_line, or --by-line"
            )
        validation = least_squares.cross_validate(
            train, features, "label", key="row_id"
        )
    logger.info(
        "training set: %d rows, %d features", sum(validation.fit.tally), len(features)
    )
    for fold in validation.folds:
        logger.info("fold %d: fitted on %d rows, scored on %d, MAE %.6f", *fold)
    logger.info("training MAE %.6f", validation.train_mae)

    test = numeric_csv.read_numeric_csv(spark, test_path, features, by_line=by_line)
    with cached(
        test.select("row_id", validation.fit.prediction().alias("prediction"))
    ) as scored:
        test_counts = RowCounts(
            *scored.agg(*row_count_aggregates(col("prediction").isNotNull())).first()
        )
        numeric_csv.write_predictions(scored, output_path, by_line)
    logger.info("test set: %d rows, written to %s", sum(test_counts), output_path)
    predictions = numeric_csv.read_predictions(spark, output_path, by_line)
    return RegressionReport(validation, test_counts.report("scoring"), predictions)


def run_regression_by_line(
    spark: SparkSession, train_path: str, test_path: str, output_path: str
) -> RegressionReport:
    """Run the job on files without ids, overwriting the predictions of any earlier run."""
    return run_regression(
        spark, train_path, test_path, output_path, by_line=True, replace=True
    )
