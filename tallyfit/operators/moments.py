"""Mergeable summary statistics for a numeric column.

A summary has three columns: the count ``n``, the ``mean`` (null if there are no values) and
``m2``, the sum of squared deviations from the mean. Summaries of disjoint chunks merge into the
summary of their union, so they can be stored and rolled up later without the raw values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    grouping,
    lit,
    posexplode,
    sequence,
    stddev_samp,
    try_divide,
    var_pop,
    when,
)

from tallyfit.functions.sql_text import quoted


def summary_aggregates(value: str) -> list[Column]:
    """Return the ``n``, ``mean`` and ``m2`` aggregates over a column's non-null values."""
    x = col(value).cast("double")
    n = count(x)
    m2 = coalesce(var_pop(x) * n, lit(0.0))
    return [n.alias("n"), avg(x).alias("mean"), m2.alias("m2")]


def deviation_of(value: str) -> Column:
    """Return a sample standard deviation aggregate that is safe to compare with 0.

    For constant input, ``stddev_samp`` can pick up rounding error when partitions are merged.
    """
    return when(F.min(value) == F.max(value), 0.0).otherwise(1.0) * stddev_samp(value)


def _merge_terms(window: WindowSpec | None) -> tuple[Column, Column, Column, Column]:
    """Return the merged count, mean, and within-chunk and between-chunk sums of squares."""

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    weighted = col("n") * col("mean")
    n = coalesce(apply_window(F.sum("n")), lit(0))
    mean = try_divide(apply_window(F.sum(weighted)), n)
    # Over k chunks, sum(n * (m - mean)^2) = k * (cov(n * m, m) - mean * cov(n, m)). This takes
    # one pass, yet avoids the cancellation in sum(n * m^2) - N * mean^2 when the mean is large.
    cov_term = apply_window(covar_pop(weighted, "mean")) - mean * apply_window(
        covar_pop("n", "mean")
    )
    ss_between = greatest(apply_window(count("mean")) * cov_term, lit(0.0))
    return n, mean, coalesce(apply_window(F.sum("m2")), lit(0.0)), ss_between


def merge_aggregates(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregates that merge summary rows over a group or over ``window``."""
    n, mean, ss_within, ss_between = _merge_terms(window)
    return [n.alias("n"), mean.alias("mean"), (ss_within + ss_between).alias("m2")]


def variance(ddof: int = 1) -> Column:
    """Return a summary row's sample variance, or its population variance with ``ddof=0``."""
    return when(col("n") > ddof, col("m2") / (col("n") - ddof))


def summarize(df: DataFrame, value: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute one summary per group, including all-null groups. Supports streaming input."""
    return df.groupBy(*group_cols).agg(*summary_aggregates(value))


def _totals(counters: Sequence[str]) -> list[Column]:
    return [coalesce(F.sum(counter), lit(0)).alias(counter) for counter in counters]


def merge_summaries(
    summary_df: DataFrame, group_cols: Sequence[str] = (), summed: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries per group and sum the counter columns listed in ``summed``."""
    return summary_df.groupBy(*group_cols).agg(*_totals(summed), *merge_aggregates())


def roll_up(
    summary_df: DataFrame, levels: Sequence[str], summed: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries at every prefix of ``levels``; ``depth`` is the length of the prefix.

    Levels beyond the depth are null. Unlike ``DataFrame.rollup``, this returns the grand total
    (depth 0) even for empty input.
    """
    exploded_df = summary_df.withColumn(
        "depth", explode(sequence(lit(0), lit(len(levels))))
    )
    prefixes_df = exploded_df.withColumns(
        {level: when(col("depth") > i, col(level)) for i, level in enumerate(levels)}
    )
    return merge_summaries(
        _with_empty_summaries(prefixes_df, "depth", [0]), ["depth", *levels], summed
    )


def _with_empty_summaries(
    summary_df: DataFrame, key: str, values: Sequence
) -> DataFrame:
    """Append empty summaries so that merging by ``key`` returns a row for each of ``values``."""
    single_row_df = summary_df.sparkSession.range(1, numPartitions=1)
    placeholder_df = single_row_df.select(explode(lit(list(values))).alias(key))
    return summary_df.unionByName(placeholder_df, allowMissingColumns=True)


def cumulative_summaries(
    summary_df: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Merge each summary with all earlier ones in its group; ``n_added`` is its original count.

    Each group is processed by a single task, so ``order`` should be coarse-grained, such as a day.
    """
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return summary_df.select(
        *group_cols, order, col("n").alias("n_added"), *merge_aggregates(window)
    )


def decompose_variance(df: DataFrame, value: str, factors: Sequence[str]) -> DataFrame:
    """Decompose the population variance into within-group and between-group parts per factor.

    All factors are computed in one scan. Returns ``factor``, ``n_groups``, ``var_within``,
    ``var_between`` and ``explained``, the between-group fraction of the total variance.
    """
    factor = coalesce(*[when(grouping(name) == 0, name) for name in factors])
    min_max_aggs = [F.min(value).alias("lowest"), F.max(value).alias("highest")]
    groups_df = (
        df.groupingSets([[name] for name in factors], *factors)
        .agg(factor.alias("factor"), *summary_aggregates(value), *min_max_aggs)
        .drop(*factors)
    )
    n, _, ss_within, ss_between = _merge_terms(None)
    has_variance = F.min("lowest") < F.max("highest")
    return (
        _with_empty_summaries(groups_df, "factor", factors)
        .groupBy("factor")
        .agg(
            count("mean").alias("n_groups"),
            try_divide(ss_within, n).alias("var_within"),
            try_divide(ss_between, n).alias("var_between"),
            when(has_variance, try_divide(ss_between, ss_within + ss_between)).alias(
                "explained"
            ),
        )
    )


def describe(
    df: DataFrame, columns: Sequence[str], name_col: str = "column"
) -> DataFrame:
    """Compute typed statistics for numeric columns in one scan, returning one row per column."""
    statistics = [
        f"struct(count(*) AS n_rows, count({x}) AS n_values, avg({x}) AS mean_value, "
        f"stddev_samp({x}) AS stddev_value, min({x}) AS min_value, max({x}) AS max_value)"
        for x in map(quoted, columns)
    ]
    return (
        df.agg(expr(f"array({', '.join(statistics)})").alias("statistics"))
        .select(posexplode("statistics").alias("at", "row"))
        .select(lit(list(columns))[col("at")].alias(name_col), "row.*")
    )
