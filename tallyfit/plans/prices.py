"""Price statistics for rental listings.

Prices are entered manually, so only finite decimal values are valid. Listing rows are not
deduplicated. Grouping keys are matched exactly, and null keys form their own group.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, trunc, try_divide

from tallyfit.functions.dates import utc_date
from tallyfit.jobs import prices as price_jobs
from tallyfit.operators import moments
from tallyfit.operators.joins import join_group_values
from tallyfit.operators.sketches import quantile_estimates
from tallyfit.sources import listing_exports
from tallyfit.sources.listings import price_statistics, filter_valid_prices
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.summary_lines import parse_summary_lines
from tallyfit.sources.tables import read_table, store_result

ROLLUP_LEVELS = ("district", "neighbourhood", "room_type")
OUTLIER_DEVIATIONS = 3
QUANTILE_PERCENTS = (25, 50, 75, 99)


def _read_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return filter_valid_prices(read_table(spark, sf_dir, "listings"))


def _read_archived_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read one summary per archived chunk, dropping the exact duplicates written by retries."""
    return parse_summary_lines(read_table(spark, sf_dir, "price_summaries").distinct())


def price_strict_check_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each export file's price statistics, or its rejection reason and first bad record."""
    files = listing_exports.validate_prices(read_table(spark, sf_dir, "listing_csv"))
    return files.select("file_id", "status", "first_bad_record_id", *price_statistics())


def listing_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the raw exports and return the status of every record after each file's header."""
    accepted, quarantine = price_jobs.ingest_listings(
        read_table(spark, sf_dir, "listing_csv"),
        create_scratch_folder(spark, "listings"),
    )
    return accepted.unionByName(quarantine, allowMissingColumns=True).select(
        "record_id", "file_id", "status", *listing_exports.REQUIRED_FIELDS
    )


def price_file_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a mergeable summary per export file, so totals can be computed without a rescan."""
    prices = listing_exports.positional_prices(read_table(spark, sf_dir, "listing_csv"))
    n_prices, mean_price, var_sample = price_statistics()
    summaries = moments.summarize(prices, "price", ["file_id"]).select(
        "file_id", n_prices, mean_price, "m2", var_sample
    )
    return store_result(
        summaries, f"{create_scratch_folder(spark, 'prices')}/file_moments"
    )


def merge_price_summaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact per-district and overall statistics using only the archived summaries."""
    counters = {
        "n_chunks": (col("n") > 0).cast("int"),
        "n_invalid": (col("n") == 0).cast("int"),
    }
    chunks = _read_archived_summaries(spark, sf_dir).withColumns(counters)
    return moments.roll_up(chunks, ["district"], summed=list(counters)).select(
        (col("depth") == 0).alias("is_total"),
        "district",
        *counters,
        *price_statistics(),
    )


def price_history_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge archived summaries with current prices into all-time statistics per district."""
    zero = lit(0).cast("bigint")
    archived = _read_archived_summaries(spark, sf_dir).drop("chunk_id")
    current = moments.summarize(_read_prices(spark, sf_dir), "price", ["district"])
    combined = archived.withColumns(
        {"n_archived": col("n"), "n_current": zero}
    ).unionByName(current.withColumns({"n_archived": zero, "n_current": col("n")}))
    return (
        moments.merge_summaries(
            combined, ["district"], summed=["n_archived", "n_current"]
        )
        .filter(col("n") > 0)
        .select("district", "n_archived", "n_current", *price_statistics())
        .drop("n_prices")
    )


def price_moments_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up price statistics by district, neighbourhood and room type, with a grand total.

    Rows are aggregated only at the finest grain; subtotals are merged from those summaries.
    """
    leaf_summaries = moments.summarize(
        _read_prices(spark, sf_dir), "price", ROLLUP_LEVELS
    )
    return (
        moments.roll_up(leaf_summaries, ROLLUP_LEVELS)
        .filter(col("n") > 0)
        .select("depth", *ROLLUP_LEVELS, *price_statistics())
    )


def price_variance_decomposition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of price variance explained by location, room type or host."""
    return moments.decompose_variance(
        _read_prices(spark, sf_dir), "price", [*ROLLUP_LEVELS, "host_id"]
    )


def price_running_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute cumulative statistics per neighbourhood through each UTC day that has a price."""
    dated_prices = (
        _read_prices(spark, sf_dir)
        .filter(col("observed_at").isNotNull())
        .withColumn("observed_day", utc_date(col("observed_at")))
    )
    daily = moments.summarize(dated_prices, "price", ["neighbourhood", "observed_day"])
    return moments.cumulative_summaries(
        daily, ["neighbourhood"], "observed_day"
    ).select(
        "neighbourhood",
        "observed_day",
        col("n_added").alias("n_day"),
        *price_statistics(),
    )


def price_summary_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert per-host price statistics, with one batch per month of ``received_at``."""
    output_dir = create_scratch_folder(spark, "host-prices")
    month = trunc(utc_date(col("received_at")), "month")
    return price_jobs.merge_host_deliveries(
        output_dir, read_table(spark, sf_dir, "listings"), month
    )


def price_outliers_by_host(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return observations priced more than three standard deviations from their host's mean."""

    def z_score(price_col: str) -> Column:
        return try_divide(col(price_col) - col("host_mean"), col("deviation"))

    def is_outlier(price_col: str) -> Column:
        abs_z_score = F.abs(z_score(price_col))
        # Rounding excludes prices exactly at the threshold. It is slow, so it is evaluated second.
        return (abs_z_score > OUTLIER_DEVIATIONS) & (
            F.round(abs_z_score, 6) > OUTLIER_DEVIATIONS
        )

    prices = _read_prices(spark, sf_dir).filter(col("host_id").isNotNull())
    host_stats = prices.groupBy("host_id").agg(
        count("*").alias("n"),
        avg("price").alias("host_mean"),
        moments.deviation_of("price").alias("deviation"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    # A host has outliers only if its min or max is one, so prefilter to keep the join small.
    outlier_hosts = host_stats.filter(
        is_outlier("lowest") | is_outlier("highest")
    ).drop("lowest", "highest")
    return (
        join_group_values(prices, outlier_hosts, "host_id", size="n")
        .filter(is_outlier("price"))
        .select(
            "listing_id",
            "host_id",
            "price",
            "host_mean",
            z_score("price").alias("z_score"),
        )
    )


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate per-district quartiles and the 99th percentile, which are robust to outliers."""
    estimates = quantile_estimates(
        _read_prices(spark, sf_dir), "price", ["district"], QUANTILE_PERCENTS
    )
    return estimates.select(
        "district",
        "percent",
        col("n").alias("n_prices"),
        col("estimate").alias("price_estimate"),
    )
