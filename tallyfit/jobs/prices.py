"""Listing price jobs: raw export statistics, ingestion and incremental per-host aggregation."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from tallyfit.functions.parsing import parse_decimal
from tallyfit.operators import moments
from tallyfit.sources import listing_exports
from tallyfit.sources.listings import price_statistics
from tallyfit.sources.multiline_csv import read_records
from tallyfit.sources.storage import checkpointed
from tallyfit.sources.tables import store_result
from tallyfit.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def run_price_mean(
    spark: SparkSession, input_dir: str, output_dir: str, multi_line: bool = True
) -> DataFrame:
    """Compute the mean of the valid prices in CSV exports and write one row to ``price_mean``."""
    result = listing_exports.read_prices(spark, input_dir, multi_line=multi_line).agg(
        count("price").alias("n_prices"),
        count_if(col("price").isNull()).alias("n_skipped"),
        avg("price").alias("mean_price"),
    )
    return store_result(result, f"{output_dir}/price_mean")


def run_price_variance(
    spark: SparkSession, input_dir: str, output_dir: str, multi_line: bool = True
) -> DataFrame:
    """Compute the variance of the valid prices in CSV exports and write it to ``price_variance``.

    Partial aggregates hold sums of squared deviations rather than variances, so the result does
    not depend on how the data is split across files.
    """
    prices = listing_exports.read_prices(spark, input_dir, multi_line=multi_line)
    result = moments.summarize(prices, "price").select(
        col("n").alias("n_prices"),
        col("mean").alias("mean_price"),
        moments.variance(ddof=0).alias("var_population"),
        moments.variance(ddof=1).alias("var_sample"),
    )
    return store_result(result, f"{output_dir}/price_variance")


class RefusedFilesError(ValueError):
    """Raised when export files are missing the price column or contain non-numeric prices."""


def run_price_cross_check(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    multi_line: bool = True,
    fail_on_refusal: bool = False,
) -> DataFrame:
    """Compare statistics for prices read by header name and by position (the tenth field).

    Only files that pass strict validation are included. Writes one row per method to
    ``price_cross_check`` and lists rejected files with their reason in ``refused_files``. With
    ``fail_on_refusal``, any rejected file fails the job after the rejection report is written.
    """
    files = checkpointed(
        listing_exports.validate_prices(read_records(spark, input_dir, multi_line))
    )
    is_valid = col("status") == "ok"
    report_path = f"{output_dir}/refused_files"
    store_result(
        files.filter(~is_valid).select("file_id", "status", "first_bad_record_id"),
        report_path,
    )
    n_accepted, n_rejected = files.agg(count_if(is_valid), count_if(~is_valid)).first()
    if n_rejected:
        message = f"refused {n_rejected} of {n_accepted + n_rejected} files; see {report_path}"
        if fail_on_refusal:
            raise RefusedFilesError(message)
        logger.warning(message)

    columns_by_method = {
        "by_name": ["n", "mean", "m2"],
        "by_position": ["by_position.*"],
    }
    by_name, by_position = (
        moments.merge_summaries(files.filter(is_valid).select(*summary_cols)).select(
            lit(method).alias("method"),
            lit(n_accepted).cast("bigint").alias("n_accepted"),
            lit(n_rejected).cast("bigint").alias("n_refused"),
            *price_statistics(),
        )
        for method, summary_cols in columns_by_method.items()
    )
    return store_result(by_name.union(by_position), f"{output_dir}/price_cross_check")


class IngestedListings(NamedTuple):
    """The accepted and quarantined records written by an ingestion run."""

    accepted: DataFrame
    quarantine: DataFrame


def ingest_listings(records: DataFrame, output_dir: str) -> IngestedListings:
    """Write valid export records with typed columns and quarantine invalid records unchanged.

    Records are parsed once and written to two partitions in a single commit. A rerun overwrites
    both atomically, so the job is idempotent and the partitions stay consistent.
    """
    outcome = when(col("status") == "ok", "accepted").otherwise("quarantine")
    parsed_df = listing_exports.parse_records(records).withColumn("outcome", outcome)
    VersionedTable(records.sparkSession, output_dir, partition_by=["outcome"]).replace(
        parsed_df
    )
    return read_ingested_listings(records.sparkSession, output_dir)


def read_ingested_listings(spark: SparkSession, output_dir: str) -> IngestedListings:
    """Read the latest output of :func:`ingest_listings` from ``output_dir``."""
    ingested_df = VersionedTable(spark, output_dir).read()
    common_cols = ("record_id", "file_id", "status")
    return IngestedListings(
        ingested_df.filter(col("outcome") == "accepted").select(
            *common_cols, *listing_exports.FIELD_TYPES
        ),
        ingested_df.filter(col("outcome") == "quarantine").select(
            *common_cols, "record"
        ),
    )


def host_summaries(spark: SparkSession, table_dir: str) -> VersionedTable:
    """Return the per-host price summary table, which merges summaries across deliveries on read."""
    return VersionedTable(
        spark,
        table_dir,
        fold=lambda df: moments.merge_summaries(df, ["host_id"], ["n_deliveries"]),
    )


def merge_host_deliveries(
    table_dir: str, listings: DataFrame, delivery: Column
) -> DataFrame:
    """Merge listing deliveries into the per-host price summaries and return the updated statistics.

    ``delivery`` identifies each row's delivery. Deliveries are applied in name order, one commit
    each. Each commit also records the names applied so far, so a delivery that is replayed after a
    restart or resubmitted by mistake is skipped. New rows are read once, historical rows are never
    reread, and each delivery writes summaries only for its own hosts.
    """
    table = host_summaries(listings.sparkSession, table_dir)
    applied_deliveries = table.progress() or []
    prices = listings.select(
        delivery.cast("string").alias("delivery"),
        "host_id",
        parse_decimal(col("price")).alias("price"),
    )
    new_prices = prices.filter(
        col("host_id").isNotNull() & ~col("delivery").isin(applied_deliveries)
    )
    pending_summaries = checkpointed(
        moments.summarize(new_prices, "price", ["delivery", "host_id"])
        .filter(col("n") > 0)
        .withColumn("n_deliveries", lit(1).cast("bigint"))
    )
    for (delivery_name,) in sorted(
        pending_summaries.select("delivery").distinct().collect()
    ):
        summaries = pending_summaries.filter(col("delivery") == delivery_name).drop(
            "delivery"
        )
        applied_deliveries = [*applied_deliveries, delivery_name]
        table.append(summaries, progress=applied_deliveries)
        logger.info("merged delivery %s into %s", delivery_name, table.folder)
    summaries = table.read() if applied_deliveries else pending_summaries
    return summaries.select("host_id", "n_deliveries", *price_statistics())
