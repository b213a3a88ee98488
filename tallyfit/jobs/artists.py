"""Artist table jobs: full loads, reporting and incremental upserts."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, struct, when, xxhash64
from pyspark.sql.types import StructType

from tallyfit.operators import charts
from tallyfit.operators.ranking import top_k_per_group
from tallyfit.sources import artist_exports, storage
from tallyfit.sources.tables import SCHEMAS
from tallyfit.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def declare_artist_table(
    spark: SparkSession, table: str, location: str | None = None
) -> None:
    """Create the artist table in the catalog if it does not exist, and validate its schema.

    Without a metastore, table metadata is lost between runs but the data files remain. Existing
    files are reused if they match the artist schema.
    """
    if not spark.catalog.tableExists(table):
        if (
            not location
            and spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        ):
            location = f"{spark.conf.get('spark.sql.warehouse.dir')}/{table}"
        file_names = storage.list_names(spark, location) if location else []
        has_data_files = any(not name.startswith(("_", ".")) for name in file_names)
        schema = None if has_data_files else StructType.fromDDL(SCHEMAS["artists"])
        spark.catalog.createTable(table, path=location, source="parquet", schema=schema)
    if spark.table(table).dtypes != list(artist_exports.COLUMN_TYPES.items()):
        raise ValueError(f"table {table} exists and is not an artist table")


def load_artists(
    spark: SparkSession, export_path: str, table: str, quote: bool = False
) -> DataFrame:
    """Overwrite a catalog table with an artist export and return the table.

    With ``quote``, commas inside quoted fields are preserved, and lines with malformed quoting are
    skipped with a warning.
    """
    declare_artist_table(spark, table)
    if quote:
        malformed_lines = artist_exports.find_malformed_lines(spark, export_path)
        n_malformed, example = malformed_lines.agg(
            count("*"), F.min(struct("file_id", "line"))
        ).first()
        if n_malformed:
            logger.warning(
                "left out %d broken lines, as this one of %s: %.200s",
                n_malformed,
                *example,
            )
    artist_exports.read_artists(spark, export_path, quote).write.insertInto(
        table, overwrite=True
    )
    return spark.table(table)


def run_artist_report(
    spark: SparkSession, export_path: str, table: str, quote: bool = False
) -> DataFrame:
    """Load an export and run the four standard reports on the stored table.

    Returns the union of the reports, with columns ``report``, ``rank``, ``name`` and ``amount``.
    """
    artists = load_artists(spark, export_path, table, quote)
    reports = {
        "top_artist": charts.top_artists_by_scrobbles(artists),
        "top_tag": charts.top_tags(artists, 1),
        "top_artists_of_top_tags": charts.artists_of_top_tags(artists),
        "top_countries": charts.top_countries_by_listeners(artists),
    }
    normalized_reports = [
        report_df.toDF("rank", "name", "amount").select(
            lit(report_name).alias("report"),
            "rank",
            "name",
            col("amount").cast("bigint"),
        )
        for report_name, report_df in reports.items()
    ]
    return reduce(DataFrame.unionByName, normalized_reports)


def _get_latest_versions(rows: DataFrame) -> DataFrame:
    """Return the latest exported row and the seed row for each artist.

    Hot keys are reduced map-side before the shuffle.
    """
    latest_first = [desc("exported_at"), desc("line_id"), xxhash64(*rows.columns)]
    return top_k_per_group(rows, ["mbid", "is_seeded"], latest_first, 1).drop("rank")


class ArtistStore:
    """A stored table with one row per artist, into which exports are upserted by id.

    Each row records its source line and is replaced only by a newer line, ordered by
    ``exported_at`` and then ``line_id``. Merges are therefore idempotent and handle late or
    out-of-order exports. A merge writes only the artists in that export, and the latest version is
    resolved at read time (merge-on-read).
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self._artists = VersionedTable(
            spark, f"{store_dir}/artists", fold=_get_latest_versions
        )
        self._quarantine = VersionedTable(
            spark, f"{store_dir}/quarantine", fold=lambda lines: lines.distinct()
        )

    def seed(self, artists: DataFrame) -> None:
        """Load the initial artists. Exported rows always take precedence over seed rows."""
        write = (
            self._artists.append if self._artists.exists() else self._artists.replace
        )
        write(
            artists.select(
                *artist_exports.COLUMN_TYPES,
                lit(None).cast("timestamp").alias("exported_at"),
                lit(None).cast("bigint").alias("line_id"),
                lit(True).alias("is_seeded"),
            )
        )

    def merge_export(self, lines: DataFrame) -> None:
        """Upsert artists from valid export lines and quarantine the rejected lines."""
        self._quarantine.append(artist_exports.rejected_updates(lines))
        updates = artist_exports.accepted_updates(lines).withColumn(
            "is_seeded", lit(False)
        )
        self._artists.append(_get_latest_versions(updates))

    def artists(self) -> DataFrame:
        """Return the current rows with their ``origin``: ``kept``, ``updated`` or ``inserted``."""
        n_versions = count("*").over(Window.partitionBy("mbid"))
        is_seeded = col("is_seeded")
        origin = (
            when(n_versions == 1, when(is_seeded, "kept").otherwise("inserted"))
            .when(~is_seeded, "updated")
            .alias("origin")
        )
        versions = self._artists.read().select(*artist_exports.COLUMN_TYPES, origin)
        return versions.filter(col("origin").isNotNull())

    def quarantine(self) -> DataFrame:
        """Return the distinct rejected lines with their ``reason``."""
        return self._quarantine.read()
