"""Schemas and I/O helpers for the Parquet tables used by the named queries."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The six independent labels of a comment.
LABELS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")

# The mix components of a concrete specimen and its age when tested.
CONCRETE_FEATURES = (
    "cement",
    "slag",
    "fly_ash",
    "water",
    "plasticizer",
    "coarse_aggregate",
    "fine_aggregate",
    "age_days",
)

_LABEL_COLUMNS = ", ".join(f"{label} string" for label in LABELS)
_CONCRETE_COLUMNS = ", ".join(f"{feature} double" for feature in CONCRETE_FEATURES)

SCHEMAS = {
    "listings": (
        "listing_id bigint, title string, host_id bigint, host_name string, district string, "
        "neighbourhood string, latitude double, longitude double, room_type string, "
        "price string, minimum_nights int, review_count int, days_available int, "
        "observed_at timestamp, received_at timestamp"
    ),
    "listing_csv": "record_id bigint, file_id bigint, record string",
    "price_summaries": "chunk_id bigint, district string, summary_line string",
    "artists": (
        "mbid string, artist_mb string, artist_lastfm string, country_mb string, "
        "country_lastfm string, tags_mb string, tags_lastfm string, listeners_lastfm int, "
        "scrobbles_lastfm int, ambiguous_artist boolean"
    ),
    "artist_csv": "line_id bigint, file_id bigint, exported_at timestamp, line string",
    "comments_train": f"id string, comment_text string, {_LABEL_COLUMNS}",
    "comments_test": "id string, comment_text string, posted_at timestamp",
    "comments_test_labels": f"id string, {_LABEL_COLUMNS}, labelled_at timestamp",
    "concrete_train": f"row_id bigint, plant_id bigint, {_CONCRETE_COLUMNS}, strength double",
    "concrete_test": f"row_id bigint, plant_id bigint, {_CONCRETE_COLUMNS}",
    "concrete_test_targets": "row_id bigint, target double",
    "feature_rows": (
        "row_id bigint, segment string, features array<double>, label double, "
        "soft_label double, outcome int"
    ),
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as model weights, without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def store_result(result: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    result.write.parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)
