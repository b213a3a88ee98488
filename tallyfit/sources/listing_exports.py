"""Read and validate rental listing CSV exports, which may have invalid headers and prices.

Functions with a ``records`` argument take ``(file_id, record_id, record)`` rows, where
``record_id`` orders the unparsed records within a file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    get,
    lit,
    min_by,
    size,
    struct,
    transform,
    when,
)

from tallyfit.functions.csv_fields import field_index, split_raw_fields, unquote
from tallyfit.functions.parsing import parse_as, parse_decimal
from tallyfit.operators import moments
from tallyfit.operators.joins import join_group_values
from tallyfit.sources.multiline_csv import read_csv

# The price is the tenth field in the standard export layout.
PRICE_INDEX = 9

FIELD_TYPES = {
    "listing_id": "bigint",
    "title": "string",
    "host_id": "bigint",
    "host_name": "string",
    "district": "string",
    "neighbourhood": "string",
    "latitude": "double",
    "longitude": "double",
    "room_type": "string",
    "price": "double",
    "minimum_nights": "int",
    "review_count": "int",
    "days_available": "int",
}
REQUIRED_FIELDS = ("title", "district", "price")


def read_prices(
    spark: SparkSession, path: str, index: int = PRICE_INDEX, multi_line: bool = True
) -> DataFrame:
    """Read ``price`` by position from each non-empty record. Non-numeric values become null.

    Headers get no special handling: their price field simply parses to null.
    """
    schema = ", ".join(f"field_{position} string" for position in range(index + 1))
    fields = read_csv(spark, path, schema, options={}, multi_line=multi_line)
    price = parse_decimal(col(f"field_{index}"))
    # In a file with CRLF line endings, an empty line is read as a single CR.
    is_empty = col("field_0").eqNullSafe("\r") & price.isNull()
    return fields.filter(~is_empty).select(price.alias("price"))


def positional_prices(records: DataFrame, index: int = PRICE_INDEX) -> DataFrame:
    """Return ``file_id`` and ``price`` per non-empty record, parsed as in :func:`read_prices`."""
    return (
        records.filter(col("record") != "")
        .select("file_id", get(split_raw_fields(col("record")), index).alias("price"))
        .withColumn("price", unquote(col("price")))
        .withColumn("price", parse_decimal(col("price")))
    )


def _extract_named_fields(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Extract fields by name, using each file's first non-empty record as its header.

    Every non-empty record gets one string column per name, null if the field is empty or missing.
    Also adds ``is_header``, ``header``, ``header_width``, ``width`` and ``indexes`` (the position
    of each name in the header).
    """
    records = records.filter(col("record") != "")
    headers = (
        records.groupBy("file_id")
        .agg(
            F.min("record_id").alias("header_id"),
            min_by("record", "record_id").alias("header"),
            count("*").alias("n_records"),
        )
        .withColumn("names", transform(split_raw_fields(col("header")), unquote))
        .withColumn("header_width", size("names"))
        .withColumn(
            "indexes", array(*[field_index(col("names"), name) for name in names])
        )
        .drop("names")
    )
    # Use a single transform: one expression per field would make the stage too large for codegen.
    field_values = transform(
        "indexes", lambda index: _unquote_or_null(get("fields", index))
    )
    return (
        join_group_values(records, headers, "file_id", size="n_records")
        .withColumn("is_header", col("record_id") == col("header_id"))
        .withColumn("fields", split_raw_fields(col("record")))
        .withColumns({"width": size("fields"), "texts": field_values})
        .withColumns({name: col("texts")[i] for i, name in enumerate(names)})
    )


def _unquote_or_null(field: Column) -> Column:
    return when(~field.isin("", '""'), unquote(field))


def validate_prices(records: DataFrame, column: str = "price") -> DataFrame:
    """Validate ``column`` in each file, rejecting the whole file if any value is non-numeric.

    Returns ``file_id``, ``status`` (``no_price_column``, ``bad_value`` or ``ok``),
    ``first_bad_record_id`` and, for accepted files only, the column's summary statistics. The
    ``by_position`` struct summarises the prices :func:`read_prices` would return for the file.
    """
    is_data = ~col("is_header") & col("indexes")[0].isNotNull()
    file_stats = (
        _extract_named_fields(records, [column])
        .withColumn(column, when(is_data, parse_decimal(col(column))))
        .withColumn("tenth", unquote(get("fields", PRICE_INDEX)))
        .withColumn("tenth", parse_decimal(col("tenth")))
        .groupBy("file_id")
        .agg(
            bool_or(col("indexes")[0].isNotNull()).alias("has_column"),
            F.min(when(is_data & col(column).isNull(), col("record_id"))).alias(
                "first_bad_record_id"
            ),
            *moments.summary_aggregates(column),
            struct(*moments.summary_aggregates("tenth")).alias("by_position"),
        )
    )
    status = (
        when(~col("has_column"), "no_price_column")
        .when(col("first_bad_record_id").isNotNull(), "bad_value")
        .otherwise("ok")
    )
    summary_cols = [
        when(status == "ok", col(name)).alias(name) for name in ("n", "mean", "m2")
    ]
    status_cols = "file_id", status.alias("status"), "first_bad_record_id"
    return file_stats.select(*status_cols, *summary_cols, "by_position")


def parse_records(records: DataFrame) -> DataFrame:
    """Assign a ``status`` to each record after the header, with typed fields for ``ok`` records.

    Rejection statuses are, in order of precedence, ``bad_header`` (a required column is missing),
    ``repeated_header``, ``field_count`` and ``bad_price``. Only rejected rows keep ``record``.
    """
    names = list(FIELD_TYPES)
    is_missing_required = lit(False)
    for name in REQUIRED_FIELDS:
        is_missing_required |= col("indexes")[names.index(name)].isNull()
    status = (
        when(is_missing_required, "bad_header")
        .when(col("record") == col("header"), "repeated_header")
        .when(col("width") != col("header_width"), "field_count")
        .when(col("price").isNull(), "bad_price")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    return (
        _extract_named_fields(records, names)
        .filter(~col("is_header"))
        .withColumns(
            {
                name: parse_as(col(name), data_type)
                for name, data_type in FIELD_TYPES.items()
            }
        )
        .withColumn("status", status)
        .select(
            "record_id",
            "file_id",
            "status",
            *[when(is_ok, col(name)).alias(name) for name in names],
            when(~is_ok, col("record")).alias("record"),
        )
    )
