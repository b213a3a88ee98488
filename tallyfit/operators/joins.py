"""Skew-aware joins of per-group results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from tallyfit.sources.storage import checkpointed

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_TASK = 1_000_000
_MAX_HOT_KEYS = 100_000


def prepare_lookup_table(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint the smaller side of a join and broadcast it if it fits in ``broadcast_bytes``.

    Larger tables use a sort-merge join. The checkpoint makes this side a plain scan, which lets
    adaptive query execution (AQE) split skewed partitions on the other side.
    """
    df = checkpointed(df)
    n_bytes = df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    return broadcast(df) if n_bytes <= broadcast_bytes else df.hint("merge")


def join_group_values(
    df: DataFrame,
    groups_df: DataFrame,
    join_key: str,
    size: str,
    broadcast_bytes: int = BROADCAST_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Inner-join ``df`` to ``groups_df``, which has one row per key with its row count in ``size``.

    Adaptive query execution does not split a skewed join when one side is an aggregate, so skew
    is handled here. ``groups_df`` is checkpointed, then broadcast if its estimated size fits in
    ``broadcast_bytes``. Otherwise keys with more than ``rows_per_task`` rows are salted, and only
    their single row in ``groups_df`` is replicated for each salt value.
    """
    groups_df = checkpointed(groups_df)
    n_bytes, n_rows = groups_df.agg(
        F.sum(_estimate_row_bytes(groups_df)), F.sum(size)
    ).first()
    if (n_bytes or 0) <= broadcast_bytes:
        return df.join(broadcast(groups_df), join_key)

    # At most _MAX_HOT_KEYS groups can exceed this threshold, which bounds the broadcast below.
    rows_per_salt = max(rows_per_task, n_rows / _MAX_HOT_KEYS)
    n_salts = greatest(ceil(col(size) / rows_per_salt), lit(1)).cast("int")
    hot_keys_df = groups_df.filter(col(size) > rows_per_salt).select(
        join_key, n_salts.alias("_slices")
    )
    # Salt by input partition ID: it is stable across task retries and, unlike a row hash, also
    # spreads out duplicate rows.
    salted_df = df.join(broadcast(hot_keys_df), join_key, "left").withColumn(
        "_slice", pmod(spark_partition_id(), coalesce("_slices", lit(1)))
    )
    salted_groups_df = groups_df.withColumn(
        "_slice", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(salted_groups_df, [join_key, "_slice"]).drop(
        "_slice", "_slices"
    )


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size: eight bytes per field, plus its variable-length data."""
    total = lit(8 * (1 + len(df.columns))).cast("bigint")
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            total += coalesce(octet_length(field.name), lit(0))
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            total += 8 * coalesce(array_size(field.name), lit(0))
        elif not isinstance(data_type, AtomicType):
            raise TypeError(
                f"cannot measure column {field.name} of type {data_type.simpleString()}"
            )
    return total
