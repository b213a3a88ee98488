"""Top-k co-occurrence of items within an array column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from tallyfit.operators.joins import prepare_lookup_table
from tallyfit.operators.ranking import number_rows, top_k_per_group
from tallyfit.session import bind_to_session, clone_session
from tallyfit.sources.storage import checkpointed

ITEMS_PER_BLOCK = 256
# An item is a hot key if it accounts for over 1/N of all occurrences, so fewer than N qualify.
_COMMON_ONE_IN = 10_000


def top_cooccurring_items(
    df: DataFrame, items_col: str, k: int, block_size: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Find the exact top k co-occurring items for each ``item``, by number of shared rows.

    Returns ``item``, ``partner``, ``n_shared`` and ``rank``; ties are broken by ascending partner.

    Identical lists are deduplicated and weighted by their count. Each list is split into blocks of
    about ``block_size`` items, and its block pairs are distributed across all tasks, which
    pre-aggregate co-occurrences before shuffling them. As a result, no single task expands a long
    list into pairs, and raw item pairs are never materialised.

    Pairs far outnumber items, so they are counted and ranked by order-preserving integer IDs, and
    only the top k are mapped back to item values.
    """
    list_counts = df.groupBy(
        sort_array(array_distinct(items_col)).alias("items")
    ).count()
    list_items = checkpointed(
        list_counts.withColumn("list", monotonically_increasing_id())
    ).select("list", col("count").alias("copies"), explode("items").alias("item"))
    item_stats = _distinct_items(list_items)
    redundant = prepare_lookup_table(_find_redundant_items(item_stats, k))
    item_index = _ItemIndex(item_stats)
    pair_counts = _count_cooccurrences(
        _build_block_pairs(
            list_items.join(redundant, "item", "left_anti"), item_index, block_size
        )
    )
    top_pairs = top_k_per_group(
        pair_counts, ["number"], [desc("n_shared"), "partner_number"], k
    )
    top_pairs = _materialize_without_coalescing(
        top_pairs.join(item_index.table, "number").drop("number")
    )
    top_pairs = item_index.attach(top_pairs, "partner", "partner_number")

    representatives = redundant.select(
        col("stand_in").alias("item"), "stand_in"
    ).distinct()
    equivalent_items = prepare_lookup_table(
        redundant.union(representatives).toDF("twin", "item")
    )
    return top_pairs.join(equivalent_items, "item", "left").select(
        coalesce("twin", "item").alias("item"), "partner", "n_shared", "rank"
    )


class _ItemIndex:
    """A lookup ``table`` from each ``item`` to an order-preserving integer ID, ``number``.

    The table grows with the data, so only the hot keys are broadcast. Their count is bounded,
    and handling them separately avoids skew in the shuffle join of the remaining rows.
    """

    def __init__(self, item_stats: DataFrame):
        n_occurrences = item_stats.agg(F.sum("n_lists")).first()[0] or 0
        indexed = number_rows(
            item_stats.select("item", "n_lists"), ["item"], "number"
        ).rows
        hot_keys = indexed.filter(col("n_lists") > n_occurrences / _COMMON_ONE_IN)
        self.table = indexed.select("item", "number")
        self._common = prepare_lookup_table(hot_keys.select("item", "number"))

    def attach(self, df: DataFrame, item_col: str, id_col: str) -> DataFrame:
        """Join ``df`` to the index to add whichever of ``item_col`` and ``id_col`` it lacks."""
        lookup = self.table.toDF(item_col, id_col)
        hot_keys = self._common.toDF(item_col, id_col)
        join_key = item_col if item_col in df.columns else id_col
        non_skewed = df.join(hot_keys, join_key, "left_anti").join(lookup, join_key)
        return df.join(hot_keys, join_key).unionByName(non_skewed)


def _distinct_items(list_items: DataFrame) -> DataFrame:
    """Return each ``item`` with ``n_lists`` and a digest of the ``lists`` that contain it."""
    # The digest is two sums of hashed list IDs, so no task has to collect an item's lists.
    hash_sums = [
        F.sum(xxhash64(lit(seed), "list").cast("decimal(20)")) for seed in (0, 1)
    ]
    digest = concat_ws("/", *hash_sums).alias("lists")
    return checkpointed(
        list_items.groupBy("item").agg(count("*").alias("n_lists"), digest)
    )


def _find_redundant_items(item_stats: DataFrame, k: int) -> DataFrame:
    """Map each redundant ``item`` to a representative (``stand_in``) with the same partners.

    Items that appear in exactly the same lists always tie, so only the first k + 1 of them can
    be in any item's top k. The last of those represents the rest, which need not be counted.
    """
    cutoff_items = top_k_per_group(item_stats, ["lists"], ["item"], k + 1).filter(
        col("rank") > k
    )
    representatives = prepare_lookup_table(
        cutoff_items.selectExpr("lists", "item AS stand_in")
    )
    equivalent_items = item_stats.join(representatives, "lists")
    return equivalent_items.filter(col("item") > col("stand_in")).select(
        "item", "stand_in"
    )


def _build_block_pairs(
    list_items: DataFrame, item_index: _ItemIndex, block_size: int
) -> DataFrame:
    """Return one row per block pair of each list, with its item IDs in ``low`` and ``high``."""
    block_counts = list_items.groupBy("list").agg(
        ceil(count("*") / block_size).alias("n_blocks")
    )
    with_counts = list_items.join(
        prepare_lookup_table(block_counts.filter("n_blocks > 1")), "list", "left"
    )
    indexed = item_index.attach(with_counts.fillna(1, "n_blocks"), "item", "number")
    assignments = indexed.withColumn("own", pmod(xxhash64("item"), "n_blocks"))
    assignments = assignments.selectExpr(
        "*", "explode(sequence(0, n_blocks - 1)) AS other"
    )
    assignments = assignments.selectExpr(
        "*", "least(own, other) * n_blocks + greatest(own, other) AS tile"
    )
    # Block pairs are small but expensive to process, so AQE must not coalesce their partitions.
    n_partitions = int(list_items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_low = col("own") <= col("other")
    item_id = col("number")
    return (
        assignments.repartition(n_partitions, "list", "tile")
        .groupBy("list", "tile", "copies")
        .agg(
            collect_list(when(is_low, item_id)).alias("low"),
            collect_list(when(~is_low, item_id)).alias("high"),
            bool_or(col("own") == col("other")).alias("is_one_block"),
        )
    )


def _count_cooccurrences(block_pairs: DataFrame) -> DataFrame:
    """Compute ``n_shared`` once per co-occurring item pair and emit it in both directions."""
    later_items = F.slice("low", col("at") + 2, size("low"))
    partners = when(col("is_one_block"), later_items).otherwise(col("high"))
    pair_counts = (
        block_pairs.select("*", posexplode("low").alias("at", "one"))
        .select("copies", "one", explode(partners).alias("other"))
        .groupBy(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
        .agg(F.sum("copies").alias("n_shared"))
    )
    symmetric_pairs_sql = "stack(2, low, high, high, low) AS (number, partner_number)"
    return pair_counts.selectExpr(symmetric_pairs_sql, "n_shared")


def _materialize_without_coalescing(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame with AQE shuffle partition coalescing disabled.

    ID pairs take far less space in a shuffle than in the task that aggregates them, so coalescing
    by shuffle size would put that task under memory pressure.
    """
    spark = df.sparkSession
    no_coalesce_session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    return bind_to_session(
        checkpointed(bind_to_session(df, no_coalesce_session)), spark
    )
