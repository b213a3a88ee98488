"""Test the generic operators with small inputs that exercise their large-scale code paths."""

import math
import random
import statistics
import tracemalloc
from collections import Counter, defaultdict
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    sequence,
    spark_partition_id,
    transform,
    when,
)

from tallyfit.functions.matrices import matrix_to_list_array
from tallyfit.operators import moments, neighbours, ranking, sketches
from tallyfit.operators.cooccurrence import top_cooccurring_items
from tallyfit.operators.joins import join_group_values
from tallyfit.operators.neighbours import nearest_by_cosine
from tallyfit.plans import artists, estimators, prices
from tallyfit.plans.artists_sql import ARTIST_TAGS, TAG_COUNTS
from tallyfit.plans.prices_sql import PRICED_LISTINGS
from tallyfit.sources.storage import checkpointed
from tallyfit.sources.tables import create_small_dataframe
from tests import brute_force
from tests.support import assert_rows_equal, physical_plan, run_sql, sum_shuffle_metric


def _merge_chunk_moments(spark, chunks):
    rows = [
        (chunk_id, value) for chunk_id, chunk in enumerate(chunks) for value in chunk
    ]
    summaries_df = moments.summarize(
        create_small_dataframe(spark, rows, "chunk int, x double"), "x", ["chunk"]
    )
    return moments.merge_summaries(summaries_df).select(
        "n", "mean", moments.variance(0), moments.variance(1)
    )


@pytest.mark.parametrize(
    "chunks",
    [[[1, 2, 3], [10, 20]], [[1], [2], [3], [10], [20]], [[None], [1, 2, 3, 10, 20]]],
)
def test_merged_moments_are_independent_of_chunking(spark, chunks):
    assert_rows_equal(_merge_chunk_moments(spark, chunks), [(5, 7.2, 50.96, 63.7)])


def test_merged_moments_of_too_few_values_are_null(spark):
    assert_rows_equal(_merge_chunk_moments(spark, []), [(0, None, None, None)])
    assert_rows_equal(_merge_chunk_moments(spark, [[4], [None]]), [(1, 4.0, 0.0, None)])


def test_decimal_values_are_summarised_in_full_precision(spark):
    df = spark.range(3).selectExpr("decimal(id * id) AS x")
    assert_rows_equal(moments.summarize(df, "x"), [(3, 5 / 3, 26 / 3)])


def test_merged_variance_is_numerically_stable_with_large_mean(spark):
    rng = random.Random(0)
    chunks = [
        [1e9 + rng.gauss(0, 1) for _ in range(rng.randrange(1, 9))] for _ in range(200)
    ]
    expected = statistics.variance(value for chunk in chunks for value in chunk)
    assert _merge_chunk_moments(spark, chunks).first()[3] == pytest.approx(
        expected, rel=1e-6
    )


def test_constant_values_have_zero_variance_across_partitions(spark):
    df = spark.range(10_000, numPartitions=13).selectExpr(
        "id % 97 AS key", "id % 97 / 7 AS x"
    )
    assert_rows_equal(
        df.groupBy("key").agg(moments.deviation_of("x") == 0), enumerate([True] * 97)
    )
    constant_df = df.withColumn("x", lit(0.1))
    assert (
        moments.decompose_variance(constant_df, "x", ["key"]).first().explained is None
    )


def test_row_numbers_and_running_totals_span_range_partitions(spark):
    df = spark.range(1000).repartition(7).withColumn("amount", col("id"))
    numbered_df, n_rows, totals = ranking.number_rows(
        df, [desc("id")], "place", 1, ["amount"]
    )
    assert (n_rows, totals) == (1000, {"amount": 499_500})
    assert_rows_equal(
        numbered_df, [(i, sum(range(i, 1000)), 1000 - i) for i in range(1000)]
    )
    assert "SinglePartition" not in physical_plan(numbered_df)


@pytest.mark.parametrize(
    "keys",
    [
        [7],
        list(range(-50, 50)),
        [-(2**63), -1, 0, 1, 2**63 - 1],
        [*range(300), 2**62, 2**62 + 1],
        [5] * 10 + [70_000] * 10,
    ],
)
def test_keys_are_selected_by_position(spark, keys):
    df = create_small_dataframe(spark, [(key,) for key in keys], "key bigint")
    positions = sorted({0, len(keys) // 3, len(keys) // 2, len(keys) - 1})
    actual = ranking.keys_at_positions(df, "key", positions, keys[0], keys[-1])
    assert actual == [keys[position] for position in positions]


def test_top_k_per_group_limits_before_the_shuffle(spark):
    df = spark.range(100).withColumn("group", col("id") % 2)
    top_df = ranking.top_k_per_group(df, ["group"], [desc("id")], 2)
    assert "Partial" in physical_plan(top_df).split("Exchange")[-1]
    assert_rows_equal(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_skewed_key_is_salted_when_groups_exceed_broadcast_threshold(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(3000, numPartitions=12).withColumn("key", key).hint("merge")
    groups_df = df.groupBy("key").agg(count("*").alias("n"))
    joined_df = join_group_values(
        df, groups_df, "key", "n", broadcast_bytes=0, rows_per_task=100
    )
    assert_rows_equal(
        joined_df, [(i, i, 1) if i % 3 else (-1, i, 1000) for i in range(3000)]
    )
    partition_counts_df = joined_df.groupBy(spark_partition_id(), "key").count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < 600


@pytest.mark.parametrize("block_items", [1, 6, 100])
def test_cooccurrence_is_exact_for_any_block_size(spark, block_items):
    rng = random.Random(block_items)
    lists = [
        rng.choices(ascii_lowercase, k=rng.choice([0, 1, 4, 5])) for _ in range(30)
    ]
    lists += [list("abcdefghijKLMNOPQ")] * 2 + [list("ghijklmnOPQRSTUVW"), None]
    pair_counts = defaultdict(Counter)
    for items in lists:
        for item, other in permutations(set(items or ()), 2):
            pair_counts[item][other] += 1
    expected = [
        (item, other, counts[other], rank)
        for item, counts in pair_counts.items()
        for rank, other in enumerate(
            sorted(counts, key=lambda x: (-counts[x], x))[:3], 1
        )
    ]
    df = create_small_dataframe(
        spark, [(items,) for items in lists], "items array<string>"
    )
    assert_rows_equal(top_cooccurring_items(df, "items", 3, block_items), expected)


def test_cooccurrence_with_long_overlapping_lists(spark):
    membership = np.random.default_rng(0).random((8, 1250)) < 0.8
    pair_counts = membership.T.astype(int) @ membership * (1 - np.eye(1250, dtype=int))
    expected = [
        (item, int(other), int(pair_counts[item, other]), rank)
        for item in range(1250)
        for rank, other in enumerate(
            np.argsort(-pair_counts[item], kind="stable")[:3], 1
        )
        if pair_counts[item, other]
    ]
    df = create_small_dataframe(
        spark, [(np.flatnonzero(row).tolist(),) for row in membership], "x array<int>"
    )
    assert_rows_equal(top_cooccurring_items(df, "x", 3), expected)


def test_cooccurrence_avoids_pair_explosion_on_large_list(spark):
    large_array = transform(
        sequence(lit(100_000), lit(149_999)), lambda x: x.cast("string")
    )
    top_df = top_cooccurring_items(
        spark.range(2).select(large_array.alias("items")), "items", 2
    )
    assert_rows_equal(
        top_df.groupBy("partner", "n_shared").count(),
        [("100000", 2, 49_999), ("100001", 2, 49_999), ("100002", 2, 2)],
    )


@pytest.mark.parametrize(
    "one_in", [1, 6, 100], ids=["all rare", "some common", "all common"]
)
def test_cooccurrence_ignores_null_items_and_breaks_ties_by_code_point(
    spark, monkeypatch, one_in
):
    monkeypatch.setattr("tallyfit.operators.cooccurrence._COMMON_ONE_IN", one_in)
    lists = [
        ["b", None, "é", "B", ""],
        ["b", "é", "é"],
        ["b", "é"],
        ["lone", None],
        [],
        None,
    ]
    df = create_small_dataframe(
        spark, [(items,) for items in lists], "items array<string>"
    )
    expected = [("", "B", 1, 1), ("B", "", 1, 1), ("b", "é", 3, 1), ("é", "b", 3, 1)]
    assert_rows_equal(top_cooccurring_items(df, "items", 1), expected)
    assert_rows_equal(top_cooccurring_items(df.filter("items IS NULL"), "items", 1), [])


def test_cooccurrence_does_not_shuffle_item_names_per_pair(spark, monkeypatch):
    names = [f"{i:0500d}" for i in range(200)]
    shuffle_sizes = []
    lists = [(random.Random(seed).sample(names, 100),) for seed in range(8)]

    def measure_and_checkpoint(df):
        shuffle_sizes.append(sum_shuffle_metric(df, "dataSize"))
        return checkpointed(df)

    monkeypatch.setattr(
        "tallyfit.operators.cooccurrence.checkpointed", measure_and_checkpoint
    )
    measure_and_checkpoint(
        top_cooccurring_items(
            create_small_dataframe(spark, lists, "items array<string>"), "items", 3
        )
    )
    n_pairs = len(
        {frozenset(pair) for (items,) in lists for pair in permutations(items, 2)}
    )
    assert sum(shuffle_sizes) < n_pairs * len(names[0])


def test_binned_auc_approximates_exact_auc(spark, any_tables):
    x, y, _ = brute_force.examples(any_tables, "outcome")
    exact_auc = brute_force.auc(np.round(x @ [2.7, -2.3, 0.3], 6), y)
    expected = [(int(y.sum()), int((1 - y).sum()), exact_auc)]
    assert_rows_equal(
        estimators.binned_roc_auc(spark, any_tables), expected, tolerance=0.0025
    )


def test_approximate_top_tags_are_within_error_bounds(spark, large_tables):
    exact = {
        row["tag"]: row["n_uses"]
        for row in run_sql(TAG_COUNTS, large_tables).to_pylist()
    }
    total = sum(exact.values())
    top_tags = artists.approx_top_tags(spark, large_tables).collect()
    assert [(row.rank, row.total_uses) for row in top_tags] == [
        (n, total) for n in range(1, 11)
    ]
    assert all(abs(row.est_uses - exact[row.tag]) <= 0.0005 * total for row in top_tags)
    min_top_count = min(exact.pop(row.tag) for row in top_tags)
    assert max(exact.values()) - min_top_count <= 0.001 * total


@pytest.mark.parametrize("n_items", [0, 3, 200_000])
def test_frequent_items_returns_top_k_when_all_items_are_unique(spark, n_items):
    items_df = spark.range(n_items).select(col("id").cast("string"))
    top_df = sketches.frequent_items(items_df, "id", 10).select(
        "rank", "estimate", "total"
    )
    assert_rows_equal(
        top_df, [(rank + 1, 1, n_items) for rank in range(min(n_items, 10))]
    )


def test_frequent_items_finds_heavy_hitter_when_cardinality_exceeds_sketch_size(spark):
    ids_df = spark.range(400_000, numPartitions=2)
    items_df = ids_df.selectExpr("string(if(id % 500 = 0, -1, id)) AS x")
    assert tuple(sketches.frequent_items(items_df, "x", 3).first()) == (
        1,
        "-1",
        800,
        400_000,
    )


def test_approximate_distinct_names_per_tag_are_within_error_bounds(spark, any_tables):
    name_counts_sql = f"""
        SELECT tag, count(DISTINCT nullif(artist_lastfm, '')) AS n
        FROM ({ARTIST_TAGS}) JOIN artists USING (mbid) GROUP BY tag
    """
    exact = {
        row["tag"]: row["n"] for row in run_sql(name_counts_sql, any_tables).to_pylist()
    }
    estimates = artists.approx_artists_per_tag(spark, any_tables).collect()
    assert {row.tag for row in estimates} == set(exact)
    assert all(
        abs(row.est_names - exact[row.tag]) <= 0.05 * exact[row.tag]
        for row in estimates
    )


def test_approximate_quantiles_are_within_error_bounds(spark, large_tables):
    query = f"SELECT district, list(price ORDER BY price) FROM ({PRICED_LISTINGS}) GROUP BY 1"
    prices_by_district = dict(
        row.values() for row in run_sql(query, large_tables).to_pylist()
    )
    estimates = prices.approx_price_quantiles(spark, large_tables).collect()
    assert len(estimates) == 4 * len(prices_by_district)
    for district, percent, n_prices, estimate in estimates:
        values = prices_by_district[district]
        rank_tolerance = 0.001 * n_prices + 1
        min_rank = values.index(estimate) + 1
        max_rank = np.searchsorted(values, estimate, "right")
        assert n_prices == len(values)
        assert (
            min_rank - rank_tolerance
            <= n_prices * percent / 100
            <= max_rank + rank_tolerance
        )


def test_quantile_sketches_from_many_partitions_are_merged_in_two_stages(spark):
    df = spark.range(0, 400_000, 1, 40).selectExpr("id % 2 AS parity", "id AS value")
    estimates_df = sketches.quantile_estimates(
        df, "value", ["parity"], [1, 50, 99], accuracy=500
    )
    assert physical_plan(estimates_df).count("Exchange hashpartitioning") == 2
    actual = estimates_df.collect()
    assert len(actual) == 6
    for _, n, percent, estimate in actual:
        assert n == 200_000 and estimate == pytest.approx(4000 * percent, abs=2000)


def test_quantiles_skip_null_and_nan(spark):
    values = [("a", 2.0), ("a", None), ("a", float("nan")), (None, 5.0), ("b", None)]
    df = spark.createDataFrame(values, "key string, value double")
    expected = [("a", 1, 50, 2.0), (None, 1, 50, 5.0), ("b", 0, 50, None)]
    assert_rows_equal(sketches.quantile_estimates(df, "value", ["key"], [50]), expected)
    assert_rows_equal(
        sketches.quantile_estimates(df.limit(0), "value", [], [50]), [(0, 50, None)]
    )


def _build_neighbour_case(spark, n_vectors):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20, 8))[rng.integers(20, size=n_vectors)]
    x += rng.normal(scale=0.2, size=x.shape)
    unit_vectors = x / np.linalg.norm(x, axis=1, keepdims=True)
    similarity = unit_vectors @ unit_vectors.T - 3 * np.eye(n_vectors)
    expected = [
        (str(row), rank, str(other), float(similarity[row, other]))
        for row in range(n_vectors)
        for rank, other in enumerate(
            np.argsort(-similarity[row])[: min(3, n_vectors - 1)], 1
        )
    ]
    invalid_rows = [("zero", [0.0] * 8), ("nan", [math.nan] * 8), ("null", None)]
    rows = [*((str(i), vector) for i, vector in enumerate(x)), *invalid_rows]
    return (
        create_small_dataframe(spark, rows, "word string, vector array<double>"),
        expected,
    )


@pytest.mark.parametrize("n_vectors", [0, 1, 2, 2500])
def test_nearest_neighbours_are_exact_across_tiles(spark, n_vectors):
    vectors_df, expected = _build_neighbour_case(spark, n_vectors)
    assert_rows_equal(nearest_by_cosine(vectors_df, "word", "vector", 3), expected)


def test_neighbour_block_size_is_bounded_by_value_count(spark, monkeypatch):
    def search_with_size_check(queries, candidates, k):
        assert 8 * max(len(queries), len(candidates)) < 1.5 * 800
        return original_search(queries, candidates, k)

    original_search = neighbours._search_tile
    monkeypatch.setattr(neighbours, "_MAX_BLOCK_VALUES", 800, raising=False)
    monkeypatch.setattr(neighbours, "_search_tile", search_with_size_check)
    vectors_df, expected = _build_neighbour_case(spark, 300)
    assert_rows_equal(nearest_by_cosine(vectors_df, "word", "vector", 3), expected)


def test_tile_search_does_not_copy_query_vectors(monkeypatch):
    monkeypatch.setattr(neighbours, "_PRODUCTS_AT_ONCE", 2**16)
    x = np.random.default_rng(0).standard_normal((20_000, 200), np.float32)
    queries = pa.table(
        {"key": list(map(str, range(len(x)))), "vector": matrix_to_list_array(x)}
    )
    tracemalloc.start()
    try:
        matches = neighbours._search_tile(queries, queries[:100], 3)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(matches) == 4 * len(x) - 100 and peak_bytes < x.nbytes / 2
