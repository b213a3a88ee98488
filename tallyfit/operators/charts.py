"""Top-k rankings over the artists table.

Ties are broken by ascending name or tag in code point order, with nulls last, so every ranking is
deterministic. Tags are case-sensitive, and every occurrence is counted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lit,
    pmod,
)

from tallyfit.functions.tags import split_tags
from tallyfit.operators.ranking import top_k, top_k_per_group

N_TAGS = 10
N_ARTISTS = 20
N_COUNTRIES = 20


def tag_sort_order() -> list[Column]:
    """Return the sort order for ranking tags."""
    return [desc("n_uses"), asc("tag")]


def artist_sort_order() -> list[Column]:
    """Return the sort order for ranking artists."""
    return [desc_nulls_last("listeners"), asc_nulls_last("artist")]


def artist_key_columns() -> list[Column]:
    """Return the composite key of an artist in a ranking: name and listener count."""
    return [
        col("artist_lastfm").alias("artist"),
        col("listeners_lastfm").alias("listeners"),
    ]


def explode_tags(artists: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per ``tag`` occurrence, with the artist's ``keep_cols``."""
    return artists.select(*keep_cols, explode(split_tags("tags_lastfm")).alias("tag"))


def count_tags(artists: DataFrame) -> DataFrame:
    """Count the occurrences of each ``tag`` as ``n_uses``. Supports streaming input."""
    return explode_tags(artists).groupBy("tag").agg(count("*").alias("n_uses"))


def top_artists_by_scrobbles(artists: DataFrame, k: int = 1) -> DataFrame:
    """Return the top k rows by scrobbles. Rows with the same artist name are not aggregated."""
    order = [desc_nulls_last("scrobbles_lastfm"), asc_nulls_last("artist_lastfm")]
    return top_k(artists.select("artist_lastfm", "scrobbles_lastfm"), order, k)


def top_tags(artists: DataFrame, k: int = N_TAGS) -> DataFrame:
    """Return ``rank``, ``tag`` and ``n_uses`` for the k most frequent tags."""
    return top_k(count_tags(artists), tag_sort_order(), k)


def _find_top_k_candidates(artists: DataFrame, n_tags: int, k: int) -> DataFrame:
    """Return the artists that could rank in the top k of a top tag, with ``tag`` and ``tag_rank``.

    The pass that counts tags also hashes each tag's artists into k buckets and records the maximum
    listener count per bucket. These maxima belong to k distinct artists, so the smallest is a lower
    bound for the top k. The second scan filters on that bound to reduce the shuffle.
    """
    bucket = pmod(F.hash("artist_lastfm", "listeners_lastfm"), lit(k)).alias("slot")
    maxima_sql = ", ".join(
        f"max(if(slot = {i}, listeners_lastfm, NULL))" for i in range(k)
    )
    top_tag_rows = (
        explode_tags(artists.select("*", bucket), "slot", "listeners_lastfm")
        .groupBy("tag")
        .agg(count("*").alias("n_uses"), expr(f"array({maxima_sql})").alias("best"))
        .orderBy(*tag_sort_order())
        .take(n_tags)
    )
    bucket_maxima = [listeners for row in top_tag_rows for listeners in row.best]
    if bucket_maxima and None not in bucket_maxima:
        artists = artists.filter(col("listeners_lastfm") >= min(bucket_maxima))
    tags = lit([row.tag for row in top_tag_rows]).cast("array<string>")
    return (
        explode_tags(artists, *artist_key_columns())
        .withColumn("tag_rank", array_position(tags, col("tag")).cast("int"))
        .filter(col("tag_rank") > 0)
    )


def artists_of_top_tags(
    artists: DataFrame, n_tags: int = N_TAGS, k: int = N_ARTISTS
) -> DataFrame:
    """Return the top k artists among those with any of the most frequent tags."""
    candidates = (
        _find_top_k_candidates(artists, n_tags, k)
        .select("artist", "listeners")
        .distinct()
    )
    return top_k(candidates, artist_sort_order(), k)


def artists_per_top_tag(
    artists: DataFrame, n_tags: int = N_TAGS, k: int = N_ARTISTS
) -> DataFrame:
    """Return the top k artists for each of the most frequent tags."""
    candidates = _find_top_k_candidates(artists, n_tags, k).distinct()
    return top_k_per_group(
        candidates, ["tag_rank"], artist_sort_order(), k, "artist_rank"
    ).select("tag", "tag_rank", "artist_rank", "artist", "listeners")


def filter_known_country(artists: DataFrame) -> DataFrame:
    """Drop rows whose country is null or empty. Countries are not split or trimmed."""
    return artists.filter(col("country_lastfm") != "")


def top_countries_by_listeners(artists: DataFrame, k: int = N_COUNTRIES) -> DataFrame:
    """Return the top k countries by total listeners across their artists."""
    totals = (
        filter_known_country(artists)
        .groupBy("country_lastfm")
        .agg(F.sum("listeners_lastfm").alias("listeners"))
    )
    return top_k(totals, [desc_nulls_last("listeners"), "country_lastfm"], k)
