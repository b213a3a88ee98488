"""Analytics on music artists and their tags.

The artists table may contain duplicates; rows with the same ``mbid`` are identical.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    posexplode,
    size,
    try_divide,
    var_samp,
    when,
)

from tallyfit.functions.tags import split_tags
from tallyfit.jobs.artists import ArtistStore
from tallyfit.operators import charts, sketches
from tallyfit.operators.cooccurrence import top_cooccurring_items
from tallyfit.operators.counting import count_elements
from tallyfit.operators.ranking import number_rows, top_k_per_group
from tallyfit.sources import artist_exports
from tallyfit.sources.storage import create_scratch_folder
from tallyfit.sources.tables import read_table


def _artists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "artists")


def _tagged_artists(spark: SparkSession, sf_dir: str, *kept: str) -> DataFrame:
    """Deduplicate tagged artists, returning ``tags``, ``copies`` and the ``kept`` columns."""
    return (
        _artists(spark, sf_dir)
        .filter(col("tags_lastfm") != "")
        .groupBy("mbid", "tags_lastfm", *kept)
        .agg(count("*").alias("copies"))
        .select(split_tags("tags_lastfm").alias("tags"), "copies", *kept)
    )


def top_artist(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the artist with the most scrobbles."""
    return charts.top_artists_by_scrobbles(_artists(spark, sf_dir)).drop("rank")


def top_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent tag."""
    return charts.top_tags(_artists(spark, sf_dir), 1).drop("rank")


def top_artists_of_top_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 artists by listeners among those with any of the 10 most frequent tags."""
    return charts.artists_of_top_tags(_artists(spark, sf_dir))


def top_artists_per_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 artists by listeners for each of the 10 most frequent tags."""
    return charts.artists_per_top_tag(_artists(spark, sf_dir))


def top_countries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 countries whose artists have the most listeners."""
    return charts.top_countries_by_listeners(_artists(spark, sf_dir))


def artist_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each artist's tag list into one row per occurrence, with its 1-based position."""
    return (
        _artists(spark, sf_dir)
        .select("mbid", posexplode(split_tags("tags_lastfm")).alias("position", "tag"))
        .withColumn("position", col("position") + 1)
    )


def tag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count occurrences and distinct artists per tag, and rank tags by occurrences."""
    counts = count_elements(_tagged_artists(spark, sf_dir), "tags", "copies").toDF(
        "tag", "n_uses", "n_artists"
    )
    return number_rows(counts, charts.tag_sort_order(), "rank", start=1).rows


def artists_ranked_by_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all distinct (artist name, listeners) pairs by listener count."""
    distinct_artists = (
        _artists(spark, sf_dir).select(*charts.artist_key_columns()).distinct()
    )
    ranked = number_rows(
        distinct_artists, charts.artist_sort_order(), "rank", start=1
    ).rows
    return ranked.select("rank", "artist", "listeners")


def top_tags_per_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each country's 10 most frequent tags, with their share of its tag occurrences."""
    # A null sentinel tag sums the list lengths into a country total. It sorts first, so it
    # survives the per-task top-k limit and no window has to scan all of a country's tags.
    tag_lists = (
        charts.filter_known_country(_artists(spark, sf_dir))
        .select("country_lastfm", split_tags("tags_lastfm").alias("tags"))
        .withColumn("length", size("tags"))
    )
    counts = (
        tag_lists.withColumn(
            "tag", explode(array_append("tags", lit(None).cast("string")))
        )
        .groupBy("country_lastfm", "tag")
        .agg(
            F.sum(when(col("tag").isNull(), col("length")).otherwise(1)).alias("n_uses")
        )
    )
    top_tags = top_k_per_group(
        counts, ["country_lastfm"], charts.tag_sort_order(), charts.N_TAGS + 1
    )
    country_total = F.max("n_uses").over(Window.partitionBy("country_lastfm"))
    return top_tags.select(
        "country_lastfm",
        (col("rank") - 1).alias("rank"),
        "tag",
        "n_uses",
        try_divide("n_uses", country_total).alias("share"),
    ).filter(col("rank") > 0)


def tag_listener_moments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the sum, mean and sample variance of listeners over each tag's distinct artists."""
    return (
        _tagged_artists(spark, sf_dir, "listeners_lastfm")
        .withColumn("tag", explode(array_distinct("tags")))
        .groupBy("tag")
        .agg(
            count("*").alias("n_artists"),
            count("listeners_lastfm").alias("n_known"),
            F.sum("listeners_lastfm").alias("total_listeners"),
            avg("listeners_lastfm").alias("mean_listeners"),
            var_samp("listeners_lastfm").alias("var_listeners"),
        )
    )


def related_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tag's top 10 co-occurring tags by number of shared artists."""
    return top_cooccurring_items(
        _tagged_artists(spark, sf_dir), "tags", charts.N_TAGS
    ).select(
        col("item").alias("tag"),
        "rank",
        col("partner").alias("related_tag"),
        "n_shared",
    )


def approx_top_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the 10 most frequent tags using memory independent of tag cardinality."""
    occurrences = charts.explode_tags(_artists(spark, sf_dir))
    top_tags = sketches.frequent_items(occurrences, "tag", charts.N_TAGS)
    return top_tags.withColumnsRenamed({"estimate": "est_uses", "total": "total_uses"})


def approx_artists_per_tag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct artist names per tag without storing the names."""
    return (
        charts.explode_tags(_artists(spark, sf_dir), "artist_lastfm")
        .groupBy("tag")
        .agg(
            count("*").alias("n_uses"),
            sketches.estimate_distinct_count(col("artist_lastfm")).alias("est_names"),
        )
    )


def artist_csv_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines per export file that would load with shifted, padded or null fields."""
    return artist_exports.audit_export_lines(read_table(spark, sf_dir, "artist_csv"))


def artists_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the latest export record for each ``mbid`` and return the merged artist table."""
    store = ArtistStore(spark, create_scratch_folder(spark, "artists"))
    store.seed(_artists(spark, sf_dir))
    store.merge_export(read_table(spark, sf_dir, "artist_csv"))
    return store.artists()
