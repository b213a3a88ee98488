"""Near-duplicate detection using MinHash LSH candidates verified by exact Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyfit.llm import minhash
from tallyfit.llm.components import connected_components, contract_to_stars
from tallyfit.llm.rows import select_texts_with_id, deduplicate_by_id
from tallyfit.llm.words import to_list_array, split_batches
from tallyfit.operators.joins import prepare_lookup_table
from tallyfit.sources.storage import ScratchTable, checkpointed, materialize

# Fixed per-document overhead, in shingles, used when sizing tiles.
_SHINGLES_PER_ROW = 2048
# Outliers are replicated to every partition of their star, so outlier tiles are this much larger.
_OUTLIER_TILE_FACTOR = 4


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection on shingles of ``shingle_words`` words, with A-Z lower-cased.

    Two documents are linked if their shingle sets have at least ``percent`` Jaccard similarity.
    LSH misses such a pair with probability ``(1 - similarity ** band_bins) ** bands``: by default
    8 in a million at 0.8 and 2 in a billion at 0.85. Similar pairs that share a bucket are never
    missed, and every link is verified. A task compares one tile, a group of documents with about
    ``tile_shingles`` shingles in total, at a time.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 64
    band_bins: int = 8
    seed: int = 0
    tile_shingles: int = 2**18

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        A component's id is its minimum ``doc_id``, which is the document kept. Null texts and
        texts without words have no shingles and are never linked; long texts are not truncated.
        Rows without an id are dropped. Rows that share an id each get a result row and count as
        one document, linked through any of their texts.

        Identical shingle sets are deduplicated first. Each bucket then becomes a star graph centred
        on its minimum id, so candidate edges grow linearly with bucket size, not quadratically.
        """
        texts = select_texts_with_id(docs)
        sketches = ScratchTable(self._sketches(texts))
        digest_groups = sketches.rows.filter("n_shingles > 0").groupBy("digest")
        digest_groups = digest_groups.agg(
            F.min("doc_id").alias("original"), count("*").alias("n")
        )
        with_originals = sketches.rows.join(
            prepare_lookup_table(digest_groups.filter("n > 1")), "digest", "left"
        )
        is_duplicate = coalesce(col("original") != col("doc_id"), lit(False))

        star_edges = ScratchTable(
            _build_star_edges(with_originals.filter(~is_duplicate))
        )
        sizes = star_edges.rows.groupBy("centre").agg(F.sum("weight").alias("size"))
        stars = prepare_lookup_table(
            sizes.withColumn("parts", ceil(col("size") / self.tile_shingles))
        )
        verified_edges = self._confirm(texts, _build_star_tiles(star_edges.rows, stars))
        components = connected_components(
            verified_edges.union(
                with_originals.filter(is_duplicate).select("doc_id", "original")
            )
        )

        split_star_edges = star_edges.rows.join(
            stars.filter("parts > 1"), "centre", "left_semi"
        )
        tiles = _build_outlier_tiles(
            split_star_edges, components, _OUTLIER_TILE_FACTOR * self.tile_shingles
        )
        if tiles is not None:
            components = connected_components(
                components.union(self._confirm(texts, tiles))
            )

        labelled = _with_component_id(
            sketches.rows.select("doc_id", "n_shingles"), components
        )
        result = materialize(
            labelled.withColumn("kept", col("doc_id") == col("component_id"))
        )
        star_edges.remove()
        sketches.remove()
        return result

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return one row with the minimum ``doc_id`` per component, preserving all columns."""
        kept_ids = self.components(docs).filter("kept").select("doc_id")
        return deduplicate_by_id(docs, xxhash64("text")).join(
            kept_ids, "doc_id", "left_semi"
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        def compute_sketches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            probe_orders = minhash.build_probe_orders(
                self.bands * self.band_bins, self.seed
            )
            for batch in split_batches(batches):
                shingle_sets = minhash.build_shingle_sets(
                    batch["text"], self.shingle_words
                )
                buckets = minhash.compute_band_keys(
                    minhash.compute_signatures(shingle_sets, probe_orders), self.bands
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": np.diff(shingle_sets.bounds),
                        "digest": minhash.compute_set_digests(shingle_sets),
                        "buckets": to_list_array(buckets),
                    }
                )

        schema = (
            "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
        )
        return texts.mapInArrow(compute_sketches, schema)

    def _confirm(self, texts: DataFrame, tiles: DataFrame) -> DataFrame:
        """Compare full shingle sets within each tile and return a spanning forest of its matches."""

        def verify_tile(tile: pa.Table) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            shingle_sets = minhash.build_shingle_sets(tile["text"], self.shingle_words)
            src, dst = minhash.find_similar_pairs(
                shingle_sets, tile["asks"].to_numpy(), self.percent
            )
            # Members that do not match the centre of their star may still match each other.
            unmatched = (
                ~np.isin(np.arange(len(ids)), dst) & tile["asks_if_unlinked"].to_numpy()
            )
            if len(ids) > 2 and unmatched.any():
                extra_pairs = minhash.find_similar_pairs(
                    shingle_sets, unmatched, self.percent
                )
                src = np.append(src, extra_pairs[0])
                dst = np.append(dst, extra_pairs[1])
            return pa.table(contract_to_stars(pa.array(ids[src]), pa.array(ids[dst])))

        by_tile = texts.join(prepare_lookup_table(tiles), "doc_id").groupBy(
            "centre", "tile"
        )
        # Ending the stage here also limits each task to one Python worker, reducing memory use.
        return checkpointed(
            by_tile.applyInArrow(verify_tile, "node bigint, parent bigint")
        )


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Return the distinct edges from each bucket's minimum id (``centre``) to its other members."""
    entries = sketches.filter("n_shingles > 0").select(
        explode("buckets").alias("bucket"),
        "doc_id",
        (col("n_shingles") + _SHINGLES_PER_ROW).alias("weight"),
    )
    centre = F.min("doc_id").alias("centre")
    buckets = entries.groupBy("bucket").agg(centre, count("*").alias("n"))
    shared_buckets = prepare_lookup_table(
        buckets.filter("n > 1").select("bucket", "centre")
    )
    members = entries.join(shared_buckets, "bucket").filter(
        col("doc_id") != col("centre")
    )
    return members.select("centre", "doc_id", "weight").distinct()


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(
        components.toDF("doc_id", "component_id").hint("merge"), "doc_id", "left"
    )
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def _hash_part_id(n_parts_col: str) -> Column:
    return pmod(xxhash64("doc_id"), n_parts_col)


def _explode_part_ids(n_parts_col: str) -> Column:
    return explode(sequence(lit(0).cast("bigint"), col(n_parts_col) - 1))


def _seats(
    df: DataFrame, tile: Column, asks: bool, asks_if_unlinked: bool = False
) -> DataFrame:
    """Assign documents to tiles. Those with ``asks`` set are compared with the rest of the tile."""
    flags = lit(asks).alias("asks"), lit(asks_if_unlinked).alias("asks_if_unlinked")
    return df.select("centre", tile.alias("tile"), "doc_id", *flags)


def _build_star_tiles(star_edges: DataFrame, stars: DataFrame) -> DataFrame:
    """Partition each star into tiles of bounded size, replicating the centre to every tile."""
    centres = _seats(
        stars.withColumn("doc_id", col("centre")), _explode_part_ids("parts"), asks=True
    )
    members = star_edges.join(stars, "centre")
    return centres.union(
        _seats(members, _hash_part_id("parts"), asks=False, asks_if_unlinked=True)
    )


def _build_outlier_tiles(
    star_edges: DataFrame, components: DataFrame, tile_shingles: int
) -> DataFrame | None:
    """Build tiles to find edges missed by partitioning stars, or return None if none can exist.

    A missed edge always involves an outlier: a member outside its star's largest component. Blocks
    of outliers are compared with every partition of the star, so the cost stays linear for a large
    group of duplicates with few outliers.
    """
    members = checkpointed(_with_component_id(star_edges, components))
    component_sizes = members.groupBy("centre", "component_id").agg(
        F.sum("weight").alias("size")
    )
    stars = component_sizes.groupBy("centre").agg(
        F.max(struct("size", "component_id"))["component_id"].alias("largest"),
        ceil(F.sum("size") / tile_shingles).alias("parts"),
        ceil((F.sum("size") - F.max("size")) / tile_shingles).alias("blocks"),
    )
    stars = prepare_lookup_table(stars.filter("blocks > 0"))
    if stars.isEmpty():
        return None
    members = members.join(stars, "centre")
    outliers = members.filter(col("component_id") != col("largest"))
    tile = col("block") * col("parts") + col("part")
    queries = outliers.withColumn("block", _hash_part_id("blocks")).withColumn(
        "part", _explode_part_ids("parts")
    )
    candidates = members.withColumn("block", _explode_part_ids("blocks")).withColumn(
        "part", _hash_part_id("parts")
    )
    return _seats(queries, tile, asks=True).union(_seats(candidates, tile, asks=False))
