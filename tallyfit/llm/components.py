"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    size,
)

from tallyfit.sources.storage import checkpointed

_CHUNK_BYTES = 16 * 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` and its ``component`` root, the smallest reachable node.

    ``edges`` has two columns of the same type, integer or string. Edge direction, duplicates,
    self-loops and edges with a null endpoint are ignored.

    Each iteration contracts local edges into stars, links each node's parents to the smallest one,
    and applies pointer jumping. A node has at most one parent per chunk of edges, and the children
    of a high-degree node are only co-located in a join that AQE splits for skew, so no task has to
    collect a whole component. The number of iterations is logarithmic in the longest path, and
    each ends in a reliable checkpoint.
    """
    links = edges.toDF("node", "parent").filter(col("node") != col("parent"))
    min_parent = array_min("parents")
    while True:
        # Sort so that a retried task deterministically produces the same chunks and stars.
        sorted_links = links.sortWithinPartitions("parent", "node")
        stars = sorted_links.mapInArrow(_contract_partition, links.schema.toNullable())
        nodes = checkpointed(
            stars.groupBy("node").agg(collect_set("parent").alias("parents"))
        )
        nodes_to_relink = array_append(array_remove("parents", min_parent), col("node"))
        relinked = nodes.select(
            explode(nodes_to_relink).alias("node"),
            min_parent.alias("parent"),
            (size("parents") > 1).alias("forked"),
        )
        grandparents = nodes.select(
            col("node").alias("parent"), min_parent.alias("onward")
        )
        joined = relinked.join(grandparents.hint("merge"), "parent", "left")
        if not joined.filter(col("forked") | col("onward").isNotNull()).count():
            return nodes.select("node", min_parent.alias("component"))
        links = joined.select("node", coalesce("onward", "parent").alias("parent"))


def contract_to_stars(left: pa.Array, right: pa.Array) -> pa.RecordBatch:
    """Contract in-memory edges to one edge from each ``node`` to its smallest reachable node."""
    endpoints = pa.concat_arrays([left, right])
    nodes = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "parent": nodes.take(roots[non_roots])}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _CHUNK_BYTES:
            yield contract_to_stars(*pa.concat_batches(buffer).columns)
            buffer, n_bytes = [], 0
    if buffer:
        yield contract_to_stars(*pa.concat_batches(buffer).columns)
