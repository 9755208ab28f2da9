"""Shared utilities for the similarity joins: bounded tiles, link counting and connected components.

Both joins first deduplicate rows into *items*, each with a content `key`, its minimum row id as `node`, and its row
count as `copies`. Items are compared in tiles, which emit a count and a spanning link per item instead of all pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from fenceline.sources.workspace import materialize

LINK_COUNTS_SCHEMA = "key string, node long, root long, n_links long"
LINKS_PER_TASK = 1_000_000


def replicate_to_tiles(
    items: DataFrame, block: Column, n_partners: Column
) -> DataFrame:
    """Replicate each item to the tiles (`low`, `high`) that pair its `block` with blocks 0 to `n_partners` - 1."""
    exploded = items.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    tile_columns = {
        "low": least("block", "partner"),
        "high": greatest("block", "partner"),
    }
    return exploded.withColumns(tile_columns).drop("partner")


class LinkAccumulator:
    """Accumulates link counts and local components for the items in one tile."""

    def __init__(self, items: pa.Table) -> None:
        self._items = items
        self._copies = items["copies"].to_numpy()
        self._counts = np.zeros(len(items), np.int64)
        self._roots = np.arange(len(items))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between pairs of row indexes. Each pair must be recorded exactly once across all tiles."""
        np.add.at(self._counts, left, self._copies[right])
        np.add.at(self._counts, right, self._copies[left])
        _union_sets(self._roots, left, right)

    def to_arrow(self) -> pa.Table:
        """Return one `LINK_COUNTS_SCHEMA` row per linked item."""
        linked = np.flatnonzero(self._counts)
        nodes = self._items["node"].to_numpy()
        columns = [
            self._items["key"].take(linked),
            nodes[linked],
            nodes[self._roots[linked]],
            self._counts[linked],
        ]
        return pa.table(columns, ["key", "node", "root", "n_links"])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, compressing paths so every member points directly to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def assign_components(
    df: DataFrame, id_column: str, items: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Replace `key` in `df` with `n_links` and `component_id`. Rows with a null key form singleton components."""
    link_counts = materialize(link_counts)
    components = connected_components(link_counts.select("node", "root"))
    counts_by_key = link_counts.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    item_components = items.join(components, "node", "left").join(
        counts_by_key, "key", "left"
    )
    item_components = item_components.select(
        "key",
        (col("copies") - 1 + coalesce("n_links", lit(0))).alias("n_links"),
        coalesce("root", "node").alias("component_id"),
    )
    # With both sides materialized, adaptive query execution can split the join on skewed keys.
    keyed_df = df.join(materialize(item_components), "key")
    null_key_df = df.filter(col("key").isNull()).withColumns(
        {"n_links": lit(0), "component_id": col(id_column)}
    )
    return keyed_df.unionByName(null_key_df).drop("key")


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each `node` in a two-column edge list to its component's minimum node as `root`, ignoring self-loops.

    Each task contracts a bounded partition of edges to local roots. Nodes with several local roots connect them in a
    smaller graph, which is solved recursively. Edges are partitioned by a randomly chosen endpoint, so long chains
    shrink by a constant factor per level, and range partitioning spreads a high-degree node's edges across tasks.
    """
    edges = materialize(edges.toDF("a", "b").filter(col("a") != col("b")))
    n_partitions = math.ceil(edges.count() / links_per_task)
    if n_partitions <= 1:
        return edges.coalesce(1).mapInArrow(_contract_edges, "node long, root long")
    endpoint_hashes = [xxhash64(lit(level), endpoint) for endpoint in "ab"]
    partitioned_edges = edges.repartitionByRange(
        n_partitions, greatest(*endpoint_hashes), least(*endpoint_hashes)
    )
    local_roots = materialize(
        partitioned_edges.mapInArrow(_contract_edges, "node long, root long")
    )
    parents = materialize(
        local_roots.groupBy("node").agg(F.min("root").alias("parent"))
    )
    contracted_edges = (
        local_roots.join(parents, "node").select("root", "parent").distinct()
    )
    roots = connected_components(contracted_edges, links_per_task, level + 1).toDF(
        "parent", "root"
    )
    return materialize(
        parents.join(roots, "parent", "left").select(
            "node", coalesce("root", "parent").alias("root")
        )
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if edge_arrays:
        nodes, node_indexes = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        _union_sets(roots, node_indexes[0::2], node_indexes[1::2])
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})
