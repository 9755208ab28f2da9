"""Near-duplicate vector detection using an exact metric range join.

For unit vectors, a cosine similarity of at least `t` equals a Euclidean distance of at most `r = sqrt(2 - 2t)`. Each
vector's home cell is the Voronoi cell of its nearest pivot. If matching vectors `x` and `y` have pivots `p` and `q`,
their midpoint is at least as close to one of the two, say `q`. The triangle inequality then gives
`d(x, q) <= d(x, p) + r`, so `x` is replicated only to cells that satisfy this bound and whose boundary with its home
cell lies within `r / 2`. Cells are then joined independently. A pair found in both cells is counted in the lower one.

Pruning depends on the data. Clustered vectors are replicated to few cells. Vectors distributed uniformly over 64
dimensions are replicated to half of 12 cells and a twentieth of 4,096. The work is then quadratic, although tile
sizes stay bounded.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    ceil,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from fenceline.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    assign_components,
    replicate_to_tiles,
)
from fenceline.llm.words import lengths_to_offsets
from fenceline.sources.workspace import materialize

_CHUNK_ROWS = 64
# Floating-point tolerances for distances and cosine similarities.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12


def cluster_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    block_rows: int = 4096,
    max_pivots: int = 4096,
) -> DataFrame:
    """Cluster rows by linking `embedding`s with a cosine similarity of at least `min_cosine`, in double precision.

    Returns one row per input row: `vec_id`, `n_links` (number of directly linked rows), `component_id` (smallest id in
    the connected component) and `kept` (whether that is the row's own id). `block_rows` and `max_pivots` affect only
    performance: each task compares two blocks, and only the pivots are broadcast.

    Vectors that are null, empty or zero, contain a null or non-finite element, or have a null id are never linked.
    Rows with a null id get a null component and are kept. Vectors of different dimensions are never linked. Duplicate
    rows link to each other, and linkable rows that share an id count as separate rows of one node. Other columns are
    ignored. Empty input gives empty output.
    """
    keyed = vectors.select(
        col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        _vector_fingerprint().alias("key"),
    )
    agg_exprs = (
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    items = materialize(
        keyed.filter(col("key").isNotNull()).groupBy("key").agg(*agg_exprs)
    )

    n_pivots = min(max_pivots, math.ceil(items.count() / block_rows))
    pivots = [
        row.embedding for row in items.orderBy("key").select("embedding").take(n_pivots)
    ]
    assignments = materialize(
        _place(items, pivots, math.sqrt(max(0.0, 2 - 2 * min_cosine)))
    )
    tiles = _build_tiles(assignments, block_rows).groupBy(
        "cell", "width", "low", "high"
    )
    link_counts = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, min_cosine), LINK_COUNTS_SCHEMA
    )

    clustered = assign_components(
        keyed.select("vec_id", "key"), "vec_id", items, link_counts
    )
    return clustered.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _vector_fingerprint() -> Column:
    """Return a 128-bit fingerprint of the embedding, or null if the row cannot be linked."""
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_linkable = (
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return when(
        is_linkable,
        concat_ws("-", *(F.hex(xxhash64(lit(seed), "embedding")) for seed in (0, 1))),
    )


def _place(items: DataFrame, pivots: list[list[float]], radius: float) -> DataFrame:
    """Add each item's `home` cell and replica cells (`visits`). Each embedding size is partitioned separately."""
    pivots_by_dim = {
        dim: _l2_normalize(np.array(list(group), float))
        for dim, group in groupby(sorted(pivots, key=len), len)
    }
    pivots_broadcast = items.sparkSession.sparkContext.broadcast(pivots_by_dim)

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in pc.unique(batch["width"]).to_pylist():
                group = batch.filter(pc.equal(batch["width"], dim))
                for start in range(0, len(group), 16 * _CHUNK_ROWS):
                    chunk = group.slice(start, 16 * _CHUNK_ROWS)
                    home_cells, replica_cells = assign_cells(
                        _l2_normalize(_embedding_matrix(chunk)),
                        pivots_broadcast.value.get(dim, np.eye(1, dim)),
                        radius,
                    )
                    yield chunk.append_column("home", home_cells).append_column(
                        "visits", replica_cells
                    )

    items = items.withColumn("width", size("embedding"))
    return items.mapInArrow(
        add_cell_columns, f"{items.schema.toDDL()}, home long, visits array<long>"
    )


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[pa.Array, pa.Array]:
    """Return each unit vector's home cell and its replica cells in ascending order.

    For any two vectors within `radius`, at least one is assigned to the other's home cell.
    """
    distances = _distances(unit_vectors, pivots)
    home_cells = distances.argmin(axis=1)
    min_distances = distances.min(axis=1)
    rows, cells = np.nonzero(
        distances <= min_distances[:, None] + radius + _DISTANCE_TOLERANCE
    )
    # The boundary between the cells of `p` and `q` is `(d(x, q)^2 - d(x, p)^2) / (2 d(p, q))` away from `x`.
    pivot_distances = _distances(pivots[home_cells], pivots)[rows, cells]
    near_boundary = (
        distances[rows, cells] ** 2 - min_distances[rows] ** 2
        <= radius * pivot_distances + _DISTANCE_TOLERANCE
    )
    is_replica = near_boundary & (cells != home_cells[rows])
    offsets = lengths_to_offsets(
        np.bincount(rows[is_replica], minlength=len(unit_vectors))
    ).astype(np.int32)
    return pa.array(home_cells), pa.ListArray.from_arrays(offsets, cells[is_replica])


def _distances(unit_vectors: np.ndarray, other_vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * unit_vectors @ other_vectors.T, 0))


def _build_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell into home and replica blocks, and build a tile for each block pair that includes a home block."""
    members = assignments.withColumn(
        "cell", explode(array_append("visits", col("home")))
    )
    is_home = col("cell") == col("home")
    block_counts = members.groupBy("cell").agg(
        ceil(count_if(is_home) / block_rows).alias("resident_blocks"),
        ceil(count_if(~is_home) / block_rows).alias("visitor_blocks"),
    )
    home_blocks = col("resident_blocks")
    replica_blocks = col("visitor_blocks")
    key_hash = xxhash64("key")
    # Safe to broadcast: there is at most one row of block counts per pivot.
    members = members.join(broadcast(block_counts.filter(home_blocks > 0)), "cell")
    block = when(is_home, pmod(key_hash, home_blocks)).otherwise(
        home_blocks + pmod(key_hash, replica_blocks)
    )
    members = members.withColumn(
        "earlier", when(is_home, F.filter("visits", lambda cell: cell < col("home")))
    )
    tiles = replicate_to_tiles(
        members.drop("visits"),
        block,
        when(is_home, home_blocks + replica_blocks).otherwise(home_blocks),
    )
    return tiles.drop("resident_blocks", "visitor_blocks")


def _compare_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("block")
    n_low = int((tile["block"].to_numpy() == tile["low"][0].as_py()).sum())
    vectors = _embedding_matrix(tile)
    accumulator = LinkAccumulator(tile)
    unit_vectors = _l2_normalize(vectors)
    home_cells = tile["home"].to_numpy()
    earlier_cells = tile["earlier"].combine_chunks()
    replica_keys = (
        pc.list_parent_indices(earlier_cells).to_numpy() << 32
        | earlier_cells.flatten().to_numpy()
    )
    # Compare each high-block row with the entire low block or, in a single-block tile, with the preceding rows.
    for start in range(n_low % len(tile), len(tile), _CHUNK_ROWS):
        cosines = (
            unit_vectors[start : start + _CHUNK_ROWS]
            @ unit_vectors[: min(start + _CHUNK_ROWS, n_low)].T
        )
        candidates = np.flatnonzero(cosines >= min_cosine - _COSINE_TOLERANCE)
        left_rows, right_rows = np.divmod(candidates, cosines.shape[1])
        left_rows, cosines = left_rows + start, cosines.ravel()[candidates]
        borderline = np.flatnonzero(cosines < min_cosine + _COSINE_TOLERANCE)
        cosines[borderline] = [
            _cosine(vectors[left_rows[i]], vectors[right_rows[i]]) for i in borderline
        ]
        reverse_keys = right_rows << 32 | home_cells[left_rows]
        already_counted = replica_keys.searchsorted(
            reverse_keys, "right"
        ) > replica_keys.searchsorted(reverse_keys)
        is_linked = (
            (cosines >= min_cosine) & (right_rows < left_rows) & ~already_counted
        )
        accumulator.link(left_rows[is_linked], right_rows[is_linked])
    return accumulator.to_arrow()


def _cosine(left: np.ndarray, right: np.ndarray) -> float:
    """Compute cosine similarity directly, avoiding the rounding error of normalizing each vector first."""
    left, right = _rescale(left), _rescale(right)
    return left @ right / math.sqrt((left @ left) * (right @ right))


def _embedding_matrix(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(batch["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale by a power of two, which is exact, so that squaring neither overflows nor underflows."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])
