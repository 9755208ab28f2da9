"""An exact Jaccard self-join on word shingles, implemented as T-occurrence searches.

1. Count shingles across the corpus. Shingles that occur once cannot contribute to an overlap, and a document with too
   few shared shingles cannot be linked. This prunes most of a corpus.
2. Deduplicate documents with identical shingle sets into one item.
3. Apply the prefix filter: two linked items must share one of their rarest shingles. Each such shingle is assigned to
   the cell of the lowest-id item containing it, so each item belongs to few cells and every linked pair shares one.
4. Split cells into blocks. Each tile indexes one block and queries it with the items of another using DivideSkip,
   keeping the pairs that reach the minimum overlap for their set sizes.

Exact duplicates add no cost. Near-duplicates are all compared, a page at a time, but never materialized as pairs.
"""

import hashlib
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    collect_set,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    xxhash64,
)

from fenceline.llm.divide_skip import InvertedLists
from fenceline.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    assign_components,
    replicate_to_tiles,
)
from fenceline.llm.shards import SHARD_BYTES, Entries, Shards, truncate_hashes
from fenceline.llm.words import (
    Words,
    distinct,
    lengths_to_offsets,
    lookup_indexes,
    run_starts,
    unpack_binary_array,
    window_hashes,
)
from fenceline.sources.workspace import materialize, materialize_to_parquet

BLOCK_SHINGLES = 200_000

_SETS_SCHEMA = "doc_id long, n_shingles long, key string, n_shared long, prefix array<long>, shared binary"
_MAX_SHINGLE_COUNT = np.iinfo(np.uint16).max
# Fixed per-item overhead added to the shingle count, so that blocks of tiny items also stay small.
_ITEM_COST = 50
# Splitting a cell into smaller blocks than this just to increase parallelism costs more than it saves.
_MIN_BLOCK_ITEMS = 100


def cluster_similar_documents(
    docs: DataFrame,
    min_similarity: float = 0.75,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least `min_similarity`.

    Returns one row per input row: `doc_id`, `n_shingles`, `n_links` (number of directly linked rows) and `component_id`
    (smallest id in the connected component). A-Z are lowercased, shingles are compared by 64-bit fingerprints, and the
    threshold is inclusive. `block_shingles` and `shard_bytes` only limit task size.

    A text shorter than a shingle yields one shingle. Null texts, texts without words and rows with a null id are never
    linked; a null id also gives a null component. Duplicate rows link to each other, and linkable rows that share an id
    count as separate rows of one node. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    shards = Shards.of(docs, shard_bytes)
    join = _JaccardJoin(
        Fraction(min_similarity).limit_denominator(), shingle_words, shards.count
    )
    frequencies = shards.ask(join.count_shingles, _find_shared_shingles, np.uint16)
    sets = materialize_to_parquet(
        shards.apply(join.describe_sets, _SETS_SCHEMA, given=frequencies),
        "shingle-sets",
    )

    keyed = sets.filter(col("key").isNotNull())
    set_attributes = (first(name).alias(name) for name in ("n_shared", "prefix"))
    items = keyed.groupBy("key").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), *set_attributes
    )
    items = materialize(items)
    contents = keyed.groupBy("key").agg(
        *(first(name).alias(name) for name in ("n_shingles", "shared"))
    )
    assignments = _place(items, block_shingles).join(contents, "key")
    tiles = replicate_to_tiles(
        assignments, pmod(xxhash64("key"), "blocks"), col("blocks")
    )
    # Range partitioning balances row counts; hash partitioning would put several tiles of a large cell in one task.
    tiles = tiles.withColumn(
        "draw", xxhash64("cell", "low", "high")
    ).repartitionByRange("draw")
    link_counts = tiles.groupBy("draw", "cell", "low", "high").applyInArrow(
        lambda tile: join.search(tile), LINK_COUNTS_SCHEMA
    )
    return assign_components(
        sets.select("doc_id", "n_shingles", "key"), "doc_id", items, link_counts
    )


def drop_near_duplicates(
    docs: DataFrame, min_similarity: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the smallest id in each cluster from `cluster_similar_documents`, with all its columns.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id are all kept.
    """
    clustered = cluster_similar_documents(docs, min_similarity, shingle_words)
    canonical_ids = clustered.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    canonical_docs = docs.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    deduplicated = (
        canonical_docs.withColumn("turn", row_number)
        .filter(col("turn") == 1)
        .select("row.*")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _place(items: DataFrame, block_shingles: int) -> DataFrame:
    """Return a row per item and shared `cell`, with the cell's number of `blocks` and the item's `earlier` cells."""
    prefixes = items.select(
        "key", "node", "copies", "n_shared", explode("prefix").alias("shingle")
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("node").alias("cell"), F.count("*").alias("holders")
    )
    # Materialize both sides so AQE can split joins skewed by a very common shingle or a very large cell.
    shingle_cells = materialize(
        shingle_stats.filter(col("holders") > 1).select("shingle", "cell")
    )
    members = prefixes.join(shingle_cells, "shingle").groupBy(
        "key", "node", "copies", "n_shared"
    )
    members = materialize(members.agg(collect_set("cell").alias("cells"))).withColumn(
        "cell", explode("cells")
    )
    members = members.join(_count_blocks(members, block_shingles), "cell")
    earlier_cells = F.filter("cells", lambda other_cell: other_cell < col("cell"))
    return members.select(
        "key", "node", "copies", "cell", "blocks", earlier_cells.alias("earlier")
    )


def _count_blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Choose each cell's number of `blocks` to bound block size and keep its tile count proportional to its cost."""
    load = F.sum(col("n_shared") + _ITEM_COST).cast("double")
    cell_stats = materialize(
        members.groupBy("cell").agg(F.count("*").alias("items"), load.alias("load"))
    )
    cost = col("items") * col("load")
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_tiles = n_tasks * cost / lit(cell_stats.agg(F.sum(cost)).first()[0])
    target_blocks = least(sqrt(2 * target_tiles), col("items") / _MIN_BLOCK_ITEMS)
    return cell_stats.select(
        "cell",
        ceil(greatest(col("load") / block_shingles, target_blocks)).alias("blocks"),
    )


def _find_shared_shingles(counts: Entries) -> tuple[np.ndarray, np.ndarray]:
    _, shingle_ids = np.unique(counts.keys, return_inverse=True)
    totals = np.bincount(shingle_ids, counts.values)[shingle_ids]
    return totals > 1, np.minimum(totals, _MAX_SHINGLE_COUNT)


@dataclass(frozen=True)
class _JaccardJoin:
    """The per-shard and per-tile stages of the Jaccard join."""

    similarity: Fraction
    shingle_words: int
    n_shards: int

    def count_shingles(self, texts: pa.Table) -> Entries:
        keys = np.sort(
            truncate_hashes(np.concatenate(self._sets(texts)), self.n_shards)
        )
        starts = np.flatnonzero(run_starts(keys))
        return Entries(
            keys[starts],
            np.minimum(np.diff(starts, append=len(keys)), _MAX_SHINGLE_COUNT),
        )

    def describe_sets(self, texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        """Return each document's set size and, if linkable, its key, shared shingles and prefix of rarest shingles."""
        sets = self._sets(texts)
        shared_counts = Entries.of(frequencies, np.uint16)
        sizes = np.fromiter(map(len, sets), np.int64)
        indexes = lookup_indexes(
            truncate_hashes(np.concatenate(sets), self.n_shards), shared_counts.keys
        )
        counts = np.split(
            np.append(shared_counts.values, np.uint16(0))[indexes],
            lengths_to_offsets(sizes)[1:-1],
        )
        summaries = [
            self._describe(shingles, frequency) if has_id else (None, 0, None, None)
            for shingles, frequency, has_id in zip(
                sets, counts, texts["doc_id"].is_valid().to_pylist()
            )
        ]
        types = {
            "key": pa.string(),
            "n_shared": pa.int64(),
            "prefix": pa.list_(pa.int64()),
            "shared": pa.binary(),
        }
        columns = {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(types.items(), zip(*summaries))
        }
        return pa.table({"doc_id": texts["doc_id"], "n_shingles": sizes, **columns})

    def search(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "ascending"), ("n_shingles", "ascending")])
        n_indexed = int((tile["block"].to_numpy() == tile["low"][0].as_py()).sum())
        sizes = tile["n_shingles"].to_numpy()
        accumulator = LinkAccumulator(tile)
        if not n_indexed:
            return accumulator.to_arrow()
        shingles, offsets = unpack_binary_array(tile["shared"], np.uint64)
        index = InvertedLists(shingles, offsets[: n_indexed + 1])
        earlier_cells = tile["earlier"].combine_chunks()
        cells = earlier_cells.values.to_numpy()
        cell_offsets = earlier_cells.offsets.to_numpy()
        cell_index = InvertedLists(cells, cell_offsets[: n_indexed + 1])
        # Query each high-block item against the entire low block or, in a single-block tile, the preceding items.
        for item in range(n_indexed % len(tile) or 1, len(tile)):
            min_overlaps = self._overlap_needed(
                sizes[item], sizes[: min(item, n_indexed)]
            )
            cell_list_ids = cell_index.lists_of(
                cells[cell_offsets[item] : cell_offsets[item + 1]]
            )
            for page, positions in index.search(
                shingles[offsets[item] : offsets[item + 1]], min_overlaps
            ):
                # Count each pair only in its first shared cell.
                positions = positions[
                    cell_index.probe(cell_list_ids, page)[positions] == 0
                ]
                accumulator.link(
                    np.full(len(positions), item), page * index.page_sets + positions
                )
        return accumulator.to_arrow()

    def _sets(self, texts: pa.Table) -> list[np.ndarray]:
        words = Words.of(texts["text"], lower=True)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one shorter than a shingle still yields a single full shingle.
        padded_hashes = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        padded_hashes[np.arange(len(words.starts)) + padding * words.owners()] = (
            words.hashes()
        )
        shingles = window_hashes(padded_hashes, self.shingle_words)
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        counts = np.maximum(words.counts - padding, words.counts > 0)
        return [
            distinct(shingles[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def _describe(self, shingles: np.ndarray, frequency: np.ndarray) -> tuple:
        n_shared = np.count_nonzero(frequency)
        max_misses = n_shared - _ceil_div(
            len(shingles) * self.similarity.numerator, self.similarity.denominator
        )
        if max_misses < 0 or not n_shared:
            return None, n_shared, None, None
        # The shingles are sorted, so frequency ties are broken consistently across documents.
        shared = shingles[np.argsort(frequency, kind="stable")[-n_shared:]]
        key = hashlib.blake2b(shingles, digest_size=16).hexdigest()
        return key, n_shared, shared[: max_misses + 1].view(np.int64), shared.tobytes()

    def _overlap_needed(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap to link with each other set. It exceeds `size` if sizes alone rule out a link."""
        numerator, denominator = self.similarity.as_integer_ratio()
        min_overlaps = _ceil_div(
            numerator * (size + other_sizes), numerator + denominator
        )
        return np.where(min_overlaps > other_sizes, size + 1, min_overlaps)


def _ceil_div(dividend: np.ndarray | int, divisor: int) -> np.ndarray | int:
    return -(-dividend // divisor)
