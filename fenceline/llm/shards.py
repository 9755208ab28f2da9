"""Corpus-wide lookups for every word position, shuffling only a few bytes per position.

Texts are hash-partitioned into shards of bounded size. Each shard reduces its positions to distinct keys and sends
them in packed shuffle blocks to buckets, of which there are as many as shards. A bucket receives every entry for its
keys, evaluates them and returns the results to the shards. A hot key covering a third of the corpus therefore costs
one entry per shard, and the texts are shuffled only once.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from fenceline.llm.words import (
    binary_array,
    lengths_to_offsets,
    run_starts,
    unpack_binary_array,
)

SHARD_BYTES = 6 << 20

_SHUFFLE_BLOCK_SCHEMA = "shard int, bucket int, keys binary, values binary"
_KEY_BITS = np.uint64(32)


class Entries(NamedTuple):
    """Parallel arrays of keys, as produced by `truncate_hashes`, and their values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Table, dtype: type) -> "Entries":
        """Unpack shuffle blocks whose values are of type `dtype`."""
        keys, offsets = unpack_binary_array(blocks["keys"], np.uint32)
        buckets = np.repeat(
            blocks["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
        )
        return cls(
            buckets << _KEY_BITS | keys, unpack_binary_array(blocks["values"], dtype)[0]
        )


def truncate_hashes(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Truncate each hash to a bucket id plus its low 32 bits.

    The bucket count grows with the corpus, so about one key in 4,000 collides at any scale. Equal keys are therefore
    only candidate matches.
    """
    bucket = (hashes >> _KEY_BITS) * np.uint64(n_shards) >> _KEY_BITS
    return bucket << _KEY_BITS | hashes.astype(np.uint32)


@dataclass(frozen=True)
class Shards:
    """The `doc_id` and `text` columns of a corpus, partitioned into `count` shards."""

    texts: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Compute the size of `docs` and hash-partition it evenly. Duplicate texts are spread like other documents."""
        total_bytes = (
            docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 64)).first()[0] or 0
        )
        n_shards = max(
            math.ceil(total_bytes / shard_bytes),
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        shard = pmod(xxhash64("doc_id", "text"), lit(n_shards)).cast("int")
        return cls(
            docs.select(
                shard.alias("shard"), col("doc_id").cast("long").alias("doc_id"), "text"
            ),
            n_shards,
        )

    def apply(
        self, func: Callable[..., pa.Table], schema: str, given: DataFrame | None = None
    ) -> DataFrame:
        """Call `func(texts)` on each shard, or `func(texts, rows)` with the rows of `given` cogrouped by shard."""
        groups = self.texts.groupBy("shard")
        if given is None:
            return groups.applyInArrow(lambda texts: func(texts), schema)
        return groups.cogroup(given.groupBy("shard")).applyInArrow(
            lambda texts, rows: func(texts, rows), schema
        )

    def ask(
        self,
        mapper: Callable[..., Entries],
        reducer: Callable[[Entries], tuple[np.ndarray, np.ndarray]],
        dtype: type,
        given: DataFrame | None = None,
    ) -> DataFrame:
        """Run one map-reduce round and return each shard's result blocks, to pass as `given` to a later step.

        `mapper` is called like `func` in `apply` and returns entries sorted by key. `reducer` receives one bucket's
        entries and returns a mask of those to send back, plus a value per entry. Values are serialised as `dtype`.
        """

        def map_shard(texts: pa.Table, *rows: pa.Table) -> pa.Table:
            keys, values = mapper(texts, *rows)
            buckets = keys >> _KEY_BITS
            bucket_starts = np.flatnonzero(run_starts(buckets))
            shards = np.full(len(bucket_starts), texts["shard"][0].as_py())
            return _build_shuffle_blocks(
                shards,
                buckets[bucket_starts],
                keys,
                values.astype(dtype),
                np.append(bucket_starts, len(keys)),
            )

        def reduce_bucket(blocks: pa.Table) -> pa.Table:
            keys, offsets = unpack_binary_array(blocks["keys"], np.uint32)
            mask, values = reducer(
                Entries(keys, unpack_binary_array(blocks["values"], dtype)[0])
            )
            offsets = lengths_to_offsets(mask)[offsets]
            block_ids = blocks["shard"].to_numpy(), blocks["bucket"].to_numpy()
            results = _build_shuffle_blocks(
                *block_ids, keys[mask], values[mask].astype(dtype), offsets
            )
            return results.filter(np.diff(offsets) > 0)

        return (
            self.apply(map_shard, _SHUFFLE_BLOCK_SCHEMA, given)
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, _SHUFFLE_BLOCK_SCHEMA)
        )


def _build_shuffle_blocks(
    shards: np.ndarray,
    buckets: np.ndarray,
    keys: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "shard": shards.astype(np.int32),
            "bucket": buckets.astype(np.int32),
            "keys": binary_array(keys.astype(np.uint32), offsets),
            "values": binary_array(values, offsets),
        }
    )
