"""Data skew detection and skew-safe joins.

One machine may produce a third of all rows. Aggregations tolerate this because Spark partially aggregates before the
shuffle. Window functions, grouped Python UDFs and shuffle joins do not, so they check for skew here first. Sampling
only affects how work is partitioned, never the results.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    rand,
    sequence,
    xxhash64,
)

from fenceline.settings import get_broadcast_threshold, get_slice_rows, get_task_bytes
from fenceline.sources.workspace import materialize

# Below these group and slice sizes, the overhead of splitting outweighs the benefit.
_SMALL_GROUP_ROWS = 50_000
_SMALL_SLICE_ROWS = 10_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 50
_SEED = 1
_FIELD_BYTES = 8

# Estimated row size excluding the key: a few fields, plus the row's entry in a hash table or sort buffer.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class SkewSample:
    """A sample in which `stride` rows represent one slice. The largest group spans about `most_slices` slices."""

    rows: DataFrame
    stride: int
    most_slices: int

    def hot_keys(self, keys: Sequence[str]) -> DataFrame:
        """Return the keys that span multiple slices, with the slice count as `_slices`."""
        slice_counts = self.rows.groupBy(*keys).agg(
            ceil(count("*") / self.stride).alias("_slices")
        )
        return materialize_lookup_table(slice_counts.filter(col("_slices") > 1))

    def split(
        self, rows: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into groups that fit in a single task and hot groups."""
        hot_keys = self.hot_keys(keys)
        return rows.join(hot_keys, list(keys), "left_anti"), rows.join(
            hot_keys, list(keys), "left_semi"
        )


@dataclass(frozen=True)
class GroupSizes:
    """Size estimates for grouped `rows`: `total` row count, `largest` group's row count, and `volume` in bytes."""

    rows: DataFrame
    total: float
    largest: float
    volume: float

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "GroupSizes":
        """Estimate group sizes from a sample."""
        fraction = min(
            1.0, _SAMPLES_PER_SLICE / _small_group_threshold(rows.sparkSession)
        )
        sizes = (
            _sample(rows, fraction)
            .groupBy(*keys)
            .agg((count("*") / fraction).alias("rows"))
        )
        group_bytes = col("rows") * (_estimate_row_bytes(sizes) + _ROW_OVERHEAD_BYTES)
        return cls(
            rows,
            *sizes.agg(F.sum("rows"), F.max("rows"), F.sum(group_bytes).alias("volume"))
            .fillna(0)
            .first(),
        )

    def sample_if_skewed(self) -> SkewSample | None:
        """Return a sample for splitting hot groups, or None if the largest group is small or fits in one slice."""
        spark = self.rows.sparkSession
        slice_size = _slice_size(spark, self.total)
        if self.largest <= max(_small_group_threshold(spark), slice_size):
            return None
        stride = min(slice_size, _SAMPLES_PER_SLICE)
        return SkewSample(
            _sample(self.rows, stride / slice_size),
            stride,
            math.ceil(self.largest / slice_size),
        )

    def tasks(self) -> int | None:
        """Return the task count, rounded up to a multiple of the core count, or None if a default shuffle suffices.

        Spark's own partitioning does not bound task memory: it is capped at `spark.sql.shuffle.partitions` and
        coalesces partitions by compressed size, which is far below the in-memory size for long, repeated keys.
        """
        spark = self.rows.sparkSession
        min_tasks = self.volume / get_task_bytes(spark)
        cores = spark.sparkContext.defaultParallelism
        return (
            math.ceil(min_tasks / cores) * cores
            if min_tasks > min(cores, _shuffle_partitions(spark))
            else None
        )


def sample_if_skewed(rows: DataFrame, keys: Sequence[str]) -> SkewSample | None:
    """Shortcut to `GroupSizes.sample_if_skewed` for callers that need no other group statistics."""
    return GroupSizes.of(rows, keys).sample_if_skewed()


def salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "id",
) -> DataFrame:
    """Inner- or left-join `facts` to a `table` of any size with few rows per key, salting hot keys.

    A hot key's fact rows are salted by a hash of `row_id`, with one salt value per slice. Only the hot keys' rows in
    `table` are replicated, once per salt value.
    """
    sample = sample_if_skewed(facts, keys)
    if sample is None:
        return facts.join(table, list(keys), how)
    hot_keys = sample.hot_keys(keys)
    num_salts = coalesce("_slices", lit(1))
    salted = facts.join(hot_keys, list(keys), "left").withColumn(
        "_salt", pmod(xxhash64(row_id), num_salts)
    )
    replicated = table.join(hot_keys, list(keys), "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "id",
) -> DataFrame:
    """Join `facts` to a stored `table`, using a broadcast if its estimated size allows and `salted_join` otherwise."""
    return make_lookup(table, keys, how, row_id)(facts)


def make_lookup(
    table: DataFrame, keys: Sequence[str], how: str = "inner", row_id: str = "id"
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `lookup` function, so that the size of `table` is estimated only once across joins."""
    if fits_broadcast(table):
        return lambda facts: facts.join(broadcast(table), list(keys), how)
    return lambda facts: salted_join(facts, table, keys, how, row_id)


def materialize_lookup_table(table: DataFrame) -> DataFrame:
    """Materialize a table of slice or hot-key metadata, and add a broadcast hint if it is small enough.

    Larger tables use a shuffle join, where adaptive query execution splits the skewed partitions.
    """
    materialized = materialize(table)
    return broadcast(materialized) if fits_broadcast(materialized) else materialized


def fits_broadcast(table: DataFrame) -> bool:
    """Measure `table` against `spark.sql.autoBroadcastJoinThreshold`. Nested values count as long as their text."""
    threshold = get_broadcast_threshold(table.sparkSession)
    if threshold <= 0:
        return False
    return (table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0) <= threshold


def _estimate_row_bytes(table: DataFrame) -> Column:
    var_length_cols = (
        name
        for name, dtype in table.dtypes
        if dtype.startswith(("string", "binary", "array", "struct", "map"))
    )
    lengths = (
        coalesce(octet_length(col(name).cast("string")), lit(0))
        for name in var_length_cols
    )
    return sum(lengths, lit(_FIELD_BYTES * len(table.columns)))


def _small_group_threshold(spark: SparkSession) -> int:
    return min(_SMALL_GROUP_ROWS, get_slice_rows(spark))


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _slice_size(spark: SparkSession, total_rows: float) -> int:
    """Return the rows per slice: a fraction of the average shuffle partition, so that slices distribute evenly."""
    target_rows = total_rows / (_SLICES_PER_PARTITION * _shuffle_partitions(spark))
    return math.ceil(min(max(target_rows, _SMALL_SLICE_ROWS), get_slice_rows(spark)))


def _sample(rows: DataFrame, fraction: float) -> DataFrame:
    # Unlike `DataFrame.sample`, a filter is pushed below projections, so only sampled rows compute expensive columns.
    return rows.filter(rand(_SEED) < fraction)
