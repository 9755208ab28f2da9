"""Parquet tables with idempotent writes. Committed files are never modified or deleted."""

import math
import re
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import DateType, StructType

from fenceline.functions.times import (
    DAY,
    MINUTE,
    floor_div,
    window_index,
    time_lit,
    within,
)
from fenceline.schemas import LONG, schema
from fenceline.settings import get_batch_bytes
from fenceline.sources.files import Folder

_SLOT = 5 * MINUTE
_SLOTS_PER_DAY = DAY // _SLOT
_EPOCH_DATE = date(1970, 1, 1)

# Maximum number of slot intervals in a filter. Above this limit, the closest intervals are merged.
_MAX_FILTER_INTERVALS = 32
_REVISIONS_PER_GENERATION = 64


def conform_to_schema(rows: DataFrame, table_schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `table_schema`."""
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in table_schema
        )
    )


def empty_dataframe(spark: SparkSession, table_schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in table_schema
    )
    return spark.range(1).limit(0).selectExpr(*columns)


def _scan(folder: Folder, table_schema: StructType) -> DataFrame:
    if not folder.exists():
        return empty_dataframe(folder.spark, table_schema)
    return folder.spark.read.schema(table_schema).parquet(folder.path)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Each load ID is committed only once, so retries do not create duplicates."""

    folder: Folder
    layout: StructType

    def append(self, rows: DataFrame, load_id: str) -> bool:
        """Append `rows` under `load_id`. Return False without writing if the load already exists."""
        return self.folder.write_once(
            f"load={load_id}", conform_to_schema(rows, self.layout)
        )

    def has(self, load_id: str) -> bool:
        """Return whether the load has been committed."""
        return (self.folder / f"load={load_id}").exists()

    def read(self) -> DataFrame:
        """Read all rows."""
        return _scan(self.folder, self.layout).select(*self.layout.names)

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of a single load."""
        return _scan(self.folder / f"load={load_id}", self.layout)

    def stream(self) -> DataFrame:
        """Stream all rows, starting at the earliest load, in micro-batches of at most `spark.fenceline.batchBytes`."""
        spark = self.folder.spark
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxBytesPerTrigger=get_batch_bytes(spark)
        )
        return reader.schema(self.layout).parquet(self.folder.path)


class OrderedTable(AppendTable):
    """An append-only table that streams each load's partitions in order, regardless of micro-batch boundaries."""

    def append(self, rows: DataFrame, load_id: str) -> bool:
        """Append `rows` under `load_id`. Return False without writing if the load already exists."""
        return self.folder.write_once(
            f"load={load_id}",
            conform_to_schema(rows, self.layout),
            finish=_set_ordered_mtimes,
        )


def _set_ordered_mtimes(draft: Folder) -> None:
    """Set increasing modification times by partition and sequence number, since file streams read in mtime order."""
    mtime_ms = 0
    for file in sorted(draft.matching("part-*"), key=_parse_partition_and_sequence):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        file.set_modified(mtime_ms)


def _parse_partition_and_sequence(file: Folder) -> tuple[int, ...]:
    return tuple(map(int, re.match(r"part-(\d+)-.*c(\d+)\.", file.name).groups()))


@dataclass(frozen=True)
class DatePartitionedTable(AppendTable):
    """An append-only table partitioned by the date of `dated_by`, so each day can be listed and read independently.

    Rows also store a five-minute `slot` index, which enables data skipping within a day using Parquet statistics.
    A load is staged in full under `_loads`, then its partitions are moved into place; a retry completes the move.
    """

    dated_by: str

    def append(
        self, rows: DataFrame, load_id: str, sorted_by: Sequence[str] = ()
    ) -> bool:
        """Append `rows` under `load_id`. Return False without writing new data if the load already exists.

        `sorted_by` costs a shuffle, but produces evenly sized files and enables data skipping on those columns.
        """
        derived_columns = {
            "slot": window_index(self.dated_by, _SLOT),
            "day": col(self.dated_by).cast("date"),
        }
        rows = conform_to_schema(rows, self.layout).withColumns(derived_columns)
        loads_dir = self.folder / "_loads"
        is_new = loads_dir.write_once(
            load_id, rows.orderBy("day", *sorted_by) if sorted_by else rows, ["day"]
        )
        for partition_dir in (loads_dir / load_id).matching("day=*"):
            partition_dir.move_to(self.folder / partition_dir.name, f"load-{load_id}")
        return is_new

    def has(self, load_id: str) -> bool:
        """Return whether the load has been written and all its partitions moved into place."""
        load_dir = self.folder / "_loads" / load_id
        return load_dir.exists() and not load_dir.names("day=")

    def days(self) -> list[date]:
        """List the partition dates in ascending order."""
        names = (name.removeprefix("day=") for name in self.folder.names("day=[0-9]"))
        return sorted(map(date.fromisoformat, names))

    def read(self, *extra_columns: Column | str) -> DataFrame:
        """Read all rows. `extra_columns` may reference the `day` partition column."""
        return self._scan_days(self.folder.matching("day=*")).select(
            *self.layout.names, *extra_columns
        )

    def read_load(self, load_id: str) -> DataFrame:
        """Read the rows of a single load."""
        return self._scan(self.folder.matching(f"day=*/load-{load_id}")).select(
            *self.layout.names
        )

    def read_between(self, start: datetime, end: datetime = datetime.max) -> DataFrame:
        """Read rows from `start` to `end`, inclusive, skipping files outside that range."""
        days = [day for day in self.days() if start.date() <= day <= end.date()]
        slot_filter = col("slot").between(
            window_index(time_lit(start), _SLOT), window_index(time_lit(end), _SLOT)
        )
        day_filter = col("day").between(
            time_lit(start).cast("date"), time_lit(end).cast("date")
        )
        return self._read_where(
            days, day_filter & slot_filter & within(self.dated_by, start, end)
        )

    def read_near(
        self, reference_df: DataFrame, tolerance: timedelta = timedelta(0)
    ) -> DataFrame:
        """Read a superset of the rows within `tolerance` of any row in `reference_df`, skipping unrelated files."""
        slot = window_index(self.dated_by, _SLOT)
        padding = math.ceil(tolerance / _SLOT)
        # Only one row per calendar day is collected to the driver.
        daily_bounds = (
            reference_df.groupBy(floor_div(slot, _SLOTS_PER_DAY))
            .agg(F.min(slot), F.max(slot))
            .collect()
        )
        intervals = sorted(
            (start - padding, end + padding)
            for day, start, end in daily_bounds
            if day is not None
        )
        epoch_days = {
            n
            for start, end in intervals
            for n in range(start // _SLOTS_PER_DAY, end // _SLOTS_PER_DAY + 1)
        }
        slot_filter = reduce(
            or_,
            (
                col("slot").between(*interval)
                for interval in _merge_closest_intervals(intervals)
            ),
            lit(False),
        )
        return self._read_where(
            [day for day in self.days() if (day - _EPOCH_DATE).days in epoch_days],
            slot_filter,
        )

    def compact(self, day: date, rows_per_file: int) -> bool:
        """Compact a partition if it has more files than `rows_per_file` requires. Return whether it was compacted.

        The compacted version is committed atomically with a manifest of the loads it replaces. Readers use it instead
        of those loads, so they always see each row exactly once. Loads appended concurrently are read alongside it.
        """
        partition_dir = self.folder / f"day={day}"
        version, loads, data_dirs = _resolve_partition_snapshot(partition_dir)
        df = self._scan(data_dirs).drop("day")
        if len(files := df.inputFiles()) <= 1 or len(files) <= (
            target_count := math.ceil(df.count() / rows_per_file)
        ):
            return False
        sort_columns = [self.dated_by, *self.layout.names]
        compacted_df = df.repartitionByRange(
            target_count, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        return (partition_dir / "_merged").write_once(
            str(version + 1),
            compacted_df,
            finish=lambda draft: (draft / "_replaces").write_text("\n".join(loads)),
        )

    def _read_where(self, days: Collection[date], condition: Column) -> DataFrame:
        df = self._scan_days([self.folder / f"day={day}" for day in days])
        return df.filter(condition).select(*self.layout.names)

    def _scan_days(self, partition_dirs: Sequence[Folder]) -> DataFrame:
        snapshots = (
            _resolve_partition_snapshot(p)[2] if (p / "_merged").exists() else [p]
            for p in partition_dirs
        )
        return self._scan(
            [data_dir for data_dirs in snapshots for data_dir in data_dirs]
        )

    def _scan(self, data_dirs: Sequence[Folder]) -> DataFrame:
        spark = self.folder.spark
        read_schema = schema(self.layout, slot=LONG, day=DateType())
        if not data_dirs:
            return empty_dataframe(spark, read_schema)
        return (
            spark.read.schema(read_schema)
            .option("basePath", self.folder.path)
            .parquet(*(d.path for d in data_dirs))
        )


def _resolve_partition_snapshot(
    partition_dir: Folder,
) -> tuple[int, list[str], list[Folder]]:
    """Return a partition's latest compacted version, its loads, and the directories that hold each row exactly once."""
    version = max(map(int, (partition_dir / "_merged").names("[0-9]")), default=0)
    compacted_dirs = [partition_dir / "_merged" / str(version)] if version else []
    replaced = {
        load
        for folder in compacted_dirs
        for load in (folder / "_replaces").read_text().split("\n")
    }
    loads = partition_dir.names("load-")
    return (
        version,
        sorted(replaced.union(loads)),
        compacted_dirs
        + [partition_dir / load for load in loads if load not in replaced],
    )


def _merge_closest_intervals(
    intervals: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Merge sorted intervals across the smallest gaps, leaving at most `_MAX_FILTER_INTERVALS`."""
    indices_by_gap = sorted(
        range(1, len(intervals)), key=lambda i: intervals[i - 1][1] - intervals[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_FILTER_INTERVALS - 1]), len(intervals)]
    return [
        (intervals[start][0], intervals[end - 1][1])
        for start, end in zip(splits, splits[1:])
        if start < end
    ]


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as full snapshots. Readers see one complete version, and earlier versions remain readable."""

    folder: Folder
    layout: StructType

    def version(self) -> int:
        """Return the current version number, or 0 if none has been published."""
        return max(
            (
                int(name.removeprefix("version="))
                for name in self.folder.names("version=")
            ),
            default=0,
        )

    def location(self, version: int) -> Folder:
        """Return the directory of the given version."""
        return self.folder / f"version={version}"

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        return _scan(
            self.location(self.version() if version is None else version), self.layout
        )

    def publish(self, rows: DataFrame, version: int) -> bool:
        """Write `rows` as `version`. Return False without writing if the version already exists."""
        return self.folder.write_once(
            f"version={version}", conform_to_schema(rows, self.layout)
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Publish `rows` as the next version, retrying on version conflicts, and return the stored snapshot."""
        while True:
            version = self.version() + 1
            if self.publish(rows, version):
                return self.read(version)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table. Each revision stores only changed rows, and reads return the latest row per key.

    Revisions must be written in ascending order and are grouped into generations. Each generation starts with a full
    snapshot, so readers only need the latest generation.
    """

    folder: Folder
    layout: StructType
    keys: Sequence[str]

    def upsert(self, rows: DataFrame, revision: int) -> bool:
        """Upsert `rows`, which must be unique by key. Return False without writing if the revision already exists."""
        generation = revision // _REVISIONS_PER_GENERATION
        if generation > self._generation():
            snapshot_df = self.read().withColumn("revision", lit(-1))
            self.folder.write_once(
                f"generation={generation}", snapshot_df, ["revision"]
            )
        return (self.folder / f"generation={generation}").write_once(
            f"revision={revision}", conform_to_schema(rows, self.layout)
        )

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        latest_values = [
            max_by(name, "revision").alias(name)
            for name in self.layout.names
            if name not in self.keys
        ]
        revisions_df = _scan(
            self.folder / f"generation={self._generation()}",
            schema(self.layout, revision=LONG),
        )
        return (
            revisions_df.groupBy(*self.keys)
            .agg(*latest_values)
            .select(*self.layout.names)
        )

    def _generation(self) -> int:
        return max(
            (
                int(name.removeprefix("generation="))
                for name in self.folder.names("generation=")
            ),
            default=0,
        )
