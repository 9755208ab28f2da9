"""Load historical readings, ranges and anomalies into a store, skipping tables that are already loaded."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_distinct, lit

from fenceline.operators.ranges import RANGE_KEYS
from fenceline.sources.store import HISTORY_LOAD, PROVENANCE_COLUMNS, Store
from fenceline.sources.tables import AppendTable
from fenceline.sources.workspace import create_workspace

_DATE_COLUMN_BY_TABLE = {
    "sensor_data": "sent_time",
    "anomaly_range": "updated_at",
    "anomaly_log": "sent_time",
}


class ConstraintError(ValueError):
    """Raised when input rows violate a table constraint. Nothing is written to that table."""


def load_readings(store: Store, readings: DataFrame) -> None:
    """Load readings, requiring unique ids and a non-null `machine_id`."""
    if not store.readings.has(HISTORY_LOAD):
        _validate_rows("readings", readings, filled=("id", "machine_id"))
        _append_history(store.readings, readings)


def load_anomalies(store: Store, anomalies: DataFrame) -> None:
    """Load an anomaly log, requiring unique ids."""
    if not store.anomalies.has(HISTORY_LOAD):
        _validate_rows("anomalies", anomalies)
        _append_history(store.anomalies, anomalies)


def load_ranges(store: Store, ranges: DataFrame) -> None:
    """Load ranges as version 1, requiring unique ids and keys. As in SQL, keys containing a null never conflict."""
    if store.ranges.version() == 0:
        _validate_rows("ranges", ranges)
        conflict = (
            ranges.dropna(subset=RANGE_KEYS)
            .groupBy(*RANGE_KEYS)
            .count()
            .filter(col("count") > 1)
            .first()
        )
        if conflict is not None:
            raise ConstraintError(
                f"Machine {conflict.machine_id!r} has several ranges of method {conflict.method!r}."
            )
        store.ranges.publish(ranges, 1)


def new_store(ranges: DataFrame) -> Store:
    """Create a store in a new workspace, seeded with a copy of `ranges`."""
    store = Store(create_workspace(ranges.sparkSession, "store"))
    load_ranges(store, ranges)
    return store


def summarize_tables(store: Store) -> DataFrame:
    """Return the row count, distinct machine count and min/max id per table and date, read from the SQL views."""
    views = store.register_views()
    tables = (
        views[name].select(
            "id",
            "machine_id",
            lit(name).alias("table_name"),
            col(time_column).alias("time"),
        )
        for name, time_column in _DATE_COLUMN_BY_TABLE.items()
    )
    return (
        reduce(DataFrame.union, tables)
        .groupBy("table_name", col("time").cast("date").alias("row_date"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("machine_id").alias("machines"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def _validate_rows(
    table_name: str, df: DataFrame, filled: tuple[str, ...] = ("id",)
) -> None:
    is_complete = reduce(
        lambda acc, name: acc & col(name).isNotNull(), filled, lit(True)
    )
    id_stats = df.groupBy("id").agg(
        count("*").alias("copies"), bool_and(is_complete).alias("complete")
    )
    violation = id_stats.filter((col("copies") > 1) | ~col("complete")).first()
    if violation is not None:
        reason = "is not unique" if violation.complete else f"lacks one of {filled}"
        raise ConstraintError(
            f"Among the {table_name}, the row with id {violation.id} {reason}."
        )


def _append_history(table: AppendTable, df: DataFrame) -> None:
    table.append(
        df.withColumns(dict.fromkeys(PROVENANCE_COLUMNS, lit(None))), HISTORY_LOAD
    )
