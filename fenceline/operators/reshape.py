"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from fenceline.functions.columns import ColumnOrName, alias_columns
from fenceline.functions.measures import MEASURE_NAMES, is_finite
from fenceline.functions.times import ceil_window_index


def unpivot_measures(
    readings: DataFrame, *id_cols: ColumnOrName, measures: Sequence[str] = MEASURE_NAMES
) -> DataFrame:
    """Unpivot to one row per reading and measure, with `id_cols`, the `measure` name and its `value`."""
    pairs = (
        struct(lit(name).alias("measure"), col(name).alias("value"))
        for name in measures
    )
    return readings.select(*id_cols, inline(array(*pairs)))


def pivot_measures(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Pivot on `measure` to one row per key. A `{}` in a column name is replaced with the measure name."""
    pivot_exprs = {
        template.format(name): first(
            when(col("measure") == name, column), ignorenulls=True
        )
        for name in MEASURE_NAMES
        for template, column in columns.items()
    }
    return rows.groupBy(*keys).agg(*alias_columns(pivot_exprs))


def unpivot_finite_values(readings: DataFrame, *id_cols: ColumnOrName) -> DataFrame:
    """Return the rows of `unpivot_measures` whose value is finite."""
    return unpivot_measures(readings, *id_cols).filter(is_finite("value"))


def dated(readings: DataFrame) -> DataFrame:
    """Drop readings with a null `sent_time` and add its date as `sent_date`."""
    return drop_null_sent_time(readings).withColumn(
        "sent_date", col("sent_time").cast("date")
    )


def drop_null_sent_time(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `sent_time`."""
    return rows.filter(col("sent_time").isNotNull())


def repartition_scan(scan: DataFrame, nonempty_fraction: float = 1.0) -> DataFrame:
    """Repartition a table scan before expensive per-row work if it would leave at least half the cores idle.

    `nonempty_fraction` is the fraction of the scan's partitions that still contain rows after filtering.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores)
        if scan.rdd.getNumPartitions() * nonempty_fraction <= cores / 2
        else scan
    )


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator, so that predicate pushdown does not re-evaluate them."""
    return rows.select("*", inline(array(struct(*alias_columns(columns)))))


def explode_time_grid(
    rows: DataFrame, start: Column, end: Column, step: timedelta
) -> DataFrame:
    """Repeat each row for every multiple of `step` in [start, end) microseconds, with its grid index as `tick`."""
    spans = rows.withColumns(
        {
            "_first": ceil_window_index(start, step),
            "_last": ceil_window_index(end, step) - 1,
        }
    )
    ticks = when(col("_first") <= col("_last"), sequence("_first", "_last"))
    return spans.withColumn("tick", explode(ticks)).drop("_first", "_last")
