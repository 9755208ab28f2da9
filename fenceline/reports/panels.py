"""Time series for the dashboard's sensor panels."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    inline,
    lit,
    min_by,
    struct,
)

from fenceline.functions.measures import MEASURES
from fenceline.functions.times import HOUR, MINUTE, window_index, within
from fenceline.operators.ordered import OrderedGroups
from fenceline.operators.reshape import (
    unpivot_finite_values,
    unpivot_measures,
    drop_null_sent_time,
)

PANEL_SPAN = 5 * MINUTE

# Dashboards render a series as markers when its name has this suffix.
ANOMALY_SUFFIX = " (anomaly)"


def reading_series(
    readings: DataFrame,
    start: datetime,
    end: datetime,
    machines: Sequence[str] | None = None,
) -> DataFrame:
    """Unpivot readings from `start` to `end` into points per machine and measure, with `point_no` in time order."""
    filtered = _filter_panel_rows(readings, start, end, machines)
    numbered = OrderedGroups.of(filtered, ["machine_id"], ["time", "id"]).numbered(
        "point_no"
    )
    points = unpivot_measures(numbered, "id", "machine_id", "time", "point_no")
    return points.select("id", "machine_id", "measure", "time", "value", "point_no")


def anomaly_markers(
    anomalies: DataFrame,
    start: datetime,
    end: datetime,
    machines: Sequence[str] | None = None,
) -> DataFrame:
    """Return one numbered point per log entry and flagged measure. A reading flagged by both methods appears twice."""
    markers = _build_markers(_filter_panel_rows(anomalies, start, end, machines))
    numbered = OrderedGroups.of(
        markers, ["metric", "measure"], ["time", "id"]
    ).numbered("point_no")
    return numbered.select("id", "measure", "metric", "time", "value", "point_no")


def sensor_panels(
    readings: DataFrame,
    anomalies: DataFrame,
    start: datetime,
    end: datetime,
    machines: Sequence[str] | None = None,
) -> DataFrame:
    """Union readings with their anomaly markers, sorted by machine, measure and time."""
    reading_points = unpivot_measures(
        _filter_panel_rows(readings, start, end, machines), "id", "machine_id", "time"
    )
    points = reading_points.withColumns(
        {"metric": col("machine_id"), "kind": lit("reading")}
    ).unionByName(
        _build_markers(_filter_panel_rows(anomalies, start, end, machines)).withColumn(
            "kind", lit("anomaly")
        )
    )
    result = points.select(
        "machine_id",
        "measure",
        "kind",
        col("id").alias("source_id"),
        "time",
        "value",
        "metric",
    )
    return result.orderBy("machine_id", "measure", "time", "kind", "source_id")


def downsample(readings: DataFrame, bucket_size: timedelta = HOUR) -> DataFrame:
    """Keep the first, last, minimum and maximum points per machine, measure and time bucket to preserve spikes."""
    value = col("value")
    point = struct("sent_time", "id", "value")
    min_point, max_point = (
        min_by(point, struct(key.alias("rank"), "sent_time", "id"))
        for key in (value, -value)
    )
    return (
        unpivot_finite_values(
            drop_null_sent_time(readings), "id", "machine_id", "sent_time"
        )
        .groupBy("machine_id", "measure", window_index("sent_time", bucket_size))
        .agg(array(F.min(point), F.max(point), min_point, max_point).alias("points"))
        .select("machine_id", "measure", inline(array_distinct("points")))
        .select("id", "measure", "machine_id", col("sent_time").alias("time"), "value")
    )


def _filter_panel_rows(
    df: DataFrame, start: datetime, end: datetime, machines: Sequence[str] | None
) -> DataFrame:
    machine_id = col("machine_id")
    machine_filter = (
        machine_id.isNotNull() if machines is None else machine_id.isin(list(machines))
    )
    return df.filter(
        machine_filter & within("sent_time", start, end)
    ).withColumnRenamed("sent_time", "time")


def _build_markers(anomalies: DataFrame) -> DataFrame:
    measure_structs = (
        struct(
            lit(m.name).alias("measure"),
            col(m.name).alias("value"),
            col(m.flag).alias("flagged"),
        )
        for m in MEASURES
    )
    metric = concat("machine_id", lit(ANOMALY_SUFFIX)).alias("metric")
    points = anomalies.select(
        "id", "machine_id", "time", metric, inline(array(*measure_structs))
    )
    return points.filter("flagged").drop("flagged")
