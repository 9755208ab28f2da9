"""Change point detection for each machine's temperature level, using binary segmentation of hourly medians."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fenceline.functions.times import HOUR, floor_time
from fenceline.operators.percentiles import exact_percentiles
from fenceline.operators.reshape import drop_null_sent_time
from fenceline.schemas import DOUBLE, LONG, TEXT, TIMESTAMP_NTZ, schema

SEGMENTS = schema(
    machine_id=TEXT,
    first_hour=TIMESTAMP_NTZ,
    last_hour=TIMESTAMP_NTZ,
    points=LONG,
    level=DOUBLE,
)

# Just over 2.5 degrees, so that floating-point error cannot trigger a split on a shift of exactly 2.5.
MIN_SHIFT = 2.500001

_TIE_TOLERANCE = 1e-9


def find_level_segments(
    readings: DataFrame, min_points: int = 12, min_shift: float = MIN_SHIFT
) -> DataFrame:
    """Split each machine's history into segments with a stable `level`, the mean of the segment's hourly medians.

    Readings are first aggregated to one point per hour, so each machine's UDF input is bounded by its time range.
    """

    def segment_machine(table: pa.Table) -> pa.Table:
        table = table.sort_by("hour")
        medians = table["median"].to_numpy()
        starts, stops = np.array(
            list(steady_stretches(medians, min_points, min_shift))
        ).T
        return pa.table(
            {
                "machine_id": table["machine_id"].take(starts),
                "first_hour": table["hour"].take(starts),
                "last_hour": table["hour"].take(stops - 1),
                "points": stops - starts,
                "level": [
                    medians[start:stop].mean() for start, stop in zip(starts, stops)
                ],
            }
        )

    hourly = drop_null_sent_time(readings).withColumn(
        "hour", floor_time("sent_time", HOUR)
    )
    points = exact_percentiles(
        hourly, ["machine_id", "hour"], [0.5], ["temperature"]
    ).filter(col("value_count") > 0)
    medians = points.select("machine_id", "hour", col("percentiles")[0].alias("median"))
    return medians.groupBy("machine_id").applyInArrow(segment_machine, SEGMENTS)


def steady_stretches(
    points: np.ndarray, min_points: int, min_shift: float
) -> Iterator[tuple[int, int]]:
    """Yield each segment's (start, stop), splitting as long as the best split's mean shift exceeds `min_shift`."""
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        split_index, shift = _find_best_split(points[start:stop], min_points)
        if shift > min_shift:
            stack += [(start + split_index, stop), (start, start + split_index)]
        else:
            yield start, stop


def _find_best_split(points: np.ndarray, min_points: int) -> tuple[int, float]:
    """Return the earliest split index that minimises squared error, and the absolute difference of the two means."""
    left_sizes = np.arange(min_points, len(points) - min_points + 1)
    if not len(left_sizes):
        return 0, -np.inf
    right_sizes = len(points) - left_sizes
    prefix_sums = np.cumsum(points - points.mean())
    shifts = (
        prefix_sums[left_sizes - 1] / left_sizes
        - (prefix_sums[-1] - prefix_sums[left_sizes - 1]) / right_sizes
    )
    gains = shifts**2 * left_sizes * right_sizes / len(points)
    best = np.argmax(gains >= gains.max() - _TIE_TOLERANCE)
    return left_sizes[best], abs(shifts[best])
