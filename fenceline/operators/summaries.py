"""Bounded-size hourly quantile summaries for refitting ranges over any lookback without the raw readings."""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, sort_array, when

from fenceline.functions.times import (
    HOUR,
    floor_div,
    floor_datetime,
    floor_time,
    window_index,
    time_lit,
)
from fenceline.operators.percentiles import index_of, sort_values
from fenceline.operators.ranges import DEFAULT_RULES
from fenceline.operators.reshape import drop_null_sent_time
from fenceline.schemas import DOUBLES, INT, LONG, TEXT, TIMESTAMP_NTZ, schema

SUMMARIES = schema(
    machine_id=TEXT,
    measure=TEXT,
    hour_start=TIMESTAMP_NTZ,
    value_count=LONG,
    stride=LONG,
    marks=DOUBLES,
)

# Summaries are exact up to this many values per hour. Above that, any merge has rank error below n / SUMMARY_SIZE.
SUMMARY_SIZE = 4096

_PERCENTILE_COLUMNS = ("p001", "q1", "q3", "p999")
_MERGED_SCHEMA = schema(
    machine_id=TEXT,
    measure=TEXT,
    lookback_hours=INT,
    value_count=LONG,
    estimates=DOUBLES,
)


def summarise_hours(readings: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """Downsample to at most `size` sorted `marks` per machine, measure and hour, each the max of `stride` values."""

    def is_sampled(_: Column, index: Column) -> Column:
        rank = col("before") + index + 1
        return (rank % col("stride") == 0) | (rank == col("total"))

    hourly = drop_null_sent_time(readings).withColumn(
        "hour_start", floor_time("sent_time", HOUR)
    )
    samples = when(col("stride") == 1, col("values")).otherwise(
        F.filter("values", is_sampled)
    )
    return (
        sort_values(hourly, ["machine_id", "hour_start"])
        .all()
        .filter(col("total") > 0)
        .withColumn("stride", floor_div(col("total") - 1, size) + 1)
        .withColumn("marks", samples)
        .groupBy(
            "machine_id",
            "measure",
            "hour_start",
            col("total").alias("value_count"),
            "stride",
        )
        .agg(sort_array(flatten(collect_list("marks"))).alias("marks"))
    )


def merge_summaries(
    summaries: DataFrame, as_of: datetime, lookback_hours: Sequence[int]
) -> DataFrame:
    """Estimate tail percentiles and quartiles per machine, measure and lookback, ending at the hour-aligned `as_of`.

    Each group holds at most one summary per hour of the longest lookback, regardless of the machine's reading count.
    """
    if as_of != floor_datetime(as_of, HOUR):
        raise ValueError(
            f"Hourly summaries cannot end at {as_of}, which is no full hour."
        )
    probabilities = DEFAULT_RULES.probabilities

    def merge_group(group: pa.Table) -> pa.Table:
        samples, weights, ages = _merge_weighted_samples(group)
        lookbacks = [lookback for lookback in lookback_hours if lookback >= ages.min()]
        ranks_by_lookback = [
            np.cumsum(weights * (ages <= lookback)) for lookback in lookbacks
        ]
        estimates = [
            samples[
                np.searchsorted(
                    ranks, [index_of(p, ranks[-1]) for p in probabilities], "right"
                )
            ]
            for ranks in ranks_by_lookback
        ]
        return pa.table(
            {
                "machine_id": pa.repeat(group["machine_id"][0], len(lookbacks)),
                "measure": pa.repeat(group["measure"][0], len(lookbacks)),
                "lookback_hours": pa.array(lookbacks, pa.int32()),
                "value_count": [ranks[-1] for ranks in ranks_by_lookback],
                "estimates": estimates,
            }
        )

    with_age = summaries.withColumn(
        "age", window_index(time_lit(as_of), HOUR) - window_index("hour_start", HOUR)
    )
    recent = with_age.filter(col("age").between(1, max(lookback_hours)))
    merged = recent.groupBy("machine_id", "measure").applyInArrow(
        merge_group, _MERGED_SCHEMA
    )
    return merged.withColumns(
        {name: col("estimates")[i] for i, name in enumerate(_PERCENTILE_COLUMNS)}
    ).drop("estimates")


def _merge_weighted_samples(
    summaries: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all samples in ascending order, with their weights (number of values represented) and ages in hours."""
    sample_lists = summaries["marks"].combine_chunks()
    samples = sample_lists.flatten().to_numpy()
    row_indexes = sample_lists.value_parent_indices().to_numpy()
    count, stride, age = (
        summaries[name].to_numpy()[row_indexes]
        for name in ("value_count", "stride", "age")
    )
    position = np.arange(len(samples)) - np.searchsorted(row_indexes, row_indexes)
    order = np.argsort(samples)
    return (
        samples[order],
        np.minimum(stride, count - position * stride)[order],
        age[order],
    )
