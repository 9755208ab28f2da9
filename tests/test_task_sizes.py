"""Tests that task size for ordered groups stays constant as the table grows and does not affect results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    when,
)
from fenceline.operators.ordered import OrderedGroups
from fenceline.plans import readings
from fenceline.settings import SLICE_ROWS_SETTING, TASK_BYTES_SETTING
from tests.building import at, settings
from tests.comparing import assert_same_table

# Small slices raise the sampling rate enough to estimate the size of these small test tables.
SMALL_TASK_SETTINGS = {TASK_BYTES_SETTING: "128k", SLICE_ROWS_SETTING: "500"}
NUM_SCRAPES = 40


def get_max_task_weight(df, weight):
    """Return the maximum per-partition sum of `weight`."""
    task_weights_df = (
        df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(F.sum(weight).alias("share"))
    )
    return task_weights_df.agg(F.max("share")).first()[0]


@pytest.mark.parametrize("burst", [0, 9000])
def test_task_size_is_bounded_with_key_and_timestamp_skew(spark, burst):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(nullif(col("id") % 999, lit(1)))
    df = spark.range(40_000).withColumns(
        {"key": skewed_key, "time": floor(greatest("id", lit(burst)) / 6)}
    )
    with settings(spark, SMALL_TASK_SETTINGS):
        merged = OrderedGroups.of(df, ["key"], ["time"]).merge_ties(
            count("*").alias("ties")
        )
    assert merged.is_split
    assert get_max_task_weight(merged.rows, lit(1)) <= 3000
    assert (
        get_max_task_weight(
            merged.with_previous("time"), col("previous").isNotNull().cast("int")
        )
        <= 3000
    )
    assert_same_table(
        merged.rows, df.groupBy("key", "time").agg(count("*").alias("ties"))
    )
