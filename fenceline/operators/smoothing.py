"""Exponential smoothing over groups of any size."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lit,
    min_by,
    row_number,
    when,
)

from fenceline.operators.ordered import IS_HOT_KEY, SLICE, OrderedGroups
from fenceline.operators.skew import materialize_lookup_table


def smooth_exponentially(
    groups: OrderedGroups, value_col: str, alpha: float
) -> DataFrame:
    """Add `smoothed`, the exponentially weighted moving average of `value_col` with smoothing factor `alpha`.

    Each group starts from its first value. A slice's final result is a linear function of its initial value, so
    composing these functions across a hot group's slices (one row per slice) gives each slice's initial value.
    """
    window = Window.partitionBy(*groups.partition).orderBy(*groups.order)
    rows = (
        groups.sliced()
        .repartition(*groups.partition)
        .withColumn("_step", row_number().over(window))
    )
    initial = col(value_col)
    if groups.is_split:
        rows = rows.join(
            materialize_lookup_table(
                _compute_slice_initial_values(rows, groups, value_col, alpha)
            ),
            groups.partition,
            "left",
        )
        initial = coalesce("_start", value_col)
    is_first = col("_step") == 1
    smoothed = _apply_linear_recurrence(
        rows,
        [*groups.partition, *groups.order],
        factor=when(is_first, 0.0).otherwise(1 - alpha),
        term=when(is_first, initial + (col(value_col) - initial) * alpha).otherwise(
            col(value_col) * alpha
        ),
    )
    return smoothed.select(*groups.rows.columns, "smoothed")


def _compute_slice_initial_values(
    rows: DataFrame, groups: OrderedGroups, value_col: str, alpha: float
) -> DataFrame:
    """Return the smoothed value preceding each slice of a hot group as `_start`, or null for the first slice."""
    rows_after = count("*").over(Window.partitionBy(*groups.partition)) - col("_step")
    slice_coefficients = (
        rows.filter(IS_HOT_KEY)
        .withColumn("_share", F.pow(lit(1 - alpha), rows_after) * alpha)
        .groupBy(*groups.partition)
        .agg(
            F.pow(lit(1 - alpha), count("*")).alias("_kept"),
            F.sum(col("_share") * col(value_col)).alias("_added"),
            min_by(value_col, "_step").alias("_first"),
        )
    )
    group_window = Window.partitionBy(*groups.keys).orderBy(SLICE)
    final_values = _apply_linear_recurrence(
        slice_coefficients.repartition(*groups.keys).withColumn(
            "_opens", row_number().over(group_window) == 1
        ),
        groups.partition,
        factor=when(col("_opens"), 0.0).otherwise(col("_kept")),
        term=col("_added")
        + when(col("_opens"), col("_kept") * col("_first")).otherwise(0.0),
    )
    return final_values.select(
        *groups.partition, lag("smoothed").over(group_window).alias("_start")
    )


def _apply_linear_recurrence(
    rows: DataFrame, order_cols: Sequence[str], factor: Column, term: Column
) -> DataFrame:
    """Add `smoothed` = `factor` * the previous row's result + `term` within each partition. A factor of 0 resets it."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous = 0.0
        for batch in filter(len, batches):
            factors, results = (
                batch[name].to_numpy().copy() for name in ("_factor", "smoothed")
            )
            results[0] += factors[0] * previous
            # Prefix scan: each pass doubles the number of rows included in each result.
            for bit in range(len(batch).bit_length()):
                offset = 1 << bit
                results[offset:] += factors[offset:] * results[:-offset]
                factors[offset:] *= factors[:-offset]
            previous = results[-1]
            yield batch.drop_columns(["_factor", "smoothed"]).append_column(
                "smoothed", pa.array(results)
            )

    sorted_rows = rows.withColumns(
        {"_factor": factor, "smoothed": term}
    ).sortWithinPartitions(*order_cols)
    return sorted_rows.mapInArrow(scan_partition, sorted_rows.drop("_factor").schema)
