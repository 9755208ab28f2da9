"""Nearest-rank percentiles: percentile p of n values is the value at ascending rank ceil(p * n)."""

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    get,
    lit,
    percentile_approx,
    sort_array,
)

from fenceline.functions.columns import ColumnOrName
from fenceline.functions.measures import MEASURE_NAMES, finite
from fenceline.operators.ordered import SLICE, OrderedGroups
from fenceline.operators.reshape import unpivot_measures
from fenceline.operators.skew import sample_if_skewed, materialize_lookup_table
from fenceline.sources.workspace import materialize

# A sketch of accuracy a has a rank error of at most n / a. Both values leave a 2x margin on the documented error.
RANGE_ACCURACY = 20_000
OVERVIEW_ACCURACY = 2_000


class SortedValues(NamedTuple):
    """The finite values of each group and `measure`, in sorted arrays of bounded size.

    Each row holds a `values` array, its offset within the group (`before`) and the group's value count (`total`).
    `whole` has one row per regular group. `split` has one row per slice of a hot group, or is None without hot groups.
    """

    whole: DataFrame
    split: DataFrame | None

    def all(self) -> DataFrame:
        """Return the union of regular and hot groups."""
        return self.whole if self.split is None else self.whole.unionByName(self.split)


def rank_of(probability: float, count: Column) -> Column:
    """Compute ceil(probability * count) with integer arithmetic to avoid floating-point error."""
    fraction = Fraction(str(probability))
    return call_function(
        "div",
        count * fraction.numerator + (fraction.denominator - 1),
        lit(fraction.denominator),
    )


def index_of(probability: float, count: int | np.ndarray) -> int | np.ndarray:
    """Return the zero-based equivalent of `rank_of`, for use inside UDFs."""
    fraction = Fraction(str(probability))
    return (count * fraction.numerator - 1) // fraction.denominator


def approximate_percentiles(
    value: ColumnOrName, probabilities: Sequence[float], accuracy: int
) -> Column:
    """Aggregate finite values into approximate percentiles using one mergeable sketch; null if there are none."""
    return percentile_approx(finite(value), list(probabilities), accuracy)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[float],
    measures: Sequence[str] = MEASURE_NAMES,
) -> DataFrame:
    """Compute the `value_count` and `percentiles` of the finite values per group and `measure`.

    The percentiles are all null if there are no finite values. Spark's `percentile_disc` is avoided because it would
    hold every distinct value of a hot group in the memory of one task.
    """
    percentile_aggs = (
        F.max(value_at_rank(rank_of(probability, col("total"))))
        for probability in probabilities
    )
    groups = sort_values(df, keys, measures).all().groupBy(*keys, "measure")
    return groups.agg(
        F.max("total").alias("value_count"),
        array(*percentile_aggs).alias("percentiles"),
    )


def sort_values(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURE_NAMES
) -> SortedValues:
    """Sort each group's `measures`. Requires an `id` column. Only regular groups are collected into a single array."""
    regular_df, hot_values = split_hot_groups(
        df.select(*keys, "id", *measures), keys, measures
    )
    collected = regular_df.groupBy(*keys).agg(
        *(_sorted_finite(name).alias(name) for name in measures)
    )
    regular_values = unpivot_measures(
        collected, *keys, measures=measures
    ).withColumnRenamed("value", "values")
    return SortedValues(
        regular_values.withColumns(
            {"before": lit(0).cast("long"), "total": F.size("values").cast("long")}
        ),
        None if hot_values is None else _sort_bands(hot_values, [*keys, "measure"]),
    )


def split_hot_groups(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURE_NAMES
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of regular groups, and the hot groups unpivoted to `measure` and `value` (None if no skew).

    A hot group's values are range-partitioned into ascending slices of bounded size, numbered by `SLICE`. Ties are
    broken by row `id`.
    """
    sample = sample_if_skewed(df, keys)
    if sample is None:
        return df, None
    id_cols = [name for name in df.columns if name not in measures]
    sample = replace(sample, rows=materialize(sample.rows))
    regular_df, hot_df = sample.split(df, keys)
    sampled_values, values = (
        unpivot_measures(part, *id_cols, measures=measures)
        for part in (sample.rows, hot_df)
    )
    hot_groups = OrderedGroups.cut_by(
        replace(sample, rows=sampled_values),
        values,
        [*keys, "measure"],
        ["value", "id"],
    )
    return regular_df, hot_groups.sliced()


def value_at_rank(rank: Column) -> Column:
    """Return the group's value at `rank` if this `SortedValues` row contains it, otherwise null."""
    return get("values", (rank - col("before") - 1).try_cast("int"))


def _sorted_finite(value_col: str) -> Column:
    return sort_array(collect_list(finite(value_col)))


def _sort_bands(hot_values: DataFrame, keys: Sequence[str]) -> DataFrame:
    slices = materialize(
        hot_values.groupBy(*keys, SLICE).agg(_sorted_finite("value").alias("values"))
    )
    window = Window.partitionBy(*keys)
    size = col("size")
    offsets = slices.select(*keys, SLICE, F.size("values").alias("size")).withColumns(
        {
            "before": F.sum(size).over(window.orderBy(SLICE)) - size,
            "total": F.sum(size).over(window),
        }
    )
    return slices.join(materialize_lookup_table(offsets), [*keys, SLICE]).drop(
        SLICE, "size"
    )
