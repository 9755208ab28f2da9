"""Refit ranges after iteratively removing outliers beyond the IQR fences."""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    greatest,
    least,
    lit,
    size,
    when,
)

from fenceline.functions.measures import iqr_bounds
from fenceline.operators.percentiles import (
    index_of,
    rank_of,
    sort_values,
    value_at_rank,
)
from fenceline.operators.ranges import RangeRules
from fenceline.operators.skew import materialize_lookup_table
from fenceline.schemas import DOUBLE, INT, LONG, TEXT, schema
from fenceline.sources.workspace import materialize

TRIMMED_SCHEMA = schema(
    machine_id=TEXT,
    measure=TEXT,
    rounds=INT,
    kept=LONG,
    dropped=LONG,
    lower_bound=DOUBLE,
    upper_bound=DOUBLE,
)
_KEYS = ["machine_id", "measure"]


def trim_outliers(readings: DataFrame, rules: RangeRules) -> DataFrame:
    """Per machine and measure with finite values: the tail percentiles of the values that survive trimming.

    Each pass drops, for good, the values strictly outside the fences of those still kept. The result also counts the
    passes that dropped something, and the values kept and dropped.
    """
    small_groups, hot_slices = sort_values(readings, ["machine_id"])
    nonempty = size("values") > 0
    trimmed = _trim_small_groups(small_groups.where(nonempty), rules)
    return (
        trimmed
        if hot_slices is None
        else trimmed.unionByName(_trim_hot_groups(hot_slices.where(nonempty), rules))
    )


def _trim_small_groups(groups: DataFrame, rules: RangeRules) -> DataFrame:
    probabilities = rules.probabilities
    multiplier = rules.multiplier
    output_cols = TRIMMED_SCHEMA.names

    def trim_group(machine_id: str, measure: str, values: np.ndarray) -> tuple:
        remaining = values
        for iteration in count():
            lower, q1, q3, upper = (
                float(remaining[index_of(p, len(remaining))]) for p in probabilities
            )
            margin = (q3 - q1) * multiplier
            inliers = remaining[
                np.searchsorted(remaining, q1 - margin) : np.searchsorted(
                    remaining, q3 + margin, "right"
                )
            ]
            if len(inliers) == len(remaining):
                return (
                    machine_id,
                    measure,
                    iteration,
                    len(remaining),
                    len(values) - len(remaining),
                    lower,
                    upper,
                )
            remaining = inliers

    def trim_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                [trim_group(*group) for group in batch.itertuples(index=False)],
                columns=output_cols,
            )

    return groups.select(*_KEYS, "values").mapInPandas(trim_groups, TRIMMED_SCHEMA)


def _trim_hot_groups(slices: DataFrame, rules: RangeRules) -> DataFrame:
    """Trim hot groups by iteratively narrowing a rank range with offset `skipped` and length `kept`."""
    offset = col("skipped")
    kept_count = col("kept")
    percentiles = col("percentiles")
    percentiles_agg = array(
        *(
            F.max(value_at_rank(offset + rank_of(p, kept_count)))
            for p in rules.probabilities
        )
    )
    lower, upper = iqr_bounds(percentiles[1], percentiles[2], rules.multiplier)
    start = greatest(offset, F.sum(_count_leading(lambda value: value < col("lower"))))
    stop = least(
        offset + kept_count, F.sum(_count_leading(lambda value: value <= col("upper")))
    )
    converged = col("last") - col("first") == kept_count

    rank_ranges = slices.groupBy(*_KEYS).agg(
        lit(0).alias("skipped"), F.max("total").alias("kept")
    )
    results = []
    for iteration in count():
        fits = (
            slices.join(materialize_lookup_table(rank_ranges), _KEYS)
            .groupBy(*rank_ranges.columns)
            .agg(percentiles_agg.alias("percentiles"))
        )
        with_bounds = slices.join(
            materialize_lookup_table(
                fits.withColumns({"lower": lower, "upper": upper})
            ),
            _KEYS,
        )
        narrowed = materialize(
            with_bounds.groupBy(*fits.columns, "total").agg(
                start.alias("first"), stop.alias("last")
            )
        )
        result_cols = (
            lit(iteration),
            kept_count,
            col("total") - kept_count,
            percentiles[0],
            percentiles[3],
        )
        results.append(
            narrowed.where(converged)
            .select(*_KEYS, *result_cols)
            .toDF(*TRIMMED_SCHEMA.names)
        )
        rank_ranges = narrowed.where(~converged).selectExpr(
            *_KEYS, "first AS skipped", "last - first AS kept"
        )
        if rank_ranges.isEmpty():
            return reduce(DataFrame.union, results)


def _count_leading(predicate: Callable[[Column], Column]) -> Column:
    """Count a slice's sorted values that satisfy `predicate`. The matching values must form a prefix.

    Checking the first and last values usually avoids scanning the array.
    """
    values = col("values")
    all_match = predicate(element_at(values, -1))
    any_match = predicate(values[0])
    return (
        when(all_match, size(values))
        .when(any_match, size(F.filter(values, predicate)))
        .otherwise(0)
    )
