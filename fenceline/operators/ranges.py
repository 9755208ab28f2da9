"""Fit each machine's normal ranges and upsert them into the range table."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    max_by,
    struct,
)

from fenceline import schemas
from fenceline.functions.measures import MEASURE_NAMES, MEASURES, iqr_bounds
from fenceline.functions.times import DAY, MINUTE, time_lit
from fenceline.operators.ordered import add_global_row_number
from fenceline.operators.percentiles import (
    RANGE_ACCURACY,
    approximate_percentiles,
    exact_percentiles,
)
from fenceline.operators.reshape import pivot_measures

QUANTILE = "quantile"
IQR = "iqr"
METHODS = (QUANTILE, IQR)
RANGE_KEYS = ["machine_id", "method"]
REFRESH_PERIOD = 5 * MINUTE


@dataclass(frozen=True)
class RangeRules:
    """Parameters for fitting a range to a machine's recent values.

    The `quantile` method uses the two tail percentiles as bounds. The `iqr` method extends `multiplier` interquartile
    ranges beyond each quartile. The default is far above the standard 1.5, so that only severe faults are flagged.
    """

    lower_tail: float = 0.001
    upper_tail: float = 0.999
    multiplier: float = 10.0
    lookback: timedelta = DAY

    def __post_init__(self) -> None:
        if not 0 < self.lower_tail <= self.upper_tail <= 1:
            raise ValueError(
                "The tail percentiles must be ascending, above 0 and at most 1."
            )

    @property
    def probabilities(self) -> tuple[float, float, float, float]:
        """The percentile probabilities used by the two methods: lower tail, Q1, Q3 and upper tail."""
        return self.lower_tail, 0.25, 0.75, self.upper_tail

    def bounds(self, method: str, percentiles: Column) -> tuple[Column, Column]:
        """Return a measure's lower and upper bounds, given an array of its percentiles at `probabilities`."""
        if method == QUANTILE:
            return percentiles[0], percentiles[3]
        return iqr_bounds(percentiles[1], percentiles[2], self.multiplier)


DEFAULT_RULES = RangeRules()


def filter_lookback_window(
    readings: DataFrame,
    as_of: datetime,
    lookback: timedelta = DAY,
    open_end: bool = False,
) -> DataFrame:
    """Return readings sent in [as_of - lookback, as_of). `open_end` drops the upper bound to allow for clock skew."""
    recent = readings.filter(col("sent_time") >= time_lit(as_of - lookback))
    return recent if open_end else recent.filter(col("sent_time") < time_lit(as_of))


def fit_ranges(
    readings: DataFrame, rules: RangeRules = DEFAULT_RULES, exact: bool = False
) -> DataFrame:
    """Fit both methods' ranges for every machine in one pass. A measure with no finite values gets null bounds."""
    fit = _fit_exact_percentiles if exact else sketch_fit
    return percentiles_to_ranges(fit(readings, rules), rules)


def sketch_fit(readings: DataFrame, rules: RangeRules = DEFAULT_RULES) -> DataFrame:
    """Return each machine's reading count and approximate percentiles per measure, with rank error below n / 10000."""
    sketches = (
        approximate_percentiles(m, rules.probabilities, RANGE_ACCURACY).alias(m)
        for m in MEASURE_NAMES
    )
    return readings.groupBy("machine_id").agg(count("*").alias("readings"), *sketches)


def _fit_exact_percentiles(readings: DataFrame, rules: RangeRules) -> DataFrame:
    percentiles = exact_percentiles(readings, ["machine_id"], rules.probabilities)
    return pivot_measures(percentiles, ["machine_id"], {"{}": col("percentiles")})


def percentiles_to_ranges(
    percentiles: DataFrame, rules: RangeRules = DEFAULT_RULES
) -> DataFrame:
    """Convert each row's percentile arrays into one row of four bounds per method."""

    def build_range_struct(method: str) -> Column:
        bounds = []
        for measure in MEASURES:
            lower, upper = rules.bounds(method, col(measure.name))
            bounds += [lower.alias(measure.lower), upper.alias(measure.upper)]
        return struct(lit(method).alias("method"), *bounds)

    return percentiles.select(
        "*", inline(array(*map(build_range_struct, METHODS)))
    ).drop(*MEASURE_NAMES)


def merge_ranges(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the range table after upserting `updates` on machine and method.

    Matched rows take all updated values, including nulls. Unmatched rows are retained, so a machine that stops
    reporting keeps its last range.
    """
    unchanged = existing.join(updates, RANGE_KEYS, "left_anti")
    return unchanged.select(*schemas.RANGES.names).union(assign_ids(existing, updates))


def assign_ids(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Assign ids to `updates`. Existing keys keep theirs; new keys get sequential ids after the max, in key order."""
    joined = updates.join(existing.select("id", *RANGE_KEYS), RANGE_KEYS, "left")
    max_id = existing.agg(coalesce(F.max("id"), lit(0))).scalar()
    new_keys = add_global_row_number(joined.filter(col("id").isNull()), RANGE_KEYS)
    inserts = new_keys.withColumn("id", max_id + col("position")).drop("position")
    return (
        joined.filter(col("id").isNotNull())
        .unionByName(inserts)
        .select(*schemas.RANGES.names)
    )


def latest_per_method(
    ranges: DataFrame, methods: tuple[str, ...] = METHODS
) -> DataFrame:
    """Return the last inserted row for each of `methods`, across all machines."""
    value_cols = [name for name in ranges.columns if name != "method"]
    by_method = ranges.filter(col("method").isin(*methods)).groupBy("method")
    return by_method.agg(max_by(struct(*value_cols), "id").alias("latest")).select(
        "method", "latest.*"
    )
