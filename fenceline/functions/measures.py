"""Temperature and humidity measure definitions, and expressions for range checks."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, lit, when, xxhash64

from fenceline.functions.columns import ColumnOrName, as_column


class Measure(NamedTuple):
    """Column names for a measure's value, lower and upper bounds, and anomaly flag."""

    name: str
    lower: str
    upper: str
    flag: str


TEMPERATURE = Measure("temperature", "min_temp", "max_temp", "temp_anomaly")
HUMIDITY = Measure("humidity", "min_humidity", "max_humidity", "hum_anomaly")
MEASURES = (TEMPERATURE, HUMIDITY)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether `value` is finite, or null for null input. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def both_measures_finite() -> Column:
    """Return whether a reading's temperature and humidity are both finite."""
    return is_finite(TEMPERATURE.name) & is_finite(HUMIDITY.name)


def out_of_range(value: Column, lower: Column, upper: Column) -> Column:
    """Return whether `value` is outside the inclusive bounds or any input is NaN. Always false if any input is null."""
    all_non_null = value.isNotNull() & lower.isNotNull() & upper.isNotNull()
    return all_non_null & (
        isnan(value) | isnan(lower) | isnan(upper) | ~value.between(lower, upper)
    )


def iqr_bounds(
    q1: Column, q3: Column, multiplier: Column | float
) -> tuple[Column, Column]:
    """Return the bounds `multiplier` interquartile ranges below `q1` and above `q3`."""
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


def noise_factor(
    row_id: ColumnOrName, measure: str, seed: int, amplitude: float
) -> Column:
    """Return a uniform factor within `amplitude` of 1. Hashing keeps it deterministic across task retries."""
    normalized_hash = xxhash64(lit(seed), row_id, lit(measure)) / float(2**63)
    return 1 + normalized_hash * amplitude
