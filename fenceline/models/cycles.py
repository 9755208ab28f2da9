"""Per-machine daily seasonality, modelled as a least-squares sinusoid with a period of one day."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    covar_pop,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sin,
    sqrt,
    try_divide,
    var_pop,
)

from fenceline.functions.columns import ColumnOrName, as_column
from fenceline.functions.measures import is_finite
from fenceline.functions.times import DAY, HOUR, duration_micros, to_micros
from fenceline.operators.reshape import drop_null_sent_time

HOURS_PER_DAY = DAY // HOUR
CYCLE_TERMS = ("level", "sine", "cosine")

# With fewer distinct hours of the day, the fitted curve would mostly be extrapolated.
MIN_HOURS_SEEN = 12


def hour_of_day(time_col: str) -> Column:
    """Return the fractional hours since midnight."""
    return pmod(to_micros(time_col), lit(duration_micros(DAY))) / duration_micros(HOUR)


def fit_cycles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit the `level`, `sine` and `cosine` coefficients per group, from rows with a finite `value` and a `sent_time`.

    `scatter` is the root mean squared error (RMSE). The normal equations need only covariances, so the fit is a single
    aggregation. Groups covering fewer than `MIN_HOURS_SEEN` distinct hours of the day are dropped.
    """
    hour = hour_of_day("sent_time")
    features = (
        drop_null_sent_time(df)
        .withColumn("hour", hour)
        .withColumns(
            {"s": sin(_hour_to_angle("hour")), "c": cos(_hour_to_angle("hour"))}
        )
    )
    moments = features.groupBy(*keys).agg(
        expr("bit_count(bit_or(shiftleft(1, cast(hour AS int))))").alias("hours_seen"),
        *(avg(name).alias(f"mean_{name}") for name in ("s", "c", "value")),
        var_pop("s").alias("ss"),
        var_pop("c").alias("cc"),
        var_pop("value").alias("vv"),
        covar_pop("s", "c").alias("sc"),
        covar_pop("s", "value").alias("sv"),
        covar_pop("c", "value").alias("cv"),
    )
    ss, cc, vv, sc, sv, cv, sine, cosine = map(
        col, ("ss", "cc", "vv", "sc", "sv", "cv", "sine", "cosine")
    )
    determinant = ss * cc - sc * sc
    return (
        moments.filter(col("hours_seen") >= MIN_HOURS_SEEN)
        .withColumn("sine", try_divide(sv * cc - cv * sc, determinant))
        .withColumn("cosine", try_divide(cv * ss - sv * sc, determinant))
        .select(
            *keys,
            (col("mean_value") - sine * col("mean_s") - cosine * col("mean_c")).alias(
                "level"
            ),
            sine,
            cosine,
            sqrt(greatest(vv - sine * sv - cosine * cv, lit(0.0))).alias("scatter"),
        )
    )


def evaluate_cycle(hour: ColumnOrName, prefix: str = "") -> Column:
    """Evaluate the fitted cycle at `hour`, reading its coefficients from the columns prefixed with `prefix`."""
    level, sine, cosine = (col(prefix + term) for term in CYCLE_TERMS)
    return level + sine * sin(_hour_to_angle(hour)) + cosine * cos(_hour_to_angle(hour))


def hourly_baseline(
    readings: DataFrame, measure: str = "temperature", rmse_multiplier: float = 3.0
) -> DataFrame:
    """Return the expected value per machine and hour of the day, with bounds `rmse_multiplier` RMSEs either side."""
    values = readings.filter(is_finite(measure)).select(
        "machine_id", "sent_time", col(measure).alias("value")
    )
    expected = col("expected")
    margin = col("scatter") * rmse_multiplier
    return (
        fit_cycles(values, ["machine_id"])
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .withColumn("expected", evaluate_cycle("hour_of_day"))
        .withColumns(
            {"lower_bound": expected - margin, "upper_bound": expected + margin}
        )
        .select("machine_id", "hour_of_day", "expected", "lower_bound", "upper_bound")
    )


def _hour_to_angle(hour: ColumnOrName) -> Column:
    return as_column(hour) * (math.tau / HOURS_PER_DAY)
