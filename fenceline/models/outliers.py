"""Unsupervised outlier scoring against a per-machine baseline.

The baseline is the machine's daily cycle. Residuals are standardised by their median and interquartile range, which
are robust to faults in the training data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, hypot, lit, nanvl

from fenceline.functions.measures import MEASURE_NAMES, both_measures_finite, finite
from fenceline.models.cycles import CYCLE_TERMS, evaluate_cycle, fit_cycles, hour_of_day
from fenceline.operators.percentiles import exact_percentiles
from fenceline.operators.reshape import unpivot_finite_values, pivot_measures
from fenceline.operators.skew import lookup
from fenceline.sources.workspace import materialize

DEVIATION_COLUMNS = tuple(f"{name}_deviation" for name in MEASURE_NAMES)

_MACHINE_KEYS = ["machine_id"]

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# The sensor resolution, used as a floor on the scale so that constant readings do not give a scale of zero.
_MIN_SPREAD = 0.01

# The distance, in standard deviations, that maps to a score of 0.5.
_HALF_SCORE_DISTANCE = 3.0


def fit_baseline(readings: DataFrame) -> DataFrame:
    """Fit and materialize one row per machine with each measure's cycle and residual `centre` and `spread`."""
    fits = fit_cycles(
        unpivot_finite_values(readings, "machine_id", "sent_time"),
        ["machine_id", "measure"],
    )
    cycles = materialize(
        pivot_measures(
            fits, _MACHINE_KEYS, {"{}_" + term: col(term) for term in CYCLE_TERMS}
        )
    )
    with_cycles = lookup(readings, cycles, _MACHINE_KEYS, "left")
    residuals = with_cycles.withColumns(
        {name: _residual(name) for name in MEASURE_NAMES}
    )
    q1, median, q3 = (col("percentiles")[index] for index in range(3))
    residual_stats = pivot_measures(
        exact_percentiles(residuals, _MACHINE_KEYS, (0.25, 0.5, 0.75)),
        _MACHINE_KEYS,
        {
            "{}_centre": median,
            "{}_spread": greatest((q3 - q1) / _NORMAL_IQR, lit(_MIN_SPREAD)),
        },
    )
    return materialize(residual_stats.join(cycles, _MACHINE_KEYS, "left"))


def with_deviations(readings: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add `DEVIATION_COLUMNS`: each measure's robust z-score against `baseline`, or null if the value is not finite."""
    deviations = (
        ((_residual(name) - col(f"{name}_centre")) / col(f"{name}_spread")).alias(
            deviation_col
        )
        for name, deviation_col in zip(MEASURE_NAMES, DEVIATION_COLUMNS)
    )
    return lookup(readings, baseline, _MACHINE_KEYS, "left").select(
        *readings.columns, *deviations
    )


def score_outliers(readings: DataFrame) -> DataFrame:
    """Compute a `score` from 0 to 1 per reading with two finite measures; higher is more anomalous for its machine."""
    score = 1 - _HALF_SCORE_DISTANCE / (
        _HALF_SCORE_DISTANCE + hypot(*DEVIATION_COLUMNS)
    )
    deviations = with_deviations(
        readings.filter(both_measures_finite()), fit_baseline(readings)
    )
    return deviations.select("id", "machine_id", nanvl(score, lit(1.0)).alias("score"))


def _residual(measure: str) -> Column:
    """Subtract the fitted cycle from the value, falling back to its level without a timestamp, or 0 without a fit."""
    expected = evaluate_cycle(hour_of_day("sent_time"), prefix=f"{measure}_")
    return finite(measure) - coalesce(
        finite(expected), finite(f"{measure}_level"), lit(0.0)
    )
