"""Bivariate outlier detection for temperature and humidity combinations that per-measure range checks miss."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    stddev_pop,
    try_divide,
)

from fenceline.functions.columns import alias_columns
from fenceline.functions.measures import MEASURE_NAMES, both_measures_finite
from fenceline.operators.skew import lookup
from fenceline.sources.workspace import materialize

# 0.1% of normal readings exceed this squared distance (chi-squared, two degrees of freedom).
DISTANCE_THRESHOLD = 13.8155

_MIN_READINGS = 30
_MIN_STDDEV = 0.001
_MAX_CORRELATION = 0.9999


def fit_joint_distribution(readings: DataFrame) -> DataFrame:
    """Compute the measures' means, standard deviations and `correlation` per machine, dropping unreliable fits."""
    stddevs = {f"spread_{name}": stddev_pop(name) for name in MEASURE_NAMES}
    by_machine = readings.filter(both_measures_finite()).groupBy("machine_id")
    stats = by_machine.agg(
        count("*").alias("readings"),
        *(avg(name).alias(f"mean_{name}") for name in MEASURE_NAMES),
        *alias_columns(stddevs),
        try_divide(covar_pop(*MEASURE_NAMES), math.prod(stddevs.values())).alias(
            "correlation"
        ),
    )
    return stats.filter(
        (col("readings") >= _MIN_READINGS)
        & (least("spread_temperature", "spread_humidity") >= _MIN_STDDEV)
        & (F.abs("correlation") <= _MAX_CORRELATION)
    )


def find_joint_outliers(
    readings: DataFrame, threshold: float = DISTANCE_THRESHOLD
) -> DataFrame:
    """Return the readings whose squared Mahalanobis `distance` from their machine's mean exceeds `threshold`."""
    z1, z2 = (
        try_divide(col(name) - col(f"mean_{name}"), f"spread_{name}")
        for name in MEASURE_NAMES
    )
    r = col("correlation")
    distance = try_divide(z1 * z1 - 2 * r * z1 * z2 + z2 * z2, 1 - r * r)
    with_stats = lookup(
        readings.filter(both_measures_finite()),
        materialize(fit_joint_distribution(readings)),
        ["machine_id"],
    )
    return with_stats.select("id", "machine_id", distance.alias("distance")).filter(
        col("distance") > threshold
    )
