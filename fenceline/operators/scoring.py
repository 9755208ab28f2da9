"""Score readings against stored ranges."""

from collections.abc import Callable
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, lit

from fenceline.functions.measures import HUMIDITY, MEASURES, TEMPERATURE, out_of_range
from fenceline.operators.ranges import METHODS, latest_per_method
from fenceline.operators.skew import make_lookup
from fenceline.schemas import BOUNDS


class Scope(StrEnum):
    """Whether readings are scored against per-machine or global ranges."""

    MACHINE = "machine"
    GLOBAL = "global"


def is_anomaly() -> Column:
    """Return whether either measure of a scored reading is flagged."""
    return col(TEMPERATURE.flag) | col(HUMIDITY.flag)


def flag_measures(readings_with_bounds: DataFrame) -> DataFrame:
    """Replace each reading's four bound columns with a non-null out-of-range flag per measure."""
    flags = {
        m.flag: out_of_range(col(m.name), col(m.lower), col(m.upper)) for m in MEASURES
    }
    return readings_with_bounds.withColumns(flags).drop(*BOUNDS.names)


def score(
    readings: DataFrame,
    ranges: DataFrame,
    scope: Scope = Scope.MACHINE,
    methods: tuple[str, ...] = METHODS,
) -> DataFrame:
    """Return one row per reading and `method`, with its flags. Readings with no matching range are dropped.

    `Scope.MACHINE` uses each machine's own ranges. `Scope.GLOBAL` applies the last inserted range of each
    method to all machines.
    """
    return make_scorer(ranges, scope, methods)(readings)


def make_scorer(
    ranges: DataFrame, scope: Scope = Scope.MACHINE, methods: tuple[str, ...] = METHODS
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable `score` function, so that the size of `ranges` is estimated only once across batches."""
    if scope == Scope.GLOBAL:
        method_col = explode(array(*map(lit, methods)))
        return lambda readings: score_globally(
            readings.withColumn("method", method_col), ranges, methods
        )
    machine_ranges = ranges.filter(col("method").isin(*methods)).select(
        "machine_id", "method", *BOUNDS.names
    )
    join_machine_ranges = make_lookup(machine_ranges, ["machine_id"])
    return lambda readings: flag_measures(join_machine_ranges(readings))


def score_globally(
    readings: DataFrame, ranges: DataFrame, methods: tuple[str, ...] = METHODS
) -> DataFrame:
    """Score each reading against the last inserted range for its `method` column."""
    # Safe to broadcast: at most one row per method, regardless of the range table's size.
    latest_ranges = broadcast(
        latest_per_method(ranges, methods).select("method", *BOUNDS.names)
    )
    return flag_measures(readings.join(latest_ranges, "method"))


def find_anomalies(
    readings: DataFrame,
    ranges: DataFrame,
    scope: Scope = Scope.MACHINE,
    methods: tuple[str, ...] = METHODS,
) -> DataFrame:
    """Return the rows of `score` with at least one flag set."""
    return score(readings, ranges, scope, methods).filter(is_anomaly())
