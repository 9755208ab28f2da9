"""Binary fault classification, trained on readings labelled by inspectors."""

from dataclasses import dataclass
from datetime import datetime
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log1p,
)

from fenceline.functions.times import time_lit
from fenceline.models.outliers import DEVIATION_COLUMNS, fit_baseline, with_deviations
from fenceline.sources.workspace import cached

_REGULARISATION = 0.001

# Deviations are clipped to this many standard deviations; anything larger is treated as equally extreme.
_MAX_DEVIATION = 1e6

# Floating-point sums over partitions vary slightly between runs. Rounding the weights keeps results reproducible.
_WEIGHT_DIGITS = 4


@dataclass(frozen=True)
class FaultModel:
    """A logistic regression on a reading's deviations from its machine's baseline."""

    intercept: float
    weights: tuple[float, ...] = ()

    def probability(self) -> Column:
        """Return the fault probability for a row produced by `with_deviations`."""
        logit = sum(
            (
                feature * weight
                for feature, weight in zip(_feature_columns(), self.weights)
            ),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-logit))


def train(training_df: DataFrame) -> FaultModel:
    """Fit on `with_deviations` rows labelled by `is_fault`. If either class is missing, fit only the intercept."""
    labelled = training_df.select(
        array(*_feature_columns()).alias("features"),
        col("is_fault").cast("double").alias("label"),
    )
    with cached(labelled) as df:
        num_positive, num_negative = df.agg(
            count_if(col("label") == 1), count_if(col("label") == 0)
        ).first()
        if not num_positive or not num_negative:
            return FaultModel(log((num_positive + 1) / (num_negative + 1)))
        vectors = df.withColumn("features", array_to_vector("features"))
        model = LogisticRegression(regParam=_REGULARISATION).fit(vectors)
    weights = tuple(
        round(float(weight), _WEIGHT_DIGITS) for weight in model.coefficients.toArray()
    )
    return FaultModel(round(model.intercept, _WEIGHT_DIGITS), weights)


def predict_faults(
    readings: DataFrame, labels: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labelled readings sent before `cutoff`, then classify every reading sent at or after it."""
    baseline = fit_baseline(readings)
    is_new = col("sent_time") >= time_lit(cutoff)
    valid_labels = labels.filter(col("is_fault").isNotNull()).withColumnRenamed(
        "reading_id", "id"
    )
    model = train(
        with_deviations(readings.filter(~is_new).join(valid_labels, "id"), baseline)
    )
    return (
        with_deviations(readings.filter(is_new), baseline)
        .select("id", "machine_id", model.probability().alias("fault_probability"))
        .withColumn("predicted_fault", col("fault_probability") >= 0.5)
    )


def _feature_columns() -> list[Column]:
    """Return each measure's log-scaled absolute deviation, their maximum, and a null indicator per measure."""
    magnitudes = [
        log1p(least(F.abs(coalesce(name, lit(0.0))), lit(_MAX_DEVIATION)))
        for name in DEVIATION_COLUMNS
    ]
    null_indicators = [col(name).isNull().cast("double") for name in DEVIATION_COLUMNS]
    return [*magnitudes, greatest(*magnitudes), *null_indicators]
