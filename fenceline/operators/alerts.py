"""Alert generation from logged anomalies, limited to one alert per machine, method and cooldown period."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lead,
    lit,
    max_by,
    upper,
)

from fenceline import schemas
from fenceline.functions.times import DAY, HOUR, time_lit
from fenceline.operators.cooldown import throttle
from fenceline.operators.ordered import OrderedGroups

ALERT_KEYS = ["machine_id", "method"]
COOLDOWN = HOUR
COOLDOWN_STATE_TTL = DAY

_SUBJECT_TEMPLATE = "[anomaly alert] %s - machine_id: %s"
_BODY_FIELDS = ("method", "machine_id", "temperature", "humidity", "sent_time")
_BODY_TEMPLATE = "A reading left its normal range.\n" + "".join(
    f"{name}: %s\n" for name in _BODY_FIELDS
)


def filter_alertable(anomalies: DataFrame, clock: str) -> DataFrame:
    """Keep anomalies whose `machine_id`, `method` and timestamp column `clock` are not null."""
    return anomalies.filter(
        col("machine_id").isNotNull()
        & col("method").isNotNull()
        & col(clock).isNotNull()
    )


def select_alerts(
    anomalies: DataFrame, clock: str = "created_at", cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Throttle anomalies per machine and method, measuring the cooldown on the timestamp column `clock`."""
    return throttle(filter_alertable(anomalies, clock), ALERT_KEYS, clock, cooldown)


def count_suppressed(
    anomalies: DataFrame, clock: str = "created_at", cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Return each alert with the number of anomalies `suppressed` between it and the next alert."""
    events = filter_alertable(anomalies, clock).select("id", *ALERT_KEYS, clock)
    numbered = OrderedGroups.of(events, ALERT_KEYS, [clock, "id"]).numbered(
        size="events"
    )
    # A key has at most one alert per cooldown, so this window stays small even for a hot key.
    next_position = lead("position").over(
        Window.partitionBy(*ALERT_KEYS).orderBy("position")
    )
    suppressed_count = coalesce(next_position, col("events") + 1) - col("position") - 1
    return throttle(numbered, ALERT_KEYS, clock, cooldown).select(
        *events.columns, suppressed_count.alias("suppressed")
    )


def render_alerts(alerts: DataFrame) -> DataFrame:
    """Format alerts as outbox rows with a key, subject and body."""
    body_values = (
        coalesce(col(name).cast("string"), lit("null")) for name in _BODY_FIELDS
    )
    return alerts.withColumns(
        {
            "alert_key": concat_ws("::", *ALERT_KEYS),
            "subject": format_string(_SUBJECT_TEMPLATE, upper("method"), "machine_id"),
            "body": format_string(_BODY_TEMPLATE, *body_values),
        }
    ).select(*schemas.ALERTS.names)


def to_cooldown_state(alerts: DataFrame) -> DataFrame:
    """Convert alerts to the cooldown state schema."""
    return alerts.select(
        *ALERT_KEYS,
        col("id").alias("last_alert_id"),
        col("created_at").alias("last_alert_at"),
    )


def prune_cooldown_state(
    last_alerts: DataFrame, now: Column, ttl: timedelta = COOLDOWN_STATE_TTL
) -> DataFrame:
    """Keep the latest alert per key, unless it is more than `ttl` before `now`. Nothing expires if `now` is null."""
    is_expired = coalesce(now - col("last_alert_at") > ttl, lit(False))
    latest_id = max_by("last_alert_id", "last_alert_at").alias("last_alert_id")
    return (
        last_alerts.filter(~is_expired)
        .groupBy(*ALERT_KEYS)
        .agg(latest_id, F.max("last_alert_at").alias("last_alert_at"))
    )


def rebuild_cooldown_state(
    anomalies: DataFrame, as_of: datetime, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Rebuild the cooldown state at `as_of` from the anomaly log, with a `cooling_down` flag per key."""
    now = time_lit(as_of)
    history = anomalies.filter(col("created_at") <= now).select(
        "id", *ALERT_KEYS, "created_at"
    )
    alerts = to_cooldown_state(select_alerts(history, cooldown=cooldown))
    state = prune_cooldown_state(alerts, now, max(COOLDOWN_STATE_TTL, cooldown))
    return state.withColumn("cooling_down", now - col("last_alert_at") < cooldown)
