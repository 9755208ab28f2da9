"""DuckDB reference SQL giving the exact expected results of the queries in `detection`."""

from fenceline.plans.ranges_sql import sliding_ranges
from fenceline.plans.shared_sql import (
    FINITE_VALUES,
    fitted_ranges,
    anomaly_flags,
    percentile,
    scored_by_machine,
    scored_globally,
)

_LOG_COLUMNS = "id, method, machine_id, temperature, humidity, sent_time, temp_anomaly, hum_anomaly"
_MACHINE_SCORES = f"SELECT *, temp_anomaly OR hum_anomaly AS is_anomaly FROM ({scored_by_machine('FROM sensor_data')})"
_GLOBAL_SCORES = f"SELECT *, temp_anomaly OR hum_anomaly AS is_anomaly FROM ({scored_globally('FROM sensor_data')})"
_FITTED_RANGES = fitted_ranges(
    "FROM sensor_data WHERE sent_time::DATE = DATE '2025-03-04'"
)


def _backtest(refresh_minutes: int, lookback_hours: int) -> str:
    return f"""
        SELECT r.id, r.method, r.machine_id, b.refresh_time, {anomaly_flags("r", "b")}
        FROM (SELECT *, unnest(['quantile', 'iqr']) AS method FROM sensor_data WHERE sent_time IS NOT NULL) r
        ASOF JOIN ({sliding_ranges(refresh_minutes, "refresh_time", lookback_hours)}) b
          ON r.machine_id = b.machine_id AND r.method = b.method AND r.sent_time >= b.refresh_time"""


FIT_AND_DETECT = f"""
    SELECT {_LOG_COLUMNS} FROM ({scored_by_machine("FROM sensor_data", _FITTED_RANGES)})
    WHERE sent_time >= TIMESTAMP '2025-03-05' AND (temp_anomaly OR hum_anomaly)"""

SCORE_GLOBAL = f"SELECT {_LOG_COLUMNS} FROM ({_GLOBAL_SCORES}) WHERE is_anomaly"

SCORE_BY_MACHINE = f"SELECT id, method, machine_id, temp_anomaly, hum_anomaly, is_anomaly FROM ({_MACHINE_SCORES})"

SCORE_HISTORY = f"FROM ({_backtest(5, 24)}) WHERE temp_anomaly OR hum_anomaly"

LOOKBACK_SWEEP = " UNION ALL ".join(f"""
    SELECT {hours} AS lookback_hours, method, count(*) AS checked,
           count(*) FILTER (temp_anomaly OR hum_anomaly) AS flagged,
           count(DISTINCT machine_id) FILTER (temp_anomaly OR hum_anomaly) AS machines_flagged
    FROM ({_backtest(60, hours)}) GROUP BY method""" for hours in (6, 24, 48))

METHOD_AGREEMENT = f"""
    WITH verdicts AS (
        SELECT machine_id, bool_or(is_anomaly AND method = 'quantile') AS q, bool_or(is_anomaly AND method = 'iqr') AS i
        FROM ({_MACHINE_SCORES}) GROUP BY machine_id, id HAVING count(*) = 2)
    SELECT machine_id, count(*) FILTER (q AND i) AS both_methods, count(*) FILTER (q AND NOT i) AS quantile_only,
           count(*) FILTER (i AND NOT q) AS iqr_only, count(*) FILTER (NOT q AND NOT i) AS neither,
           count(*) FILTER (q AND i) / nullif(count(*) FILTER (q OR i), 0) AS overlap
    FROM verdicts GROUP BY machine_id"""

SCOPE_DISAGREEMENT = f"""
    SELECT o.machine_id, method, count(*) AS readings,
           count(*) FILTER (s.is_anomaly AND NOT o.is_anomaly) AS false_alarms,
           count(*) FILTER (o.is_anomaly AND NOT s.is_anomaly) AS missed,
           count(*) FILTER (o.is_anomaly AND s.is_anomaly) AS confirmed
    FROM ({_MACHINE_SCORES}) o JOIN ({_GLOBAL_SCORES}) s USING (id, method) GROUP BY ALL"""

FENCE_MULTIPLIER_SWEEP = f"""
    WITH dated AS (SELECT *, sent_time::DATE AS sent_date {FINITE_VALUES} AND sent_time IS NOT NULL),
    quartiles AS (
        SELECT machine_id, measure, dated.sent_date + 1 AS sent_date,
               {percentile("value", 0.25)} AS q1, {percentile("value", 0.75)} AS q3
        FROM dated GROUP BY machine_id, measure, dated.sent_date),
    trials AS (
        SELECT *, unnest([1.5, 3, 5, 10]::DOUBLE[]) AS multiplier
        FROM dated JOIN quartiles USING (machine_id, measure, sent_date)),
    checks AS (
        SELECT *, value < q1 - multiplier * (q3 - q1) OR value > q3 + multiplier * (q3 - q1) AS outside FROM trials)
    SELECT measure, multiplier, count(*) AS checked, count(*) FILTER (outside) AS flagged,
           count(DISTINCT machine_id) FILTER (outside) AS machines_flagged
    FROM checks GROUP BY ALL"""

DETECTOR_PRECISION_RECALL = f"""
    WITH matrix AS (
        SELECT method, count(*) FILTER (is_anomaly AND is_fault) AS hits,
               count(*) FILTER (is_anomaly AND NOT is_fault) AS false_alarms,
               count(*) FILTER (NOT is_anomaly AND is_fault) AS misses,
               count(*) FILTER (NOT is_anomaly AND NOT is_fault) AS passes
        FROM ({_MACHINE_SCORES}) JOIN reading_reviews ON id = reading_id WHERE is_fault IS NOT NULL GROUP BY method)
    SELECT *, hits / nullif(hits + false_alarms, 0) AS precision, hits / nullif(hits + misses, 0) AS recall
    FROM matrix"""
