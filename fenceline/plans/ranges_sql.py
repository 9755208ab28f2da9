"""DuckDB reference SQL giving the exact expected results of the queries in `ranges`."""

from fenceline.plans.shared_sql import (
    FINITE_VALUES,
    LATEST_RANGES,
    fitted_ranges,
    is_nan,
    percentile,
)

_BOUND_COLUMNS = "min_temp, max_temp, min_humidity, max_humidity"
_LAST_DAY_READINGS = "FROM sensor_data WHERE sent_time >= TIMESTAMP '2025-03-05' AND sent_time < TIMESTAMP '2025-03-06'"
_RUN_TIMES = "['2025-03-05 23:30:00', '2025-03-05 23:35:00', '2025-03-05 23:55:00', '2025-03-06 00:00:00']::TIMESTAMP[]"
_READINGS_PER_RUN = f"""
    FROM (SELECT *, unnest({_RUN_TIMES}) AS run FROM sensor_data)
    WHERE sent_time >= run - INTERVAL 1 DAY AND sent_time < run"""


def sliding_ranges(
    slide_minutes: int, end_column: str, lookback_hours: int = 24
) -> str:
    """Build SQL that fits ranges over sliding windows, with each window's end time in `end_column`."""
    step = f"INTERVAL {slide_minutes} MINUTE"
    window_ends = f"generate_series(time_bucket({step}, sent_time) + {step}, sent_time + INTERVAL {lookback_hours} HOUR, {step})"
    return fitted_ranges(
        f"SELECT *, unnest({window_ends}) AS {end_column} FROM sensor_data",
        f"machine_id, {end_column}",
    )


LATEST_BOUNDS_PER_METHOD = LATEST_RANGES

ROLLING_BOUNDS = sliding_ranges(5, "refresh_time")

UPSERT_EXACT_BOUNDS = f"""
    WITH fresh AS (
        SELECT machine_id, {_BOUND_COLUMNS}, method, TIMESTAMP '2025-03-06' AS updated_at FROM ({fitted_ranges(_LAST_DAY_READINGS)}))
    SELECT *, 'kept' AS change FROM anomaly_range ANTI JOIN fresh USING (machine_id, method)
    UNION ALL
    SELECT stored.id, fresh.*, 'updated' FROM fresh JOIN anomaly_range stored USING (machine_id, method)
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM anomaly_range) + row_number() OVER (ORDER BY machine_id, method),
           *, 'inserted'
    FROM fresh ANTI JOIN anomaly_range USING (machine_id, method)"""

SCHEDULED_RANGE_REFRESHES = f"""
    WITH writes AS (
        SELECT machine_id, method, {_BOUND_COLUMNS}, run AS updated_at, run, NULL AS apart
        FROM ({fitted_ranges(_READINGS_PER_RUN, "machine_id, run")})
        UNION ALL
        SELECT machine_id, method, {_BOUND_COLUMNS}, updated_at, TIMESTAMP '1970-01-01',
               CASE WHEN machine_id IS NULL OR method IS NULL THEN id END
        FROM anomaly_range)
    SELECT run_time, machine_id, method, {_BOUND_COLUMNS}, updated_at
    FROM (SELECT *, unnest({_RUN_TIMES}) AS run_time FROM writes) WHERE run <= run_time
    QUALIFY run = max(run) OVER (PARTITION BY run_time, machine_id, method, apart)"""

BOUNDS_DRIFT = f"""
    WITH days AS (
        SELECT machine_id, measure, sent_time::DATE AS sent_date,
               {percentile("value", 0.001)} AS lower_bound, {percentile("value", 0.999)} AS upper_bound
        {FINITE_VALUES} AND sent_time IS NOT NULL GROUP BY 1, 2, 3)
    SELECT d.*, d.lower_bound - p.lower_bound AS lower_change, d.upper_bound - p.upper_bound AS upper_change,
           d.lower_bound > p.upper_bound OR d.upper_bound < p.lower_bound AS disjoint
    FROM days d LEFT JOIN days p
      ON p.machine_id = d.machine_id AND p.measure = d.measure AND p.sent_date = d.sent_date - 1"""

STALE_BOUNDS_AUDIT = f"""
    WITH machines AS (SELECT machine_id FROM sensor_data UNION SELECT machine_id FROM anomaly_range),
    expected AS (SELECT machine_id, unnest(['quantile', 'iqr']) AS method FROM machines WHERE machine_id IS NOT NULL),
    seen AS (SELECT machine_id, count(*) AS n, max(sent_time) AS last_sent FROM sensor_data GROUP BY ALL)
    SELECT machine_id, method, coalesce(n, 0) AS readings, last_sent, updated_at, CASE
        WHEN id IS NULL THEN 'missing'
        WHEN n IS NULL THEN 'orphan'
        WHEN len([b FOR b IN [min_temp, max_temp, min_humidity, max_humidity] IF NOT {is_nan("b")}]) < 4
             OR min_temp > max_temp OR min_humidity > max_humidity THEN 'unusable'
        WHEN updated_at IS NULL OR updated_at < TIMESTAMP '2025-03-05' THEN 'stale'
        ELSE 'ok' END AS status
    FROM expected LEFT JOIN seen USING (machine_id) LEFT JOIN anomaly_range USING (machine_id, method)"""

TRIMMED_REFIT_BOUNDS = f"""
    WITH RECURSIVE trimmed(machine_id, measure, passes, total, v) AS (
        SELECT machine_id, measure, 0, count(*), list(value ORDER BY value) {FINITE_VALUES} GROUP BY machine_id, measure
        UNION ALL
        SELECT machine_id, measure, passes + 1, total, inside
        FROM (SELECT *, [x FOR x IN v IF x >= q1 - 3 * (q3 - q1) AND x <= q3 + 3 * (q3 - q1)] AS inside
              FROM (SELECT *, v[ceil(0.25 * len(v))::BIGINT] AS q1, v[ceil(0.75 * len(v))::BIGINT] AS q3 FROM trimmed))
        WHERE len(inside) < len(v))
    SELECT machine_id, measure, passes AS rounds, len(v) AS kept, total - len(v) AS dropped,
           v[ceil(0.001 * len(v))::BIGINT] AS lower_bound, v[ceil(0.999 * len(v))::BIGINT] AS upper_bound
    FROM trimmed QUALIFY passes = max(passes) OVER (PARTITION BY machine_id, measure)"""
