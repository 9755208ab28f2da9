"""DuckDB reference SQL for the final results of the queries in `streams`."""

from fenceline.plans.anomalies_sql import ALERTS_BY_CREATION
from fenceline.plans.ranges_sql import sliding_ranges
from fenceline.plans.shared_sql import (
    CAPTURED_ENVELOPES,
    POINTS,
    VALID_MESSAGES,
    finite,
    fitted_ranges,
    anomaly_flags,
    validated_envelopes,
    rates,
    scored_by_machine,
    scored_globally,
    seconds,
    throttled,
)

_NOON = "TIMESTAMP '2025-03-06 12:00:00'"
_ANOMALY_FILTER = "(temp_anomaly OR hum_anomaly)"

PROCESS_MESSAGE_STREAM = f"""
    WITH flagged AS MATERIALIZED (FROM ({scored_globally(VALID_MESSAGES)}) WHERE {_ANOMALY_FILTER})
    SELECT message_id, method, machine_id, temperature, humidity, sent_time, temp_anomaly, hum_anomaly,
           place IS NOT NULL AS alerted
    FROM flagged
    LEFT JOIN (SELECT id, method, place FROM ({throttled("FROM flagged", "logged_at")})) USING (id, method)"""

PROCESS_STREAM_BY_MACHINE = f"""
    WITH decoded AS MATERIALIZED ({VALID_MESSAGES}),
    flagged AS MATERIALIZED (FROM ({scored_by_machine("FROM decoded")}) WHERE {_ANOMALY_FILTER}),
    outputs AS (
        SELECT machine_id, 'reading' AS kind, logged_at FROM decoded
        UNION ALL SELECT machine_id, method, logged_at FROM flagged
        UNION ALL SELECT machine_id, 'alert', logged_at FROM ({throttled("FROM flagged", "logged_at")}))
    SELECT machine_id, count(*) FILTER (kind = 'reading') AS readings,
           count(*) FILTER (kind = 'quantile') AS quantile_anomalies, count(*) FILTER (kind = 'iqr') AS iqr_anomalies,
           count(*) FILTER (kind = 'alert') AS alerts, max(logged_at) FILTER (kind = 'alert') AS last_alert_at
    FROM outputs GROUP BY machine_id"""

CAPTURE_TO_ALERTS = f"""
    WITH decoded AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id FROM ({validated_envelopes(CAPTURED_ENVELOPES)}) WHERE reject_reason IS NULL),
    morning AS (FROM decoded WHERE sent_time >= {_NOON} - INTERVAL 1 DAY AND sent_time < {_NOON}),
    flagged AS (
        FROM ({scored_by_machine("FROM decoded", fitted_ranges("FROM morning"))})
        WHERE sent_time >= {_NOON} AND {_ANOMALY_FILTER})
    SELECT machine_id, method, sent_time FROM ({throttled("FROM flagged", "sent_time")})"""

STREAM_LIVE_BOUNDS = f"""
    WITH decoded AS MATERIALIZED (SELECT *, if(logged_at < {_NOON}, 1, 2) AS bounds_version FROM ({VALID_MESSAGES})),
    fresh AS ({fitted_ranges("FROM decoded WHERE bounds_version = 1")}),
    versions AS (
        SELECT *, 1 AS bounds_version FROM anomaly_range
        UNION ALL BY NAME SELECT *, 2 AS bounds_version FROM fresh
        UNION ALL BY NAME SELECT *, 2 AS bounds_version FROM anomaly_range ANTI JOIN fresh USING (machine_id))
    FROM (SELECT message_id, machine_id, bounds_version, {anomaly_flags("r", "b")}
          FROM decoded r JOIN versions b USING (machine_id, bounds_version) WHERE method = 'quantile')
    WHERE {_ANOMALY_FILTER}"""

STREAM_THROTTLE_ALERTS = (
    f"SELECT id, machine_id, method, created_at FROM ({ALERTS_BY_CREATION})"
)

STREAM_ROLLING_BOUNDS = sliding_ranges(60, "window_end")

STREAM_DROP_RESENDS = """
    SELECT message_id, partition_no, logged_at FROM sensor_messages
    WINDOW copies AS (PARTITION BY msg_key, msg_value ORDER BY logged_at, message_id)
    QUALIFY coalesce(logged_at > lag(logged_at) OVER copies + INTERVAL 1 HOUR, true)"""

STREAM_WINDOW_STATS = f"""
    SELECT machine_id, time_bucket(INTERVAL 5 MINUTE, sent_time) AS window_start, count(*) AS readings,
           avg({finite("temperature")}) AS mean_temp, max({finite("temperature")}) AS max_temp,
           avg({finite("humidity")}) AS mean_humidity, max({finite("humidity")}) AS max_humidity
    FROM ({VALID_MESSAGES}) WHERE abs({seconds("sent_time", "logged_at")}) <= 3600 GROUP BY ALL"""

STREAM_SILENT_MACHINES = """
    SELECT sender, logged_at AS silent_since,
           lead(logged_at) OVER (PARTITION BY sender ORDER BY logged_at) AS resumed_at
    FROM (SELECT DISTINCT try(decode(msg_key)) AS sender, logged_at FROM sensor_messages) WHERE sender IS NOT NULL
    QUALIFY coalesce(resumed_at, (SELECT max(logged_at) FROM sensor_messages)) > logged_at + INTERVAL 1800 SECOND"""

STREAM_ANOMALY_SESSIONS = """
    WITH marked AS (
        SELECT *, created_at > lag(created_at) OVER (PARTITION BY machine_id ORDER BY created_at, id)
                               + INTERVAL 900 SECOND AS opens
        FROM anomaly_log WHERE machine_id IS NOT NULL AND created_at IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY machine_id ORDER BY created_at, id) AS incident
        FROM marked)
    SELECT machine_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS anomalies,
           count(*) FILTER (method = 'iqr') AS iqr_anomalies,
           bool_or(temp_anomaly IS TRUE) AS any_temp, bool_or(hum_anomaly IS TRUE) AS any_hum
    FROM numbered GROUP BY machine_id, incident"""

STREAM_MACHINE_STATUS = f"""
    WITH newest AS (
        SELECT *, count(*) OVER (PARTITION BY machine_id) AS readings FROM ({VALID_MESSAGES})
        QUALIFY row_number() OVER (
            PARTITION BY machine_id ORDER BY least(sent_time, logged_at) DESC, message_id DESC) = 1),
    judged AS (
        SELECT r.*, b.method, {anomaly_flags("r", "b")}
        FROM newest r LEFT JOIN anomaly_range b ON b.machine_id = r.machine_id AND b.method = 'quantile')
    SELECT machine_id, readings, message_id, sent_time, temperature, humidity,
           CASE WHEN method IS NULL THEN 'no_range' WHEN {_ANOMALY_FILTER} THEN 'anomalous' ELSE 'normal' END AS status
    FROM judged"""

STREAM_DETECTION_DELAY = f"""
    SELECT a.id, min(r.id) AS reading_id, count(*) AS matches,
           any_value({seconds("a.sent_time", "a.created_at")}) AS delay_seconds
    FROM anomaly_log a JOIN sensor_data r USING (machine_id, sent_time) GROUP BY a.id"""

STREAM_COUNTER_RATES = (
    f"SELECT metric_name, series, time, rate FROM ({rates('is_counter', 60)})"
)

STREAM_LAG_WATCH = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER (value <= 1000 OR sample_time > earlier_time + INTERVAL 300 SECOND)
                  OVER (PARTITION BY series ORDER BY sample_time) AS run
        FROM ({POINTS}) WHERE metric_name = 'kafka_consumergroup_lag')
    SELECT series, min(sample_time) AS started_at, max(sample_time) AS ended_at, count(*) AS samples,
           max(value) AS peak_lag
    FROM numbered WHERE value > 1000 GROUP BY series, run
    HAVING max(sample_time) >= min(sample_time) + INTERVAL 120 SECOND"""

_REFRESH_INTERVAL = "INTERVAL 10 SECOND"

LIVE_DASHBOARD_FEED = f"""
    WITH decoded AS MATERIALIZED ({VALID_MESSAGES}),
    markers AS (
        SELECT id, count(*) FILTER (temp_anomaly) AS temps, count(*) FILTER (hum_anomaly) AS hums
        FROM ({scored_globally("FROM decoded")}) GROUP BY id),
    nearby AS (
        SELECT *, time_bucket({_REFRESH_INTERVAL}, sent_time) + step * {_REFRESH_INTERVAL} AS refresh_time,
               logged_at <= refresh_time
                   AND sent_time BETWEEN refresh_time - INTERVAL 5 MINUTE AND refresh_time AS shown
        FROM (SELECT *, unnest(range(33)) AS step FROM decoded LEFT JOIN markers USING (id))),
    panels AS (
        SELECT machine_id, refresh_time, list(id ORDER BY id) FILTER (shown) AS ids, count(*) FILTER (shown) AS points,
               coalesce(sum(temps) FILTER (shown), 0)::BIGINT AS temp_markers,
               coalesce(sum(hums) FILTER (shown), 0)::BIGINT AS hum_markers,
               last(temperature ORDER BY sent_time, id) FILTER (shown) AS temperature,
               last(humidity ORDER BY sent_time, id) FILTER (shown) AS humidity
        FROM nearby WHERE refresh_time - {_REFRESH_INTERVAL} < (SELECT max(logged_at) FROM sensor_messages) GROUP BY ALL)
    SELECT * EXCLUDE (ids) FROM panels
    QUALIFY ids IS DISTINCT FROM lag(ids) OVER (PARTITION BY machine_id ORDER BY refresh_time)"""
