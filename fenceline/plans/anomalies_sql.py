"""DuckDB reference SQL giving the exact expected results of the queries in `anomalies`."""

from fenceline.plans.shared_sql import scored_by_machine, throttled

_EVENTS_WITH_KEYS = (
    "FROM anomaly_log WHERE machine_id IS NOT NULL AND method IS NOT NULL"
)
_EVENTS_WITH_SENT_TIME = f"{_EVENTS_WITH_KEYS} AND sent_time IS NOT NULL"
_EVENTS_WITH_COUNTS = f"SELECT *, count(*) OVER (PARTITION BY machine_id, method) AS events {_EVENTS_WITH_SENT_TIME}"
_EVENTS_WITH_COOLDOWNS = f"SELECT *, unnest([300, 900, 3600, 14400, 86400]) AS cooldown_seconds FROM ({_EVENTS_WITH_COUNTS})"

ALERTS_BY_CREATION = throttled(
    f"{_EVENTS_WITH_KEYS} AND created_at IS NOT NULL", "created_at"
)

THROTTLE_ALERTS = f"""
    SELECT id, machine_id, method, sent_time,
           coalesce(lead(place) OVER (PARTITION BY key_no ORDER BY place), events + 1) - place - 1 AS suppressed
    FROM ({throttled(_EVENTS_WITH_COUNTS, "sent_time")})"""

ALERT_STATE_SNAPSHOT = f"""
    SELECT machine_id, method, arg_max(id, place) AS last_alert_id, max(created_at) AS last_alert_at,
           max(created_at) > TIMESTAMP '2025-03-05 23:00:00' AS cooling_down
    FROM ({ALERTS_BY_CREATION}) WHERE created_at BETWEEN TIMESTAMP '2025-03-05' AND TIMESTAMP '2025-03-06'
    GROUP BY machine_id, method"""

COOLDOWN_SWEEP = f"""
    WITH machines AS (
        SELECT cooldown_seconds, machine_id, method, events, count(*) AS raised
        FROM ({throttled(_EVENTS_WITH_COOLDOWNS, "sent_time", "cooldown_seconds, machine_id, method", "cooldown_seconds")})
        GROUP BY ALL)
    SELECT cooldown_seconds, method, sum(events)::BIGINT AS anomalies, sum(raised)::BIGINT AS alerts,
           max(raised) AS most_per_machine
    FROM machines GROUP BY ALL"""

ANOMALY_TREND = """
    WITH hours AS (
        SELECT date_trunc('hour', sent_time) AS hour_start, method, count(*) AS anomalies,
               count(*) FILTER (temp_anomaly AND hum_anomaly IS NOT TRUE) AS temp_only,
               count(*) FILTER (hum_anomaly AND temp_anomaly IS NOT TRUE) AS hum_only,
               count(*) FILTER (temp_anomaly AND hum_anomaly) AS both_measures, count(DISTINCT machine_id) AS machines
        FROM anomaly_log WHERE sent_time IS NOT NULL AND method IS NOT NULL GROUP BY ALL)
    SELECT h.*, h.anomalies - coalesce(p.anomalies, 0) AS change
    FROM hours h LEFT JOIN hours p ON p.method = h.method AND p.hour_start = h.hour_start - INTERVAL 1 HOUR"""

TOP_ANOMALOUS_MACHINES = """
    WITH marked AS (
        SELECT *, EXISTS (FROM anomaly_log a WHERE a.machine_id = r.machine_id AND a.sent_time = r.sent_time) AS logged
        FROM sensor_data r WHERE sent_time IS NOT NULL),
    days AS (
        SELECT sent_time::DATE AS sent_date, machine_id, count(*) AS readings, count(*) FILTER (logged) AS flagged
        FROM marked GROUP BY ALL)
    SELECT sent_date,
           row_number() OVER (PARTITION BY sent_date ORDER BY flagged / readings DESC, machine_id)::INT AS place,
           machine_id, readings, flagged, flagged / readings AS flagged_share
    FROM days WHERE readings >= 20 AND flagged > 0 QUALIFY place <= 10"""

ANOMALY_EPISODES = f"""
    WITH verdicts AS (
        SELECT *, temp_anomaly OR hum_anomaly AS bad FROM ({scored_by_machine("FROM sensor_data")})
        WHERE method = 'quantile' AND sent_time IS NOT NULL),
    walked AS (
        SELECT *, count(*) FILTER (NOT bad) OVER w AS normal_so_far, lead(sent_time) OVER w AS next_time
        FROM verdicts WINDOW w AS (PARTITION BY machine_id ORDER BY sent_time, id))
    SELECT first(id ORDER BY sent_time, id) AS first_id, machine_id, min(sent_time) AS started_at,
           max(sent_time) AS ended_at, count(*) AS readings, last(next_time ORDER BY sent_time, id) AS recovered_at
    FROM walked WHERE bad GROUP BY machine_id, normal_so_far"""

ANOMALY_CONTEXT = """
    SELECT a.id,
           count(*) FILTER (r.sent_time < a.sent_time) AS readings_before,
           count(*) FILTER (r.sent_time > a.sent_time) AS readings_after,
           avg(r.temperature) FILTER (r.sent_time < a.sent_time AND isfinite(r.temperature)) AS temp_before,
           avg(r.temperature) FILTER (r.sent_time > a.sent_time AND isfinite(r.temperature)) AS temp_after,
           avg(r.humidity) FILTER (r.sent_time < a.sent_time AND isfinite(r.humidity)) AS hum_before,
           avg(r.humidity) FILTER (r.sent_time > a.sent_time AND isfinite(r.humidity)) AS hum_after
    FROM anomaly_log a LEFT JOIN sensor_data r
      ON r.machine_id = a.machine_id
     AND r.sent_time BETWEEN a.sent_time - INTERVAL 30 MINUTE AND a.sent_time + INTERVAL 30 MINUTE
    GROUP BY a.id"""

FLEET_WIDE_INCIDENTS = """
    WITH active AS (SELECT DISTINCT machine_id, time_bucket(INTERVAL 15 MINUTE, sent_time) AS since FROM sensor_data),
    affected AS (FROM active INTERSECT SELECT machine_id, time_bucket(INTERVAL 15 MINUTE, sent_time) FROM anomaly_log),
    qualifying AS (
        SELECT since, hit, since - row_number() OVER (ORDER BY since) * INTERVAL 15 MINUTE AS run
        FROM (SELECT since, count(*) AS hit FROM affected GROUP BY since)
        JOIN (SELECT since, count(*) AS reporting FROM active GROUP BY since) USING (since)
        WHERE hit >= 3 AND 5 * hit >= reporting)
    SELECT min(since) AS started_at, max(since) + INTERVAL 15 MINUTE AS ended_at, max(hit) AS peak_machines,
           count(DISTINCT machine_id) AS machines
    FROM qualifying JOIN affected USING (since) GROUP BY run"""

RECONCILE_ANOMALY_LOG = """
    WITH entries AS (
        SELECT min(id) AS first_id, machine_id, sent_time, method, count(*) AS log_rows FROM anomaly_log GROUP BY ALL),
    counted AS (
        SELECT *, (SELECT count(*) FROM sensor_data r WHERE r.machine_id = e.machine_id AND r.sent_time = e.sent_time)
                  AS readings
        FROM entries e)
    SELECT *, if(readings = 0, 'no_reading', 'repeated') AS problem FROM counted WHERE log_rows > readings"""
