"""DuckDB reference SQL that computes exact results for the queries in `readings`."""

from fenceline.plans.shared_sql import (
    FINITE_VALUES,
    finite,
    is_nan,
    percentile,
    seconds,
)

DEDUPLICATE_READINGS = """
    SELECT *, count(*) OVER w AS copies FROM sensor_data
    WINDOW w AS (PARTITION BY machine_id, sent_time, CASE WHEN sent_time IS NULL THEN id END)
    QUALIFY id = min(id) OVER w"""

REPORTING_GAPS = f"""
    WITH pairs AS (
        SELECT machine_id, lag(sent_time) OVER (PARTITION BY machine_id ORDER BY sent_time) AS gap_start,
               sent_time AS gap_end
        FROM (SELECT DISTINCT machine_id, sent_time FROM sensor_data WHERE sent_time IS NOT NULL)),
    gaps AS (SELECT *, {seconds("gap_start", "gap_end")} AS gap_seconds FROM pairs WHERE gap_start IS NOT NULL),
    usual AS (SELECT machine_id, {percentile("gap_seconds", 0.5)} AS usual_seconds FROM gaps GROUP BY machine_id)
    FROM gaps JOIN usual USING (machine_id)
    WHERE gap_seconds > 300 AND round(gap_seconds * 1e6) > 5 * round(usual_seconds * 1e6)"""

STUCK_SENSOR_RUNS = f"""
    WITH marked AS (
        SELECT *, row_number() OVER (PARTITION BY machine_id, measure ORDER BY sent_time, id)
                - row_number() OVER (PARTITION BY machine_id, measure, value ORDER BY sent_time, id) AS run
        {FINITE_VALUES} AND sent_time IS NOT NULL)
    SELECT first(id ORDER BY sent_time, id) AS first_id, measure, machine_id, value,
           min(sent_time) AS started_at, max(sent_time) AS ended_at, count(*) AS readings
    FROM marked GROUP BY machine_id, measure, value, run
    HAVING count(*) >= 5 AND max(sent_time) >= min(sent_time) + INTERVAL 600 SECOND"""

LATE_ARRIVAL_REPORT = f"""
    WITH arrivals AS (
        SELECT *, max(sent_time) OVER (
            PARTITION BY machine_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
        FROM sensor_data WHERE sent_time <= TIMESTAMP '2025-03-06'),
    delays AS (SELECT machine_id, greatest({seconds("sent_time", "newest")}, 0) AS behind FROM arrivals)
    SELECT machine_id, count(*) AS readings, count(*) FILTER (behind > 0) AS late,
           count(*) FILTER (behind > 300) AS over_5_minutes, count(*) FILTER (behind > 86400) AS over_1_day,
           max(behind) AS max_lateness
    FROM delays GROUP BY machine_id"""

READING_ROLLUPS = f"""
    WITH grained AS (
        SELECT machine_id, sent_time, {finite("temperature")} AS t, {finite("humidity")} AS h,
               unnest(['5min', 'hour', 'day']) AS grain,
               unnest([INTERVAL 5 MINUTE, INTERVAL 1 HOUR, INTERVAL 1 DAY]) AS width
        FROM sensor_data WHERE sent_time IS NOT NULL)
    SELECT grain, machine_id, time_bucket(width, sent_time) AS window_start, count(*) AS readings,
           min(t) AS min_temp, avg(t) AS mean_temp, max(t) AS max_temp,
           min(h) AS min_humidity, avg(h) AS mean_humidity, max(h) AS max_humidity
    FROM grained GROUP BY ALL"""

RESAMPLE_READINGS = f"""
    WITH usable AS (
        FROM sensor_data WHERE sent_time IS NOT NULL AND isfinite(temperature) AND isfinite(humidity)
        QUALIFY id = min(id) OVER (PARTITION BY machine_id, sent_time)),
    grid AS (
        SELECT DISTINCT machine_id, unnest(generate_series(
            time_bucket(INTERVAL 5 MINUTE, sent_time), sent_time + INTERVAL 1 HOUR, INTERVAL 5 MINUTE)) AS grid_time
        FROM usable),
    framed AS (
        SELECT g.*, a.sent_time AS since, b.sent_time AS till,
               a.temperature AS t0, b.temperature AS t1, a.humidity AS h0, b.humidity AS h1
        FROM grid g
        ASOF JOIN usable a ON g.machine_id = a.machine_id AND g.grid_time >= a.sent_time
        ASOF JOIN usable b ON g.machine_id = b.machine_id AND g.grid_time <= b.sent_time),
    weighted AS (
        SELECT *, {seconds("since", "grid_time")} / {seconds("since", "till")} AS share
        FROM framed WHERE till <= since + INTERVAL 1 HOUR)
    SELECT machine_id, grid_time, if(since = till, t0, t0 + (t1 - t0) * share) AS temperature,
           if(since = till, h0, h0 + (h1 - h0) * share) AS humidity, since <> till AS interpolated
    FROM weighted"""

SMOOTHED_RANGE_CHECK = f"""
    WITH RECURSIVE placed AS MATERIALIZED (
        SELECT id, machine_id, temperature, row_number() OVER (ORDER BY machine_id, sent_time, id) AS place,
               row_number() OVER (PARTITION BY machine_id ORDER BY sent_time, id) = 1 AS opens
        FROM sensor_data WHERE sent_time IS NOT NULL AND isfinite(temperature)),
    walk(place, smoothed) AS (
        SELECT place, temperature FROM placed WHERE opens
        UNION ALL
        SELECT p.place, w.smoothed + 0.1 * (p.temperature - w.smoothed)
        FROM walk w JOIN placed p ON p.place = w.place + 1 AND NOT p.opens)
    SELECT p.id, p.machine_id, smoothed,
           CASE WHEN NOT {is_nan("min_temp")} AND NOT {is_nan("max_temp")}
                THEN smoothed < min_temp - 1e-6 OR smoothed > max_temp + 1e-6 END AS out_of_range
    FROM placed p JOIN walk USING (place)
    LEFT JOIN anomaly_range b ON b.machine_id = p.machine_id AND b.method = 'quantile'"""
