"""DuckDB reference SQL giving the exact expected results of the queries in `dashboard`."""

from fenceline.plans.shared_sql import (
    FINITE_VALUES,
    NAMED_SAMPLES,
    POINTS,
    VALUES,
    gauges,
    label,
    rates,
    seconds,
)

_CPU_FILTER = "metric_name = 'container_cpu_usage_seconds_total'"
_MEMORY_FILTER = "metric_name = 'container_memory_usage_bytes'"
_OFFSETS_FILTER = f"metric_name = 'kafka_topic_partition_current_offset' AND NOT prefix({label('topic')}, '__')"
_LAG_FILTER = "metric_name = 'kafka_consumergroup_lag'"
_HOST_FILTER = f"{label('id')} = '/'"
_THREE_DAY_FILTER = (
    "sent_time BETWEEN TIMESTAMP '2025-03-03' AND TIMESTAMP '2025-03-06'"
)
_MARKERS = """
    SELECT *, machine_id || ' (anomaly)' AS metric
    FROM (SELECT id, machine_id, sent_time, 'temperature' AS measure, temperature AS value
          FROM anomaly_log WHERE temp_anomaly
          UNION ALL
          SELECT id, machine_id, sent_time, 'humidity', humidity FROM anomaly_log WHERE hum_anomaly)
    WHERE machine_id IS NOT NULL"""

DASHBOARD_SENSOR_PANELS = f"""
    SELECT machine_id, measure, kind, id AS source_id, sent_time AS time, value, metric
    FROM (SELECT *, machine_id AS metric, 'reading' AS kind FROM ({VALUES})
          UNION ALL
          SELECT *, 'anomaly' FROM ({_MARKERS}))
    WHERE sent_time BETWEEN TIMESTAMP '2025-03-05 23:55:00' AND TIMESTAMP '2025-03-06'"""

MACHINE_SERIES = f"""
    SELECT id, machine_id, measure, sent_time AS time, value,
           row_number() OVER (PARTITION BY measure ORDER BY sent_time, id) AS point_no
    FROM ({VALUES}) WHERE machine_id = 'kiln-main' AND {_THREE_DAY_FILTER}"""

ANOMALY_SERIES = f"""
    SELECT id, measure, metric, sent_time AS time, value,
           row_number() OVER (PARTITION BY machine_id, measure ORDER BY sent_time, id) AS point_no
    FROM ({_MARKERS}) WHERE {_THREE_DAY_FILTER}"""

CHART_DOWNSAMPLE = f"""
    SELECT id, measure, machine_id, sent_time AS time, value
    {FINITE_VALUES} AND sent_time IS NOT NULL
    WINDOW w AS (PARTITION BY machine_id, measure, date_trunc('hour', sent_time))
    QUALIFY 1 IN (row_number() OVER (w ORDER BY sent_time, id), row_number() OVER (w ORDER BY sent_time DESC, id DESC),
                  row_number() OVER (w ORDER BY value, sent_time, id),
                  row_number() OVER (w ORDER BY value DESC, sent_time, id))"""

CPU_PERCENT = f"""
    SELECT series, time, {label("cpu")} AS cpu, 100 * rate AS percent FROM ({rates(f"{_CPU_FILTER} AND {_HOST_FILTER}")})"""

MEMORY_MIB = f"SELECT series, time, value / 1048576 AS mib FROM ({gauges(f'{_MEMORY_FILTER} AND {_HOST_FILTER}')})"

TOPIC_THROUGHPUT = f"""
    SELECT topic, time, sum(rate) AS messages_per_second, 'Messages In - ' || topic AS legend
    FROM (SELECT *, {label("topic")} AS topic FROM ({rates(_OFFSETS_FILTER)})) GROUP BY topic, time"""

CONSUMER_LAG = f"""
    SELECT series, time, 'Lag - ' || {label("consumergroup")} || ' / ' || {label("topic")} AS legend, value AS lag
    FROM ({gauges(_LAG_FILTER)})"""

METRIC_ROLLUPS = f"""
    SELECT metric_name, series, time_bucket(INTERVAL 5 MINUTE, sample_time) AS window_start, count(*) AS samples,
           min(value) AS min_value, max(value) AS max_value, arg_max(value, sample_time) AS last_value,
           sum(gain) FILTER (is_counter) AS increase,
           (sum(if(value < earlier, 1, 0)) FILTER (is_counter))::BIGINT AS resets
    FROM ({POINTS}) GROUP BY ALL"""

SCRAPE_HEALTH = f"""
    WITH scrapes AS (
        SELECT metric_name, series, sample_time, count(*) AS n, count(*) FILTER (NOT isfinite(sample_value)) AS bad,
               count(DISTINCT sample_value) FILTER (isfinite(sample_value)) AS different,
               lag(sample_time) OVER (PARTITION BY metric_name, series ORDER BY sample_time) AS earlier
        FROM ({NAMED_SAMPLES}) GROUP BY metric_name, series, sample_time)
    SELECT metric_name, series, sum(n)::BIGINT AS row_count, count(*) AS scrapes, sum(bad)::BIGINT AS non_finite,
           count(*) FILTER (different > 1) AS conflicts,
           count(*) FILTER ({seconds("earlier", "sample_time")} > 22.5) AS holes,
           max({seconds("earlier", "sample_time")}) AS longest_gap_seconds
    FROM scrapes GROUP BY ALL"""

TOP_CONTAINERS_BY_CPU = f"""
    WITH used AS (
        SELECT date_trunc('hour', sample_time) AS hour_start, {label("instance")} AS instance,
               {label("id")} AS container_id,
               round(1000 * sum(gain) FILTER ({_CPU_FILTER} AND earlier IS NOT NULL))::BIGINT AS cpu_millis,
               max(value) FILTER ({_MEMORY_FILTER}) / 1048576 AS peak_mib
        FROM ({POINTS}) GROUP BY 1, 2, 3)
    SELECT hour_start,
           row_number() OVER (PARTITION BY hour_start ORDER BY cpu_millis DESC, instance, container_id)::INT AS place,
           instance, container_id, cpu_millis, peak_mib
    FROM used WHERE container_id <> '/' AND cpu_millis IS NOT NULL QUALIFY place <= 10"""

LOAD_AND_RESOURCE_USE = f"""
    WITH marked AS (
        SELECT *, sample_time = max(sample_time) OVER (PARTITION BY metric_name, series, minute_start) AS is_last
        FROM (SELECT *, date_trunc('minute', sample_time) AS minute_start FROM ({POINTS}))),
    totals AS (
        SELECT minute_start, sum(gain) FILTER ({_OFFSETS_FILTER}) AS messages,
               sum(gain) FILTER ({_CPU_FILTER} AND {_HOST_FILTER}) AS cpu_seconds,
               sum(value) FILTER (is_last AND {_MEMORY_FILTER} AND {_HOST_FILTER}) / 1048576 AS memory_mib,
               sum(greatest(value, 0)) FILTER (is_last AND {_LAG_FILTER}) AS total_lag
        FROM marked GROUP BY minute_start)
    SELECT *, 1000 * cpu_seconds / nullif(messages, 0) AS cpu_ms_per_message FROM totals"""
