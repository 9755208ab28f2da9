"""DuckDB reference SQL giving the exact expected results of the queries in `ingest`."""

from fenceline.plans.shared_sql import (
    ENVELOPES,
    VALIDATED_MESSAGES,
    VALID_MESSAGES,
    finite,
)

PARSE_ENVELOPES = f"""
    SELECT message_id, CASE WHEN NOT readable THEN 'unreadable' WHEN topic IS NULL THEN 'short' ELSE 'full' END AS form,
           machine_id, topic, mqtt_msg, sent_time, msg_key = encode(machine_id) AS key_matches
    FROM ({ENVELOPES})"""

DECODE_READINGS = f"SELECT message_id, machine_id, temperature, humidity, sent_time FROM ({VALID_MESSAGES})"

QUARANTINE_MESSAGES = f"""
    SELECT message_id, lower(hex(msg_value)) AS raw_hex, reject_reason
    FROM ({VALIDATED_MESSAGES}) WHERE reject_reason IS NOT NULL"""

MESSAGE_QUALITY_REPORT = f"""
    WITH judged AS (
        SELECT *, count(reject_reason) OVER (PARTITION BY sender, reject_reason) AS alike
        FROM (SELECT *, try(decode(msg_key)) AS sender FROM ({VALIDATED_MESSAGES})))
    SELECT sender, count(*) AS messages, count(reject_reason) AS rejected,
           count(reject_reason) / count(*) AS reject_share,
           first(reject_reason ORDER BY alike DESC, reject_reason) AS top_reason,
           max(logged_at) FILTER (reject_reason IS NOT NULL) AS last_reject_at,
           count(*) FILTER (reject_reason IS NULL AND NOT (isfinite(temperature) AND isfinite(humidity))) AS non_finite
    FROM judged GROUP BY sender"""

TOPIC_LOAD_REPORT = """
    WITH counted AS (
        SELECT *, date_trunc('minute', logged_at) AS minute_start,
               count(*) OVER (PARTITION BY date_trunc('second', logged_at)) AS in_second,
               count(*) OVER (PARTITION BY date_trunc('minute', logged_at), partition_no) AS in_partition
        FROM sensor_messages)
    SELECT minute_start, count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
           count(*) - count(msg_key) AS keyless, max(in_second) AS peak_per_second,
           first(partition_no ORDER BY in_partition DESC, partition_no) AS busiest_partition,
           max(in_partition) / count(*) AS busiest_share
    FROM counted GROUP BY minute_start"""

MERGE_BACKLOG_INTO_STORE = f"""
    SELECT message_id, machine_id, temperature, humidity, sent_time
    FROM ({VALID_MESSAGES}) ANTI JOIN sensor_data USING (machine_id, sent_time)
    QUALIFY message_id = min(message_id) OVER (PARTITION BY machine_id, sent_time)"""

LOAD_SENSOR_STORE = """
    SELECT table_name, moment::DATE AS row_date, count(*) AS row_count, count(DISTINCT machine_id) AS machines,
           min(id) AS min_id, max(id) AS max_id
    FROM (SELECT 'sensor_data' AS table_name, sent_time AS moment, machine_id, id FROM sensor_data
          UNION ALL SELECT 'anomaly_range', updated_at, machine_id, id FROM anomaly_range
          UNION ALL SELECT 'anomaly_log', sent_time, machine_id, id FROM anomaly_log)
    GROUP BY ALL"""

DATABASE_TRAILING_EXTRACT = f"""
    SELECT id, machine_id, {finite("temperature")} AS temperature, {finite("humidity")} AS humidity, sent_time
    FROM sensor_data WHERE sent_time >= TIMESTAMP '2025-03-05'"""

CORRECT_SENDER_CLOCKS = f"""
    WITH leads AS (SELECT *, epoch_us(sent_time) - epoch_us(logged_at) AS ahead FROM ({VALID_MESSAGES})),
    medians AS (SELECT machine_id, list(ahead ORDER BY ahead)[(count(*) + 1) // 2] AS middle FROM leads GROUP BY ALL),
    judged AS (
        SELECT *, CASE WHEN abs(middle) > 300e6 THEN middle ELSE 0 END AS offset_micros,
               sent_time - to_microseconds(offset_micros) AS shifted,
               shifted BETWEEN logged_at - INTERVAL 24 HOUR AND logged_at + INTERVAL 5 MINUTE AS credible
        FROM leads JOIN medians USING (machine_id))
    SELECT message_id, machine_id, temperature, humidity, sent_time, offset_micros,
           CASE WHEN credible THEN shifted ELSE logged_at END AS corrected_time,
           CASE WHEN NOT credible THEN 'replaced' WHEN offset_micros = 0 THEN 'none' ELSE 'shifted' END AS correction
    FROM judged"""
