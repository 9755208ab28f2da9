"""DuckDB SQL fragments shared by the `_sql` modules. They favour readability over performance."""


def finite(expr: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def is_nan(expr: str) -> str:
    """Build a NaN check. Avoids `isnan`, which DuckDB would fold to false because Parquet statistics exclude NaN."""
    return f"({expr}::VARCHAR LIKE '%nan')"


def seconds(start: str, end: str) -> str:
    """Build an expression for the seconds elapsed from `start` to `end`."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def percentile(expr: str, probability: float) -> str:
    """Build a nearest-rank percentile aggregate over finite values, using rank ceil(probability * n)."""
    finite_filter = f"FILTER (isfinite({expr}))"
    return f"list_sort(list({expr}) {finite_filter})[ceil({probability} * count(*) {finite_filter})::BIGINT]"


def anomaly_flags(reading: str, bounds: str) -> str:
    """Build the temp_anomaly and hum_anomaly columns, given the `reading` and `bounds` table aliases."""

    def build_flag(value: str, lower: str, upper: str) -> str:
        return f"""
            CASE WHEN {value} IS NULL OR {lower} IS NULL OR {upper} IS NULL THEN false
                 WHEN {is_nan(value)} OR {is_nan(lower)} OR {is_nan(upper)} THEN true
                 ELSE {value} < {lower} OR {value} > {upper} END"""

    return f"""
        {build_flag(f"{reading}.temperature", f"{bounds}.min_temp", f"{bounds}.max_temp")} AS temp_anomaly,
        {build_flag(f"{reading}.humidity", f"{bounds}.min_humidity", f"{bounds}.max_humidity")} AS hum_anomaly"""


def fitted_ranges(readings: str, keys: str = "machine_id") -> str:
    """Build a query that fits exact quantile and IQR ranges to the readings, grouped by `keys`."""
    percentile_cols = ", ".join(
        f"{percentile(measure, probability)} AS {measure[0]}_{name}"
        for measure in ("temperature", "humidity")
        for name, probability in (
            ("low", 0.001),
            ("q1", 0.25),
            ("q3", 0.75),
            ("high", 0.999),
        )
    )
    return f"""
        WITH fit AS MATERIALIZED (SELECT {keys}, count(*) AS readings, {percentile_cols} FROM ({readings}) GROUP BY {keys})
        SELECT {keys}, 'quantile' AS method, readings,
               t_low AS min_temp, t_high AS max_temp, h_low AS min_humidity, h_high AS max_humidity
        FROM fit
        UNION ALL
        SELECT {keys}, 'iqr', readings,
               t_q1 - 10 * (t_q3 - t_q1), t_q3 + 10 * (t_q3 - t_q1),
               h_q1 - 10 * (h_q3 - h_q1), h_q3 + 10 * (h_q3 - h_q1)
        FROM fit"""


LATEST_RANGES = """
    SELECT method, id, machine_id, min_temp, max_temp, min_humidity, max_humidity, updated_at
    FROM anomaly_range WHERE method IN ('quantile', 'iqr')
    QUALIFY id = max(id) OVER (PARTITION BY method)"""


def scored_by_machine(readings: str, ranges: str = "FROM anomaly_range") -> str:
    """Build a query that scores each reading against its machine's range for each method."""
    return f"""
        SELECT r.*, b.method, {anomaly_flags("r", "b")}
        FROM ({readings}) r JOIN ({ranges}) b ON r.machine_id = b.machine_id AND b.method IN ('quantile', 'iqr')"""


def scored_globally(readings: str) -> str:
    """Build a query that scores each reading against the most recently inserted range for each method."""
    return f"""
        SELECT r.*, {anomaly_flags("r", "b")}
        FROM (SELECT *, unnest(['quantile', 'iqr']) AS method FROM ({readings})) r
        JOIN ({LATEST_RANGES}) b ON r.method = b.method"""


def throttled(
    events: str,
    time_col: str,
    keys: str = "machine_id, method",
    cooldown_seconds: str = "3600",
) -> str:
    """Build a query that throttles events per key. `place` is the row number within the key before throttling."""
    return f"""
        WITH RECURSIVE placed AS MATERIALIZED (
            SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {time_col}, id) AS place,
                   dense_rank() OVER (ORDER BY {keys}) AS key_no, {time_col} + to_seconds({cooldown_seconds}) AS due
            FROM ({events})),
        firsts AS (SELECT key_no, {time_col} AS moment, min(place) AS place FROM placed GROUP BY ALL),
        links AS MATERIALIZED (
            SELECT p.key_no, p.place, f.place AS successor
            FROM placed p ASOF JOIN firsts f ON p.key_no = f.key_no AND p.due <= f.moment),
        chain(key_no, place) AS (
            SELECT key_no, place FROM placed WHERE place = 1
            UNION ALL
            SELECT l.key_no, l.successor FROM chain c JOIN links l ON c.key_no = l.key_no AND c.place = l.place)
        SELECT placed.* FROM placed SEMI JOIN chain USING (key_no, place)"""


VALUES = """
    SELECT id, machine_id, sent_time, 'temperature' AS measure, temperature AS value FROM sensor_data
    UNION ALL
    SELECT id, machine_id, sent_time, 'humidity', humidity FROM sensor_data"""

FINITE_VALUES = f"FROM ({VALUES}) WHERE isfinite(value)"


def _parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    well_formed = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {well_formed} THEN try_cast({expr} AS TIMESTAMP) END"


ENVELOPES = """
    WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM sensor_messages),
    objects AS (SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object FROM texts)
    SELECT * EXCLUDE (text, object), object IS NOT NULL AS readable,
           object ->> 'machine_id' AS machine_id, object ->> 'topic' AS topic,
           object ->> 'mqtt_msg' AS mqtt_msg, object ->> 'sent_time' AS sent_time
    FROM objects"""

CAPTURED_ENVELOPES = f"""
    SELECT true AS readable, nullif(src_host, '') AS machine_id, mqtt_topic AS topic,
           coalesce(nullif(mqtt_msg, ''), 'null') AS mqtt_msg,
           replace(strftime({_parse_timestamp("frame_time")}, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS sent_time
    FROM packet_capture WHERE mqtt_topic = 'Temperature_and_Humidity'"""


def validated_envelopes(envelopes: str) -> str:
    """Build a query that parses each envelope's measures and timestamp and sets `reject_reason` if it is invalid."""
    digits = r"\d+(_\d+)*"
    float_pattern = rf"(?i)[+-]?(nan|inf|infinity|({digits}\.?|({digits})?\.{digits})(e[+-]?{digits})?)"
    temperature, humidity = (
        f"CASE WHEN regexp_full_match({token}, '{float_pattern}') THEN try_cast(replace({token}, '_', '') AS DOUBLE) END"
        for token in ("tokens[1]", "tokens[2]")
    )
    return rf"""
        WITH split AS (
            SELECT * REPLACE ({_parse_timestamp("sent_time")} AS sent_time),
                   regexp_extract_all(try(decode(unhex(mqtt_msg))), '[^\x09-\x0D\x1C-\x20]+') AS tokens
            FROM ({envelopes})),
        parsed AS (SELECT *, {temperature} AS temperature, {humidity} AS humidity FROM split)
        SELECT *, CASE
            WHEN NOT readable THEN 'bad_json'
            WHEN mqtt_msg IS NULL THEN 'missing_payload'
            WHEN NOT regexp_full_match(mqtt_msg, '([0-9a-fA-F]{{2}})*') THEN 'bad_hex'
            WHEN NOT regexp_full_match(mqtt_msg, '([0-7].)*') THEN 'not_ascii'
            WHEN len(tokens) <> 2 THEN 'token_count'
            WHEN temperature IS NULL OR humidity IS NULL THEN 'bad_number'
            WHEN machine_id IS NULL OR length(machine_id) > 255 THEN 'bad_machine'
            WHEN sent_time IS NULL THEN 'bad_time' END AS reject_reason
        FROM parsed"""


VALIDATED_MESSAGES = validated_envelopes(ENVELOPES)

VALID_MESSAGES = f"SELECT *, message_id AS id FROM ({VALIDATED_MESSAGES}) WHERE reject_reason IS NULL"


def label(name: str) -> str:
    """Build an expression for a label's value, defaulting to an empty string."""
    return (
        f"coalesce(list_filter(labels, lambda pair: pair.name = '{name}')[1].value, '')"
    )


NAMED_SAMPLES = """
    SELECT *, list_sort(label_set) AS labels,
           coalesce(array_to_string([p.name || '=' || p.value FOR p IN list_sort(label_set)], ','), '') AS series
    FROM metric_samples"""

POINTS = f"""
    WITH points AS (
        SELECT metric_name, series, labels, sample_time, max(sample_value) AS value
        FROM ({NAMED_SAMPLES}) WHERE isfinite(sample_value) GROUP BY ALL),
    linked AS (
        SELECT *, lag(value) OVER w AS earlier, lag(sample_time) OVER w AS earlier_time
        FROM points WINDOW w AS (PARTITION BY metric_name, series ORDER BY sample_time))
    SELECT *, CASE WHEN earlier IS NULL THEN 0 WHEN value < earlier THEN value ELSE value - earlier END AS gain,
           suffix(metric_name, '_total') OR suffix(metric_name, '_offset') AS is_counter
    FROM linked"""


def _align_to_grid(condition: str, step: int, lookback: int) -> str:
    start = f"time_bucket(INTERVAL {step} SECOND, sample_time)"
    end = f"sample_time + INTERVAL {lookback} SECOND"
    return f"""
        FROM (
            SELECT *, unnest(generate_series({start}, {end}, INTERVAL {step} SECOND)) AS time
            FROM ({POINTS}) WHERE {condition})
        WHERE sample_time <= time AND sample_time > time - INTERVAL {lookback} SECOND"""


def gauges(condition: str) -> str:
    """Build a query for the latest value of each series matching `condition`, evaluated every 15 seconds."""
    return f"""
        SELECT series, labels, time, arg_max(value, sample_time) AS value
        {_align_to_grid(condition, 15, 300)} GROUP BY ALL"""


def rates(condition: str, step: int = 15) -> str:
    """Build a query for the one-minute rate of each series matching `condition`, evaluated every `step` seconds."""
    return f"""
        WITH windows AS (
            SELECT metric_name, series, labels, time, list(value ORDER BY sample_time) AS v, count(*) - 1 AS gaps,
                   epoch_us(max(sample_time)) - epoch_us(min(sample_time)) AS span,
                   epoch_us(min(sample_time)) - epoch_us(time) + 60000000 AS head,
                   epoch_us(time) - epoch_us(max(sample_time)) AS tail
            {_align_to_grid(condition, step, 60)} GROUP BY metric_name, series, labels, time HAVING count(*) >= 2),
        extended AS (
            SELECT *,
                   list_sum([if(v[i + 1] < v[i], v[i + 1], v[i + 1] - v[i]) FOR i IN range(1, gaps + 1)]) AS increase,
                   if(head * gaps >= 1.1 * span, span / gaps / 2, head) AS at_start,
                   if(tail * gaps >= 1.1 * span, span / gaps / 2, tail) AS at_end
            FROM windows)
        SELECT metric_name, series, labels, time,
               increase / span / 60 * (span + at_end
                   + if(increase > 0 AND v[1] >= 0, least(at_start, span * v[1] / increase), at_start)) AS rate
        FROM extended"""
