"""Decode raw messages into readings, and encode captured frames and readings as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, length, lit, nullif, size, when

from fenceline import schemas
from fenceline.functions import wire
from fenceline.functions.measures import MEASURE_NAMES, noise_factor
from fenceline.functions.times import format_iso, format_seconds, parse_time
from fenceline.operators.reshape import compute_once

# The MQTT topic for sensor readings, and the placeholder for a missing payload.
SENSOR_TOPIC = "Temperature_and_Humidity"
MISSING_PAYLOAD = "null"

MAX_MACHINE_ID_LENGTH = 255
NOISE_AMPLITUDE = 0.01

# This bit prevents message-derived ids from colliding with the sequential ids of historical data.
_MESSAGE_ID_BIT = 1 << 60


def parse_envelopes(messages: DataFrame) -> DataFrame:
    """Add `envelope`, a struct of the message's fields as unvalidated strings, or null if parsing fails."""
    return compute_once(messages, envelope=wire.parse_envelope("msg_value"))


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the reading fields that can be decoded from each message, and a `reject_reason` for invalid messages.

    Malformed content never raises an error, so one bad message cannot fail a job.
    """
    payload = col("envelope.mqtt_msg")
    text = col("_text")
    decoded = (
        parse_envelopes(messages)
        .withColumn("_text", wire.payload_text(payload))
        .withColumn("_tokens", wire.split_tokens(text))
        .transform(
            compute_once,
            machine_id=col("envelope.machine_id"),
            temperature=wire.parse_number(get("_tokens", 0)),
            humidity=wire.parse_number(get("_tokens", 1)),
            sent_time=parse_time("envelope.sent_time"),
            _payload_fault=when(text.isNull(), "bad_hex")
            .when(~wire.is_ascii(text), "not_ascii")
            .when(size("_tokens") != 2, "token_count"),
        )
    )
    reason = (
        when(col("envelope").isNull(), "bad_json")
        .when(payload.isNull(), "missing_payload")
        .when(col("_payload_fault").isNotNull(), col("_payload_fault"))
        .when(col("temperature").isNull() | col("humidity").isNull(), "bad_number")
        .when(
            col("machine_id").isNull() | (length("machine_id") > MAX_MACHINE_ID_LENGTH),
            "bad_machine",
        )
        .when(col("sent_time").isNull(), "bad_time")
    )
    return decoded.withColumn("reject_reason", reason).drop(
        "_text", "_tokens", "_payload_fault"
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return valid messages as readings, each with a row `id` and its source message's id, partition and timestamp."""
    return validated.filter(col("reject_reason").isNull()).select(
        col("message_id").bitwiseXOR(_MESSAGE_ID_BIT).alias("id"),
        "machine_id",
        *MEASURE_NAMES,
        "sent_time",
        "message_id",
        "partition_no",
        "logged_at",
    )


def rejected(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, unchanged and with their `reject_reason`."""
    return validated.filter(col("reject_reason").isNotNull()).select(
        *schemas.QUARANTINE.names
    )


def decode(messages: DataFrame) -> DataFrame:
    """Decode a batch or stream of messages into readings, dropping invalid messages."""
    return accepted(validate_messages(messages))


def add_noise(
    readings: DataFrame, seed: int, amplitude: float = NOISE_AMPLITUDE
) -> DataFrame:
    """Multiply each measure by its own uniform factor around 1, which depends only on seed, id and measure."""
    return readings.withColumns(
        {
            name: col(name) * noise_factor("id", name, seed, amplitude)
            for name in MEASURE_NAMES
        }
    )


def capture_to_messages(
    frames: DataFrame, *extra_cols: Column, topic: str = SENSOR_TOPIC
) -> DataFrame:
    """Convert each captured frame on `topic` to a message keyed by machine id. Payloads are not validated."""
    machine_id = nullif(col("src_host"), lit(""))
    value = wire.encode_envelope(
        machine_id.alias("machine_id"),
        col("mqtt_topic").alias("topic"),
        coalesce(nullif(col("mqtt_msg"), lit("")), lit(MISSING_PAYLOAD)).alias(
            "mqtt_msg"
        ),
        format_iso("sent_time").alias("sent_time"),
    )
    topic_frames = frames.filter(col("mqtt_topic") == topic).withColumn(
        "sent_time", parse_time("frame_time")
    )
    return topic_frames.select(
        machine_id.cast("binary").alias("msg_key"),
        value.alias("msg_value"),
        *extra_cols,
    )


def readings_to_messages(readings: DataFrame) -> DataFrame:
    """Encode each complete reading as a minimal message with a null key, using the reading's id as `message_id`."""
    value = wire.encode_envelope(
        "machine_id",
        wire.encode_payload(*MEASURE_NAMES).alias("mqtt_msg"),
        format_seconds("sent_time").alias("sent_time"),
    )
    is_complete = (
        col("temperature").isNotNull()
        & col("humidity").isNotNull()
        & col("sent_time").isNotNull()
    )
    return readings.filter(is_complete).select(
        col("id").alias("message_id"),
        lit(None).cast("binary").alias("msg_key"),
        value.alias("msg_value"),
    )
