"""Explicit schemas for the tables that the library reads and writes. No job uses schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BYTES = BinaryType()
DOUBLE = DoubleType()
DOUBLES = ArrayType(DOUBLE)
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by a nullable field for each keyword argument."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


CAPTURE = schema(
    frame_time=TEXT,
    src_host=TEXT,
    dst_host=TEXT,
    tcp_len=TEXT,
    mqtt_topic=TEXT,
    mqtt_msg=TEXT,
    frame_info=TEXT,
)

MESSAGES = schema(
    message_id=LONG,
    partition_no=INT,
    msg_key=BYTES,
    msg_value=BYTES,
    logged_at=TIMESTAMP_NTZ,
)

ENVELOPE = schema(machine_id=TEXT, topic=TEXT, mqtt_msg=TEXT, sent_time=TEXT)

QUARANTINE = schema(MESSAGES, reject_reason=TEXT)

READINGS = schema(
    id=LONG,
    machine_id=TEXT,
    temperature=DOUBLE,
    humidity=DOUBLE,
    sent_time=TIMESTAMP_NTZ,
)

BOUNDS = schema(
    min_temp=DOUBLE, max_temp=DOUBLE, min_humidity=DOUBLE, max_humidity=DOUBLE
)

STAGED_RANGES = schema(
    schema(machine_id=TEXT), BOUNDS, method=TEXT, updated_at=TIMESTAMP_NTZ
)

RANGES = schema(schema(id=LONG), STAGED_RANGES)

ANOMALIES = schema(
    READINGS,
    temp_anomaly=BOOLEAN,
    hum_anomaly=BOOLEAN,
    method=TEXT,
    created_at=TIMESTAMP_NTZ,
)

ALERTS = schema(
    id=LONG,
    machine_id=TEXT,
    method=TEXT,
    sent_time=TIMESTAMP_NTZ,
    created_at=TIMESTAMP_NTZ,
    alert_key=TEXT,
    subject=TEXT,
    body=TEXT,
)

LAST_ALERTS = schema(
    machine_id=TEXT, method=TEXT, last_alert_id=LONG, last_alert_at=TIMESTAMP_NTZ
)

VERDICTS = schema(reading_id=LONG, is_fault=BOOLEAN)

SAMPLES = schema(
    metric_name=TEXT,
    label_set=ArrayType(schema(name=TEXT, value=TEXT)),
    sample_time=TIMESTAMP_NTZ,
    sample_value=DOUBLE,
)
