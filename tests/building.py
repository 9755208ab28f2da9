"""Helpers for building small test inputs."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fenceline.settings import BATCH_BYTES_SETTING, SLICE_ROWS_SETTING

START = datetime(2025, 3, 5)

SMALL_SLICES = {
    SLICE_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def micro_batch_settings(max_rows: int) -> dict[str, str]:
    """Return settings that limit each micro-batch to a single file of at most `max_rows` rows."""
    return {
        BATCH_BYTES_SETTING: "1",
        "spark.sql.files.maxRecordsPerFile": str(max_rows),
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings. They are unset on exit, so previous values are not restored."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after the start of the test day."""
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the given schema from row tuples."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame with the given schema from row tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def encode_payload(text: str) -> str:
    """Encode `text` as a hex payload."""
    return text.encode().hex()


def make_message(
    message_id: int,
    machine_id: str,
    payload: str,
    logged_at: datetime,
    sent: datetime | None = None,
) -> tuple:
    """Build a message row with the given payload, keyed by `machine_id`."""
    envelope = {
        "machine_id": machine_id,
        "mqtt_msg": encode_payload(payload),
        "sent_time": (sent or logged_at).isoformat(),
    }
    return (
        message_id,
        message_id % 4,
        machine_id.encode(),
        json.dumps(envelope).encode(),
        logged_at,
    )


def anomaly(
    anomaly_id: int,
    machine_id: str | None,
    timestamp: datetime | None,
    method: str | None = "quantile",
) -> tuple:
    """Build a log entry for a temperature anomaly with zero detection latency."""
    return anomaly_id, machine_id, 99.0, 50.0, timestamp, True, False, method, timestamp


def sample(
    metric_name: str, sample_time: datetime, value: float, **labels: str
) -> tuple:
    """Build a metric sample row."""
    return (
        metric_name,
        [{"name": name, "value": label_value} for name, label_value in labels.items()],
        sample_time,
        float(value),
    )
