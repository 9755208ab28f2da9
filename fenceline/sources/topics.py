"""Kafka and file-backed message topics. Both return rows with the `schemas.MESSAGES` schema."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    unix_micros,
)

from fenceline import schemas
from fenceline.functions.times import from_micros, time_lit, utc_now
from fenceline.settings import get_batch_bytes
from fenceline.sources.files import Folder
from fenceline.sources.tables import OrderedTable
from fenceline.sources.workspace import CHECKPOINT_SETTING

# Sort columns that define a topic's delivery order.
TOPIC_ORDER = ("logged_at", "message_id")

_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 1 << 16
_FOLDER_PARTITIONS = 16
# Approximate on-disk size of one message. Kafka limits batches by message count rather than bytes.
_MESSAGE_BYTES = 64


class Topic(Protocol):
    """An append-only sequence of keyed messages."""

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Publish the `msg_key` and `msg_value` columns of `df` under `load_id`."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset in bounded micro-batches."""

    def ledger(self) -> Folder:
        """Return a persistent directory where publishers can record what they have sent."""


class FolderTopic:
    """A topic backed by Parquet files. Publishing is idempotent per load ID."""

    def __init__(self, folder: Folder) -> None:
        self._log = OrderedTable(folder, schemas.MESSAGES)

    def create(self) -> "FolderTopic":
        """Create the topic if it does not exist, so consumers can subscribe before the first message."""
        self._log.folder.create()
        return self

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Publish `df`, generating the message ID, partition and timestamp columns if they are missing."""
        if sort_columns := [name for name in TOPIC_ORDER if name in df.columns]:
            df = df.orderBy(*sort_columns)
        if "message_id" not in df.columns:
            start_id = (
                self.read().agg(coalesce(F.max("message_id") + 1, lit(0))).scalar()
            )
            df = df.withColumn("message_id", start_id + monotonically_increasing_id())
        if "partition_no" not in df.columns:
            partition_key = coalesce("msg_key", "msg_value")
            df = df.withColumn(
                "partition_no", pmod(F.hash(partition_key), lit(_FOLDER_PARTITIONS))
            )
        if "logged_at" not in df.columns:
            df = df.withColumn("logged_at", time_lit(utc_now()))
        return self._log.append(df, load_id)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self._log.read()

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""
        return self._log.stream()

    def ledger(self) -> Folder:
        """Return the publish log directory, which is inside the topic but hidden from its readers."""
        return self._log.folder / "_published"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector and forwards `options`, such as rate limits, to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Publish `df` at least once. Kafka does not track `load_id`; `streaming.resends` removes duplicates."""
        options = {
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            **self._connection(),
        }
        records_df = df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records_df.write.format("kafka").options(**options).save()
        return True

    def read(self) -> DataFrame:
        """Read all messages still retained by the brokers."""
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(self) -> DataFrame:
        """Stream messages from the earliest offset."""
        options = {
            "maxOffsetsPerTrigger": max(
                1, get_batch_bytes(self.spark) // _MESSAGE_BYTES
            ),
            **self._subscription(),
        }
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def ledger(self) -> Folder:
        """Return this topic's publish log directory under the shared checkpoint root."""
        checkpoint_root = self.spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_root:
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that can keep the record of published files."
            )
        cluster_hash = hashlib.sha256(self.servers.encode()).hexdigest()[:16]
        return (
            Folder(self.spark, checkpoint_root)
            / f"published-{self.name}-{cluster_hash}"
        )

    def _subscription(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            # A high-volume machine skews one topic partition. This splits it across several tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema, combining offset and partition into an ID unique within the topic."""
    return records_df.select(
        (col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")).alias("message_id"),
        col("partition").alias("partition_no"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        from_micros(unix_micros("timestamp")).alias("logged_at"),
    )


def open_topic(spark: SparkSession, address: str, create: bool = False) -> Topic:
    """Open the Kafka topic at `kafka://host:port[,host:port]/name[?option=value&...]`, or a file-backed topic by path.

    Unless `create` is set, a missing directory raises an error instead of being treated as an empty topic.
    """
    if not address.startswith(_KAFKA_SCHEME):
        folder = Folder(spark, address)
        if not create and not folder.exists():
            raise FileNotFoundError(f"There is no topic at {address}.")
        return FolderTopic(folder).create()
    location, _, query_string = address.removeprefix(_KAFKA_SCHEME).partition("?")
    servers, _, name = location.partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {_KAFKA_SCHEME}host:port/topic, got {address!r}.")
    return KafkaTopic(spark, servers, name, dict(parse_qsl(query_string)))
