"""Publish a packet capture's sensor frames to a topic, skipping files that were already published."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from fenceline.operators.decoding import SENSOR_TOPIC, capture_to_messages
from fenceline.sources.capture import list_capture, read_capture_files
from fenceline.sources.tables import AppendTable
from fenceline.sources.topics import Topic
from fenceline.sources.workspace import materialize


def publish_export(
    spark: SparkSession, source: str, topic: Topic, machines: Sequence[str] = ()
) -> bool:
    """Publish the sensor frames in new CSV files at `source`. Return False if there was nothing to publish.

    Files are identified by path, size, modification time and any `machines` override. The topic's ledger records each
    load's file manifest before sending, and a commit marker afterwards. Uncommitted loads are retried with the same
    load id. This is idempotent for a folder topic, but may produce duplicates in Kafka.
    """
    files = list_capture(spark, source).withColumn(
        "machines", lit(json.dumps(list(machines)))
    )
    manifest = AppendTable(topic.ledger() / "files", files.schema)
    commit_markers = topic.ledger() / "receipts"
    load_ids = [name.removeprefix("load=") for name in manifest.folder.names("load=")]

    def send_and_commit(messages: DataFrame, load_id: str) -> None:
        topic.append(messages, load_id)
        (commit_markers / load_id).create()

    uncommitted_ids = set(load_ids).difference(commit_markers.names("capture-"))
    for load_id in uncommitted_ids:
        send_and_commit(_read_messages(spark, manifest.read_load(load_id)), load_id)
    new_files = materialize(files.join(manifest.read(), files.columns, "left_anti"))
    if new_files.isEmpty():
        return bool(uncommitted_ids)
    messages, load_id = _read_messages(spark, new_files), f"capture-{len(load_ids)}"
    if not manifest.append(new_files, load_id):
        raise RuntimeError(
            "Another publisher is at work on this topic. Nothing was sent."
        )
    send_and_commit(messages, load_id)
    return True


def _read_messages(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Parse the files once and range-partition their sensor frames, in order, for parallel encoding and writing."""
    file_rows = files.orderBy("path").collect()
    frames = read_capture_files(
        spark, [file.path for file in file_rows], json.loads(file_rows[0].machines)
    )
    filtered = frames.filter(col("mqtt_topic") == SENSOR_TOPIC).withColumn(
        "place", monotonically_increasing_id()
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return capture_to_messages(
        materialize(filtered)
        .repartitionByRange(num_partitions, "place")
        .sortWithinPartitions("place")
    )
