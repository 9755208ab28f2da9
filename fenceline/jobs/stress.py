"""Consumer load test: replay a capture at full speed, verify exactly-once delivery and measure throughput."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fenceline.functions.times import seconds_between, time_lit, utc_now
from fenceline.jobs.publish import publish_export
from fenceline.operators.decoding import validate_messages
from fenceline.sources.files import Folder
from fenceline.sources.store import Store
from fenceline.sources.topics import FolderTopic
from fenceline.streaming.consumer import Consumer


class DeliveryError(RuntimeError):
    """Raised when a published message is missing from the store or duplicated in it."""


def run_load_test(
    capture_path: str, machines: Sequence[str], workspace: Folder
) -> DataFrame:
    """Replay the capture once per machine in `machines` through a topic and consumer in an empty `workspace`.

    Return one row per machine and `outcome` (`stored` or a reject reason), with the number of `messages` written, the
    first send and last write times, and the throughput in `per_second`.
    """
    if workspace.names(""):
        raise ValueError(
            f"A load test needs a folder of its own, and {workspace.path} is in use."
        )
    topic = FolderTopic(workspace / "topic").create()
    store = Store(workspace / "store")
    publish_export(workspace.spark, capture_path, topic, machines)
    Consumer(store, workspace / "consumer").catch_up(topic.stream())
    end_time = time_lit(utc_now())

    columns = ("message_id", "machine_id", "sent_time")
    quarantined = validate_messages(
        store.quarantine.read().withColumnRenamed("reject_reason", "outcome")
    )
    stored = store.readings.read().withColumn("outcome", lit("stored"))
    written = stored.select(*columns, "outcome").union(
        quarantined.select(*columns, "outcome")
    )
    _check_delivery(topic.read(), written)
    return (
        written.groupBy("machine_id", "outcome")
        .agg(
            count("*").alias("messages"),
            F.min("sent_time").alias("first_sent"),
            end_time.alias("last_written"),
        )
        .withColumn(
            "per_second",
            col("messages") / seconds_between("first_sent", "last_written"),
        )
    )


def _check_delivery(published: DataFrame, written: DataFrame) -> None:
    deltas = written.select("message_id", lit(1).alias("copies")).union(
        published.select("message_id", lit(-1))
    )
    mismatch = (
        deltas.groupBy("message_id")
        .agg(F.sum("copies").alias("surplus"))
        .filter("surplus != 0")
        .first()
    )
    if mismatch is not None:
        raise DeliveryError(
            f"Message {mismatch.message_id} was {'doubled' if mismatch.surplus > 0 else 'lost'}."
        )
