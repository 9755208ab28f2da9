"""Message reports: envelope fields, data quality, topic throughput, broker latency and consumer output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    mode,
    octet_length,
    struct,
    try_validate_utf8,
    when,
)

from fenceline.functions.measures import both_measures_finite
from fenceline.functions.times import HOUR, MINUTE, SECOND, floor_time, seconds_between
from fenceline.operators.decoding import decode, validate_messages, parse_envelopes
from fenceline.operators.percentiles import OVERVIEW_ACCURACY, approximate_percentiles
from fenceline.operators.ranges import IQR, QUANTILE


def extract_envelope_fields(messages: DataFrame) -> DataFrame:
    """Return each message's `form` (full, short or unreadable), raw fields and whether its key matches `machine_id`."""
    form = when(col("envelope").isNull(), "unreadable").when(
        col("envelope.topic").isNull(), "short"
    )
    return parse_envelopes(messages).select(
        "message_id",
        form.otherwise("full").alias("form"),
        "envelope.*",
        (col("msg_key") == col("envelope.machine_id").cast("binary")).alias(
            "key_matches"
        ),
    )


def sender_quality(messages: DataFrame) -> DataFrame:
    """Report rejection counts, the most common reject reason and NaN or infinite readings per message key."""
    is_invalid = col("reject_reason").isNotNull()
    return (
        validate_messages(messages)
        .groupBy(try_validate_utf8("msg_key").alias("sender"))
        .agg(
            count("*").alias("messages"),
            count_if(is_invalid).alias("rejected"),
            (count_if(is_invalid) / count("*")).alias("reject_share"),
            mode("reject_reason", deterministic=True).alias("top_reason"),
            F.max(when(is_invalid, col("logged_at"))).alias("last_reject_at"),
            count_if(~is_invalid & ~both_measures_finite()).alias("non_finite"),
        )
    )


def topic_load(messages: DataFrame) -> DataFrame:
    """Compute message volume, peak messages per second and the busiest partition's share for each minute."""
    per_second = messages.groupBy(
        floor_time("logged_at", SECOND).alias("second"), "partition_no"
    ).agg(
        count("*").alias("count"),
        F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
        count_if(col("msg_key").isNull()).alias("keyless"),
    )
    # Pre-aggregation limits each minute to 60 rows per topic partition, regardless of message volume.
    totals = {
        "in_second": F.sum("count").over(Window.partitionBy("minute_start", "second")),
        "in_partition": F.sum("count").over(
            Window.partitionBy("minute_start", "partition_no")
        ),
    }
    return (
        per_second.withColumn("minute_start", floor_time("second", MINUTE))
        .repartition("minute_start")
        .withColumns(totals)
        .groupBy("minute_start")
        .agg(
            F.sum("count").alias("messages"),
            F.sum("value_bytes").alias("value_bytes"),
            F.sum("keyless").alias("keyless"),
            F.max("in_second").alias("peak_per_second"),
            min_by("partition_no", struct(-col("in_partition"), "partition_no")).alias(
                "busiest_partition"
            ),
            (F.max("in_partition") / F.sum("count")).alias("busiest_share"),
        )
    )


def broker_delay(messages: DataFrame) -> DataFrame:
    """Estimate producer-to-broker latency percentiles in seconds per hour and partition (rank error < n / 1000)."""
    delays = decode(messages).withColumn(
        "delay", seconds_between("sent_time", "logged_at")
    )
    percentiles = approximate_percentiles("delay", (0.5, 0.95, 0.99), OVERVIEW_ACCURACY)
    return delays.groupBy(
        floor_time("logged_at", HOUR).alias("hour_start"), "partition_no"
    ).agg(
        count("*").alias("messages"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(("p50_delay", "p95_delay", "p99_delay"))
        ),
        F.max("delay").alias("max_delay"),
    )


def summarise_consumer_output(
    readings: DataFrame, anomalies: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Count the readings, anomalies by method and alerts that a consumer wrote for each machine."""
    outputs = (
        readings.select("machine_id", lit(True).alias("is_reading"))
        .unionByName(anomalies.select("machine_id", "method"), allowMissingColumns=True)
        .unionByName(
            alerts.select("machine_id", col("created_at").alias("alert_at")),
            allowMissingColumns=True,
        )
    )
    return outputs.groupBy("machine_id").agg(
        count("is_reading").alias("readings"),
        count_if(col("method") == QUANTILE).alias("quantile_anomalies"),
        count_if(col("method") == IQR).alias("iqr_anomalies"),
        count("alert_at").alias("alerts"),
        F.max("alert_at").alias("last_alert_at"),
    )
