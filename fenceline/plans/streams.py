"""Replay stored tables through the streaming jobs. Each query returns the final contents of the job's output tables."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fenceline.functions.times import HOUR, time_lit
from fenceline.jobs.cold_start import start_from_capture
from fenceline.jobs.load import load_readings, new_store
from fenceline.jobs.refresh import (
    latest_run_time,
    refresh_ranges,
    stage_ranges,
    upsert_ranges,
)
from fenceline.operators.ranges import QUANTILE, REFRESH_PERIOD, fit_ranges
from fenceline.operators.scoring import Scope
from fenceline.plans.defaults import NEXT_NOON
from fenceline.reports.messages import summarise_consumer_output
from fenceline.reports.panels import PANEL_SPAN
from fenceline.sources.dataset import (
    read_anomalies,
    read_frames,
    read_messages,
    read_ranges,
    read_readings,
    read_samples,
)
from fenceline.sources.store import Store, outbox_table
from fenceline.sources.topics import TOPIC_ORDER, FolderTopic
from fenceline.sources.workspace import create_workspace
from fenceline.streaming.consumer import Consumer, ConsumerSettings
from fenceline.streaming.incidents import IncidentTracker
from fenceline.streaming.lag import LagMonitor
from fenceline.streaming.matches import DetectionMatcher, union_anomalies_and_readings
from fenceline.streaming.panels import PanelChangeFeed
from fenceline.streaming.rates import CounterRates
from fenceline.streaming.replay import feed, instalments, replay
from fenceline.streaming.resends import MessageDeduplicator
from fenceline.streaming.rolling import RollingRanges
from fenceline.streaming.service import running, serve
from fenceline.streaming.silence import InactivityMonitor
from fenceline.streaming.status import MachineStatusTracker
from fenceline.streaming.throttle import AlertThrottle
from fenceline.streaming.windows import UntimelyReadings, WindowSummaries

_FLAGS = ("temp_anomaly", "hum_anomaly")
_LOGGED = (
    "message_id",
    "method",
    "machine_id",
    "temperature",
    "humidity",
    "sent_time",
    *_FLAGS,
)


def process_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume messages using one global range per method and return the anomaly log with an `alerted` flag."""
    return _read_log_with_alerts(_run_consumer(spark, data_dir, Scope.GLOBAL)).select(
        *_LOGGED, "alerted"
    )


def process_stream_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume messages using per-machine ranges and summarise the output for each machine."""
    store = _run_consumer(spark, data_dir, Scope.MACHINE)
    return summarise_consumer_output(
        store.readings.read(), store.anomalies.read(), store.outbox.read()
    )


def capture_to_alerts(
    spark: SparkSession, data_dir: str, first_fit: datetime = NEXT_NOON
) -> DataFrame:
    """Ingest a packet capture into an empty store, fit ranges at `first_fit` and return the resulting alerts."""
    workspace = create_workspace(spark, "cold_start")
    store = Store(workspace / "store")
    start_from_capture(read_frames(spark, data_dir), store, workspace, first_fit)
    return store.outbox.read().select("machine_id", "method", "sent_time")


def live_detection_service(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    period: timedelta = REFRESH_PERIOD,
) -> DataFrame:
    """Run the live service with noise injection and wall-clock alert cooldowns, and return its anomaly log.

    The store is preloaded with historical readings. While the consumer runs, ranges are refitted on both historical
    and new readings every `period` of wall-clock time, as of the latest stored message.
    """
    store = new_store(read_ranges(spark, data_dir))
    load_readings(store, read_readings(spark, data_dir))
    workspace = create_workspace(spark, "service")
    messages = read_messages(spark, data_dir)
    if first_logged_at := messages.agg(F.min("logged_at")).first()[0]:
        refresh_ranges(store, latest_run_time(first_logged_at), open_end=True)
    consumer = Consumer(
        store,
        workspace / "consumer",
        ConsumerSettings(noise_seed=seed, wall_clock=True),
    )
    serve(
        consumer,
        feed(messages, TOPIC_ORDER, workspace / "topic"),
        None,
        period,
        consumer.position,
        retries=0,
    )
    return _read_log_with_alerts(store).select(*_LOGGED, "bounds_version", "alerted")


def live_dashboard_feed(
    spark: SparkSession, data_dir: str, span: timedelta = PANEL_SPAN
) -> DataFrame:
    """Return the change feed for per-machine panels that show the trailing `span` and refresh every ten seconds."""
    job = PanelChangeFeed(
        create_workspace(spark, "panels"), lambda: read_ranges(spark, data_dir), span
    )
    replay(read_messages(spark, data_dir), TOPIC_ORDER, job)
    return job.changes.read()


def stream_live_bounds(
    spark: SparkSession, data_dir: str, refresh_at: datetime = NEXT_NOON
) -> DataFrame:
    """Detect anomalies, refitting the quantile ranges at `refresh_at` without restarting the consumer."""
    store = new_store(read_ranges(spark, data_dir))
    workspace = create_workspace(spark, "live_bounds")
    topic = FolderTopic(workspace / "topic").create()
    messages = read_messages(spark, data_dir)
    is_before_refresh = col("logged_at") < time_lit(refresh_at)
    consumer = Consumer(
        store, workspace / "consumer", ConsumerSettings(methods=(QUANTILE,))
    )
    with running(consumer, topic.stream()) as query:
        topic.append(messages.filter(is_before_refresh), "before-refresh")
        query.processAllAvailable()
        new_ranges = fit_ranges(store.readings.read(), exact=True).filter(
            col("method") == QUANTILE
        )
        upsert_ranges(
            store, stage_ranges(store, new_ranges, refresh_at), store.ranges.version()
        )
        topic.append(messages.filter(~is_before_refresh), "after-refresh")
        query.processAllAvailable()
    return store.anomalies.read().select(
        "message_id", "machine_id", "bounds_version", *_FLAGS
    )


def stream_throttle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle the anomaly stream to one alert an hour per machine and method, preserving state across a restart."""
    workspace = create_workspace(spark, "throttle")
    job = AlertThrottle(outbox_table(workspace / "alert_outbox"), workspace)
    replay(read_anomalies(spark, data_dir), ["created_at", "id"], job)
    return job.outbox.read().select("id", "machine_id", "method", "created_at")


def stream_rolling_bounds(
    spark: SparkSession, data_dir: str, step: timedelta = HOUR
) -> DataFrame:
    """Maintain ranges over a one-day sliding window of readings, updating them when late data arrives."""
    job = RollingRanges(create_workspace(spark, "rolling"), step)
    replay(read_readings(spark, data_dir), ["id"], job)
    return job.ranges.read()


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent messages and return the contents of the output topic."""
    workspace = create_workspace(spark, "resends")
    job = MessageDeduplicator(FolderTopic(workspace / "clean"), workspace)
    replay(read_messages(spark, data_dir), TOPIC_ORDER, job)
    return job.clean.read().select("message_id", "partition_no", "logged_at")


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute window aggregates per machine. Readings with over an hour of clock skew go to a side table."""
    job = WindowSummaries(create_workspace(spark, "windows"))
    replay(
        read_messages(spark, data_dir),
        TOPIC_ORDER,
        job,
        UntimelyReadings(job.folder / "side"),
    )
    return job.summaries.read()


def stream_silent_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity notices for machines that sent no messages for more than 30 minutes."""
    job = InactivityMonitor(create_workspace(spark, "silence"))
    replay(read_messages(spark, data_dir), TOPIC_ORDER, job)
    return job.notices.read()


def stream_anomaly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the anomaly stream into incidents using a 15-minute session gap."""
    job = IncidentTracker(create_workspace(spark, "incidents"))
    replay(read_anomalies(spark, data_dir), ["created_at", "id"], job)
    return job.incidents.read()


def stream_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each machine's latest reading and whether it is in range."""
    job = MachineStatusTracker(
        create_workspace(spark, "status"), lambda: read_ranges(spark, data_dir)
    )
    replay(read_messages(spark, data_dir), TOPIC_ORDER, job)
    return job.board.read()


def stream_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each anomaly to its reading across two unsynchronised streams and compute the detection latency."""
    job = DetectionMatcher(create_workspace(spark, "matches"))
    sources = {
        "anomalies": read_anomalies(spark, data_dir),
        "readings": read_readings(spark, data_dir),
    }
    for index, batches in enumerate(
        zip(*(instalments(df, "id") for df in sources.values()), strict=True)
    ):
        streams = (
            feed(batch, ["id"], job.folder / name, f"part-{index}")
            for name, batch in zip(sources, batches)
        )
        job.catch_up(union_anomalies_and_readings(*streams))
    return job.matches.read()


def stream_counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute one-minute rates for every counter in the metric sample stream."""
    job = CounterRates(create_workspace(spark, "rates"))
    replay(read_samples(spark, data_dir), ["sample_time"], job)
    return job.rates.read()


def stream_lag_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of sustained consumer lag, which delays anomaly detection."""
    job = LagMonitor(create_workspace(spark, "lag"))
    replay(read_samples(spark, data_dir), ["sample_time"], job)
    return job.backlogs.read()


def _run_consumer(spark: SparkSession, data_dir: str, scope: Scope) -> Store:
    store = new_store(read_ranges(spark, data_dir))
    consumer = Consumer(
        store, create_workspace(spark, "consumer"), ConsumerSettings(scope=scope)
    )
    consumer.catch_up(
        feed(read_messages(spark, data_dir), TOPIC_ORDER, consumer.folder / "topic")
    )
    return store


def _read_log_with_alerts(store: Store) -> DataFrame:
    alerts = store.outbox.read().select("id", lit(True).alias("alerted"))
    return store.anomalies.read().join(alerts, "id", "left").fillna({"alerted": False})
