"""Tests for streaming jobs across micro-batch boundaries, failures and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from fenceline import schemas
from fenceline.functions.times import SECOND
from fenceline.jobs.load import load_ranges
from fenceline.jobs.refresh import ConcurrentRefreshError
from fenceline.operators.alerts import rebuild_cooldown_state
from fenceline.operators.rolling import rolling_ranges
from fenceline.plans.streams import live_detection_service
from fenceline.sources.store import Store, outbox_table
from fenceline.sources.tables import AppendTable
from fenceline.sources.topics import FolderTopic
from fenceline.streaming import service
from fenceline.streaming.consumer import Consumer, ConsumerSettings
from fenceline.streaming.incidents import IncidentTracker
from fenceline.streaming.job import Batch, HistoryTable, StateTable
from fenceline.streaming.matches import DetectionMatcher, union_anomalies_and_readings
from fenceline.streaming.panels import PanelChangeFeed
from fenceline.streaming.resends import MessageDeduplicator
from fenceline.streaming.rolling import RollingRanges
from fenceline.streaming.silence import InactivityMonitor
from fenceline.streaming.throttle import AlertThrottle
from fenceline.streaming.windows import UntimelyReadings, WindowSummaries
from tests.building import (
    anomaly,
    at,
    micro_batch_settings,
    make_df,
    make_message,
    sample,
    settings,
)
from tests.comparing import get_query_plan, collect_sorted_rows


class MicroBatchRunner:
    """Feeds rows to a streaming job one micro-batch at a time, restarting the job for each batch."""

    def __init__(self, job, schema):
        self.job = job
        self.table = AppendTable(job.folder / "feed", schema)
        self.batches = 0

    def send(self, *rows):
        self.table.append(
            make_df(self.job.folder.spark, self.table.layout, rows).coalesce(1),
            str(self.batches),
        )
        self.batches += 1
        self.job.catch_up(self.table.stream())

    def remembered(self):
        return self.job.memory.recall(Batch(None, self.batches, ""))


def test_consumer_recovers_from_mid_batch_crash_without_loss_or_duplicates(
    spark, folder, monkeypatch
):
    def crash(*_):
        raise RuntimeError("made-up crash")

    store = Store(folder / "store")
    load_ranges(
        store,
        make_df(
            spark, schemas.RANGES, [(1, "m", 10.0, 20.0, None, None, "quantile", at(0))]
        ),
    )
    runner = MicroBatchRunner(Consumer(store, folder / "consumer"), schemas.MESSAGES)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(StateTable, "keep", crash)
        runner.send(
            make_message(1, "m", "99 1", at(100)),
            make_message(2, "m", "15 1", at(200)),
            make_message(3, "m", "?", at(300)),
        )

    # Changing the ranges before the retry must not affect detection results that were already written.
    narrower_ranges = [
        (n, "m", 10.0, 11.0, None, None, method, at(0))
        for n, method in enumerate(("quantile", "iqr"))
    ]
    store.ranges.replace(make_df(spark, schemas.RANGES, narrower_ranges))
    runner.job = Consumer(store, folder / "consumer")
    runner.send(
        make_message(4, "m", "15 1", at(3699)),
        make_message(5, "m", "15 1", at(3700)),
        make_message(6, "new", "1 1", at(3700)),
    )

    assert collect_sorted_rows(store.readings.read().select("message_id")) == [
        (1,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]
    assert collect_sorted_rows(store.quarantine.read()) == [
        (*make_message(3, "m", "?", at(300)), "token_count")
    ]
    anomalies_df = store.anomalies.read()
    assert collect_sorted_rows(anomalies_df.select("message_id", "bounds_version")) == [
        (1, 1),
        (4, 2),
        (4, 2),
        (5, 2),
        (5, 2),
    ]
    assert anomalies_df.select("id").distinct().count() == 5
    assert collect_sorted_rows(store.outbox.read().select("created_at", "method")) == [
        (at(100), "quantile"),
        (at(3699), "iqr"),
        (at(3700), "quantile"),
    ]


def test_consumer_retries_transient_write_failures(folder, monkeypatch):
    failures = iter([True, True])
    original_append = AppendTable.append

    def flaky_append(*args):
        if next(failures, False):
            raise PySparkException("made-up outage")
        return original_append(*args)

    runner = MicroBatchRunner(
        Consumer(Store(folder / "store"), folder / "consumer"), schemas.MESSAGES
    )
    runner.table.append(
        make_df(folder.spark, schemas.MESSAGES, [make_message(1, "m", "1 2", at(0))]),
        "only",
    )
    monkeypatch.setattr(AppendTable, "append", flaky_append)
    runner.job.catch_up(runner.table.stream())
    assert collect_sorted_rows(
        runner.job.store.readings.read().select("message_id")
    ) == [(1,)]


@pytest.mark.parametrize("batches", [2, 10])
def test_size_limited_batches_preserve_topic_order(spark, folder, batches):
    messages = [
        make_message(99 - n, "ab"[n % 2], "99 1", at(n // 4 * 1000)) for n in range(40)
    ]
    store = Store(folder / "store")
    topic = FolderTopic(folder / "topic")
    load_ranges(
        store,
        make_df(
            spark, schemas.RANGES, [(1, "a", 10.0, 20.0, None, None, "quantile", at(0))]
        ),
    )
    with settings(spark, micro_batch_settings(40 // batches)):
        topic.append(
            make_df(spark, schemas.MESSAGES, random.Random(1).sample(messages, 40)),
            "all",
        )
        Consumer(store, folder / "consumer").catch_up(topic.stream())
    assert len(store.outbox.folder.names("load=")) == batches
    assert collect_sorted_rows(store.readings.read().select("message_id")) == [
        (n,) for n in range(60, 100)
    ]
    assert collect_sorted_rows(
        store.outbox.read().join(store.anomalies.read(), "id").select("message_id")
    ) == [(65,), (81,), (97,)]


def test_service_ticks_once_per_period_until_query_terminates():
    class FakeStreamingQuery:
        def __init__(self):
            self.waits = []

        def awaitTermination(self, timeout):
            self.waits.append(timeout)
            return len(self.waits) == 2

    query = FakeStreamingQuery()
    assert len(list(service.tick_while_active(query, 100 * SECOND))) == 2
    assert all(0 < timeout <= 101 for timeout in query.waits)


def test_service_fails_only_when_consecutive_refresh_failures_exceed_retry_limit(
    folder, monkeypatch
):
    outcomes = iter([False, True, False, False, True])

    def flaky_refresh(*_, **__):
        if not next(outcomes):
            raise ConcurrentRefreshError("made-up overlap")

    monkeypatch.setattr(service, "refresh_ranges", flaky_refresh)
    consumer = Consumer(Store(folder / "store"), folder / "consumer")
    topic = FolderTopic(folder / "topic").create()
    with pytest.raises(ConcurrentRefreshError):
        service.serve(consumer, topic.stream(), period=SECOND / 10, retries=1)
    assert list(outcomes) == [True]
    assert not folder.spark.streams.active


def test_writes_from_different_jobs_to_shared_table_are_not_treated_as_retries(folder):
    outbox = outbox_table(folder / "outbox")
    for job_id in (1, 2):
        MicroBatchRunner(
            AlertThrottle(outbox, folder / str(job_id)), schemas.ANOMALIES
        ).send(anomaly(job_id, "m", at(0)))
    assert collect_sorted_rows(outbox.read().select("id")) == [(1,), (2,)]


def test_consumer_settings_reject_unknown_methods():
    with pytest.raises(ValueError, match="zscore"):
        ConsumerSettings(methods=("zscore",))


def test_throttle_starts_from_snapshot_and_expires_state_after_one_day(spark, folder):
    job = AlertThrottle(outbox_table(folder / "outbox"), folder)
    job.memory.seed(
        rebuild_cooldown_state(
            make_df(spark, schemas.ANOMALIES, [anomaly(1, "a", at(100))]), at(200)
        )
    )
    runner = MicroBatchRunner(job, schemas.ANOMALIES)
    runner.send(anomaly(2, "a", at(1900)), anomaly(3, "b", at(1900)))
    runner.send(anomaly(4, None, at(2000)))
    runner.send(anomaly(5, "c", at(1900 + 86_400)))
    assert collect_sorted_rows(job.outbox.read().select("id")) == [(3,), (5,)]
    assert collect_sorted_rows(runner.remembered().select("machine_id")) == [
        ("b",),
        ("c",),
    ]
    retained_versions = sorted(
        path.name for path in Path(folder.path, "last_alerts").iterdir()
    )
    assert retained_versions == ["version=0", "version=2", "version=3"]


def test_missing_state_raises_instead_of_resetting(folder):
    with pytest.raises(FileNotFoundError):
        StateTable(folder, schemas.LAST_ALERTS).recall(Batch(None, 3, ""))


def test_single_row_batch_reads_history_only_for_its_machine(spark, folder):
    history = HistoryTable(
        folder, schemas.READINGS, "machine_id", "sent_time", reach=86_400 * SECOND
    )
    history.add(
        Batch(
            make_df(
                spark,
                schemas.READINGS,
                [(n, f"m{n % 50}", 0, 0, at(n)) for n in range(5000)],
            ),
            0,
            "a",
        )
    )
    _, history_df = history.add(
        Batch(make_df(spark, schemas.READINGS, [(5000, "m7", 0, 0, at(9000))]), 1, "b")
    )
    assert collect_sorted_rows(history_df.groupBy("machine_id").count()) == [
        ("m7", 101)
    ]
    assert "EqualTo(bucket," in get_query_plan(history_df, "formatted")


def test_panel_tracks_stream_time_when_refresh_interval_spans_batches(spark, folder):
    ranges = [
        (n, "other", 10.0, 20.0, None, None, method, at(0))
        for n, method in enumerate(("quantile", "iqr"))
    ]
    runner = MicroBatchRunner(
        PanelChangeFeed(folder, lambda: make_df(spark, schemas.RANGES, ranges)),
        schemas.MESSAGES,
    )
    runner.send(
        make_message(1, "m", "15 1", at(1)),
        make_message(2, "m", "16 2", at(2), sent=at(100)),
    )
    runner.send(
        make_message(3, "m", "99 3", at(10), sent=at(-290)),
        make_message(4, "m", "99 4", at(10), sent=at(-291)),
    )
    runner.send(
        make_message(5, "n", "?", at(401)),
        make_message(6, "n", "1 1", at(401), sent=at(411)),
    )
    assert collect_sorted_rows(runner.job.changes.read()) == [
        ("m", at(10), 2, 2, 0, 15, 1),
        ("m", at(20), 1, 0, 0, 15, 1),
        ("m", at(100), 2, 0, 0, 16, 2),
        ("m", at(310), 1, 0, 0, 16, 2),
        ("m", at(410), 0, 0, 0, None, None),
    ]


def test_open_incident_is_updated_in_place(folder):
    runner = MicroBatchRunner(IncidentTracker(folder), schemas.ANOMALIES)
    runner.send(anomaly(1, "a", at(0)), anomaly(2, "b", at(900)))
    runner.send(anomaly(3, "a", at(900), "iqr"), anomaly(4, "a", at(1800.000001)))
    assert collect_sorted_rows(runner.job.incidents.read()) == [
        ("a", at(0), at(900), 2, 1, True, False),
        ("a", at(1800.000001), at(1800.000001), 1, 0, True, False),
        ("b", at(900), at(900), 1, 0, True, False),
    ]
    assert runner.remembered().count() == 1


def test_inactivity_notice_opens_on_timeout_and_closes_when_machine_resumes(folder):
    runner = MicroBatchRunner(InactivityMonitor(folder), schemas.MESSAGES)
    runner.send(make_message(1, "a", "1 2", at(0)), (2, 0, None, None, at(1800)))
    assert runner.job.notices.read().isEmpty()
    runner.send((3, 0, None, None, at(1801)))
    assert collect_sorted_rows(runner.job.notices.read()) == [("a", at(0), None)]
    runner.send(make_message(4, "a", "?", at(5000)))
    assert collect_sorted_rows(runner.job.notices.read()) == [("a", at(0), at(5000))]


def test_dropped_duplicate_resets_deduplication_window(folder):
    def make_raw_message(message_id, seconds, value=b"same"):
        return message_id, 0, None, value, at(seconds)

    runner = MicroBatchRunner(
        MessageDeduplicator(FolderTopic(folder / "clean"), folder), schemas.MESSAGES
    )
    runner.send(
        make_raw_message(1, 0), make_raw_message(2, 0, None), make_raw_message(3, 3600)
    )
    runner.send(
        make_raw_message(4, 3600),
        make_raw_message(5, 3600, b""),
        make_raw_message(6, 3600, None),
        make_raw_message(7, 7200),
        make_raw_message(8, 10_801),
    )
    assert collect_sorted_rows(runner.job.clean.read()) == [
        make_raw_message(1, 0),
        make_raw_message(2, 0, None),
        make_raw_message(5, 3600, b""),
        make_raw_message(8, 10_801),
    ]
    assert runner.remembered().count() == 1


def test_watermark_does_not_drop_on_time_readings(folder):
    batches = [
        [
            make_message(1, "m", "1 2", at(0), sent=at(3600)),
            make_message(2, "m", "1 2", at(0), sent=at(10**8)),
        ],
        [
            make_message(3, "m", "3 nan", at(0), sent=at(-3600)),
            make_message(4, "m", "1 2", at(0), sent=at(-3601)),
        ],
    ]
    summary_job = WindowSummaries(folder / "summaries")
    side_output_job = UntimelyReadings(folder / "side")
    for runner in (
        MicroBatchRunner(summary_job, schemas.MESSAGES),
        MicroBatchRunner(side_output_job, schemas.MESSAGES),
    ):
        for batch in batches:
            runner.send(*batch)
    assert collect_sorted_rows(summary_job.summaries.read()) == [
        ("m", at(-3600), 1, 3, 3, None, None),
        ("m", at(3600), 1, 1, 1, 2, 2),
    ]
    assert collect_sorted_rows(
        side_output_job.untimely.read().select("message_id")
    ) == [(2,), (4,)]


def test_anomalies_match_readings_regardless_of_arrival_order(spark, folder):
    def make_input_df(anomalies=(), reading_ids=()):
        readings_df = make_df(
            spark,
            schemas.READINGS,
            [(reading_id, "m", 0.0, 0.0, at(0)) for reading_id in reading_ids],
        )
        return union_anomalies_and_readings(
            make_df(spark, schemas.ANOMALIES, anomalies), readings_df
        )

    runner = MicroBatchRunner(DetectionMatcher(folder), make_input_df().schema)
    runner.send(*make_input_df(anomalies=[anomaly(1, "m", at(0))]).collect())
    assert runner.job.matches.read().isEmpty()
    runner.send(*make_input_df(reading_ids=[8, 7]).collect())
    runner.send(*make_input_df(anomalies=[anomaly(2, "m", at(0))]).collect())
    assert collect_sorted_rows(runner.job.matches.read()) == [
        (1, 7, 2, 0.0),
        (2, 7, 2, 0.0),
    ]


def test_late_data_does_not_widen_refit_window_for_other_machines(
    spark, folder, monkeypatch
):
    reading_ids_per_fit = []

    def spy_rolling_ranges(readings_df, *args):
        reading_ids_per_fit.append(sorted(row.id for row in readings_df.collect()))
        return rolling_ranges(readings_df, *args)

    def process_batch(batch_id, *readings):
        rows = [
            (row_id, machine_id, 20.0, 50.0, at(hours * 3600))
            for row_id, machine_id, hours in readings
        ]
        job.process(
            Batch(make_df(spark, schemas.READINGS, rows), batch_id, f"batch-{batch_id}")
        )

    monkeypatch.setattr(
        "fenceline.streaming.rolling.rolling_ranges", spy_rolling_ranges
    )
    job = RollingRanges(folder)
    process_batch(0, (1, "prompt", 0), (2, "prompt", 71), (3, "late", 0))
    process_batch(1, (4, "prompt", 72), (5, "late", 1))
    assert reading_ids_per_fit == [[1, 2, 3], [2, 3, 4, 5]]
