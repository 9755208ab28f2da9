"""Tests for table storage, topics, capture files and database access."""

import csv
import math
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import expr, raise_error, spark_partition_id

from fenceline import schemas
from fenceline.functions.times import DAY
from fenceline.jobs import load, refresh
from fenceline.jobs.backlog import merge_backlog
from fenceline.jobs.outbox import append_new_alerts
from fenceline.jobs.publish import publish_export
from fenceline.jobs.refresh import ConcurrentRefreshError, refresh_in_database
from fenceline.operators.decoding import SENSOR_TOPIC, parse_envelopes
from fenceline.plans import ranges
from fenceline.plans.anomalies import render_alert_outbox
from fenceline.sources import database, workspace
from fenceline.sources.dataset import read_ranges, read_readings
from fenceline.sources.store import Store, outbox_table
from fenceline.sources.tables import DatePartitionedTable, UpsertTable
from fenceline.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)
from tests.building import anomaly, at, make_df, make_message
from tests.comparing import get_query_plan, collect_sorted_rows

READING = (1, "m", 20.0, 50.0, at(0))
RANGE = (1, "m", 0.0, 1.0, 0.0, 1.0, "iqr", at(0))


def write_csv(path: Path, rows, line_terminator: str = "\n") -> str:
    with path.open("w", newline="") as file:
        csv.writer(file, lineterminator=line_terminator).writerows(rows)
    return str(path)


def corrupt(folder, day: str) -> None:
    files = list(Path(folder.path).glob(f"**/day={day}/*/*.parquet"))
    assert files
    for path in files:
        path.write_bytes(b"deliberately corrupted for the test")


def read_payloads(topic) -> list[str]:
    return [
        row.envelope.mqtt_msg
        for row in parse_envelopes(topic.read()).orderBy("message_id").collect()
    ]


def test_append_is_idempotent_and_cleans_up_on_failure(spark, folder):
    table = DatePartitionedTable(folder, schemas.READINGS, "sent_time")
    df = make_df(spark, schemas.READINGS, [READING])
    assert table.read().isEmpty()
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            df.repartition(2).withColumn("id", raise_error("made-up failure")), "first"
        )
    assert [path.name for path in Path(folder.path).rglob("*")] == ["_loads"]
    assert [table.append(df, "first"), table.append(df, "first")] == [True, False]
    assert collect_sorted_rows(table.read()) == [READING]


def test_write_once_is_noop_when_concurrent_writer_commits_first(
    spark, folder, monkeypatch
):
    original_rename = type(folder)._rename

    def rename_after_concurrent_write(staging_dir, target_dir):
        spark.range(1).write.parquet(target_dir.path)
        return original_rename(staging_dir, target_dir)

    monkeypatch.setattr(type(folder), "_rename", rename_after_concurrent_write)
    assert not folder.write_once("prize", spark.range(5))
    assert [path.name for path in Path(folder.path).iterdir()] == ["prize"]
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(folder.path).count() == 1
    )


def test_time_range_reads_prune_date_partitions(spark, folder):
    table = DatePartitionedTable(folder, schemas.READINGS, "sent_time")
    times = [at(-1), at(0), at(600), at(601), datetime(1969, 12, 31, 23, 59), None]
    df = make_df(
        spark,
        schemas.READINGS,
        [(n, "m", 0.0, 0.0, time) for n, time in enumerate(times)],
    )
    table.append(df, "all")
    assert collect_sorted_rows(
        table.read_near(df.filter("id = 1"), DAY).select("id")
    ) == [(0,), (1,), (2,), (3,)]
    corrupt(folder, "2025-03-04")
    assert collect_sorted_rows(table.read_between(at(0), at(600)).select("id")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(table.read_near(df.filter("id >= 3")).select("id")) == [
        (2,),
        (3,),
        (4,),
    ]


def test_read_near_prunes_partitions_for_multi_year_input(spark, folder):
    table = DatePartitionedTable(folder, schemas.READINGS, "sent_time")
    for day in (-2, 0, 700):
        table.append(
            make_df(
                spark, schemas.READINGS, [(day, "m", 0.0, 0.0, at(day * 86_400 + 600))]
            ),
            str(day),
        )
    multi_year_df = spark.range(120_000).select(
        expr(f"TIMESTAMP_NTZ '{at(0)}' + INTERVAL 10 MINUTES * id AS sent_time")
    )
    result_df = table.read_near(multi_year_df)
    assert (
        collect_sorted_rows(result_df.select("id")),
        len(result_df.inputFiles()),
    ) == ([(0,), (700,)], 2)


def test_retry_completes_load_after_partial_partition_move(spark, folder, monkeypatch):
    def move_one_and_crash(partition_dir, *args):
        original_move(partition_dir, *args)
        raise OSError("made-up crash")

    table = DatePartitionedTable(folder, schemas.READINGS, "sent_time")
    original_move = type(folder).move_to
    df = make_df(
        spark,
        schemas.READINGS,
        [READING, (2, "m", 0.0, 0.0, None), (3, "m", 0.0, 0.0, at(-1))],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(type(folder), "move_to", move_one_and_crash)
        table.append(df, "first")
    assert [table.has("first"), table.append(df, "first"), table.has("first")] == [
        False,
        False,
        True,
    ]
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.read_load("first"))
        == collect_sorted_rows(df)
    )


def test_upsert_table_reads_only_latest_generation(spark, folder):
    table = UpsertTable(folder, schemas.VERDICTS, ["reading_id"])
    for revision, rows in {
        0: [(1, True)],
        63: [(2, True)],
        64: [(2, False)],
        200: [],
        201: [(3, None)],
    }.items():
        table.upsert(make_df(spark, schemas.VERDICTS, rows), revision)
    assert collect_sorted_rows(table.read()) == [(1, True), (2, False), (3, None)]
    assert all("generation=3" in file for file in table.read().inputFiles())


def test_upsert_keeps_latest_revision_per_key_even_if_null(spark, folder):
    table = UpsertTable(folder, schemas.VERDICTS, ["reading_id"])
    table.upsert(make_df(spark, schemas.VERDICTS, [(1, True), (2, True)]), 9)
    table.upsert(make_df(spark, schemas.VERDICTS, [(1, None), (3, False)]), 10)
    assert collect_sorted_rows(table.read()) == [(1, None), (2, True), (3, False)]


def test_cluster_requires_shared_storage_and_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(
        RuntimeError, match="all executors can reach"
    ), database.open_database(spark):
        pass
    monkeypatch.setattr(spark.conf, "get", lambda name, default=None: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_workspace(spark, "job")
    monkeypatch.setattr(
        spark.conf, "get", lambda name, default=None: "hdfs://cluster/shared"
    )
    assert workspace.create_workspace(spark, "job").path.startswith(
        "hdfs://cluster/shared/job-"
    )


def test_store_loads_are_idempotent_and_readable_as_dataset(spark, folder):
    store = Store(folder).create()
    for _ in range(2):
        load.load_readings(store, make_df(spark, schemas.READINGS, [READING]))
        load.load_ranges(store, make_df(spark, schemas.RANGES, [RANGE]))
    store.register_views()
    assert collect_sorted_rows(read_readings(spark, folder.path)) == [READING]
    assert collect_sorted_rows(spark.sql("SELECT * FROM sensor_data")) == [
        (*READING, at(0).date())
    ]
    assert (
        collect_sorted_rows(spark.sql("SELECT * FROM anomaly_range"))
        == collect_sorted_rows(read_ranges(spark, folder.path))
        == [RANGE]
    )
    assert (
        spark.sql("SELECT * EXCEPT (day) FROM anomaly_log").schema == schemas.ANOMALIES
    )


@pytest.mark.parametrize(
    ("loader", "layout", "rows", "complaint"),
    [
        (load.load_readings, schemas.READINGS, [READING, READING], "not unique"),
        (load.load_readings, schemas.READINGS, [(1, None, 0.0, 0.0, None)], "lacks"),
        (
            load.load_anomalies,
            schemas.ANOMALIES,
            [anomaly(1, "a", None), anomaly(1, "b", None)],
            "not unique",
        ),
        (load.load_ranges, schemas.RANGES, [RANGE, (2, *RANGE[1:])], "several ranges"),
    ],
)
def test_load_rejects_constraint_violations(
    spark, folder, loader, layout, rows, complaint
):
    with pytest.raises(load.ConstraintError, match=complaint):
        loader(Store(folder), make_df(spark, layout, rows))
    assert not list(Path(folder.path).iterdir())


def test_data_without_date_partitions_is_readable_but_rejected_as_store(spark, folder):
    (folder / "sensor_data").write_once(
        "load=history", make_df(spark, schemas.READINGS, [READING])
    )
    assert collect_sorted_rows(read_readings(spark, folder.path, (at(0), at(1)))) == [
        READING
    ]
    with pytest.raises(ValueError, match="not arranged by day"):
        Store.existing(folder)


def test_merge_backlog_is_idempotent(spark, folder):
    store = Store(folder)
    load.load_readings(store, make_df(spark, schemas.READINGS, [READING]))
    late, duplicate = (
        make_message(message_id, "m", "1 2", at(90), sent=at(-60))
        for message_id in (1, 2)
    )
    already_stored = make_message(3, "m", "9 9", at(0))
    invalid = make_message(4, "m", "?", at(5))
    messages_df = make_df(
        spark, schemas.MESSAGES, [late, duplicate, already_stored, invalid]
    )
    assert collect_sorted_rows(
        merge_backlog(store, messages_df).select("message_id")
    ) == [(1,)]
    assert merge_backlog(store, messages_df).isEmpty()
    assert (
        store.readings.read().select("id").distinct().count()
        == store.readings.read().count()
        == 2
    )
    assert collect_sorted_rows(
        store.quarantine.read().select("message_id", "reject_reason")
    ) == [(4, "token_count")]
    assert list(Path(store.readings.folder.path).glob("day=2025-03-04/load-backlog-*"))


def test_outbox_deduplicates_alerts_across_incremental_runs(spark, folder):
    outbox = outbox_table(folder)
    first_anomaly = (1, "100%s", None, 50.5, None, True, False, "iqr", at(0))
    append_new_alerts(outbox, make_df(spark, schemas.ANOMALIES, [first_anomaly]))
    later_anomalies = [
        anomaly(2, "100%s", at(3599), "iqr"),
        anomaly(3, "100%s", at(3600), "iqr"),
    ]
    append_new_alerts(
        outbox, make_df(spark, schemas.ANOMALIES, [first_anomaly, *later_anomalies])
    )
    first_alert, second_alert = outbox.read().orderBy("id").collect()
    assert (first_alert.alert_key, first_alert.subject, second_alert.id) == (
        "100%s::iqr",
        "[anomaly alert] IQR - machine_id: 100%s",
        3,
    )
    assert [line.partition(": ")[2] for line in first_alert.body.splitlines()[1:]] == [
        "iqr",
        "100%s",
        "null",
        "50.5",
        "null",
    ]


def test_publish_preserves_field_values_and_is_idempotent(spark, folder, tmp_path):
    special_chars = ' a,"b"\\\n c '
    header = ["unused", "mqtt.msg", "mqtt.topic", "src_host", "frame_time"]
    rows = [
        [
            special_chars,
            special_chars,
            SENSOR_TOPIC,
            special_chars,
            "2025-03-09 02:30:00.500000",
        ],
        ["", "", SENSOR_TOPIC, "", "2025-03-09 02:30:00.000000"],
        ["", "31", SENSOR_TOPIC + " ", "m", "2025-03-09 02:30:00"],
    ]
    topic = FolderTopic(folder / "topic")
    first_path = write_csv(tmp_path / "first.csv", [header, *rows])
    assert [
        publish_export(spark, first_path, topic),
        publish_export(spark, first_path, topic),
    ] == [True, False]
    second_path = write_csv(
        tmp_path / "next.csv", [header, ["", " 31", SENSOR_TOPIC, "m ", "?"]]
    )
    assert publish_export(spark, second_path, topic)
    assert collect_sorted_rows(
        parse_envelopes(topic.read()).select("msg_key", "envelope.*")
    ) == [
        (None, None, SENSOR_TOPIC, "null", "2025-03-09T02:30:00"),
        (
            special_chars.encode(),
            special_chars,
            SENSOR_TOPIC,
            special_chars,
            "2025-03-09T02:30:00.500000",
        ),
        (b"m ", "m ", SENSOR_TOPIC, " 31", None),
    ]
    assert topic.read().select("message_id").distinct().count() == 3


@pytest.mark.parametrize("row_end", ["\n", "\r\n"])
def test_publish_preserves_quoted_newlines_with_lf_and_crlf(
    spark, folder, tmp_path, row_end
):
    payloads = ["a\r\nb", "a\nb", "a\rb", "a,\r", "plain"]
    rows = [
        ["mqtt.topic", "mqtt.msg"],
        *([SENSOR_TOPIC, payload] for payload in payloads),
    ]
    topic = FolderTopic(folder / "topic")
    publish_export(
        spark, write_csv(tmp_path / "capture.csv", rows, row_end), topic, ["m"]
    )
    assert read_payloads(topic) == payloads


def test_incremental_publish_sends_each_file_exactly_once_despite_crash(
    spark, folder, tmp_path, monkeypatch
):
    def add_file(name, *payloads):
        write_csv(
            export_dir / name,
            [
                ["mqtt.topic", "mqtt.msg"],
                *([SENSOR_TOPIC, payload] for payload in payloads),
            ],
        )

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("made-up crash")

    (export_dir := tmp_path / "export").mkdir()
    topic = FolderTopic(folder / "topic")
    original_append = FolderTopic.append
    initial_payloads = [str(n) for n in range(500)]
    add_file("first [50%] one.csv", *initial_payloads)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(FolderTopic, "append", append_and_crash)
        publish_export(spark, str(export_dir), topic, ["m"])
    assert len(topic.read().inputFiles()) > 4
    add_file("second.csv", "last")
    assert [publish_export(spark, str(export_dir), topic, ["m"]) for _ in range(2)] == [
        True,
        False,
    ]
    assert read_payloads(topic) == [*initial_payloads, "last"]


def test_publish_to_kafka_skips_already_published_files(spark, tmp_path, monkeypatch):
    sent_counts, original_get = [], spark.conf.get
    monkeypatch.setattr(
        KafkaTopic, "append", lambda _, df, load: sent_counts.append(df.count())
    )
    conf_overrides = {workspace.CHECKPOINT_SETTING: str(tmp_path / "shared")}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, *default: conf_overrides.get(name) or original_get(name, *default),
    )
    capture_path = write_csv(
        tmp_path / "capture.csv", [["mqtt.topic", "mqtt.msg"], [SENSOR_TOPIC, "31"]]
    )
    for _ in range(2):
        publish_export(
            spark, capture_path, open_topic(spark, "kafka://one:1/sensors"), ["a", "b"]
        )
    assert sent_counts == [2]


def test_publish_raises_on_missing_file_or_column(spark, folder, tmp_path):
    topic = FolderTopic(folder / "topic")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        publish_export(spark, str(tmp_path / "absent.csv"), topic)
    with pytest.raises(ValueError, match="mqtt.msg"):
        publish_export(
            spark,
            write_csv(
                tmp_path / "short.csv", [["frame_time", "src_host", "mqtt.topic"]]
            ),
            topic,
        )
    assert topic.read().isEmpty()


def test_parses_kafka_urls_and_converts_records(spark):
    assert open_topic(spark, "kafka://one:1,two:2/sensors") == KafkaTopic(
        spark, "one:1,two:2", "sensors"
    )
    assert open_topic(
        spark, "kafka://one:1/sensors?maxOffsetsPerTrigger=9"
    ).options == {"maxOffsetsPerTrigger": "9"}
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one:1")
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    timestamp = at(0).replace(tzinfo=UTC)
    messages_df = from_kafka_records(
        make_df(
            spark,
            schema,
            [(None, b"v", 0, 7, timestamp), (b"k", b"v", 1, 7, timestamp)],
        )
    )
    assert messages_df.dtypes == make_df(spark, schemas.MESSAGES, []).dtypes
    first, second = collect_sorted_rows(messages_df)
    assert first[0] < second[0]
    assert [first[1:], second[1:]] == [(0, None, b"v", at(0)), (1, b"k", b"v", at(0))]


def test_database_round_trips_recent_rows_without_duplicates(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 1)
    rows = [
        (1, "old", 1.0, 1.0, at(-1e-6)),
        (2, "é ", 0.1 + 0.2, math.nan, at(0)),
        (2**40, "É", 5e-324, 1.0, dst_gap_time),
    ]
    with database.open_database(spark) as db:
        for _ in range(2):
            db.create("readings", schemas.READINGS)
            db.append(
                "readings",
                make_df(
                    spark, schemas.READINGS, [*rows, (3, "untimed", 1.0, 1.0, None)]
                ),
            )
        recent_df = db.read("readings", schemas.READINGS, since=at(0))
        assert (
            f"""JDBCRelation((SELECT * FROM readings WHERE "sent_time" >= '{at(0)}')"""
            in get_query_plan(recent_df)
        )
        assert collect_sorted_rows(recent_df) == [
            (2, "é ", 0.1 + 0.2, None, at(0)),
            rows[2],
        ]


def test_database_timestamps_are_independent_of_jvm_timezone(spark):
    timezone_cls = spark.sparkContext._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    with database.open_database(spark) as db:
        timezone_cls.setDefault(timezone_cls.getTimeZone("Asia/Tokyo"))
        try:
            db.append(
                "readings",
                make_df(spark, schemas.READINGS, [READING, (2, "m", 1.0, 1.0, at(-1))]),
            )
            assert collect_sorted_rows(
                db.read("readings", schemas.READINGS, since=at(0))
            ) == [READING]
        finally:
            timezone_cls.setDefault(original_timezone)
        assert collect_sorted_rows(
            db.read("readings", schemas.READINGS, since=at(0))
        ) == [READING]


def test_database_refresh_preserves_ids_and_inactive_machines(spark):
    with database.open_database(spark) as db:
        older_rows = [READING, (2, "quiet", 5.0, None, at(0))]
        db.append(database.READINGS_TABLE, make_df(spark, schemas.READINGS, older_rows))
        refresh_in_database(db, at(300))
        newer_rows = [(3, "m", 30.0, 50.0, at(90_000)), (4, "a", 1.0, 1.0, at(90_000))]
        db.append(database.READINGS_TABLE, make_df(spark, schemas.READINGS, newer_rows))
        refresh_in_database(db, at(90_300))
        stored_df = db.read(database.RANGES_TABLE, schemas.RANGES).filter(
            "method = 'iqr'"
        )
        assert collect_sorted_rows(
            stored_df.select("id", "machine_id", "min_temp", "updated_at")
        ) == [
            (1, "m", 30.0, at(90_300)),
            (3, "quiet", 5.0, at(300)),
            (5, "a", 1.0, at(90_300)),
        ]


def test_jdbc_read_partitions_recent_rows_evenly(spark):
    rows = [
        (n, "m", 0.0, 0.0, at(10**8 if n < 3 else (n - 2900) * 864))
        for n in range(3000)
    ]
    with database.open_database(spark) as db:
        db.append(
            "readings",
            make_df(spark, schemas.READINGS, [*rows, (2**60, "m", 0.0, 0.0, at(5))]),
        )
        jdbc_dfs = []
        with pytest.MonkeyPatch.context() as patch:
            original_jdbc = type(spark.read).jdbc
            patch.setattr(
                type(spark.read),
                "jdbc",
                lambda *a, **k: jdbc_dfs.append(original_jdbc(*a, **k)) or jdbc_dfs[-1],
            )
            assert db.read("readings", schemas.READINGS, since=at(0)).count() == 104
        assert [
            row["count"]
            for row in jdbc_dfs[0].groupBy(spark_partition_id()).count().collect()
        ] == [13] * 8


def test_database_rejects_duplicate_range_key_and_concurrent_refresh(
    spark, monkeypatch
):
    def assign_ids_after_concurrent_refresh(stored_df, staged_df):
        monkeypatch.undo()
        refresh_in_database(db, at(300))
        return refresh.assign_ids(stored_df, staged_df)

    with database.open_database(spark) as db:
        db.append(database.READINGS_TABLE, make_df(spark, schemas.READINGS, [READING]))
        monkeypatch.setattr(refresh, "assign_ids", assign_ids_after_concurrent_refresh)
        with pytest.raises(ConcurrentRefreshError):
            refresh_in_database(db, at(600))
        with pytest.raises(database.DuplicateKeyError):
            db.replace_by_id(
                database.RANGES_TABLE, make_df(spark, schemas.RANGES, [(9, *RANGE[1:])])
            )
        stored_df = db.read(database.RANGES_TABLE, schemas.RANGES)
        assert collect_sorted_rows(stored_df.select("id", "updated_at")) == [
            (1, at(300)),
            (2, at(300)),
        ]
