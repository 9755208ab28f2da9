"""Tests for the load test and clock correction jobs."""

import math
from datetime import datetime

import pytest

from fenceline import schemas
from fenceline.functions.times import duration_micros, utc_now
from fenceline.jobs.clocks import correct_clocks
from fenceline.jobs.stress import DeliveryError, run_load_test
from fenceline.operators.decoding import SENSOR_TOPIC, accepted
from fenceline.streaming import consumer
from tests.building import at, make_df, make_message, encode_payload
from tests.comparing import collect_sorted_rows


@pytest.fixture
def capture(tmp_path):
    frames = [
        f"{SENSOR_TOPIC},{payload}"
        for payload in (encode_payload("1 2"), encode_payload("1 2"), "")
    ]
    (tmp_path / "capture.csv").write_text(
        "\n".join(["mqtt.topic,mqtt.msg", *frames, "Other,31"])
    )
    return str(tmp_path / "capture.csv")


def test_load_test_accounts_for_every_message(folder, capture):
    start_time = utc_now()
    report = collect_sorted_rows(run_load_test(capture, ["a", "b"], folder / "run"))
    assert [row[:3] for row in report] == [
        (m, *outcome) for m in "ab" for outcome in (("bad_hex", 1), ("stored", 2))
    ]
    for *_, message_count, first_sent, last_written, throughput in report:
        assert start_time < first_sent < last_written < utc_now()
        assert throughput == pytest.approx(
            message_count / (last_written - first_sent).total_seconds()
        )
    with pytest.raises(ValueError, match="in use"):
        run_load_test(capture, ["a"], folder / "run")


def test_load_test_raises_on_message_loss(folder, capture, monkeypatch):
    monkeypatch.setattr(
        consumer, "accepted", lambda inspected_df: accepted(inspected_df).limit(1)
    )
    with pytest.raises(DeliveryError, match="lost"):
        run_load_test(capture, ["a"], folder / "run")


def test_correct_clocks_shifts_by_median_offset_and_replaces_outliers(spark, folder):
    offsets_by_machine = {
        "sound": [300, 300, 300, 301, -86_400],
        "fast": [-90_000, 1000, 1001, 1301],
    }
    sent_times = [
        (machine, at(offset))
        for machine, offsets in offsets_by_machine.items()
        for offset in offsets
    ]
    sent_times.append(("ancient", datetime(1000, 1, 1, microsecond=1)))
    messages = [
        make_message(n, machine, "inf 2", at(0), time)
        for n, (machine, time) in enumerate(sent_times)
    ]
    corrected_df = correct_clocks(
        make_df(
            spark, schemas.MESSAGES, [*messages, make_message(99, "fast", "?", at(0))]
        ),
        folder,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            corrected_df.select("message_id", "corrected_time", "correction")
        )
    ] == [
        *[(at(300), "none")] * 3,
        (at(0), "replaced"),
        (at(-86_400), "none"),
        (at(0), "replaced"),
        (at(0), "shifted"),
        (at(1), "shifted"),
        (at(0), "replaced"),
        (at(0), "shifted"),
    ]
    assert collect_sorted_rows(corrected_df.select("temperature").distinct()) == [
        (math.inf,)
    ]
    stored_offsets = collect_sorted_rows(
        spark.read.parquet((folder / "clock_offsets").path).drop("load")
    )
    assert stored_offsets == [
        ("ancient", duration_micros(sent_times[-1][1] - at(0))),
        ("fast", 1000 * 10**6),
        ("sound", 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet((folder / "quarantine").path).select("message_id")
    ) == [(99,)]
