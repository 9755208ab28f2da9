"""End-to-end tests for the CLI commands, from a capture file to alerts."""

from pathlib import Path

import pytest

from fenceline.cli import main
from fenceline.operators.decoding import SENSOR_TOPIC
from fenceline.plans import streams
from fenceline.plans.catalog import all_queries
from fenceline.sources.database import open_database
from tests.building import at, encode_payload, settings


def write_capture(path: Path, temperatures: dict[int, float]) -> str:
    lines = [
        f"{at(second)},m,{SENSOR_TOPIC},{encode_payload(f'{value} 50')}"
        for second, value in temperatures.items()
    ]
    path.write_text("\n".join(["frame_time,src_host,mqtt.topic,mqtt.msg", *lines]))
    return str(path)


def test_rerunning_cold_start_does_not_duplicate_alerts(spark, tmp_path, capsys):
    capture = write_capture(
        tmp_path / "capture.csv", {0: 20, 1: 21, 300: 22, 3899: 22, 3900: 22}
    )
    for _ in range(2):
        main(
            [
                "cold-start",
                capture,
                str(tmp_path / "store"),
                str(tmp_path / "progress"),
                "--first-fit",
                str(at(300)),
            ]
        )
        assert capsys.readouterr().out == "The outbox holds 2 alerts.\n"


def test_missing_store_or_topic_fails_without_creating_files(spark, tmp_path):
    topic, store, checkpoint_dir = (
        str(tmp_path / name) for name in ("topic", "store", "progress")
    )
    with pytest.raises(SystemExit, match="no store"):
        main(["refresh", store])
    with pytest.raises(SystemExit, match="no topic"):
        main(["consume", topic, store, checkpoint_dir])
    assert not list(tmp_path.iterdir())


def test_queries_command_lists_every_query_with_description(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == all_queries().keys() and all(descriptions.values())
