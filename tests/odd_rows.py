"""Synthetic edge-case rows: ties, exact boundaries, extreme timestamps, empty IDs and invalid values."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from fenceline.operators.decoding import SENSOR_TOPIC
from tests.building import at, make_message, encode_payload, sample

MIDNIGHT = 86_400
NOON = MIDNIGHT + 43_200

_MACHINES = ["kiln-main"] * 4 + ["kiln-main ", "", "a::iqr"]
_VALUES = [20.0] * 6 + [20.5, 21.0, 22.25, 0.0, -40.0, 95.0, None, math.nan, math.inf]

# A pre-epoch timestamp, one inside a DST gap in the test session's time zone, and a null.
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 3, 9, 2, 30),
    None,
]


def _random_boundary_time(rng: random.Random, start: int, end: int) -> datetime:
    """Return a random timestamp on a five-minute boundary, or one microsecond before or after it."""
    return at(rng.randrange(start, end + 1, 300) + rng.choice([0, 0, 0, 1e-6, -1e-6]))


def _generate_readings(rng: random.Random) -> list[tuple]:
    timestamps = [_random_boundary_time(rng, -MIDNIGHT, MIDNIGHT) for _ in range(500)]
    timestamps += [at(MIDNIGHT - 300)] * 60 + [
        at(MIDNIGHT),
        at(0),
        *_EDGE_CASE_TIMESTAMPS,
    ] * 4
    rows = [
        (rng.choice(_MACHINES), rng.choice(_VALUES), rng.choice(_VALUES), timestamp)
        for timestamp in timestamps
    ]
    rows += [("never usable", math.nan, None, at(i * 600)) for i in range(50)]
    rows += [("frozen", 20.0 + (i > 4), 50.0, at(i * 150)) for i in range(60)]
    rows += [
        ("stepping", 20.0 + 6 * (hour // 14) + hour % 3, 50.0, at((hour - 30) * 3600))
        for hour in range(50)
    ]
    rng.shuffle(rows)
    return [(i - 10, *row) for i, row in enumerate(rows)]


def _generate_ranges() -> list[tuple]:
    rows = [
        ("kiln-main ", 20.0, 21.0, None, 21.0, "quantile", at(0)),
        ("kiln-main ", 0.0, math.nan, 0.0, 50.0, "iqr", at(-1e-6)),
        ("", 21.0, 20.0, -math.inf, math.inf, "quantile", None),
        ("a::iqr", 0.0, 22.25, 0.0, 22.25, "iqr", at(0)),
        ("frozen", 20.0, 20.0, 50.0, 50.0, "quantile", at(-1e-6)),
        (None, 0.0, 1.0, 0.0, 1.0, "quantile", at(0)),
        (None, 0.0, 2.0, 0.0, 2.0, "quantile", at(0)),
    ]
    return [(range_id, *row) for range_id, row in enumerate(rows)]


def _generate_anomalies(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    rows = []
    for anomaly_id, (_, machine_id, temperature, humidity, timestamp) in enumerate(
        rng.choices(readings, k=500)
    ):
        flags = rng.choices([True, True, False, None], k=2)
        method = rng.choice(["quantile"] * 5 + ["iqr", "IQR", None])
        created_at = rng.choice(
            [_random_boundary_time(rng, -7200, MIDNIGHT + 600)] * 9 + [None]
        )
        nullable_machine_id = rng.choice([machine_id] * 20 + [None])
        rows.append(
            (
                anomaly_id,
                nullable_machine_id,
                temperature,
                humidity,
                timestamp,
                *flags,
                method,
                created_at,
            )
        )
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows = []
    for message_id in range(400):
        log_time = _random_boundary_time(rng, MIDNIGHT, 2 * MIDNIGHT)
        sent_time = rng.choice(
            [log_time] * 3 + [at(NOON), at(MIDNIGHT - 300), *_EDGE_CASE_TIMESTAMPS]
        )
        text = rng.choice(["20 20"] * 3 + ["20.5 21", "99 nan", "-inf 1e2", "1 2 3"])
        rows.append(
            make_message(message_id, rng.choice(_MACHINES), text, log_time, sent_time)
        )
    malformed = [
        (key, value) for key in (None, b"", b"\xff") for value in (None, b"")
    ] * 3
    return rows + [
        (400 + n, 0, *pair, _random_boundary_time(rng, NOON, NOON + 7200))
        for n, pair in enumerate(malformed)
    ]


def _generate_frames(rng: random.Random) -> list[tuple]:
    timestamps = [
        str(_random_boundary_time(rng, NOON - 7200, NOON + 14_400)) for _ in range(120)
    ] + ["2025-02-30 00:00:00", None]
    payloads = [encode_payload(f"{20 + i / 4} 50") for i in range(30)] + [
        "",
        None,
        " 3120",
        'a,"b"\nc\\',
    ]
    return [
        (
            timestamp,
            rng.choice(_MACHINES),
            "gateway",
            "1",
            SENSOR_TOPIC,
            rng.choice(payloads),
            "x",
        )
        for timestamp in timestamps
    ]
