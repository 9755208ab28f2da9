"""Tests for message decoding and encoding. All malformed messages are synthetic."""

import json
import math
import random
import re
import struct
from datetime import datetime

import numpy as np
from pyspark.sql.functions import lit

from fenceline import schemas
from fenceline.operators import decoding
from tests.building import at, make_df, encode_payload
from tests.comparing import collect_sorted_rows

VALID_ENVELOPE = {
    "machine_id": "m",
    "mqtt_msg": encode_payload("24.68 76.42\r\n"),
    "sent_time": "2025-07-24 01:02:03",
}


def envelope(**overrides) -> bytes:
    return json.dumps(
        {
            name: value
            for name, value in (VALID_ENVELOPE | overrides).items()
            if value is not ...
        }
    ).encode()


def inspect_values(spark, values):
    messages = make_df(
        spark,
        schemas.MESSAGES,
        [(n, 0, None, value, at(0)) for n, value in enumerate(values)],
    )
    return (
        decoding.validate_messages(messages.repartition(2))
        .orderBy("message_id")
        .collect()
    )


def assert_reasons(spark, cases):
    actual = [row.reject_reason for row in inspect_values(spark, cases)]
    assert dict(zip(cases, actual)) == cases


def test_accepts_only_a_single_strict_json_object(spark):
    valid = envelope()
    malformed = [
        None,
        b"",
        b"null",
        b'""',
        b"7",
        b"[" + valid + b"]",
        valid[:-1],
        valid + b" trailing",
        valid + valid,
        valid + b"," + valid,
        valid + b"]}",
        valid + b',{"seal":"0"}]}',
        valid + b'],"items":[{}',
        valid.replace(b'"', b"'"),
        valid[:-1] + b",}",
        valid[:-1] + b', "n": NaN}',
        valid[:-1] + b', "n": 01}',
        valid[:-1] + b', "n": "\\q"}',
        valid[:-1] + b', "n": "\t"}',
        valid[:-1] + b', "n": "\xff"}',
        b"/* note */" + valid,
        b"\xef\xbb\xbf" + valid,
    ]
    well_formed = [
        valid,
        b" \n" + valid + b"\r\n",
        envelope(seal=1, corrupt="x", items=[], more={"machine_id": None}),
    ]
    assert_reasons(
        spark, dict.fromkeys(malformed, "bad_json") | dict.fromkeys(well_formed)
    )


def test_first_failed_check_determines_reject_reason(spark):
    assert_reasons(
        spark,
        {
            b"{}": "missing_payload",
            envelope(mqtt_msg=None): "missing_payload",
            envelope(
                mqtt_msg=..., MQTT_MSG=VALID_ENVELOPE["mqtt_msg"]
            ): "missing_payload",
            envelope(mqtt_msg="null", machine_id=None): "bad_hex",
            envelope(mqtt_msg="312"): "bad_hex",
            envelope(mqtt_msg="31203\n"): "bad_hex",
            envelope(mqtt_msg="é"): "bad_hex",
            envelope(mqtt_msg="ff2031"): "not_ascii",
            envelope(mqtt_msg="80"): "not_ascii",
            envelope(mqtt_msg=encode_payload("1° 2")): "not_ascii",
            envelope(mqtt_msg=""): "token_count",
            envelope(mqtt_msg=encode_payload("1 2 " * 5000)): "token_count",
            envelope(mqtt_msg=encode_payload("1d 2"), sent_time=None): "bad_number",
            envelope(mqtt_msg=encode_payload("1_" * 20_000 + "1 2")): None,
            envelope(machine_id=..., sent_time=...): "bad_machine",
            envelope(machine_id="🏭" * 256): "bad_machine",
            envelope(machine_id="🏭" * 255): None,
            envelope(machine_id=""): None,
        },
    )


def test_timestamps_must_be_valid_and_strictly_formatted(spark):
    invalid = [
        "2025-02-29 00:00:00",
        "2025-07-24 24:00:00",
        "2025-07-24 01:02:60",
        "0000-01-01 00:00:00",
        "2025-07-24",
    ]
    invalid += [
        f"2025-07-24 01:02:03{suffix}" for suffix in ("Z", " ", "\n", ".", ".1234567")
    ] + ["2025-7-24 01:02:03", None]
    valid = [
        "2024-02-29T23:59:59.999999",
        "2025-03-09 02:30:00.5",
        "0001-01-01 00:00:00",
    ]
    reasons = dict.fromkeys(invalid, "bad_time") | dict.fromkeys(valid[:2])
    assert_reasons(
        spark, {envelope(sent_time=text): reason for text, reason in reasons.items()}
    )
    messages = make_df(
        spark,
        schemas.MESSAGES,
        [(n, 0, None, envelope(sent_time=t), at(0)) for n, t in enumerate(valid)],
    )
    decoded = (
        decoding.decode(messages)
        .orderBy("message_id")
        .toArrow()["sent_time"]
        .to_pylist()
    )
    assert decoded == [datetime.fromisoformat(text) for text in valid]


def test_duplicate_keys_use_last_value_and_non_strings_are_read_as_strings(spark):
    duplicate_key, numeric = inspect_values(
        spark,
        [envelope()[:-1] + b', "machine_id": "later"}', envelope(mqtt_msg=312032)],
    )
    assert duplicate_key.machine_id == "later"
    assert (numeric.temperature, numeric.humidity) == (1.0, 2.0)


def test_json_number_literals_are_preserved_verbatim(spark):
    def with_raw_field(name: str, raw_json: str) -> bytes:
        return (
            envelope(note='a \\", "b": 1.0,')[:-1]
            + f', "{name}" : {raw_json} }}'.encode()
        )

    literals = ["1.50", "1e3", "-0", "1E+400", "true", '[1.50,{"a":-0.0,"b":"2.0"}]']
    assert [
        row.machine_id
        for row in inspect_values(
            spark, [with_raw_field("machine_id", text) for text in literals]
        )
    ] == literals
    hex_like, large_number = inspect_values(
        spark,
        [with_raw_field("mqtt_msg", "312e352032"), with_raw_field("extra", "9" * 1200)],
    )
    assert (hex_like.temperature, hex_like.humidity, large_number.reject_reason) == (
        1.5,
        2.0,
        None,
    )
    malformed = ["01", "1.", ".5", "+1", "1e", "- 1", "1 2", "{1:2}", "[1,]", "0x1"]
    assert_reasons(
        spark, {with_raw_field("extra", text): "bad_json" for text in malformed}
    )


def test_payload_parsing_matches_python_float(spark):
    def parse_with_python(text: str):
        try:
            temperature, humidity = text.split()
        except ValueError:
            return "token_count"
        try:
            return repr((float(temperature), float(humidity)))
        except ValueError:
            return "bad_number"

    rng = random.Random(3)
    parts = [
        *"0112299..__+-eE",
        "nan",
        "Inf",
        "inity",
        "d",
        "f",
        "0x1p3",
        ",",
        "\x00",
        "1e999",
    ]
    separators = [" ", " ", "\t", "\r\n", "\x0b", "\x1c", "\x1f", ""]

    def random_token() -> str:
        return "".join(rng.choices(parts, k=rng.randint(1, 4)))

    texts = [
        rng.choice(separators)
        + rng.choice(separators).join(rng.sample([random_token(), "7"], 2))
        for _ in range(4000)
    ]
    rows = inspect_values(
        spark,
        [
            envelope(mqtt_msg=rng.choice([str.upper, str.lower])(encode_payload(text)))
            for text in texts
        ],
    )
    actual = [
        row.reject_reason or repr((row.temperature, row.humidity)) for row in rows
    ]
    assert dict(zip(texts, actual)) == {text: parse_with_python(text) for text in texts}


def test_doubles_round_trip_through_message_encoding(spark):
    rng = random.Random(5)
    values = [struct.unpack("d", rng.randbytes(8))[0] for _ in range(2000)]
    values += [0.0, -0.0, 5e-324, 2e23, math.inf, -math.inf, math.nan]
    readings = make_df(
        spark,
        schemas.READINGS,
        [(n, 'a "b"\\é\n', v, -v, at(0.75)) for n, v in enumerate(values)],
    )
    rows = (
        decoding.validate_messages(decoding.readings_to_messages(readings))
        .orderBy("message_id")
        .collect()
    )
    assert [repr((row.temperature, row.humidity)) for row in rows] == [
        repr((value, -value)) for value in values
    ]
    assert {(row.msg_key, row.machine_id, row.sent_time) for row in rows} == {
        (None, 'a "b"\\é\n', at(0))
    }
    assert list(json.loads(rows[0].msg_value)) == [
        "machine_id",
        "mqtt_msg",
        "sent_time",
    ]


def test_noise_is_uniform_independent_and_deterministic(spark):
    n_rows = 40_000
    ones = spark.range(0, n_rows * 100, 100).withColumns(
        {"temperature": lit(1.0), "humidity": lit(1.0)}
    )
    factors = decoding.add_noise(ones, seed=42).toArrow()
    for name in ("temperature", "humidity"):
        bin_counts, _ = np.histogram(factors[name], bins=4, range=(0.99, 1.01))
        assert bin_counts.sum() == n_rows
        assert np.abs(bin_counts / n_rows - 0.25).max() < 2 / math.sqrt(n_rows)
    assert abs(
        np.corrcoef(factors["temperature"], factors["humidity"])[0, 1]
    ) < 4 / math.sqrt(n_rows)
    assert (
        decoding.add_noise(ones.repartition(3), seed=42)
        .toArrow()
        .sort_by("id")
        .equals(factors)
    )
    assert not decoding.add_noise(ones, seed=43).toArrow().equals(factors)


def test_noise_preserves_null_zero_and_non_finite_values(spark):
    readings = make_df(
        spark,
        schemas.READINGS,
        [(1, "m", None, 0.0, None), (2, "m", math.nan, -math.inf, None)],
    )
    assert repr(collect_sorted_rows(decoding.add_noise(readings, seed=1))) == repr(
        collect_sorted_rows(readings)
    )
