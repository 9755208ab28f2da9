"""Wire format codec: a JSON envelope whose `mqtt_msg` is the hex-encoded ASCII text "<temperature> <humidity>"."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_valid_utf8,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    try_validate_utf8,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from fenceline.functions.columns import ColumnOrName, as_column, alias_columns
from fenceline.schemas import ENVELOPE, TEXT, schema

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_ENVELOPE_PARSE_SCHEMA = schema(
    items=ArrayType(schema(ENVELOPE, seal=TEXT)), corrupt=TEXT
)

# Possessive quantifiers prevent backtracking and stack overflows on multi-kilobyte values.
_TOKEN = r"[^\x09-\x0D\x1C-\x20]++"
_DIGITS = r"\d++(?:_\d++)*+"
_NUMBER = rf"(?i)\A[+-]?(?:(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:e[+-]?{_DIGITS})?|nan|inf|infinity)\z"
_FIELD_WITH_NUMBERS = r'"\s*+:\s*+[-0-9\[{]'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_JSON_NUMBER = (
    rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)({_JSON_NUMBER})(?=\s*+[,}}\]])'
)


def parse_envelope(value: ColumnOrName) -> Column:
    """Parse the envelope into a struct of strings. Return null unless `value` is exactly one UTF-8 JSON object.

    Non-string fields are returned as compact JSON, with numbers in their original formatting.

    `from_json` ignores trailing content, so the input is parsed as an array element between two sentinels that hold
    its hash. The sentinels are only at their expected indexes if there is exactly one value between them. `from_json`
    also reformats numbers, so in the rare inputs that contain any, they are temporarily quoted and tagged with the hash.
    """
    digest = xxhash64(value).cast("string")
    text = try_validate_utf8(value)
    quoted = regexp_replace(
        text, lit(_NEXT_JSON_NUMBER), concat(lit('$1"#'), digest, lit('#$2"'))
    )
    wrapped_json = concat(
        lit('{"items":[{"seal":"'),
        digest,
        lit('"},'),
        when(
            as_column(value).cast("string").rlike(_FIELD_WITH_NUMBERS), quoted
        ).otherwise(text),
        lit(',{"seal":"'),
        digest,
        lit('"}]}'),
    )

    def unquote_numbers(field: Column, tag: Column) -> Column:
        number_pattern = concat(lit('"?#'), tag, lit('#([-+.eE0-9]++)"?'))
        return when(
            field.contains(tag), regexp_replace(field, number_pattern, lit("$1"))
        ).otherwise(field)

    def extract_envelope(parsed: Column) -> Column:
        leading, envelope, trailing = (
            get(parsed["items"], index) for index in range(3)
        )
        is_valid = (
            parsed["corrupt"].isNull()
            & (leading["seal"] == digest)
            & (trailing["seal"] == leading["seal"])
        )
        fields = {
            name: unquote_numbers(envelope[name], leading["seal"])
            for name in ENVELOPE.names
        }
        return when(is_valid & envelope.isNotNull(), struct(*alias_columns(fields)))

    # Transforming a single-element array binds the result to a lambda variable, so the JSON is parsed once per row.
    return transform(
        array(from_json(wrapped_json, _ENVELOPE_PARSE_SCHEMA, _STRICT_JSON)),
        extract_envelope,
    )[0]


def encode_envelope(*fields: ColumnOrName) -> Column:
    """Serialize the fields as a UTF-8 JSON object, including null fields."""
    return to_json(struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


def payload_text(payload: Column) -> Column:
    """Decode a hex payload to a string. Return null for invalid or odd-length hex; `unhex` alone would pad it."""
    return when(octet_length(payload) % 2 == 0, unhex(payload).cast("string"))


def is_ascii(text: Column) -> Column:
    """Return whether `text` contains only ASCII bytes (up to 0x7F)."""
    return is_valid_utf8(text) & (length(text) == octet_length(text))


def split_tokens(text: Column) -> Column:
    """Split `text` into tokens on ASCII whitespace."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def parse_number(token: Column) -> Column:
    """Parse a double, or return null. A plain cast would accept `1d` and `0x1p3`, and reject `1_0` and `-nan`."""
    value = coalesce(replace(token, lit("_")).try_cast("double"), lit(math.nan))
    return when(token.rlike(_NUMBER), value)


def encode_payload(temperature: ColumnOrName, humidity: ColumnOrName) -> Column:
    """Encode temperature and humidity losslessly as a lowercase hex payload."""
    temperature_text, humidity_text = (
        as_column(value).cast("string") for value in (temperature, humidity)
    )
    return lower(F.hex(concat(temperature_text, lit(" "), humidity_text, lit("\r\n"))))
