"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

`date_trunc`, `date_format` and `timestampdiff` convert these timestamps through the session time zone, which shifts
them around DST transitions. These helpers use epoch microseconds instead, so results are the same in every time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    pmod,
    replace,
    rpad,
    substring_index,
    when,
)

from fenceline.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1)
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Senders use two timestamp formats: ISO 8601, or the same with a space instead of the T.
_TIME_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?\z"
)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def floor_datetime(timestamp: datetime, interval: timedelta) -> datetime:
    """Round `timestamp` down to a multiple of `interval`."""
    return timestamp - (timestamp - _EPOCH) % interval


def duration_micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def time_lit(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would interpret `timestamp` in the Python process's time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def within(timestamp: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Return whether `timestamp` is between `start` and `end`, inclusive."""
    return as_column(timestamp).between(time_lit(start), time_lit(end))


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", as_column(timestamp) - time_lit(_EPOCH), expr(_ONE_MICROSECOND)
    )


def from_micros(epoch_micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return time_lit(_EPOCH) + expr(_ONE_MICROSECOND) * as_column(epoch_micros)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for all 64-bit values."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def window_index(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window of length `interval` that contains `timestamp`."""
    return floor_div(to_micros(timestamp), duration_micros(interval))


def window_start_time(index: ColumnOrName, interval: timedelta) -> Column:
    """Return the start time of the window at `index`."""
    return from_micros(as_column(index) * duration_micros(interval))


def ceil_window_index(epoch_micros: Column, interval: timedelta) -> Column:
    """Return the index of the first window of length `interval` that starts at or after `epoch_micros`."""
    return floor_div(epoch_micros - 1, duration_micros(interval)) + 1


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round `timestamp` down to the start of its epoch-aligned tumbling window of length `interval`."""
    return window_start_time(window_index(timestamp, interval), interval)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return call_function(
        "div", as_column(end) - as_column(start), expr(_ONE_MICROSECOND)
    ) / duration_micros(SECOND)


def parse_time(text: ColumnOrName) -> Column:
    """Parse a message timestamp, or return null. A plain cast would also accept bare dates, time zones and padding."""
    text = as_column(text)
    return when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def format_seconds(timestamp: ColumnOrName) -> Column:
    """Format as `yyyy-MM-dd HH:mm:ss`, truncating fractional seconds."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)


def format_iso(timestamp: ColumnOrName) -> Column:
    """Format as `yyyy-MM-ddTHH:mm:ss`, adding six fractional digits if the microseconds are nonzero."""
    text = replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))
    return when(
        text.contains("."), rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)
