"""Arithmetic on ``timestamp_ntz`` values and times of day.

``date_trunc``, ``date_format`` and ``unix_micros`` convert a ``timestamp_ntz`` through the
session time zone, which shifts values that fall in a daylight-saving gap. These functions are
independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_INTERVAL = "INTERVAL 1 MICROSECOND"


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(value: date | datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal; a date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since 1970-01-01."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr(_MICROSECOND_INTERVAL)
    )


def from_epoch_micros(epoch_micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND_INTERVAL) * epoch_micros


def floor_micros(epoch_micros: Column, interval: timedelta) -> Column:
    """Round ``epoch_micros`` down to a multiple of ``interval``."""
    return epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(interval)))


def floor_timestamp(timestamp: Column, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its time bucket of length ``interval``."""
    return from_epoch_micros(floor_micros(to_epoch_micros(timestamp), interval))


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    day = timestamp.cast("date")
    return F.date_sub(day, F.weekday(day))


def time_of_day(timestamp: Column) -> Column:
    """Format the time of ``timestamp`` as ``HH:mm:ss``, truncating fractional seconds."""
    micros_of_day = F.pmod(
        to_epoch_micros(timestamp), F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    )
    return format_time_of_day((micros_of_day / MICROS_PER_SECOND).cast("int"))


def format_time_of_day(second: Column) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``."""
    hours, minutes, seconds = map(
        two_digit_text, (second / 3600, second % 3600 / 60, second % 60)
    )
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def two_digit_text(number: Column) -> Column:
    """Zero-pad the integer part of a number below 60. A lookup is far cheaper than ``lpad``."""
    padded_values = F.split(F.lit(",".join(f"{n:02d}" for n in range(60))), ",")
    return F.get(padded_values, number.cast("int"))


def parse_time_of_day(text: Column) -> Column:
    """Parse a valid ``HH:mm:ss`` string as seconds since midnight."""
    return (
        _parse_two_digits(text, 1) * 3600
        + _parse_two_digits(text, 4) * 60
        + _parse_two_digits(text, 7)
    )


def to_utc_timestamp_ntz(
    local_date: Column, local_time: Column, utc_offset: Column
) -> Column:
    """Combine a date, ``HH:mm:ss`` time and offset like ``+0530`` into a UTC ``timestamp_ntz``."""
    sign = F.when(utc_offset.startswith("-"), -1).otherwise(1)
    offset = sign * (
        _parse_two_digits(utc_offset, 2) * 3600 + _parse_two_digits(utc_offset, 4) * 60
    )
    midnight = F.unix_date(local_date).cast("long") * SECONDS_PER_DAY
    epoch_seconds = midnight + parse_time_of_day(local_time) - offset
    return from_epoch_micros(epoch_seconds * MICROS_PER_SECOND)


def _parse_two_digits(text: Column, position: int) -> Column:
    return F.substring(text, position, 2).cast("int")
