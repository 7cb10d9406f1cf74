"""Date and time expressions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMPLETE_ISO = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_ANY_ISO = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)
# Defaults for a missing hour, minute, second, fractional second and UTC offset.
_DEFAULT_TIME_PARTS = ("00", "00", "00", "0", "Z")


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would use the session time zone for strings without an offset, and would accept
    partial values such as `2024` or `12:30`.
    """
    parts = [F.regexp_replace(text, _ANY_ISO, "$1-$2-$3")]
    for group, default in enumerate(_DEFAULT_TIME_PARTS, start=4):
        part = F.regexp_extract(text, _ANY_ISO, group)
        parts.append(F.regexp_replace(part, "^$", default))
    with_defaults = F.format_string("%sT%s:%s:%s.%s%s", *parts)
    normalized = F.when(text.rlike(_COMPLETE_ISO), text).when(
        text.rlike(_ANY_ISO), with_defaults
    )
    return normalized.try_cast("timestamp")


def to_local_timestamp(timestamp: Column | str, zone: str) -> Column:
    """Convert `timestamp` to wall-clock time in `zone`, as a `timestamp_ntz`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_timestamp = F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)


def local_date(timestamp: Column | str, zone: str) -> Column:
    """Return the calendar date of `timestamp` in `zone`."""
    return to_local_timestamp(timestamp, zone).cast("date")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def _floor_micros(micros: Column, interval: timedelta) -> Column:
    return micros - F.pmod(micros, F.lit(interval // timedelta(microseconds=1)))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Truncate `timestamp` to the start of its UTC `interval`, such as a minute or an hour."""
    return F.timestamp_micros(_floor_micros(F.unix_micros(timestamp), interval))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour days from `start` to `end`, rounded down."""
    one_day = timedelta(days=1)
    floored_micros = _floor_micros(F.unix_micros(end) - F.unix_micros(start), one_day)
    return (floored_micros / (one_day // timedelta(microseconds=1))).cast("int")
