"""Timestamp parsing, local time conversion and calendar features, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    raise_error,
    regexp_replace,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from featureloom.functions.values import ColumnOrName, as_column, floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


class TimestampFormat(NamedTuple):
    """A timestamp format: a regex that matches the full string, and a function that converts it to ISO format."""

    pattern: str
    to_iso: Callable[[Column], Column] = lambda text: text


def _append_utc_suffix(text: Column) -> Column:
    return concat(text, lit("Z"))


def _month_first_to_iso(text: Column) -> Column:
    return regexp_replace(text, r"(\d+)/(\d+)/(\d+) (.+)", "$3-$1-$2 $4:00Z")


def _named_month_to_iso(text: Column) -> Column:
    month = array_position(lit(list(MONTHS)), text.substr(5, 3)).cast("string")
    day_and_time = text.substr(9, 11)
    offset = text.substr(21, 5)
    year = text.substr(27, 4)
    return concat(concat_ws("-", year, month, day_and_time), offset)


_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"

# The five timestamp formats found in collected posts, most common first.
POST_TIMESTAMP_FORMATS = (
    TimestampFormat(rf"{_DATE} {_CLOCK}", _append_utc_suffix),
    TimestampFormat(rf"{_DATE} {_CLOCK}[+-]\d\d:\d\d"),
    TimestampFormat(rf"{_DATE}T{_CLOCK}\.\d{{3}}Z"),
    TimestampFormat(r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", _month_first_to_iso),
    TimestampFormat(
        rf"({'|'.join(WEEKDAYS)}) ({'|'.join(MONTHS)}) \d\d {_CLOCK} [+-]\d{{4}} \d{{4}}",
        _named_month_to_iso,
    ),
)

# ISO 8601 with optional fractional seconds and an optional UTC offset.
ISO_TIMESTAMP_FORMATS = (
    TimestampFormat(rf"{_DATE}[T ]{_CLOCK}(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"),
    TimestampFormat(rf"{_DATE}[T ]{_CLOCK}(\.\d+)?", _append_utc_suffix),
)


def parse_timestamps(
    value: ColumnOrName,
    formats: Sequence[TimestampFormat] = POST_TIMESTAMP_FORMATS,
    strict: bool = True,
) -> Column:
    """Parse strings in any of ``formats`` into timestamps, assuming UTC when there is no offset.

    Unrecognised formats and invalid dates fail the job if ``strict``, and return null otherwise.
    """
    text = as_column(value)
    iso_candidates = (
        when(text.rlike(rf"\A(?:{fmt.pattern})\z"), fmt.to_iso(text)) for fmt in formats
    )
    timestamp = coalesce(*iso_candidates).try_cast("timestamp")
    if not strict:
        return timestamp
    return when(
        text.isNotNull(),
        coalesce(timestamp, raise_error(concat(lit("unreadable time: "), text))),
    )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def shift_timestamp(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add an exact elapsed duration to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(as_column(timestamp)) + to_micros(duration))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    return timestamp_micros(
        floor_div(unix_micros(as_column(timestamp)), to_micros(interval))
        * to_micros(interval)
    )


def _to_local_micros(timestamp: ColumnOrName, tz: str) -> Column:
    return unix_micros(from_utc_timestamp(as_column(timestamp), tz))


def to_local_time(timestamp: ColumnOrName, tz: str) -> Column:
    """Convert a timestamp to local time in ``tz``, as a ``timestamp_ntz``."""
    return timestamp_add(
        "MICROSECOND",
        _to_local_micros(timestamp, tz),
        lit("1970-01-01").cast("timestamp_ntz"),
    )


def local_date(timestamp: ColumnOrName, tz: str) -> Column:
    """Return the local date of a timestamp in ``tz``."""
    return date_from_unix_date(
        floor_div(_to_local_micros(timestamp, tz), to_micros(DAY)).cast("int")
    )


def local_minute(timestamp: ColumnOrName, tz: str) -> Column:
    """Return the minute of the hour in ``tz``, from 0 to 59."""
    return pmod(floor_div(_to_local_micros(timestamp, tz), to_micros(MINUTE)), lit(60))


class CalendarFeatures(NamedTuple):
    """Local calendar features of a timestamp. ``day_of_week`` is 0 for Monday."""

    date: Column
    day_of_week: Column
    morning: Column


def calendar_features(timestamp: ColumnOrName, tz: str) -> CalendarFeatures:
    """Return the local date, the day of the week and a before-noon flag."""
    date = local_date(timestamp, tz)
    micros_since_midnight = pmod(_to_local_micros(timestamp, tz), lit(to_micros(DAY)))
    return CalendarFeatures(
        date, weekday(date), micros_since_midnight < to_micros(12 * HOUR)
    )
