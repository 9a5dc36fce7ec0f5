"""UTC date and timestamp helpers that do not depend on the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timestamp,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from lauter.functions import ColumnOrName, to_column

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR

_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_ZONE = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def to_utc(instant: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, defaulting to now. Naive datetimes are treated as UTC."""
    instant = instant or datetime.now(UTC)
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def clock(instant: datetime | None = None) -> Column:
    """Return `instant` as a literal, defaulting to the start time of the evaluating query."""
    return lit(to_utc(instant)) if instant else current_timestamp()


def safe_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date with optional time and zone; null for other text or invalid dates.

    The zone defaults to UTC and the time to midnight.
    """
    text = to_column(text)
    default_suffix = (
        when(text.rlike(rf"{_DATE}{_TIME}{_ZONE}\z"), "")
        .when(text.rlike(rf"{_DATE}{_TIME}\z"), "Z")
        .when(text.rlike(rf"{_DATE}\z"), "T00:00:00Z")
    )
    return concat(text, default_suffix).try_cast("timestamp")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def at_utc_hour(day: ColumnOrName, hour: int) -> Column:
    """Return the timestamp for the start of the given UTC hour on a date."""
    return timestamp_seconds(
        unix_date(day).cast("long") * _SECONDS_PER_DAY + hour * _SECONDS_PER_HOUR
    )


def utc_text(instant: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with microseconds, e.g. 2026-01-02T03:04:05.500000+00:00."""
    second_of_day = pmod(unix_seconds(instant), _SECONDS_PER_DAY)
    time_of_day = format_string(
        "T%02d:%02d:%02d.%06d+00:00",
        floor(second_of_day / _SECONDS_PER_HOUR),
        floor(second_of_day % _SECONDS_PER_HOUR / 60),
        second_of_day % 60,
        pmod(unix_micros(instant), 1_000_000),
    )
    return concat(utc_date(instant).cast("string"), time_of_day)
