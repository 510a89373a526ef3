"""Date key and timestamp helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    date_from_unix_date,
    day,
    lit,
    month,
    pmod,
    unix_micros,
    when,
    year,
)

from yardbook.functions import as_column

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_date_key(date: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return year(date) * 10_000 + month(date) * 100 + day(date)


def from_date_key(date_key: Column | str) -> Column:
    """Parse a YYYYMMDD key as a date. Return null unless it has eight digits and is a valid date."""
    date_key = as_column(date_key)
    digits = date_key.cast("string")
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(date_key.between(10_000_000, 99_999_999), iso_date.try_cast("date"))


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of `unix_micros`."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(micros(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def to_utc(dt: datetime | None = None) -> datetime:
    """Convert a datetime to UTC, defaulting to the current time. Naive datetimes are assumed to be UTC."""
    if dt is None:
        return datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_utc_timestamp_ntz(dt: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal in UTC."""
    return lit(to_utc(dt).replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
