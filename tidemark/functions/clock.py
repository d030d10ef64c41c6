"""UTC date and time arithmetic, independent of the session time zone and the system clock."""

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default as-of timestamp for jobs. It is fixed so that runs without an explicit one are reproducible.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)

# Hourly collections look back an extra five minutes to capture late-arriving data points.
COLLECTION_LOOKBACK = timedelta(minutes=65)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def to_epoch_micros(timestamp: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return to_micros(timestamp - _EPOCH)


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def to_utc_date(timestamp: datetime) -> date:
    """Return the UTC date of a datetime."""
    return timestamp.astimezone(timezone.utc).date()


def start_of_day(day: date) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime.combine(day, time.min, timezone.utc)


def local_midnight(timestamp: datetime, tz_name: str) -> datetime:
    """Return the start of the day containing `timestamp` in the given IANA time zone."""
    return datetime.combine(
        timestamp.astimezone(ZoneInfo(tz_name)).date(), time.min, ZoneInfo(tz_name)
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Convert a date column to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * int(DAY.total_seconds()))


def age_micros(timestamp: Column | str, as_of: datetime) -> Column:
    """Return the microseconds elapsed from `timestamp` to `as_of`, negative for future timestamps."""
    return to_epoch_micros(as_of) - F.unix_micros(timestamp)


def hourly_sequence(start: Column, end: Column) -> Column:
    """Return an array of the UTC hour boundaries from `start` to `end` inclusive, or null if there are none."""
    start_micros = F.unix_micros(start)
    end_micros = F.unix_micros(end)
    start_micros = start_micros + F.pmod(-start_micros, to_micros(HOUR))
    return F.when(
        start_micros <= end_micros,
        F.sequence(F.timestamp_micros(start_micros), end, F.expr("INTERVAL 1 HOUR")),
    )


def covering_collection_hours(
    timestamp_col: str, lookback: timedelta = COLLECTION_LOOKBACK
) -> Column:
    """Return the hours whose collection window contains the timestamp. Windows overlap, so there can be two."""
    return hourly_sequence(
        F.col(timestamp_col),
        F.timestamp_micros(F.unix_micros(timestamp_col) + to_micros(lookback)),
    )
