"""UTC time helpers that do not depend on the session time zone.

Buckets are computed from epoch microseconds, so an hour or a day is the
UTC hour or day whatever ``spark.sql.session.timeZone`` says, and every
expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def to_utc_datetime(value) -> datetime:
    """Accept a datetime (naive means UTC) or an ISO string; return an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if not isinstance(value, datetime):
        raise TypeError(f"expected a datetime or ISO string, got {type(value).__name__}")
    if value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def epoch_micros(value) -> int:
    """Microseconds since the epoch of an instant."""
    dt = to_utc_datetime(value)
    delta = dt - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value) -> Column:
    """A timestamp literal for an instant; folds to a constant, so it reaches the scan."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def hours_before(value, hours: int) -> datetime:
    """The instant ``hours`` hours before ``value``."""
    return to_utc_datetime(value) - timedelta(hours=hours)


def hour_index(ts: Column) -> Column:
    """Whole hours since the epoch (floor), as a long."""
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)).cast("long")


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_ceiling(ts: Column) -> Column:
    """The first whole UTC hour at or after ``ts``."""
    micros = F.unix_micros(ts)
    rem = F.pmod(micros, F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(
        F.when(rem == 0, micros).otherwise(micros - rem + F.lit(MICROS_PER_HOUR))
    )


def hour_of_day(ts: Column) -> Column:
    """UTC hour of the day, 0 to 23."""
    return F.pmod(hour_index(ts), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of ``ts``."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hours_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def utc_minute_label(ts: Column, session_time_zone: str) -> Column:
    """``ts`` rendered in UTC as ``yyyy-MM-dd HH:mm``; seconds are cut, not rounded."""
    return F.date_format(F.to_utc_timestamp(ts, session_time_zone), "yyyy-MM-dd HH:mm")
