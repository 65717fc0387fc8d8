"""Zone-free local time arithmetic.

Every expression here is plain arithmetic on zone-less values, so results do
not depend on the Spark session time zone and no daylight-saving rule applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names, Monday first (ISO order).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_time(utc_time: Column | str = "utc_time", offset_min: Column | str = "tz_offset_min") -> Column:
    """A zone-less UTC time shifted by an offset in minutes (null if either is null)."""
    return F.timestamp_add("MINUTE", _col(offset_min), _col(utc_time))


def _local_epoch(epoch_s: Column | str, offset_min: Column | str) -> Column:
    return _col(epoch_s) + F.lit(60) * _col(offset_min).cast("bigint")


def epoch_local_date(epoch_s: Column | str = "utc_epoch_s", offset_min: Column | str = "tz_offset_min") -> Column:
    """Calendar day floor((epoch + 60 * offset) / 86400) after 1970-01-01."""
    day = F.floor(_local_epoch(epoch_s, offset_min) / F.lit(SECONDS_PER_DAY))
    return F.date_from_unix_date(day.cast("int"))


def epoch_local_hour(epoch_s: Column | str = "utc_epoch_s", offset_min: Column | str = "tz_offset_min") -> Column:
    """Hour of day of the local time, from a non-negative remainder."""
    sec_of_day = F.pmod(_local_epoch(epoch_s, offset_min), F.lit(SECONDS_PER_DAY))
    return F.floor(sec_of_day / F.lit(3600)).cast("int")


def weekday_name(date: Column | str, shift_days: int = 0) -> Column:
    """English weekday name of a date, optionally of the date ``shift_days`` later.

    Computed from the day number (1970-01-01 was a Thursday), so it is
    independent of the session time zone.
    """
    date = _col(date)
    idx = F.pmod(F.unix_date(date) + F.lit(3 + shift_days), F.lit(7))
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(date.isNotNull(), F.element_at(names, (idx + 1).cast("int")))


def ntz_epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less time, read as UTC."""
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(SECONDS_PER_DAY)
        + F.hour(ts) * F.lit(3600)
        + F.minute(ts) * F.lit(60)
        + F.second(ts)
    )


def hour_start(ts: Column | str) -> Column:
    """A zone-less time truncated to the hour, without the session time zone."""
    ts = _col(ts)
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))
