"""Calendar parts of sale instants.

A sale time is Unix seconds. Its calendar parts are the wall-clock year,
month, day and hour in a named zone, UTC by default. The expressions work on
``TIMESTAMP_NTZ`` values, so neither the session time zone nor the machine's
zone changes a result: the local wall-clock seconds (the instant shifted by
the zone's offset at that instant, with ``from_utc_timestamp``, which names
both zones) are added to the NTZ epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CALENDAR_PARTS = ("year", "month", "day", "hour")

_UTC_NAMES = {"UTC", "Z", "ETC/UTC", "GMT", "ETC/GMT"}


# Timestamps count microseconds in 64 bits; two days are left for zone offsets.
_LAST_SECOND = (1 << 63) // 1_000_000 - 2 * 86_400
_EPOCH_NTZ = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _epoch_ntz() -> Column:
    return F.lit(_EPOCH_NTZ).cast("timestamp_ntz")


def wall_clock(epoch_s: str | Column, tz: str | Column = "UTC") -> Column:
    """Local wall-clock time, as ``TIMESTAMP_NTZ``, of an instant in Unix seconds.

    ``tz`` is a zone id such as ``"America/Los_Angeles"`` or a column of zone
    ids. Both instants of a repeated autumn hour get the same wall-clock hour;
    a skipped spring hour never occurs.
    """
    return F.timestamp_add("SECOND", _local_seconds(epoch_s, tz), _epoch_ntz())


def has_calendar(epoch_s: str | Column) -> Column:
    """True for instants within the range of Spark's timestamps, in any zone
    (some 292,000 years either side of 1970)."""
    return _col(epoch_s).between(-_LAST_SECOND, _LAST_SECOND)


def _is_utc(tz: str | Column) -> bool:
    return isinstance(tz, str) and tz.upper() in _UTC_NAMES


def _local_seconds(epoch_s: str | Column, tz: str | Column) -> Column:
    """Seconds from the epoch to the local wall-clock time of the instant."""
    if _is_utc(tz):
        return _col(epoch_s)
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(_col(epoch_s)), tz))


def hour_number(epoch_s: str | Column, tz: str | Column = "UTC") -> Column:
    """Whole hours from 1970-01-01 00:00 to the local wall-clock hour of an
    instant in Unix seconds: one integer grouping key per local hour.

    In UTC this is plain integer arithmetic; in another zone the instant is
    first shifted by the zone's offset at that instant, so both instants of
    a repeated autumn hour share a number. ``hour_parts`` turns the number
    back into calendar parts.
    """
    seconds = _local_seconds(epoch_s, tz)
    return ((seconds - F.pmod(seconds, F.lit(3600))) / F.lit(3600)).cast("bigint")


def hour_parts(hour_no: str | Column) -> list[Column]:
    """``year``, ``month``, ``day`` and ``hour`` of an hour number."""
    wall = F.timestamp_add("HOUR", _col(hour_no), _epoch_ntz())
    return [
        F.year(wall).alias("year"),
        F.month(wall).alias("month"),
        F.dayofmonth(wall).alias("day"),
        F.hour(wall).alias("hour"),
    ]


def executor_zone() -> Column:
    """Default time zone id of the JVM that evaluates the row.

    Reproduces jobs that bucket by the machine's zone; the value can differ
    between executors, which is exactly that behaviour.
    """
    return F.java_method(F.lit("java.time.ZoneId"), F.lit("systemDefault"))


def calendar_columns(epoch_s: str | Column, tz: str | Column = "UTC") -> list[Column]:
    """``year``, ``month`` (1-12), ``day`` (1-31) and ``hour`` (0-23) columns."""
    wall = wall_clock(epoch_s, tz)
    return [
        F.year(wall).alias("year"),
        F.month(wall).alias("month"),
        F.dayofmonth(wall).alias("day"),
        F.hour(wall).alias("hour"),
    ]
