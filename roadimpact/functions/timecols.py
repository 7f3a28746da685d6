"""Time columns as JVM-side expressions.

Epoch seconds are taken with ``timestamp_diff`` against the epoch, which does
not consult the session time zone for ``timestamp_ntz`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# Crash reports before this time predate the sensor feed's usable history.
USABLE_CRASH_FLOOR = "2017-01-01 00:00:00"

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_TIME_TEXT = r"^\d{2}:[0-5]\d:[0-5]\d$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ntz() -> Column:
    return F.expr(EPOCH_NTZ)


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts))


def epoch_seconds(ts) -> Column:
    """Whole seconds since the epoch, rounded down (as ``unix_timestamp``)."""
    return F.floor(epoch_micros(ts) / F.lit(1_000_000)).cast("long")


def from_epoch_seconds(seconds) -> Column:
    """Wall-clock timestamp of whole epoch seconds (session time zone pinned to UTC)."""
    return F.timestamp_add("SECOND", _col(seconds), epoch_ntz())


def add_seconds(ts, seconds: int) -> Column:
    return F.timestamp_add("SECOND", F.lit(seconds), _col(ts))


def ntz_literal(text: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def strip_spaces(c) -> Column:
    """Remove surrounding white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def event_time_from_text(date_col, time_col) -> Column:
    """Crash time from ``yyyy-MM-dd`` date text and ``HH:mm:ss`` time text.

    Null unless both parts, with surrounding white space removed, match their
    pattern exactly and name a real calendar instant (hour 00-23, a real day).
    Unlike a bare ``to_timestamp(concat(...))`` a missing time does not turn
    into midnight and a missing date does not turn into today.
    """
    d = strip_spaces(date_col)
    t = strip_spaces(time_col)
    well_formed = d.rlike(_DATE_TEXT) & t.rlike(_TIME_TEXT)
    parsed = F.try_make_timestamp_ntz(
        F.substring(d, 1, 4).cast("int"), F.substring(d, 6, 2).cast("int"),
        F.substring(d, 9, 2).cast("int"), F.substring(t, 1, 2).cast("int"),
        F.substring(t, 4, 2).cast("int"), F.substring(t, 7, 2).cast("decimal(8,6)"))
    return F.when(well_formed, parsed)


def five_minute_mark(ts) -> Column:
    """Nearest 5-minute mark, halves rounding up: floor((s + 150) / 300) * 300."""
    s = epoch_seconds(ts)
    return from_epoch_seconds(F.floor((s + F.lit(150)) / F.lit(300)) * F.lit(300))


def minute_offset(ts, origin) -> Column:
    """(ts - origin) in whole seconds divided by 60, as a double (90 s is 1.5)."""
    return (epoch_seconds(ts) - epoch_seconds(origin)).cast("double") / F.lit(60.0)


def time_bucket(ts, bucket_seconds: int) -> Column:
    """Index of the fixed-width time bucket holding ``ts``."""
    return F.floor(epoch_seconds(ts) / F.lit(bucket_seconds)).cast("long")


def half_year_key(ts) -> Column:
    """'<year>_part1' before 2 July 12:00:00 of the timestamp's own year, else '<year>_part2'."""
    t = _col(ts)
    year = F.year(t)
    cut = F.make_timestamp_ntz(year, F.lit(7), F.lit(2), F.lit(12), F.lit(0), F.lit(0))
    return F.concat(F.lpad(year.cast("string"), 4, "0"),
                    F.when(t < cut, F.lit("_part1")).otherwise(F.lit("_part2")))


def relation_to(ts, origin) -> Column:
    """'before', 'after' or 'collision' (equal) of ``ts`` relative to ``origin``."""
    t, o = _col(ts), _col(origin)
    return (F.when(t < o, F.lit("before"))
            .when(t > o, F.lit("after"))
            .when(t == o, F.lit("collision")))
