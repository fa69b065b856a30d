"""Wall-clock time helpers.

Feed times are local wall-clock text without a zone, so everything here
works on ``timestamp_ntz`` and never depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date and a time of day as the devices write them: the hour may
# lack its leading zero; hour 24, missing seconds and letters are rejected.
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATETIME_PATTERN = DATE_PATTERN + " " + TIME_PATTERN

_EPOCH = _dt.datetime(1970, 1, 1)


def parse_wallclock(text: Column) -> Column:
    """``yyyy-MM-dd H:mm:ss`` text to ``timestamp_ntz``; NULL when malformed
    or not a real date (the strict pattern first, then a safe cast)."""
    return F.when(
        text.rlike("^" + DATETIME_PATTERN + r"\z"), text.try_cast("timestamp_ntz")
    )


def parse_date_and_time(date_text: Column, time_text: Column) -> Column:
    """A date field and a time-of-day field to one ``timestamp_ntz``."""
    ok = date_text.rlike("^" + DATE_PATTERN + r"\z") & time_text.rlike(
        "^" + TIME_PATTERN + r"\z"
    )
    return F.when(ok, F.concat_ws(" ", date_text, time_text).try_cast("timestamp_ntz"))


def floor_minutes(ts: Column, minutes: int = 5) -> Column:
    """Start of the ``minutes``-long bucket holding ``ts`` (always rounds down)."""
    if minutes <= 0 or 60 % minutes:
        raise ValueError("bucket minutes must divide an hour")
    return F.make_timestamp_ntz(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.floor(F.minute(ts) / minutes).cast("int") * minutes,
        F.lit(0),
    )


def floor_hour(ts: Column) -> Column:
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def cut_to_minute(ts: Column) -> Column:
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def add_minutes(ts: Column, minutes: Column) -> Column:
    return F.timestamp_add("MINUTE", minutes, ts)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, as ``timestamp_diff`` counts them
    but without its calendar arithmetic: this runs for every row of a feed."""
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return (micros / 1_000_000).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time (no zone applied)."""
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)


def day_type(ts: Column) -> Column:
    """Timetable day type: 1 Monday-Thursday, 5 Friday, 6 Saturday-Sunday."""
    dow = F.dayofweek(ts)  # 1 = Sunday ... 7 = Saturday
    return (
        F.when(dow.isin(1, 7), F.lit(6)).when(dow == 6, F.lit(5)).otherwise(F.lit(1))
    )


def half_hour_slot(ts: Column) -> Column:
    """Timetable slot ``HHmm``: the half hour of ``ts``; hours 00-04 read as 05."""
    hour = F.greatest(F.hour(ts), F.lit(5))
    half = F.when(F.minute(ts) < 30, F.lit("00")).otherwise(F.lit("30"))
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), half)


def format_ts(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
