"""Parsing of clock times and dates as they appear in the feeds."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# H:mm:ss or HH:mm:ss after trimming blanks.
_PASSAGE_TIME = r"^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"


def passage_clock(time_col: Column) -> tuple[Column, Column]:
    """(valid, seconds since midnight) of a passage's clock-time text.

    Valid means: after trimming blanks it reads H:mm:ss or HH:mm:ss with hour
    0-23 and minute and second 0-59.  Seconds are null when not valid.
    """
    t = F.trim(time_col)
    h = F.substring_index(t, ":", 1).try_cast("int")
    m = F.substring_index(F.substring_index(t, ":", 2), ":", -1).try_cast("int")
    s = F.substring_index(t, ":", -1).try_cast("int")
    in_range = (h >= 0) & (h <= 23) & (m >= 0) & (m <= 59) & (s >= 0) & (s <= 59)
    valid = F.coalesce(t.rlike(_PASSAGE_TIME) & in_range, F.lit(False))
    # Range-guarded arithmetic without the pattern test: the optimizer may copy
    # this expression into pushed-down filters, so it must stay inexpensive,
    # and the guard keeps odd texts from overflowing.
    secs = F.when(in_range, h * 3600 + m * 60 + s)
    return valid, secs


def at_seconds(day: Column, secs: Column) -> Column:
    """A naive timestamp: the given date plus a number of seconds."""
    return F.timestamp_add("SECOND", secs, day.cast("timestamp_ntz"))


def ntz_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a naive timestamp, independent of any zone."""
    return (
        F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def seconds_of_day(ts: Column) -> Column:
    """Seconds since midnight of a naive timestamp."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def hour_text_seconds(text: Column) -> Column:
    """Seconds since midnight of an 'H:mm' or 'HH:mm' text column."""
    parts = F.split(F.trim(text), ":")
    return parts.getItem(0).try_cast("int") * 3600 + parts.getItem(1).try_cast("int") * 60


def hour_seconds(text: str) -> int:
    """Seconds since midnight of an 'H:mm' or 'HH:mm' parameter."""
    m = re.fullmatch(r"\s*(\d{1,2}):(\d{2})\s*", text)
    if not m:
        raise ValueError(f"not a time of day: {text!r}")
    return int(m.group(1)) * 3600 + int(m.group(2)) * 60


def in_daily_window(tod: Column, start_s, end_s) -> Column:
    """Time of day within [start, end], both inclusive; wraps past midnight when start > end."""
    start = start_s if isinstance(start_s, Column) else F.lit(start_s)
    end = end_s if isinstance(end_s, Column) else F.lit(end_s)
    return F.when(start <= end, (tod >= start) & (tod <= end)).otherwise((tod >= start) | (tod <= end))


def mess_datum(text: Column) -> Column:
    """Naive timestamp of a yyyyMMddHH station hour; null when it does not read so."""
    ok = text.rlike(r"^[0-9]{10}$")

    def part(a, n):
        return F.substring(text, a, n).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(9, 2), F.lit(0), F.lit(0))
    return F.when(ok, ts)


def iso_local(text: Column) -> Column:
    """Naive timestamp of a yyyy-MM-ddTHH:mm:ss text; null when it does not read so."""
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")

    def part(a, n):
        return F.substring(text, a, n).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(ok, ts)


_UNITS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}


def freq_seconds(freq) -> int:
    """Seconds of a bucket length given as seconds or text such as '10 minutes' or '1 hour'."""
    if isinstance(freq, int):
        secs = freq
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-z]+)\s*", str(freq).lower())
        if not m or m.group(2) not in _UNITS:
            raise ValueError(f"not a bucket length: {freq!r}")
        secs = int(m.group(1)) * _UNITS[m.group(2)]
    if secs <= 0 or 86400 % secs:
        raise ValueError("bucket length must divide a day")
    return secs


def bucket_start(ts: Column, freq) -> Column:
    """Start of the tumbling bucket holding ts, buckets aligned to midnight."""
    secs = freq_seconds(freq)
    return F.timestamp_add("SECOND", -(seconds_of_day(ts) % F.lit(secs)), ts)


def month_bounds(day: Column) -> tuple[Column, Column, Column]:
    """(first day, last day, first day of the next month) of a date's month."""
    first = F.trunc(day, "month")
    return first, F.last_day(day), F.add_months(first, 1)
