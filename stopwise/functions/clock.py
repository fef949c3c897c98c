"""Schedule clock texts and peak-hour flags as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival hours counted as the morning and evening peak.
PEAK_HOURS = (7, 8, 9, 16, 17, 18)

CLOCK_PATTERN = r"^(\d+):(\d{2}):(\d{2})$"


def trim_space(text: Column) -> Column:
    """The text without surrounding white space."""
    return F.trim(text, F.lit(" \t\n\r\f\u000b"))


def clock_seconds_trimmed(t: Column, on_bad_time: str = "zero") -> Column:
    """``clock_seconds`` of a text that is already trimmed (one pattern test, one split).

    ``on_bad_time="null"`` gives null instead of 0 for null, empty or malformed texts.
    """
    parts = F.split(t, ":")
    h = F.get(parts, 0).try_cast("bigint")
    m = F.get(parts, 1).try_cast("bigint")
    s = F.get(parts, 2).try_cast("bigint")
    total = F.try_add(F.try_add(F.try_multiply(h, F.lit(3600)), m * 60), s)
    parsed = F.when(t.rlike(CLOCK_PATTERN), total)
    if on_bad_time == "null":
        return parsed
    if on_bad_time != "zero":
        raise ValueError(f"on_bad_time must be 'zero' or 'null', not {on_bad_time!r}")
    return F.coalesce(parsed, F.lit(0).cast("bigint"))


def clock_seconds(text: Column, on_bad_time: str = "zero") -> Column:
    """Seconds of the service day for an ``H:MM:SS`` text; hours may pass 23.

    Surrounding white space is ignored. Null, empty and malformed texts give 0,
    as the schedule treats an untimed stop as midnight.
    """
    return clock_seconds_trimmed(trim_space(text), on_bad_time)


def hour_of_day(seconds: Column) -> Column:
    """Clock hour 0-23; times past midnight wrap."""
    return F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int")


def minute_of_hour(seconds: Column) -> Column:
    return F.pmod(F.floor(seconds / 60), F.lit(60)).cast("int")


def is_peak(hour: Column, peak_hours=PEAK_HOURS) -> Column:
    return F.coalesce(hour.isin(list(peak_hours)), F.lit(False)).cast("int")
