"""Time arithmetic on exact integer microseconds.

Buckets and windows are computed on ``unix_micros`` with integer division, so
they are epoch-aligned, independent of the session zone and free of
floating-point rounding.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def to_micros(duration: str | int | float) -> int:
    """``"5 seconds"``, ``"1 hour"``, ``"60 s"`` or a number of seconds, as microseconds."""
    if isinstance(duration, (int, float)):
        return int(round(duration * 1_000_000))
    m = re.fullmatch(r"\s*(\d+(?:\.\d+)?)\s*([a-zA-Z]+)\s*", duration)
    if not m:
        raise ValueError(f"cannot read duration {duration!r}")
    value, unit = float(m.group(1)), m.group(2).lower()
    aliases = {"us": "microsecond", "ms": "millisecond", "s": "second", "sec": "second", "min": "minute", "h": "hour", "d": "day"}
    unit = aliases.get(unit, unit.rstrip("s"))
    if unit not in MICROS:
        raise ValueError(f"unknown time unit in {duration!r}")
    return int(round(value * MICROS[unit]))


def micros(col: str | Column) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def floor_div(value: Column, size: int) -> Column:
    """Exact floor division of a BIGINT column by a positive constant."""
    return F.call_function("div", value - F.pmod(value, F.lit(size)), F.lit(size).cast("long"))


def bucket(col: str | Column, size_us: int) -> Column:
    """Index of the epoch-aligned bucket of ``size_us`` microseconds holding the time."""
    return floor_div(micros(col), size_us)


def bucket_start(col: str | Column, size_us: int) -> Column:
    """Start of the epoch-aligned, half-open bucket holding the time."""
    m = micros(col)
    return F.timestamp_micros(m - F.pmod(m, F.lit(size_us)))


def shift(col: str | Column, delta_us: int | Column) -> Column:
    """The time moved by ``delta_us`` microseconds."""
    d = delta_us if isinstance(delta_us, Column) else F.lit(delta_us)
    return F.timestamp_micros(micros(col) + d)


def utc_day(col: str | Column) -> Column:
    """The UTC calendar day of a time, whatever the session zone."""
    return F.date_from_unix_date(floor_div(micros(col), MICROS["day"]).cast("int"))


def epoch_millis(col: str | Column) -> Column:
    """Whole milliseconds since the epoch, truncated toward negative infinity."""
    return floor_div(micros(col), 1_000)
