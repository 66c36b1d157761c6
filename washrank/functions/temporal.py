"""Time arithmetic on wall-clock timestamps without zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def ntz(col: Column) -> Column:
    """A timestamp or date column as ``timestamp_ntz``."""
    return col.cast("timestamp_ntz")


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A wall-clock literal, built from text so no time zone touches it."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def epoch_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock time, independent of
    the session time zone."""
    return (ntz(col) - ntz_literal(dt.datetime(1970, 1, 1))).cast("decimal(38,6)") * 1_000_000


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down, so
    negative when ``end`` is earlier; NULL if either is NULL."""
    seconds = (ntz(end) - ntz(start)).cast("decimal(38,6)")
    return F.floor(seconds / F.lit(86400)).cast("long")


def recency_weight(days: Column, decay_days: float) -> Column:
    """``exp(-max(days, 0) / decay_days)``: events after the scoring date
    weigh 1; NULL days give NULL."""
    clipped = F.when(days < 0, F.lit(0)).otherwise(days)
    return F.exp(-clipped.cast("double") / F.lit(float(decay_days)))


def period_start(unit: str, col: Column) -> Column:
    """First instant of the calendar ``unit`` (day, week, month, quarter or
    year) of a wall-clock time, through a plain date, so the session time zone
    never shifts it."""
    date = ntz(col).cast("date")
    return (date if unit == "day" else F.trunc(date, unit)).cast("timestamp_ntz")
