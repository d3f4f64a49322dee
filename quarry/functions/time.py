"""Spans between zone-less timestamps.

Differences are taken in whole microseconds, so no session time zone is involved,
and converted to fractional hours or days with one floating-point division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: str | Column, end: str | Column) -> Column:
    """end - start in microseconds (bigint)."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return micros_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def hours_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def days_between(start: str | Column, end: str | Column) -> Column:
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))
