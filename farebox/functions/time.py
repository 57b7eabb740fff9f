"""Time expressions over wall-clock ``timestamp_ntz`` trip times.

Times are never converted between zones, so a session zone with daylight saving
changes nothing. Elapsed time is measured, not counted
in clock boundaries: 10:00:50 to 10:01:10 is 0 whole minutes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Whole seconds from ``start`` to ``end``, negative when ``end`` comes first."""
    return (_col(end) - _col(start)).cast("interval second").cast("long")


def elapsed_minutes(start: str | Column = PICKUP, end: str | Column = DROPOFF) -> Column:
    """Whole elapsed minutes from ``start`` to ``end``, truncated toward zero."""
    seconds = elapsed_seconds(start, end)
    return ((seconds - seconds % 60) / 60).cast("long")


def hour_of(ts: str | Column = PICKUP) -> Column:
    """Wall-clock hour 0 to 23, as a bigint."""
    return F.hour(_col(ts)).cast("long")


def date_of(ts: str | Column = PICKUP) -> Column:
    """Date part of a wall-clock time."""
    return F.to_date(_col(ts))


def month_start_of(ts: str | Column = PICKUP) -> Column:
    """First day of the month of a wall-clock time, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def ntz_literal(year: int, month: int = 1, day: int = 1) -> Column:
    """A ``timestamp_ntz`` literal at midnight of the given day."""
    return F.lit(f"{int(year):04d}-{int(month):02d}-{int(day):02d} 00:00:00").cast("timestamp_ntz")


def in_year(ts: str | Column, year: int) -> Column:
    """``ts`` falls in ``year``, written as a range so Parquet can skip row groups."""
    c = _col(ts)
    return (c >= ntz_literal(year)) & (c < ntz_literal(year + 1))
