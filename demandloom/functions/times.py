"""Calendar fields and exact arithmetic on timezone-naive (``timestamp_ntz``) timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    lit,
    month,
    pmod,
    quarter,
    unix_date,
    weekday,
    year,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def time_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch, independent of the session time zone."""
    day = timestamp.cast("date")
    since_midnight = timestamp.cast("timestamp_ntz") - day.cast("timestamp_ntz")
    micros_of_day = (since_midnight * MICROS_PER_SECOND).cast("long")
    return unix_date(day).cast("long") * MICROS_PER_DAY + micros_of_day


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``; the inverse of ``epoch_micros``."""
    return expr(_EPOCH) + expr("INTERVAL '0.000001' SECOND") * micros


def floor_to(number: Column, step: int) -> Column:
    """Round the integer ``number`` down to a multiple of ``step``."""
    return number - pmod(number, lit(step))


def calendar_fields(timestamp: Column) -> dict[str, Column]:
    """Return year, month, day, weekday (Monday 0 to Sunday 6) and quarter, keyed by column name."""
    return {
        "year": year(timestamp),
        "month": month(timestamp),
        "day": dayofmonth(timestamp),
        "day_of_week": weekday(timestamp),
        "quarter": quarter(timestamp),
    }
