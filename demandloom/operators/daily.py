"""Operators for daily time series, with one row per series and UTC day.

Restated records are deduplicated before the shuffle. Each series then has at most one row per day,
regardless of its input size, so plain windows and arrays over a series are safe from skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    first,
    max_by,
    pmod,
    struct,
    to_date,
    trunc,
    unix_date,
    when,
)

from demandloom.functions.times import time_literal
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.groups import aggregate_in_ranges
from demandloom.operators.skew import compute_task_count, get_max_task_rows
from demandloom.schema import DATE, DAY, DEMAND, KEYS
from demandloom.sources.sizes import propagate_row_bound, get_row_bound


def get_latest_per_day(
    records: DataFrame, columns: Sequence[str], sequence: str = "record_id"
) -> DataFrame:
    """Return ``columns`` from the latest record per series and ``usage_day``, including nulls."""
    grouped = drop_missing(records, KEYS).groupBy(*KEYS, to_date(DATE).alias(DAY))
    return grouped.agg(*[max_by(name, sequence).alias(name) for name in columns])


def aggregate_days(df: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate stored rows by series and day in one shuffle that also clusters them by month."""
    with_month = propagate_row_bound(df, df.withColumn("_month", trunc(DAY, "month")))
    return aggregate_in_ranges(with_month, ["_month", *KEYS, DAY], *aggregates).drop(
        "_month"
    )


def get_latest_per_day_in_ranges(
    history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like ``get_latest_per_day``, but check the stored row count first to keep tasks small."""
    get_row_bound(history)
    valid_df = propagate_row_bound(
        history, drop_missing(history, KEYS).withColumn(DAY, to_date(DATE))
    )
    days = aggregate_days(valid_df, max_by(struct(*columns), "record_id").alias("at"))
    return propagate_row_bound(history, days.select(*KEYS, DAY, "at.*"))


def daily_demand(history: DataFrame) -> DataFrame:
    """Return the latest demand per series and day, dropping days where it is null."""
    return drop_missing(get_latest_per_day(history, [DEMAND]), [DEMAND])


def latest_day(history: DataFrame) -> date:
    """Return the table's latest UTC day, or today as an arbitrary default if it is empty."""
    return history.agg(to_date(F.max(DATE))).first()[0] or date.today()


def filter_last_n_days(history: DataFrame, last_day: date, n_days: int) -> DataFrame:
    """Filter to the ``n_days`` ending on ``last_day``, in a way that allows predicate pushdown."""
    end = datetime.combine(last_day, time.max)
    start = datetime.combine(last_day - timedelta(days=n_days - 1), time.min)
    return history.filter(col(DATE).between(time_literal(start), time_literal(end)))


def repartition_by_series(days: DataFrame) -> DataFrame:
    """Repartition by series key, so larger tables get more partitions rather than larger ones."""
    return propagate_row_bound(days, days.repartition(compute_task_count(days), *KEYS))


def repartition_for_windows(days: DataFrame) -> DataFrame:
    """Repartition a large table by series before a chain of window functions.

    A task buffers its rows once per sort in the chain, so it holds far more than the shuffle size
    Spark would use to choose the partition count.
    """
    return (
        repartition_by_series(days)
        if get_row_bound(days) > get_max_task_rows(days.sparkSession)
        else days
    )


@contextmanager
def kept_by_series(days: DataFrame) -> Iterator[DataFrame]:
    """Repartition and persist so per-series windows, aggregates and joins share one shuffle.

    Staging the table would lose its partitioning, so it is cached on executor disks until the block
    exits. Spark recomputes lost partitions from ``days``.
    """
    # Spark would constant-fold a literal key, partition by the value instead of the column, and
    # then reshuffle on every pass. An always-true condition prevents the folding.
    always_true = pmod(F.hash(DAY), 1) == 0
    days = propagate_row_bound(
        days, days.withColumns({key: when(always_true, col(key)) for key in KEYS})
    )
    cached_df = (
        repartition_by_series(days)
        .sortWithinPartitions(*KEYS, DAY)
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Query plans can rely on the partitioning only after the cache is materialized.
        get_row_bound(cached_df)
        yield cached_df
    finally:
        cached_df.unpersist()


def daily_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by day."""
    return Window.partitionBy(*KEYS).orderBy(unix_date(DAY))


def day_range_window(start: int, end: int) -> WindowSpec:
    """Return a range frame between calendar-day offsets from the row; negative means earlier."""
    return daily_window().rangeBetween(start, end)


def lag_days(column: str, days: int) -> Column:
    """Return the series' value exactly ``days`` calendar days earlier, or null if no row exists."""
    return first(column).over(day_range_window(-days, -days))


def group_consecutive_days(days: DataFrame, same: Sequence[str] = ()) -> GroupedData:
    """Group each series into runs of consecutive days with equal values in the ``same`` columns."""
    row_number = F.row_number().over(Window.partitionBy(*KEYS, *same).orderBy(DAY))
    return days.withColumn("run", date_sub(DAY, row_number)).groupBy(
        *KEYS, *same, "run"
    )


def run_extent_aggregates() -> list[Column]:
    """Return aggregates for ``group_consecutive_days``: ``first_day``, ``last_day``, ``n_days``."""
    n_days = count("*").cast("int").alias("n_days")
    return [F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"), n_days]


def with_geography(
    df: DataFrame, region_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``geography`` onto daily or coarser rows, dropping unmatched rows by default."""
    return df.join(drop_missing(region_lookup, ["geography"]), "region", how)
