"""Additional lag features: long-window, calendar-day and point-in-time lags."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, max_by, when

from demandloom.operators.daily import day_range_window, lag_days, get_latest_per_day
from demandloom.operators.features import add_history
from demandloom.operators.feed import series_lines
from demandloom.schema import DATE, DAY, DEMAND, KEYS
from demandloom.sources.tables import read_feed, read_history
from demandloom.spec import HISTORY_SERIES


def add_calendar_lags(
    daily_df: DataFrame, lags: tuple[int, ...] = (1, 7, 364)
) -> DataFrame:
    """Add ``lag_<k>d`` and the 7-day rolling count and mean of demand, including the current day.

    Offsets are in calendar days, so a gap gives a null instead of shifting the weekday.
    """
    week_window = day_range_window(-6, 0)
    return daily_df.withColumns(
        {
            **{f"lag_{lag}d": lag_days(DEMAND, lag) for lag in lags},
            "n_window": count(DEMAND).over(week_window).cast("int"),
            "rolling_mean_7d": avg(DEMAND).over(week_window),
        }
    )


def compute_point_in_time_lags(
    feed_df: DataFrame, lags: tuple[int, ...] = (1, 7), cutoff_hour: int = 12
) -> DataFrame:
    """Return each lag per series and day, both as of ``cutoff_hour`` UTC and as its final value.

    The value known ``k`` days later is computed while aggregating each day's feed lines, which
    avoids a self-join across days.
    """
    aggregations = [max_by(DEMAND, "line_id").alias("final")]
    for lag in lags:
        is_on_time = col("received_at") <= col(DATE) + lit(
            timedelta(days=lag, hours=cutoff_hour)
        )
        aggregations.append(
            max_by(DEMAND, when(is_on_time, col("line_id"))).alias(f"known_{lag}")
        )
    daily_df = series_lines(feed_df).groupBy(*KEYS, DAY).agg(*aggregations)
    return daily_df.select(
        *KEYS,
        DAY,
        *[lag_days(f"known_{lag}", lag).alias(f"lag_{lag}_known") for lag in lags],
        *[lag_days("final", lag).alias(f"lag_{lag}_final") for lag in lags],
    )


def long_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with 14- and 28-row demand lags and 28- and 91-row rolling means."""
    records = read_history(spark, data_dir).select("record_id", *KEYS, DATE, DEMAND)
    return add_history(
        records, DEMAND, HISTORY_SERIES, lags=[14, 28], rolling_means=[28, 91]
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' daily history with demand lagged by a day, a week and 52 weeks."""
    return add_calendar_lags(
        get_latest_per_day(read_history(spark, data_dir), [DEMAND])
    )


def point_in_time_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving and restated feed lines change the lags seen at serving time."""
    return compute_point_in_time_lags(read_feed(spark, data_dir))
