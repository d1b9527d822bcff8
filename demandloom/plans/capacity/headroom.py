"""Capacity headroom backtests and runway estimates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    least,
    lit,
    max_by,
    pandas_udf,
    size,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from demandloom.functions.values import TOLERANCE, safe_divide
from demandloom.operators.daily import (
    daily_demand,
    day_range_window,
    latest_day,
    get_latest_per_day,
    filter_last_n_days,
)
from demandloom.schema import CAPACITY, DAY, DEMAND, KEYS
from demandloom.sources.tables import read_history

TREND_DAYS = 90
MIN_TREND_DAYS = 14

_TREND_SCHEMA = StructType(
    [StructField("slope", DoubleType()), StructField("current_level", DoubleType())]
)


def backtest_ratios(
    daily_df: DataFrame, ratio_percents: Sequence[int] = (100, 110, 125, 150, 200)
) -> DataFrame:
    """Backtest provisioning each percentage of the prior week's mean demand, per service.

    A day is scored only if all seven preceding days have valid demand.
    """
    demand = col(DEMAND)
    prior_week = day_range_window(-7, -1)
    planned_capacity = col("week_mean") * col("ratio_percent") / 100
    return (
        daily_df.filter(demand >= 0)
        .withColumn(
            "week_mean",
            when(count("*").over(prior_week) == 7, avg(demand).over(prior_week)),
        )
        .filter(isnotnull("week_mean"))
        .withColumn("ratio_percent", explode(lit(list(ratio_percents))))
        .groupBy("service_type", "ratio_percent")
        .agg(
            count("*").alias("n_days"),
            count_if(demand - planned_capacity > TOLERANCE).alias("n_short"),
            F.sum(planned_capacity).alias("planned_units"),
            F.sum(demand).alias("demanded_units"),
            F.sum(least(demand, planned_capacity)).alias("served_units"),
        )
    )


def estimate_runway(daily_df: DataFrame, as_of_date: date) -> DataFrame:
    """Fit each series' 90-day demand trend and estimate ``days_left`` until it reaches capacity.

    ``days_left`` is 0 if capacity is already reached. Otherwise it is null if demand isn't rising
    or capacity is unknown.
    """
    day_offset = datediff(DAY, lit(as_of_date))
    trends_df = (
        daily_df.filter(day_offset.between(1 - TREND_DAYS, 0))
        .groupBy(*KEYS)
        .agg(
            collect_list(
                when(isnotnull(DEMAND), struct(day_offset.alias("t"), DEMAND))
            ).alias("at"),
            max_by(CAPACITY, when(isnotnull(CAPACITY), day_offset)).alias(CAPACITY),
        )
        .filter(size("at") >= MIN_TREND_DAYS)
        .withColumn("line", _fit_theil_sen("at.t", f"at.{DEMAND}"))
        .select(*KEYS, size("at").alias("n_days"), "line.*", CAPACITY)
    )
    headroom = col(CAPACITY) - col("current_level")
    days_left = when(headroom <= 0, 0.0).otherwise(safe_divide(headroom, col("slope")))
    return trends_df.withColumn("days_left", days_left)


def headroom_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unmet demand and idle capacity for the 1.25 provisioning ratio and four others."""
    return backtest_ratios(daily_demand(read_history(spark, data_dir)))


def capacity_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' runway from the last day of history, using an outlier-robust trend."""
    history_df = read_history(spark, data_dir)
    as_of_date = latest_day(history_df)
    recent_df = filter_last_n_days(history_df, as_of_date, TREND_DAYS)
    return estimate_runway(
        get_latest_per_day(recent_df, [DEMAND, CAPACITY]), as_of_date
    )


@pandas_udf(_TREND_SCHEMA)
def _fit_theil_sen(times: pd.Series, demands: pd.Series) -> pd.DataFrame:
    """Fit a Theil-Sen line (median pairwise slope) to at most ``TREND_DAYS`` points per series."""

    def fit(t: np.ndarray, demand: np.ndarray) -> tuple[float, float]:
        i, j = np.triu_indices(len(t), 1)
        slope = np.median((demand[j] - demand[i]) / (t[j] - t[i]))
        return slope, np.median(demand - slope * t)

    return pd.DataFrame(map(fit, times, demands), columns=_TREND_SCHEMA.names)
