"""Decompose month-over-month cost changes into their drivers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    lit,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from demandloom.operators.daily import get_latest_per_day, with_geography
from demandloom.schema import COST, DATE, DAY, DEMAND, KEYS
from demandloom.sources.tables import read_directory, read_history


def decompose_cost_changes(
    daily_df: DataFrame,
    directory_df: DataFrame,
    first_day: date | None,
    last_day: date | None,
) -> DataFrame:
    """Split the cost change per geography, service and month into four additive effects.

    For a series with demand in both months, the change is attributed to the number of reported
    days, daily demand and unit price, in that order. Any other series is new or discontinued and
    counts as turnover. Results cover the month after ``first_day`` to the month of ``last_day``.
    """
    totals = expr(
        f"struct(count(*) AS days, sum({DEMAND}) AS units, sum({COST}) AS cost)"
    )
    monthly_df = (
        daily_df.filter((col(DEMAND) >= 0) & (col(COST) >= 0))
        .groupBy(*KEYS, trunc(DAY, "month").alias("month"))
        .agg(totals.alias("sums"))
    )
    # Emit each month twice: as the current month and as the next month's baseline.
    current, previous = (F.max(when(col("age") == lag, col("sums"))) for lag in (0, 1))
    month = col("month_start")
    comparison_df = (
        monthly_df.withColumn("age", explode(lit([0, 1])))
        .groupBy(*KEYS, add_months("month", "age").alias("month_start"))
        .agg(previous.alias("old"), current.alias("new"))
        .filter((month > lit(first_day)) & (month <= lit(last_day)))
    )
    previous_cost = zeroifnull("old.cost")
    current_cost = zeroifnull("new.cost")
    days_adjusted_cost = previous_cost * try_divide("new.days", "old.days")
    volume_adjusted_cost = previous_cost * try_divide("new.units", "old.units")
    is_continuing = expr("(old.units > 0 AND new.units > 0) IS TRUE")
    metrics = {
        "previous_cost": previous_cost,
        "total_cost": current_cost,
        "days_effect": when(is_continuing, days_adjusted_cost - previous_cost),
        "demand_effect": when(is_continuing, volume_adjusted_cost - days_adjusted_cost),
        "price_effect": when(is_continuing, current_cost - volume_adjusted_cost),
        "turnover_effect": when(~is_continuing, current_cost - previous_cost),
    }
    return (
        with_geography(comparison_df, directory_df, "left")
        .groupBy("geography", "service_type", "month_start")
        .agg(
            *[zeroifnull(F.sum(metric)).alias(name) for name, metric in metrics.items()]
        )
    )


def explain_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each month's cost change into days, demand, price and series turnover effects."""
    history_df = read_history(spark, data_dir)
    date_range = history_df.agg(to_date(F.min(DATE)), to_date(F.max(DATE))).first()
    daily_df = get_latest_per_day(history_df, [DEMAND, COST])
    return decompose_cost_changes(
        daily_df, read_directory(spark, data_dir), *date_range
    )
