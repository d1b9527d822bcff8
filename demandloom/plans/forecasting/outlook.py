"""Forecasts and capacity recommendations, backtested on the last weeks of the history."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandloom.operators.daily import daily_demand, latest_day
from demandloom.plans.forecasting.seasonal import forecast_demand, with_actuals
from demandloom.schema import DAY, KEYS
from demandloom.sources.scratch import resolve_output_folder, scratch_scope
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_history
from demandloom.spec import DEFAULT_RULES

FORECAST_DAYS = 28
PLAN_DAYS = 14
SERVICE_LEVEL = 0.95


def forecast_with_intervals(daily_df: DataFrame, origin: date) -> DataFrame:
    """Forecast four weeks ahead, with 80% prediction intervals, actuals and a constant baseline."""
    forecasts_df = forecast_demand(
        daily_df, origin, FORECAST_DAYS, {"lower_80": 0.1, "upper_80": 0.9}
    )
    baseline = col("last_week_mean").alias("baseline")
    return with_actuals(forecasts_df, daily_df.filter(col(DAY) > origin)).select(
        *KEYS, "forecast_day", "actual", baseline, "forecast", "lower_80", "upper_80"
    )


def recommend(
    daily_df: DataFrame, origin: date, service_level: float = SERVICE_LEVEL
) -> DataFrame:
    """Recommend two weeks of capacity at ``service_level``, alongside a fixed-ratio baseline.

    The service level is the probability that capacity covers demand. If a unit of shortfall costs
    0.95 and an idle unit 0.05, the 0.95 quantile also minimises the expected cost.
    """
    forecasts_df = forecast_demand(
        daily_df, origin, PLAN_DAYS, {"recommended_capacity": service_level}
    )
    ratio_capacity = (col("last_week_mean") * DEFAULT_RULES.capacity_ratio).alias(
        "ratio_capacity"
    )
    return with_actuals(forecasts_df, daily_df.filter(col(DAY) > origin)).select(
        *KEYS,
        col("forecast_day").alias("plan_day"),
        "actual",
        ratio_capacity,
        "recommended_capacity",
    )


def save_with_origin(df: DataFrame, path: str, origin: date) -> DataFrame:
    """Write ``df`` as the table's partition for ``origin`` and return the stored rows."""
    table = StoredTable(df.sparkSession, path)
    table.put(origin.isoformat(), df.withColumn("origin", lit(origin)))
    return table.read([origin.isoformat()]).drop("origin")


@scratch_scope()
def forecast_four_weeks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out and forecast the history's last four weeks, writing the ``forecasts`` table."""
    history_df = read_history(spark, data_dir)
    origin = latest_day(history_df) - timedelta(days=FORECAST_DAYS)
    path = f"{resolve_output_folder(spark, output, 'forecast_four_weeks')}/forecasts"
    return save_with_origin(
        forecast_with_intervals(daily_demand(history_df), origin), path, origin
    )


@scratch_scope()
def recommend_capacity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out the history's last two weeks and write capacity ``recommendations`` for them."""
    history_df = read_history(spark, data_dir)
    origin = latest_day(history_df) - timedelta(days=PLAN_DAYS)
    path = (
        f"{resolve_output_folder(spark, output, 'recommend_capacity')}/recommendations"
    )
    return save_with_origin(recommend(daily_demand(history_df), origin), path, origin)
