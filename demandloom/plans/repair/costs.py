"""Compute the cost of demand from an effective-dated price list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lead,
    max_by,
    to_date,
    trunc,
)

from demandloom.functions.values import built_in_price
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.daily import get_latest_per_day
from demandloom.operators.joins import lookup_join
from demandloom.schema import COST, DATE, DAY, DEMAND, KEYS
from demandloom.sources.tables import read_history, read_rates


def build_price_periods(rates_df: DataFrame) -> DataFrame:
    """Build each service's price periods, from ``valid_from`` to ``valid_until`` (exclusive).

    Rates with a null price are ignored. If several start on the same day, the one with the highest
    ``rate_id`` is used.
    """
    latest_rates_df = (
        drop_missing(rates_df, ["unit_price"])
        .groupBy("service_type", "valid_from")
        .agg(
            *[max_by(name, "rate_id").alias(name) for name in ("rate_id", "unit_price")]
        )
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("service_type").orderBy("valid_from")
    )
    return latest_rates_df.withColumn("valid_until", next_valid_from)


def with_unit_price(df: DataFrame, rates_df: DataFrame, day: Column) -> DataFrame:
    """Add the ``rate_id`` and ``unit_price`` in effect on ``day``, or else the built-in price.

    Periods don't overlap, so this as-of join needs no ranking and cannot fan out.
    """
    is_unexpired = isnull("valid_until") | (day < col("valid_until"))
    is_effective = (col("valid_from") <= day) & is_unexpired
    priced_df = lookup_join(
        df, build_price_periods(rates_df), ["service_type"], where=is_effective
    )
    unit_price = coalesce("unit_price", built_in_price(col("service_type")))
    return priced_df.withColumn("unit_price", unit_price).drop(
        "valid_from", "valid_until"
    )


def fill_costs(history_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return each record's price and cost; ``is_filled`` flags costs imputed from demand."""
    imputed_cost = col(DEMAND) * col("unit_price")
    return with_unit_price(history_df, rates_df, to_date(DATE)).select(
        "record_id",
        "rate_id",
        "unit_price",
        coalesce(COST, imputed_cost).alias(COST),
        (isnull(COST) & imputed_cost.isNotNull()).alias("is_filled"),
    )


def check_billing(
    daily_df: DataFrame, rates_df: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Reconcile recorded cost against demand at each day's list price, per series and month.

    Only days with a demand, a cost and a list price are included. A day is overbilled or
    underbilled if its cost differs by more than the relative ``tolerance``.
    """
    priced_df = with_unit_price(
        drop_missing(daily_df, [DEMAND, COST]), rates_df, col(DAY)
    )
    listed_cost = col(DEMAND) * col("unit_price")
    cost_diff = col(COST) - listed_cost
    allowed_diff = F.abs(listed_cost) * tolerance
    return (
        drop_missing(priced_df, ["rate_id"])
        .groupBy(*KEYS, trunc(DAY, "month").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            count_if(cost_diff > allowed_diff).alias("n_overbilled"),
            count_if(cost_diff < -allowed_diff).alias("n_underbilled"),
            F.sum(COST).alias("recorded_cost"),
            F.sum(listed_cost).alias("listed_cost"),
        )
    )


def fill_cost_from_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the history's missing costs using the price in effect on each record's date."""
    history_df = read_history(spark, data_dir).select(
        "record_id", "service_type", DATE, DEMAND, COST
    )
    return fill_costs(history_df, read_rates(spark, data_dir))


def monthly_billing_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the history's costs against the price list to find billing or demand errors."""
    daily_df = get_latest_per_day(read_history(spark, data_dir), [DEMAND, COST])
    return check_billing(daily_df, read_rates(spark, data_dir))
