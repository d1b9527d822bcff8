"""Detect outages that affect many series at once, which suggests a common external cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from demandloom.operators.cleaning import drop_missing
from demandloom.operators.daily import get_latest_per_day, with_geography
from demandloom.schema import AVAILABILITY, CAPACITY, DAY, DEMAND
from demandloom.sources.tables import read_directory, read_history
from demandloom.spec import DEFAULT_RULES

OUTAGE_AVAILABILITY_THRESHOLD = 99.9
MIN_DOWN_FRACTION = 0.25

_COUNT_COLUMNS = ("n_judged", "n_down", "n_overloaded")


def find_shared_outages(daily_df: DataFrame, directory: DataFrame) -> DataFrame:
    """Find days when at least two, and at least 25%, of a region's or geography's series are down.

    Overloaded series (demand above capacity) are excluded, since overload explains their downtime.
    A geography needs at least two affected regions, as single regions are reported separately.
    """
    is_overloaded = coalesce(col(DEMAND) > col(CAPACITY), lit(False))
    is_down = ~is_overloaded & (col(AVAILABILITY) < OUTAGE_AVAILABILITY_THRESHOLD)
    clamped_availability = greatest(AVAILABILITY, lit(DEFAULT_RULES.availability_floor))
    conditions = (~is_overloaded, is_down, is_overloaded)
    region_stats = (
        drop_missing(daily_df, [AVAILABILITY])
        .groupBy("region", DAY)
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions)
            ],
            F.sum(when(is_down, clamped_availability)).alias("availability_sum"),
        )
    )
    grains = expr(
        "stack(2, 'region', region, 'geography', geography) AS (grain, member)"
    )
    return (
        with_geography(region_stats, directory, "left")
        .select("*", grains)
        .filter(isnotnull("member"))
        .groupBy("grain", "member", DAY)
        .agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            count_if(col("n_down") > 0).alias("n_regions"),
            try_divide(F.sum("availability_sum"), F.sum("n_down")).alias(
                "mean_availability"
            ),
        )
        .filter(col("n_down") >= greatest(lit(2), col("n_judged") * MIN_DOWN_FRACTION))
        .filter("grain = 'region' OR n_regions >= 2")
    )


def shared_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days when a region or geography had an outage not explained by overload."""
    daily_df = get_latest_per_day(
        read_history(spark, data_dir), [DEMAND, CAPACITY, AVAILABILITY]
    )
    return find_shared_outages(daily_df, read_directory(spark, data_dir))
