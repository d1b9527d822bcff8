"""Measure the benefit of pooling a service's capacity across the regions of a geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, trunc

from demandloom.operators.daily import daily_demand, get_latest_per_day, with_geography
from demandloom.operators.joins import join_group_aggregates
from demandloom.operators.ranks import with_running_totals
from demandloom.schema import CAPACITY, DAY, DEMAND, KEYS
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_directory, read_history
from demandloom.spec import DEFAULT_RULES

# Relative tolerance for matching daily totals to the peak, as float sums depend on summation order.
_PEAK_TOLERANCE = 1e-9


def compare_peaks(daily_df: DataFrame, directory: DataFrame) -> DataFrame:
    """Compare the sum of regional peaks with the pooled peak per geography, service and month."""
    group_keys = ["geography", "service_type", "month_start"]
    enriched_df = with_geography(daily_df.filter(col(DEMAND) > 0), directory)
    enriched_df = enriched_df.withColumn("month_start", trunc(DAY, "month"))
    regional_df = (
        enriched_df.groupBy(*group_keys, "region")
        .agg(F.max(DEMAND).alias("peak"))
        .groupBy(*group_keys)
        .agg(count("*").alias("n_regions"), F.sum("peak").alias("sum_of_peaks"))
    )
    pooled_df = (
        enriched_df.groupBy(*group_keys, DAY)
        .agg(F.sum(DEMAND).alias("total"))
        .withColumn("pooled_peak", F.max("total").over(Window.partitionBy(*group_keys)))
        .filter(col("total") >= col("pooled_peak") * (1 - _PEAK_TOLERANCE))
        .groupBy(*group_keys, "pooled_peak")
        .agg(F.min(DAY).alias("peak_day"))
    )
    return regional_df.join(pooled_df, group_keys)


def allocate_max_min_fair(
    daily_df: DataFrame,
    directory: DataFrame,
    headroom: float = DEFAULT_RULES.capacity_ratio,
) -> DataFrame:
    """Allocate each region its requested units, capped at a common level that exhausts the pool.

    If the ``k`` smallest requests are met in full, the other regions split the remainder equally.
    The cap is the largest such share over all ``k``, so running totals find it without iterating.
    """
    pool_keys = ["geography", "service_type", DAY]
    valid_df = daily_df.filter((col(DEMAND) >= 0) & (col(CAPACITY) >= 0))
    requested = col("wanted_units")
    requests = stage(
        with_geography(valid_df, directory).withColumn(
            "wanted_units", col(DEMAND) * headroom
        )
    )
    running_totals = with_running_totals(
        requests.withColumn("n", lit(1)),
        pool_keys,
        ["wanted_units", "region"],
        ["n", "wanted_units", CAPACITY],
    )
    remaining_capacity = col(f"{CAPACITY}_total") - (
        col("wanted_units_running") - requested
    )
    allocation_caps = running_totals.groupBy(*pool_keys).agg(
        F.sum(CAPACITY).alias("pool_capacity"),
        F.max(remaining_capacity / (col("n_total") - col("n_running") + 1)).alias(
            "level"
        ),
    )
    granted = least(requested, "level").alias("granted_units")
    return join_group_aggregates(requests, allocation_caps, pool_keys).select(
        *KEYS, DAY, "geography", "pool_capacity", requested, granted
    )


def pooled_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each geography's pooled monthly peak with its regional peaks, for pool sizing."""
    daily_df = daily_demand(read_history(spark, data_dir))
    return compare_peaks(daily_df, read_directory(spark, data_dir))


def rebalance_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each geography's daily capacity across its regions, targeting 1.25 times demand."""
    daily_df = get_latest_per_day(read_history(spark, data_dir), [DEMAND, CAPACITY])
    return allocate_max_min_fair(daily_df, read_directory(spark, data_dir))
