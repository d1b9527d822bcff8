"""Reports on capacity utilization, shortfalls, idle capacity and availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    lit,
    row_number,
    trunc,
    when,
)

from demandloom.functions.values import built_in_price, safe_divide, repair_availability
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.daily import (
    group_consecutive_days,
    get_latest_per_day,
    run_extent_aggregates,
    with_geography,
)
from demandloom.schema import AVAILABILITY, CAPACITY, COST, DAY, DEMAND, KEYS
from demandloom.sources.tables import read_directory, read_history

AVAILABILITY_TARGET = 99.9

_GRAINS = ("region", "geography", "service_type")


def roll_up_utilization(daily_df: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate monthly totals and utilization per ``member`` of each ``grain``, and overall.

    Days missing demand or capacity are excluded. Regions without a geography share a null member.
    """
    enriched_df = with_geography(
        drop_missing(daily_df, [DEMAND, CAPACITY]), directory, "left"
    )
    grouping_sets = [["month_start", grain] for grain in _GRAINS] + [["month_start"]]
    grain = coalesce(
        *[when(grouping(name) == 0, name) for name in _GRAINS], lit("total")
    )
    return (
        enriched_df.withColumn("month_start", trunc(DAY, "month"))
        .groupingSets(grouping_sets, "month_start", *_GRAINS)
        .agg(
            grain.alias("grain"),
            coalesce(*_GRAINS).alias("member"),
            count("*").alias("n_series_days"),
            F.sum(DEMAND).alias("total_demand"),
            F.sum(CAPACITY).alias("total_capacity"),
            F.sum(COST).alias("total_cost"),
            safe_divide(F.sum(DEMAND), F.sum(CAPACITY)).alias("utilization"),
        )
        .drop(*_GRAINS)
    )


def find_shortfalls(daily_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive days on which demand exceeded capacity."""
    shortfall = col(DEMAND) - col(CAPACITY)
    episodes = group_consecutive_days(daily_df.filter(col(DEMAND) > col(CAPACITY))).agg(
        *run_extent_aggregates(),
        F.sum(shortfall).alias("total_shortfall"),
        F.max(shortfall).alias("peak_shortfall"),
        F.min(AVAILABILITY).alias("min_availability"),
    )
    return episodes.drop("run")


def rank_idle_capacity(
    daily_df: DataFrame, directory: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` series in each geography by idle capacity cost.

    Spark applies the rank limit before the shuffle too, so no task sorts a whole geography.
    """
    idle_units = greatest(col(CAPACITY) - col(DEMAND), lit(0.0))
    idle_df = (
        daily_df.filter((col(DEMAND) >= 0) & (col(CAPACITY) >= 0))
        .groupBy(*KEYS)
        .agg(
            count("*").cast("int").alias("n_days"),
            F.sum(idle_units).alias("idle_units"),
        )
        .withColumn(
            "idle_cost", col("idle_units") * built_in_price(col("service_type"))
        )
        .filter(col("idle_cost") > 0)
    )
    # Round so that floating-point summation order doesn't break ties between equal costs.
    rank_window = Window.partitionBy("geography").orderBy(
        F.round("idle_cost", 5).desc(), *KEYS
    )
    return (
        with_geography(idle_df, directory)
        .select(
            "geography",
            row_number().over(rank_window).alias("idle_rank"),
            *idle_df.columns,
        )
        .filter(col("idle_rank") <= top_n)
    )


def summarize_availability(
    daily_df: DataFrame, target: float = AVAILABILITY_TARGET
) -> DataFrame:
    """Average availability per series and month: raw, repaired, and weighted by positive demand."""
    raw = col(AVAILABILITY)
    repaired = col("repaired")
    weight = when(col(DEMAND) > 0, col(DEMAND))
    return (
        drop_missing(daily_df, [AVAILABILITY])
        .withColumn("repaired", repair_availability(raw))
        .groupBy(*KEYS, trunc(DAY, "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("n_days"),
            count_if(repaired != raw).cast("int").alias("n_repaired"),
            count_if(repaired < target).cast("int").alias("n_below_target"),
            avg(raw).alias("raw_mean"),
            avg(repaired).alias("repaired_mean"),
            (F.sum(repaired * weight) / F.sum(weight)).alias("weighted_mean"),
        )
    )


def utilization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly totals and utilization by region, geography and service, and overall."""
    daily_df = get_latest_per_day(
        read_history(spark, data_dir), [DEMAND, CAPACITY, COST]
    )
    return roll_up_utilization(daily_df, read_directory(spark, data_dir))


def shortfall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical periods of unmet demand, with their shortfall and minimum availability."""
    daily_df = get_latest_per_day(
        read_history(spark, data_dir), [DEMAND, CAPACITY, AVAILABILITY]
    )
    return find_shortfalls(daily_df)


def idle_capacity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten series with the highest idle capacity cost in each geography."""
    daily_df = get_latest_per_day(read_history(spark, data_dir), [DEMAND, CAPACITY])
    return rank_idle_capacity(daily_df, read_directory(spark, data_dir))


def monthly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' monthly availability before and after repair, and days below target."""
    daily_df = get_latest_per_day(read_history(spark, data_dir), [DEMAND, AVAILABILITY])
    return summarize_availability(daily_df)
