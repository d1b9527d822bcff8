"""Check whether spare capacity could have covered a region or geography outage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, trunc, when, zeroifnull

from demandloom.functions.values import TOLERANCE
from demandloom.operators.daily import get_latest_per_day, with_geography
from demandloom.operators.joins import lookup_join
from demandloom.schema import CAPACITY, DAY, DEMAND
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_directory, read_history

_SERVICE_DAY_KEYS = ("service_type", DAY)


def compute_failover_margins(daily_df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Compute failover margins and shortfalls per ``grain``, ``member``, service and month.

    Assumes one member fails at a time. A region fails over to the other regions in its geography,
    and a geography to all other geographies. Days without valid demand and capacity are excluded.
    """
    valid_df = daily_df.filter((col(DEMAND) >= 0) & (col(CAPACITY) >= 0))
    spare_capacity = greatest(col(CAPACITY) - col(DEMAND), lit(0.0))
    regions_df = stage(
        with_geography(valid_df, directory_df).withColumn("spare", spare_capacity)
    )
    totals = [F.sum(name).alias(name) for name in (DEMAND, "spare")]
    geographies_df = stage(
        regions_df.groupBy("geography", *_SERVICE_DAY_KEYS).agg(*totals)
    )
    global_df = stage(geographies_df.groupBy(*_SERVICE_DAY_KEYS).agg(*totals))
    region_margins_df = _aggregate_monthly_margins(
        "region", regions_df, geographies_df, ["geography", *_SERVICE_DAY_KEYS]
    )
    return region_margins_df.union(
        _aggregate_monthly_margins(
            "geography", geographies_df, global_df, _SERVICE_DAY_KEYS
        )
    )


def check_failover_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report by month whether spare capacity could have covered any region or geography outage."""
    daily_df = get_latest_per_day(read_history(spark, data_dir), [DEMAND, CAPACITY])
    return compute_failover_margins(daily_df, read_directory(spark, data_dir))


def _aggregate_monthly_margins(
    grain: str, members_df: DataFrame, pools_df: DataFrame, pool_keys: Sequence[str]
) -> DataFrame:
    margin = col("pool_spare") - col("spare") - col(DEMAND)
    shortfall = when(margin < -TOLERANCE, -margin)
    member_columns = lit(grain).alias("grain"), col(grain).alias("member")
    return (
        lookup_join(
            members_df,
            pools_df.selectExpr(*pool_keys, "spare AS pool_spare"),
            pool_keys,
        )
        .groupBy(
            *member_columns, "service_type", trunc(DAY, "month").alias("month_start")
        )
        .agg(
            count("*").cast("int").alias("n_days"),
            count(shortfall).cast("int").alias("n_uncovered"),
            zeroifnull(F.sum(shortfall)).alias("unserved_units"),
            F.min(margin).alias("worst_margin"),
        )
    )
