"""Detect anomalies in each series' daily demand: local spikes and stuck values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    isnotnull,
    size,
    sort_array,
    when,
)

from demandloom.functions.values import TOLERANCE, iqr_bounds, sorted_quantile
from demandloom.operators.daily import (
    daily_demand,
    day_range_window,
    group_consecutive_days,
    run_extent_aggregates,
)
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.tables import read_history


def find_local_spikes(
    daily_df: DataFrame, half_window_days: int = 14, min_values: int = 15
) -> DataFrame:
    """Return the days whose demand is outside the IQR bounds of a centered rolling window.

    The window includes the current day. Rolling bounds also catch spikes in a growing series.
    """
    window_values = sort_array(
        collect_list(DEMAND).over(day_range_window(-half_window_days, half_window_days))
    )
    lower, upper = iqr_bounds(col("q1"), col("q3"))
    direction = when(col(DEMAND) - upper > TOLERANCE, "high")
    direction = direction.when(lower - col(DEMAND) > TOLERANCE, "low")
    return (
        daily_df.select(*KEYS, DAY, DEMAND, window_values.alias("nearby"))
        .withColumns(
            {
                "n_window": size("nearby"),
                "q1": sorted_quantile(col("nearby"), 0.25),
                "q3": sorted_quantile(col("nearby"), 0.75),
            }
        )
        .withColumns({"lower_fence": lower, "upper_fence": upper})
        # explode() blocks predicate pushdown, which would repeat the array sort for each reference.
        .withColumn("direction", explode(array(direction)))
        .filter(isnotnull("direction") & (col("n_window") >= min_values))
        .drop("nearby", "q1", "q3")
    )


def find_stuck_runs(daily_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Return maximal runs of at least ``min_days`` consecutive days with identical demand."""
    runs_df = (
        group_consecutive_days(daily_df, same=[DEMAND])
        .agg(*run_extent_aggregates())
        .filter(col("n_days") >= min_days)
    )
    return runs_df.select(*KEYS, "first_day", "last_day", "n_days", DEMAND)


def local_demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in the history that are outliers relative to the surrounding four weeks."""
    return find_local_spikes(daily_demand(read_history(spark, data_dir)))


def stuck_demand_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find demand unchanged for three or more days, suggesting a stuck meter or a constant fill."""
    return find_stuck_runs(daily_demand(read_history(spark, data_dir)))
