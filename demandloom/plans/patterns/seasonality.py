"""Seasonality of daily demand: calendar profiles, weekly decomposition and autocorrelation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    inline,
    lit,
    median,
    sequence,
    struct,
    weekday,
    when,
)

from demandloom.functions.times import calendar_fields
from demandloom.functions.values import pearson, safe_divide
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.daily import (
    daily_demand,
    day_range_window,
    get_latest_per_day,
)
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.tables import read_history


def profile_calendar(daily_df: DataFrame) -> DataFrame:
    """Compute mean demand per series and calendar field value, and its ratio to the series mean."""
    fields = [
        struct(lit(name).alias("calendar_field"), value.alias("field_value"))
        for name, value in calendar_fields(col(DAY)).items()
    ]
    field_window = Window.partitionBy(*KEYS, "calendar_field")
    overall_mean = F.sum("total").over(field_window) / F.sum("n_days").over(
        field_window
    )
    return (
        daily_df.repartition(*KEYS)
        .select(*KEYS, DEMAND, inline(array(*fields)))
        .groupBy(*KEYS, "calendar_field", "field_value")
        .agg(count("*").cast("int").alias("n_days"), F.sum(DEMAND).alias("total"))
        .withColumn("mean_demand", col("total") / col("n_days"))
        .withColumn("demand_index", safe_divide(col("mean_demand"), overall_mean))
        .drop("total")
    )


def decompose_weekly(daily_df: DataFrame) -> DataFrame:
    """Decompose daily demand into ``trend * weekday_factor * remainder``.

    The trend is a centred 7-day moving average and requires a complete window. Each weekday factor
    is that weekday's median demand-to-trend ratio, which makes it robust to spikes.
    """
    week_window = day_range_window(-3, 3)
    detrended = safe_divide(col(DEMAND), col("trend"))
    weekday_factor = median(detrended).over(Window.partitionBy(*KEYS, weekday(DAY)))
    return (
        daily_df.withColumn(
            "trend",
            when(count("*").over(week_window) == 7, avg(DEMAND).over(week_window)),
        )
        .withColumn("weekday_factor", weekday_factor)
        .withColumns(
            {
                "adjusted_demand": safe_divide(col(DEMAND), col("weekday_factor")),
                "remainder": safe_divide(detrended, col("weekday_factor")),
            }
        )
    )


def compute_autocorrelation(daily_df: DataFrame, max_lag: int = 28) -> DataFrame:
    """Compute the autocorrelation of demand for each series and lag in calendar days.

    Each day is paired only with the preceding ``max_lag`` days, within its series' partition.
    """
    lagged_rows = collect_list(struct(DAY, DEMAND)).over(day_range_window(-max_lag, -1))
    lagged = col("earlier")
    correlations_df = (
        drop_missing(daily_df, [DEMAND])
        .withColumn("earlier_days", lagged_rows)
        .select(*KEYS, DAY, DEMAND, explode("earlier_days").alias("earlier"))
        .groupBy(*KEYS, datediff(DAY, lagged[DAY]).alias("lag_days"))
        .agg(
            count("*").cast("int").alias("n_pairs"),
            pearson(lagged[DEMAND], col(DEMAND)).alias("correlation"),
        )
    )
    lags = explode(sequence(lit(1), lit(max_lag)))
    all_lags_df = daily_df.select(*KEYS).distinct().withColumn("lag_days", lags)
    return all_lags_df.join(correlations_df, [*KEYS, "lag_days"], "left").fillna(
        0, ["n_pairs"]
    )


def calendar_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each series' demand by weekday, day of month, month, quarter and year."""
    return profile_calendar(daily_demand(read_history(spark, data_dir)))


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' demand into trend, weekly seasonality and remainder."""
    return decompose_weekly(daily_demand(read_history(spark, data_dir)))


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' autocorrelation at lags of up to four weeks, to select lag features."""
    return compute_autocorrelation(
        get_latest_per_day(read_history(spark, data_dir), [DEMAND])
    )
