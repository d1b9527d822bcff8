"""Forecast total demand per geography and service, to size the shared capacity pool.

A pool's forecast is the sum of its series' forecasts, but prediction intervals are not additive.
Recent residuals are summed by day first, so correlated errors widen the interval and uncorrelated
errors tend to cancel. Forecasts from earlier origins then calibrate the width per horizon week.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from demandloom.functions.values import safe_divide
from demandloom.operators.daily import (
    daily_demand,
    latest_day,
    filter_last_n_days,
    with_geography,
)
from demandloom.operators.quantiles import approx_quantiles
from demandloom.plans.forecasting.seasonal import LEVEL_DAYS, by_weekday
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.store import StoredTable, save_tables
from demandloom.sources.tables import read_directory, read_history

log = logging.getLogger(__name__)

HORIZON_DAYS = 28
N_ORIGINS = 4

_POOL_KEYS = ("origin", "geography", "service_type")
_SEASONALITY_WINDOW_DAYS = 84
_N_CALIBRATION_ORIGINS = 4
# After this many days without data, a series is assumed inactive and its last demand is carried
# forward.
_INACTIVITY_DAYS = 7
# Lower bound on a pool's noise, as a fraction of its demand.
_MIN_NOISE = 0.01
# Minimum past errors needed to calibrate a horizon week, and the noise multiplier used until then.
_MIN_ERRORS, _DEFAULT_WIDTH = 100, 4.0


def forecast_members(
    daily_df: DataFrame, last_origin: date, n_origins: int
) -> DataFrame:
    """Forecast daily demand per ``origin`` for each series with demand in the four weeks up to it.

    Origins are four weeks apart. ``ahead`` runs from -27 to 28, and each row has the ``expected``
    demand, the demand ``reported`` that day, and the forward-filled ``latest`` demand.
    """
    periods = explode(sequence(lit(0), lit(n_origins - 1)))
    group_keys = ["origin", *KEYS]
    days_ahead = col("ahead")
    past_demand = when(days_ahead <= 0, col(DEMAND))
    recent_demand = when(days_ahead > -HORIZON_DAYS, past_demand)
    series_stats = (
        daily_df.withColumn("period", periods)
        .withColumn("origin", date_sub(lit(last_origin), col("period") * HORIZON_DAYS))
        .withColumn("ahead", datediff(DAY, "origin"))
        .filter(days_ahead.between(1 - _SEASONALITY_WINDOW_DAYS, HORIZON_DAYS))
        .repartition(*group_keys)
        .withColumn(
            "usual",
            median(past_demand).over(Window.partitionBy(*group_keys, weekday(DAY))),
        )
        .groupBy(*group_keys)
        .agg(
            avg(recent_demand).alias("baseline"),
            by_weekday("usual", median(past_demand)).alias("week"),
            median(
                safe_divide(when(days_ahead > -LEVEL_DAYS, past_demand), col("usual"))
            ).alias("level"),
            F.max(when(days_ahead <= 0, struct("ahead", DEMAND))).alias("last"),
            map_from_entries(collect_list(struct("ahead", DEMAND))).alias("reports"),
        )
        .filter(isnotnull("baseline"))
    )
    seasonal_forecast = get("week", weekday(date_add("origin", days_ahead))) * coalesce(
        "level", lit(1)
    )
    is_inactive = col("last.ahead") <= -_INACTIVITY_DAYS
    reported = try_element_at("reports", days_ahead)
    ffill_window = Window.partitionBy(*group_keys).orderBy(days_ahead)
    day_offsets = explode(sequence(lit(1 - HORIZON_DAYS), lit(HORIZON_DAYS)))
    return series_stats.withColumn("ahead", day_offsets).select(
        *group_keys,
        "ahead",
        "baseline",
        when(is_inactive, col("last")[DEMAND])
        .otherwise(seasonal_forecast)
        .alias("expected"),
        reported.alias("reported"),
        last(reported, ignorenulls=True).over(ffill_window).alias("latest"),
    )


def forecast_pools(member_forecasts: DataFrame, last_origin: date) -> DataFrame:
    """Sum ``forecast_members`` output by ``geography`` and service, and add 80% intervals."""
    is_past = col("ahead") <= 0
    median_abs_error = median(when(is_past, F.abs("error"))).over(
        Window.partitionBy(*_POOL_KEYS)
    )
    pool_forecasts = stage(
        member_forecasts.groupBy(*_POOL_KEYS, "ahead")
        .agg(
            count("*").alias("n_series"),
            F.sum(when(col("origin") < last_origin, col("latest"))).alias("actual"),
            F.sum("baseline").alias("baseline"),
            F.sum("expected").alias("forecast"),
            F.sum(col("reported") - col("expected")).alias("error"),
        )
        .withColumn("noise", greatest(median_abs_error, F.abs("baseline") * _MIN_NOISE))
        .filter(~is_past)
        .withColumn("week", ceil(col("ahead") / 7))
    )
    origin_offsets = explode(sequence(lit(1), lit(_N_CALIBRATION_ORIGINS)))
    # At most four rows per origin. An error only calibrates later origins, when it is known.
    interval_widths = (
        pool_forecasts.withColumn(
            "miss", safe_divide(F.abs(col("actual") - col("forecast")), col("noise"))
        )
        .withColumn("later", origin_offsets)
        .groupBy(
            date_add("origin", col("later") * HORIZON_DAYS).alias("origin"), "week"
        )
        .agg(
            count("miss").alias("n"), approx_quantiles("miss", [0.8])[0].alias("width")
        )
        .filter(col("n") >= _MIN_ERRORS)
    )
    margin = col("noise") * coalesce("width", lit(_DEFAULT_WIDTH))
    return pool_forecasts.join(
        broadcast(interval_widths), ["origin", "week"], "left"
    ).select(
        *_POOL_KEYS,
        date_add("origin", "ahead").alias("forecast_day"),
        *("n_series", "actual", "baseline", "forecast"),
        (col("forecast") - margin).alias("lower_80"),
        (col("forecast") + margin).alias("upper_80"),
    )


@scratch_scope()
def forecast_geographies(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Forecast the next four weeks per geography and service, and backtest three prior periods.

    Saves ``forecasts``, the backtest's interval ``coverage``, and the series ``left_out`` because
    they have no geography.
    """
    history = read_history(spark, data_dir)
    n_origins = N_ORIGINS + _N_CALIBRATION_ORIGINS
    as_of_date = latest_day(history)
    output = resolve_output_folder(spark, output, "forecast_geographies")
    records = filter_last_n_days(
        history, as_of_date, n_origins * HORIZON_DAYS + _SEASONALITY_WINDOW_DAYS
    )
    member_forecasts = forecast_members(daily_demand(records), as_of_date, n_origins)
    member_forecasts = stage(
        with_geography(member_forecasts, read_directory(spark, data_dir), "left")
    )
    is_output_origin = datediff(lit(as_of_date), "origin") < N_ORIGINS * HORIZON_DAYS
    forecasts = forecast_pools(
        member_forecasts.filter(isnotnull("geography")), as_of_date
    ).filter(is_output_origin)
    forecasts = StoredTable(spark, f"{output}/forecasts").replace(forecasts)

    is_covered = col("actual").between(col("lower_80"), col("upper_80")).cast("int")
    coverage = forecasts.agg(
        count("actual").alias("n_tested"), avg(is_covered).alias("share")
    )
    unmatched_df = member_forecasts.filter(
        is_output_origin & isnull("geography") & (col("ahead") == 0)
    )
    excluded_series = unmatched_df.select("origin", *KEYS)
    reports = save_tables(output, {"coverage": coverage, "left_out": excluded_series})
    log.info(
        "Intervals: %s; series left out: %s/left_out",
        reports["coverage"].first(),
        output,
    )
    return forecasts
