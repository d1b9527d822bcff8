"""Core seasonal demand model: an outlier-robust level multiplied by a weekday factor.

Intermittent series have zero demand on most days, so their median would hide the days that need
capacity. The probability of zero demand and the size of non-zero demand are therefore modelled
separately (Croston, 1972).
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    explode,
    expr,
    from_json,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    median,
    nullifzero,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from demandloom.functions.values import clamp, safe_divide, sorted_quantile
from demandloom.operators.daily import (
    daily_window,
    day_range_window,
    lag_days,
    repartition_for_windows,
)
from demandloom.operators.quantiles import approx_quantiles
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.scratch import stage

LEVEL_DAYS = 14

# Number of observed days used to estimate the trend, and the damping factor applied to its slope.
_TREND_DAYS = 112
_TREND_DAMPING = 0.5

# Lower bounds that prevent division by zero for idle weekdays and constant series.
_MIN_FACTOR = 0.01
_MIN_NOISE = 0.01

# A four-week idle rate further than this from the long-run rate indicates a regime change.
_IDLE_SHIFT = 0.35

_PERCENTS = range(1, 100)


def with_weekday_factor(daily_df: DataFrame, demand_col: str = DEMAND) -> DataFrame:
    """Add the weekday ``factor`` and the seasonally ``adjusted`` demand.

    The factor is the median ratio of that weekday's demand to the centred seven-day mean, or 1 if
    there is too little data. Set ``demand_col`` to null on days to exclude from fitting.
    """
    week_window = day_range_window(-3, 3)
    week_mean = when(
        count(demand_col).over(week_window) >= 4, avg(demand_col).over(week_window)
    )
    median_ratio = median("_to_week").over(Window.partitionBy(*KEYS, F.weekday(DAY)))
    return (
        daily_df.withColumn("_to_week", safe_divide(col(demand_col), week_mean))
        .withColumn(
            "factor", greatest(coalesce(median_ratio, lit(1.0)), lit(_MIN_FACTOR))
        )
        .withColumn("adjusted", col(demand_col) / col("factor"))
        .drop("_to_week")
    )


def moving_median(value: Column | str, window: WindowSpec) -> Column:
    """Return the median of the non-null values in a window. Intended for small frames."""
    return sorted_quantile(sort_array(collect_list(value).over(window)), 0.5)


def idle_chance() -> Column:
    """Estimate the probability of zero demand for each series and weekday.

    The series' overall idle rate is added as one pseudo-observation, to smooth estimates from only
    a few weeks of data away from 0 and 1.
    """
    is_idle = (col(DEMAND) == 0).cast("int")
    series_window = Window.partitionBy(*KEYS)
    weekday_window = Window.partitionBy(*KEYS, F.weekday(DAY))
    n_idle = zeroifnull(F.sum(is_idle).over(weekday_window)) + avg(is_idle).over(
        series_window
    )
    return n_idle / (count(is_idle).over(weekday_window) + 1)


def by_weekday(col_name: str, default: Column) -> Column:
    """Aggregate a column that is constant per weekday into a seven-element array, Monday first."""
    values = [
        expr(f"max({col_name}) FILTER (WHERE weekday({DAY}) = {day})")
        for day in range(7)
    ]
    return array(*[coalesce(value, default) for value in values])


def forecast_demand(
    daily_df: DataFrame,
    origin: date,
    horizon: int,
    bounds: Mapping[str, float],
    min_days: int = 28,
) -> DataFrame:
    """Forecast every active series for the ``horizon`` days after ``origin``.

    Bounds are empirical, so they need no assumption about the error distribution. The model is
    backtested from every past day. Its errors are normalised by each series' noise and pooled by
    the number of weeks ahead, and their quantiles are scaled back to each series.

    Args:
        daily_df: Daily demand. Days after the origin are ignored.
        origin: The last training day.
        horizon: The number of days to forecast.
        bounds: Mapping of output column name to quantile probability.
        min_days: Minimum number of observations for a series to be active. At least one must fall
            in the seven days ending at the origin.

    Returns:
        Keys, ``forecast_day``, ``last_week_mean``, the median ``forecast`` and the bounds.
    """
    fitted_df = stage(
        _fit_level_and_trend(
            repartition_for_windows(daily_df.filter(col(DAY) <= origin))
        )
    )
    error_percentiles = _compute_error_percentiles(
        fitted_df, n_weeks=math.ceil(horizon / 7)
    )
    weekday = F.weekday("forecast_day")
    future_df = (
        _get_active_series(fitted_df, origin, min_days)
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn("forecast_day", date_add(lit(origin), "ahead"))
        .withColumns(
            {"factor": get("factors", weekday), "idle": get("idle_chances", weekday)}
        )
    )
    probabilities = {"forecast": 0.5, **bounds}
    quantiles = [
        _demand_quantile(error_percentiles, prob).alias(name)
        for name, prob in probabilities.items()
    ]
    return future_df.select(*KEYS, "forecast_day", "last_week_mean", *quantiles)


def with_actuals(forecasts_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Add the ``actual`` demand of each forecast day, or null where there is none."""
    actuals_df = daily_df.select(
        *KEYS, col(DAY).alias("forecast_day"), col(DEMAND).alias("actual")
    )
    return forecasts_df.join(actuals_df, [*KEYS, "forecast_day"], "left")


def _fit_level_and_trend(daily_df: DataFrame) -> DataFrame:
    """Add the ``level`` and ``slope`` as of each day, and the series' relative ``noise``."""
    level = col("level")
    level_change = level - lag(level, _TREND_DAYS).over(daily_window())
    elapsed_days = datediff(DAY, lag(DAY, _TREND_DAYS).over(daily_window()))
    relative_error = F.abs(
        safe_divide(col("adjusted"), lag(level).over(daily_window())) - 1
    )
    noise = median("surprise").over(Window.partitionBy(*KEYS))
    return (
        with_weekday_factor(daily_df.withColumn("busy", nullifzero(DEMAND)), "busy")
        .withColumn(
            "level",
            moving_median("adjusted", daily_window().rowsBetween(1 - LEVEL_DAYS, 0)),
        )
        .withColumns(
            {
                "slope": zeroifnull(level_change / elapsed_days) * _TREND_DAMPING,
                "surprise": relative_error,
            }
        )
        .withColumns(
            {"noise": greatest(noise, lit(_MIN_NOISE)), "idle_chance": idle_chance()}
        )
        .drop("adjusted", "surprise")
    )


def _get_active_series(fitted_df: DataFrame, origin: date, min_days: int) -> DataFrame:
    """Return one row of forecast parameters per active series."""
    age_days = datediff(lit(origin), DAY)
    is_idle = (col(DEMAND) == 0).cast("int")
    overall_idle_rate = avg(is_idle)
    recent_idle_rate = avg(when(age_days < 28, is_idle))
    idle_probs = when(
        F.abs(recent_idle_rate - overall_idle_rate) > _IDLE_SHIFT,
        array_repeat(recent_idle_rate, 7),
    ).otherwise(by_weekday("idle_chance", overall_idle_rate))
    day_with_level = when(isnotnull("level"), col(DAY))
    return (
        fitted_df.groupBy(*KEYS)
        .agg(
            count("*").alias("n_days"),
            avg(when(age_days < 7, col(DEMAND))).alias("last_week_mean"),
            by_weekday("factor", lit(1.0)).alias("factors"),
            idle_probs.alias("idle_chances"),
            *[
                max_by(name, day_with_level).alias(name)
                for name in ("level", "slope", "noise")
            ],
        )
        .filter((col("n_days") >= min_days) & isnotnull("last_week_mean"))
    )


def _project_demand(
    level: Column, slope: Column, days_ahead: Column | int
) -> tuple[Column, Column]:
    """Return the expected demand and its error scale."""
    factor = col("factor")
    return (level + slope * days_ahead) * factor, F.abs(level) * col("noise") * factor


def _demand_quantile(error_percentiles: list[list[float]], prob: float) -> Column:
    """Return the forecast demand quantile at probability ``prob``, floored at zero."""
    days_ahead = col("ahead")
    idle_prob = col("idle")
    percent = clamp(
        F.round(safe_divide(prob - idle_prob, 1 - idle_prob) * 100),
        _PERCENTS[0],
        _PERCENTS[-1],
    )
    error_lookup = from_json(lit(json.dumps(error_percentiles)), "array<array<double>>")
    error = error_lookup[((days_ahead - 1) / 7).cast("int")][
        percent.cast("int") - _PERCENTS[0]
    ]
    expected, error_scale = _project_demand(col("level"), col("slope"), days_ahead)
    return greatest(when(idle_prob < prob, expected + error_scale * error), lit(0.0))


def _compute_error_percentiles(fitted_df: DataFrame, n_weeks: int) -> list[list[float]]:
    """Compute the percentiles of the normalised backtest errors for each week ahead."""
    errors = {}
    probabilities = [percent / 100 for percent in _PERCENTS]
    for week in range(1, n_weeks + 1):
        level, slope = (lag_days(name, 7 * week) for name in ("level", "slope"))
        expected, error_scale = _project_demand(level, slope, 7 * week)
        errors[f"week_{week}"] = safe_divide(col("busy") - expected, error_scale)
    quantile_exprs = [approx_quantiles(name, probabilities) for name in errors]

    # Weeks without enough history reuse the previous week; the first falls back to normal errors.
    weekly_percentiles = [
        [
            NormalDist().inv_cdf(prob) / NormalDist().inv_cdf(0.75)
            for prob in probabilities
        ]
    ]
    for percentiles in fitted_df.withColumns(errors).agg(*quantile_exprs).first():
        weekly_percentiles.append(percentiles or weekly_percentiles[-1])
    return weekly_percentiles[1:]
