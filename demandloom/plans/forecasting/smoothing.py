"""Additive exponential smoothing of each series' level, trend and weekly seasonality."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lit,
    pandas_udf,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)
from pyspark.sql.types import ArrayType, DoubleType

from demandloom.operators.daily import daily_demand
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.tables import read_history

HORIZON_DAYS = 14


class SmoothingParams(NamedTuple):
    """Smoothing gains: the fractions of each error applied to the level, trend and weekday term.

    ``error_limit`` clips errors to that fraction of the level, limiting the effect of outliers.
    """

    level_gain: float = 0.2
    trend_gain: float = 0.002
    weekday_gain: float = 0.15
    error_limit: float = math.inf

    def as_column(self) -> Column:
        """Return the parameters as a struct literal."""
        fields = ", ".join(
            f"'{name}', double('{value}')" for name, value in self._asdict().items()
        )
        return expr(f"named_struct({fields})")


def collect_series_points(daily_df: DataFrame) -> DataFrame:
    """Aggregate each series into one row with a sorted ``points`` array of (day, demand)."""
    points = sort_array(collect_list(struct(DAY, DEMAND))).alias("points")
    return daily_df.groupBy(*KEYS).agg(points, F.max(DAY).alias("last_day"))


def fit_smoothing_state(points: Column, params: Column) -> Column:
    """Return the final state (level, trend, seven weekday terms). ``points`` must be non-empty."""
    return _smooth_batch(transform(points[DAY], unix_date), points[DEMAND], params)


def forecast_from_state(
    state: Column, last_day: Column, forecast_day: Column
) -> Column:
    """Return the forecast for ``forecast_day`` from the state at ``last_day``, floored at zero."""
    weekday_term = get(state, pmod(unix_date(forecast_day), lit(7)) + 2)
    expected = state[0] + datediff(forecast_day, last_day) * state[1] + weekday_term
    return greatest(expected, lit(0.0))


def forecast_series(
    series_df: DataFrame, params: Column, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Fit each series and return a ``forecast`` row for each of its next ``horizon`` days."""
    forecast_day = date_add("last_day", "horizon")
    return (
        series_df.withColumn("state", fit_smoothing_state(col("points"), params))
        .withColumn("horizon", explode(sequence(lit(1), lit(horizon))))
        .withColumn("forecast_day", forecast_day)
        .withColumn(
            "forecast", forecast_from_state(col("state"), col("last_day"), forecast_day)
        )
        .drop("points", "last_day", "state")
    )


def smooth_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two weeks with default parameters for each series with at least 14 observations."""
    series_df = collect_series_points(daily_demand(read_history(spark, data_dir)))
    return forecast_series(
        series_df.filter(size("points") >= HORIZON_DAYS), SmoothingParams().as_column()
    )


@pandas_udf(ArrayType(DoubleType()))
def _smooth_batch(
    days: pd.Series, demands: pd.Series, gains: pd.DataFrame
) -> pd.Series:
    """Smooth a batch, vectorising across series because the recursion is sequential in time."""
    lengths = days.map(len).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    day = np.concatenate(days.tolist())
    demand = np.concatenate(demands.tolist())
    level_gain, trend_gain, weekday_gain, error_limit = gains.to_numpy().T
    level = demand[offsets]
    trend = np.zeros(len(lengths))
    weekday_terms = np.zeros((len(lengths), 7))
    for step in range(1, lengths.max()):
        active = np.flatnonzero(lengths > step)
        idx = offsets[active] + step
        weekday = day[idx] % 7
        # Missing days have no error term, so the level is extrapolated along the trend across gaps.
        projected_level = level[active] + trend[active] * (day[idx] - day[idx - 1])
        error = demand[idx] - projected_level - weekday_terms[active, weekday]
        # Include the previous demand so a real level shift from zero is picked up on day two.
        limit = error_limit[active] * (
            np.maximum(abs(projected_level), abs(demand[idx - 1])) + 1e-300
        )
        error = np.clip(error, -limit, limit)
        level[active] = projected_level + level_gain[active] * error
        trend[active] += trend_gain[active] * error
        weekday_terms[active, weekday] += weekday_gain[active] * error
    return pd.Series(list(np.column_stack([level, trend, weekday_terms])))
