"""Impute missing demand from neighbouring days and same-day cost, with a holdout for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    dayofmonth,
    isnotnull,
    isnull,
    median,
    nullifzero,
    sort_array,
    when,
)

from demandloom.functions.values import clamp, safe_divide, sorted_quantile
from demandloom.operators.daily import (
    day_range_window,
    get_latest_per_day_in_ranges,
    repartition_for_windows,
)
from demandloom.plans.forecasting.blend import LogLinearBlend
from demandloom.plans.forecasting.seasonal import idle_chance, with_weekday_factor
from demandloom.schema import COST, DAY, DEMAND, KEYS
from demandloom.sources.scratch import stage
from demandloom.sources.sizes import propagate_row_bound
from demandloom.sources.tables import read_history

HOLDOUT_DAYS_OF_MONTH = (5, 15, 25)

_WINDOW_RADIUS_DAYS = 7

# Maximum factor by which each predictor may differ from the base estimate, in either direction.
_PREDICTOR_LIMITS = {
    "from_cost": 2.0,
    "from_adjacent": 1.25,
    "from_adjacent_alone": 1.25,
}


def impute_missing_demand(daily_df: DataFrame) -> DataFrame:
    """Return the rows with null demand, adding ``median_fill`` and ``learned_fill``.

    Series with no observed demand are excluded. The base estimate is the median of the surrounding
    two weeks, scaled by the weekday factor. The predictors are the adjacent days' demand and the
    demand implied by the day's cost at the surrounding price. Neighbour windows exclude the current
    row, so days with observed demand can be used to fit the predictor weights.
    """
    factor, base = col("factor"), col("base")
    daily_df = repartition_for_windows(daily_df)
    features_df = (
        with_weekday_factor(daily_df.withColumn("busy", nullifzero(DEMAND)), "busy")
        .withColumn("units_per_dollar", safe_divide(col("busy"), col(COST)))
        .withColumns(
            {
                "median_fill": median(DEMAND).over(Window.partitionBy(*KEYS)),
                "idle_chance": idle_chance(),
                "levels": _collect_neighbor_values("adjusted", _WINDOW_RADIUS_DAYS),
                "adjacent": _collect_neighbor_values("adjusted", 1),
                "prices": _collect_neighbor_values(
                    "units_per_dollar", _WINDOW_RADIUS_DAYS
                ),
            }
        )
        .filter(isnotnull("median_fill"))
    )
    level, adjacent, units_per_dollar = (
        sorted_quantile(col(name), 0.5) for name in ("levels", "adjacent", "prices")
    )
    predictors = {
        "from_cost": units_per_dollar * col(COST),
        "from_adjacent": adjacent * factor,
        "from_adjacent_alone": when(isnull(COST), adjacent * factor),
    }
    clamped_predictors = [
        clamp(predictors[name], base / limit, base * limit).alias(name)
        for name, limit in _PREDICTOR_LIMITS.items()
    ]
    # For a series with billed days nearby, zero cost indicates an idle day.
    is_unbilled = when(
        units_per_dollar.isNotNull() & (col("idle_chance") > 0), col(COST) == 0
    )
    is_idle = coalesce(is_unbilled, col("idle_chance") > 0.5).alias("is_idle")
    estimates_df = features_df.withColumn(
        "base", coalesce(level, "median_fill") * factor
    )
    estimates_df = stage(
        estimates_df.select(
            *daily_df.columns, "median_fill", "base", is_idle, *clamped_predictors
        )
    )
    blend = LogLinearBlend.fit(estimates_df, DEMAND, "base", list(predictors))
    learned_fill = (
        when(col("is_idle"), 0.0)
        .otherwise(blend.estimate("base"))
        .alias("learned_fill")
    )
    return estimates_df.filter(isnull(DEMAND)).select(
        *daily_df.columns, "median_fill", learned_fill
    )


def impute_demand_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the history's missing demand and three holdout days a month, keeping ``actual``."""
    daily_df = get_latest_per_day_in_ranges(
        read_history(spark, data_dir), [DEMAND, COST]
    )
    masked_demand = when(~dayofmonth(DAY).isin(*HOLDOUT_DAYS_OF_MONTH), col(DEMAND))
    masked_df = daily_df.withColumns({"actual": col(DEMAND), DEMAND: masked_demand})
    imputed_df = impute_missing_demand(propagate_row_bound(daily_df, masked_df))
    return imputed_df.select(*KEYS, DAY, "actual", "median_fill", "learned_fill")


def _collect_neighbor_values(col_name: str, radius_days: int) -> Column:
    """Collect the sorted values within ``radius_days`` of each row, excluding the row itself."""
    windows = (day_range_window(-radius_days, -1), day_range_window(1, radius_days))
    return sort_array(
        concat(*[collect_list(col_name).over(window) for window in windows])
    )
