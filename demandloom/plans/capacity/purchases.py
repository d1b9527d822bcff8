"""Plan the minimum-cost weekly capacity that covers the next quarter's forecast demand.

Holding capacity costs the service's price per unit per day, and every change incurs a fixed fee,
so tracking demand closely isn't always cheapest. The optimal schedule is found by dynamic
programming, as in lot sizing (Wagner and Whitin, 1958).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DoubleType

from demandloom.functions.values import clamp, sorted_quantile
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.daily import latest_day, get_latest_per_day, with_geography
from demandloom.operators.joins import join_group_aggregates
from demandloom.plans.forecasting.outlook import SERVICE_LEVEL, save_with_origin
from demandloom.plans.forecasting.seasonal import forecast_demand
from demandloom.plans.repair.costs import with_unit_price
from demandloom.schema import CAPACITY, DAY, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.tables import read_directory, read_history, read_rates
from demandloom.spec import DEFAULT_RULES

RECENT_DAYS = 28


@dataclass(frozen=True)
class PlanningConfig:
    """Planning horizon, daily service level, and fee per capacity change in dollars."""

    n_weeks: int = 13
    service_level: float = SERVICE_LEVEL
    change_fee: float = 50.0


def plan_purchases(
    daily_df: DataFrame,
    directory: DataFrame,
    rates: DataFrame,
    as_of_date: date,
    config: PlanningConfig = PlanningConfig(),
) -> DataFrame:
    """Return one row per week after ``as_of_date`` for each series with past demand or capacity.

    ``action`` is ``add``, ``release`` or ``hold``. Capacity released within a geography is
    allocated pro rata to regions adding the same service in the same week, as
    ``transferred_units``; only the remainder is ``purchased_units``.

    ``need_basis`` is ``forecast``, ``recent_peak`` (series too new or irregular to forecast), or
    ``no_recent_demand`` (all capacity is released). ``capacity_basis`` is ``reported`` (in the last
    four weeks), ``stale``, or ``unknown``. Unless the bases are ``forecast`` and ``reported``, the
    plan is flagged ``needs_review`` and excluded from transfers, as its key may be misspelled.
    """
    state_df = stage(_get_current_state(daily_df, as_of_date))
    requirements = stage(
        _forecast_weekly_requirements(daily_df, state_df, as_of_date, config)
    )
    priced_df = with_unit_price(requirements, rates, col("week_start"))
    schedule = schedule_capacity(
        priced_df, state_df.select(*KEYS, "current_units"), config.change_fee
    )
    return _split_transfers_and_purchases(
        stage(with_geography(schedule, directory, "left"))
    )


def schedule_capacity(
    needs: DataFrame, current: DataFrame, change_fee: float
) -> DataFrame:
    """Compute the minimum-cost ``planned_units`` that cover each week's ``required_units``.

    Missing ``current_units`` default to the series' first-week requirement.
    """
    week_struct = struct(
        "week_start", *needs.drop(*KEYS, "week_start", "rate_id").columns
    )
    series_df = (
        needs.groupBy(*KEYS)
        .agg(sort_array(collect_list(week_struct)).alias("weeks"))
        .join(current, list(KEYS), "left")
        .withColumn(
            "current_units", expr("nvl(current_units, weeks[0].required_units)")
        )
    )
    plan = _solve_min_cost_schedule(
        "weeks.required_units", "weeks.unit_price", "current_units", lit(change_fee)
    )
    planned_units = get("plan", "pos")
    change = planned_units - coalesce(get("plan", col("pos") - 1), "current_units")
    return (
        series_df.withColumn("plan", plan)
        .select("*", posexplode("weeks"))
        .select(
            *KEYS,
            "col.*",
            planned_units.alias("planned_units"),
            when(change > 0, "add")
            .when(change < 0, "release")
            .otherwise("hold")
            .alias("action"),
            change.alias("change_units"),
            (planned_units * col("col.unit_price") * 7).alias("holding_cost"),
            when(change != 0, float(change_fee)).otherwise(0.0).alias("change_cost"),
        )
    )


@scratch_scope()
def plan_capacity_purchases(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Plan the 13 weeks after the history's last day and write the result to ``purchase_plans``."""
    history = read_history(spark, data_dir)
    as_of_date = latest_day(history)
    daily_df = get_latest_per_day(history, [DEMAND, CAPACITY])
    plan = plan_purchases(
        daily_df,
        read_directory(spark, data_dir),
        read_rates(spark, data_dir),
        as_of_date,
    )
    output = resolve_output_folder(spark, output, "plan_capacity_purchases")
    return save_with_origin(plan, f"{output}/purchase_plans", as_of_date)


def _get_current_state(daily_df: DataFrame, as_of_date: date) -> DataFrame:
    """Return each series' ``recent_peak`` demand, ``current_units`` and ``capacity_basis``.

    ``current_units`` is the median of the last three reports, so one typo can't skew the plan.
    """
    is_recent = datediff(lit(as_of_date), DAY) < RECENT_DAYS
    has_capacity = col(CAPACITY) >= 0
    reports = collect_list(when(has_capacity, struct(DAY, CAPACITY)))
    latest_capacities = sort_array(
        F.slice(sort_array(reports, asc=False)[CAPACITY], 1, 3)
    )
    basis = when(bool_or(has_capacity & is_recent), "reported")
    return (
        daily_df.filter((col(DAY) <= as_of_date) & (has_capacity | isnotnull(DEMAND)))
        .groupBy(*KEYS)
        .agg(
            clamp(F.max(when(is_recent, col(DEMAND))), 0.0, math.inf).alias(
                "recent_peak"
            ),
            sorted_quantile(latest_capacities, 0.5).alias("current_units"),
            basis.when(size(latest_capacities) > 0, "stale")
            .otherwise("unknown")
            .alias("capacity_basis"),
        )
    )


def _forecast_weekly_requirements(
    daily_df: DataFrame, state_df: DataFrame, as_of_date: date, config: PlanningConfig
) -> DataFrame:
    demand_df = drop_missing(daily_df, [DEMAND]).select(*KEYS, DAY, DEMAND)
    quantiles = {"need": config.service_level}
    forecasts = forecast_demand(
        demand_df, as_of_date, 7 * config.n_weeks, quantiles, min_days=7
    )
    week = floor((datediff("forecast_day", lit(as_of_date)) - 1) / 7).alias("week")
    forecasts = forecasts.groupBy(*KEYS, week).agg(F.max("need").alias("need"))

    # Without a forecast, clamp current capacity between the recent peak and the peak plus headroom.
    peak = col("recent_peak")
    peak_with_headroom = peak * DEFAULT_RULES.capacity_ratio
    fallback_units = when(
        peak.isNotNull(),
        clamp(coalesce("current_units", peak_with_headroom), peak, peak_with_headroom),
    )
    basis = when(isnotnull("need"), "forecast").when(peak.isNotNull(), "recent_peak")
    weekly_df = state_df.withColumn(
        "week", explode(sequence(lit(0), lit(config.n_weeks - 1)))
    )
    return weekly_df.join(forecasts, [*KEYS, "week"], "left").select(
        *KEYS,
        date_add(lit(as_of_date), 7 * col("week") + 1).alias("week_start"),
        coalesce("need", fallback_units, lit(0.0)).alias("required_units"),
        basis.otherwise("no_recent_demand").alias("need_basis"),
        "capacity_basis",
        (isnull("need") | (col("capacity_basis") != "reported")).alias("needs_review"),
    )


def _split_transfers_and_purchases(schedule: DataFrame) -> DataFrame:
    pool_keys = ["geography", "service_type", "week_start"]
    can_transfer = ~col("needs_review")
    added = greatest("change_units", lit(0.0))
    released = greatest(-col("change_units"), lit(0.0))
    transfer_ratio = least(try_divide(F.sum(released), F.sum(added)), lit(1.0))
    ratios = (
        schedule.filter(can_transfer)
        .groupBy(*pool_keys)
        .agg(transfer_ratio.alias("covered"))
    )
    transferred = added * zeroifnull(when(can_transfer, col("covered")))
    return (
        join_group_aggregates(schedule, ratios, pool_keys)
        .withColumns(
            {"transferred_units": transferred, "purchased_units": added - transferred}
        )
        .drop("covered")
    )


@pandas_udf(ArrayType(DoubleType()))
def _solve_min_cost_schedule(
    needs: pd.Series, prices: pd.Series, current: pd.Series, fee: pd.Series
) -> pd.Series:
    """Find the cheapest change weeks; between changes, holding the peak requirement is optimal."""
    required = np.stack(needs)
    weekly_price = 7 * np.stack(prices)
    n_series, n_weeks = required.shape
    costs = [np.zeros(n_series)]
    plans = [np.zeros((n_series, 0))]
    for end in range(1, n_weeks + 1):
        no_change_cost = current.to_numpy() * weekly_price[:, :end].sum(axis=1)
        cost = np.where(
            current >= required[:, :end].max(axis=1), no_change_cost, np.inf
        )
        plan = np.tile(current.to_numpy()[:, None], end)
        for start in range(end):
            capacity = required[:, start:end].max(axis=1)
            candidate_cost = (
                costs[start]
                + fee.to_numpy()
                + capacity * weekly_price[:, start:end].sum(axis=1)
            )
            is_cheaper = candidate_cost < cost
            cost[is_cheaper] = candidate_cost[is_cheaper]
            plan[is_cheaper, :start], plan[is_cheaper, start:] = (
                plans[start][is_cheaper],
                capacity[is_cheaper, None],
            )
        costs.append(cost)
        plans.append(plan)
    return pd.Series(list(plans[-1]))
