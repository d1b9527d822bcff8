"""Compare iterative jobs that have no SQL equivalent with Python reference implementations."""

import itertools
from datetime import timedelta

import numpy as np
import pytest

from demandloom.plans.capacity.purchases import (
    plan_capacity_purchases,
    schedule_capacity,
)
from demandloom.plans.forecasting.selection import select_series_models
from demandloom.plans.forecasting.smoothing import SmoothingParams, smooth_and_forecast
from demandloom.plans.patterns.level_shifts import (
    demand_level_shifts,
    find_level_shifts,
)
from demandloom.plans.quality.trimming import trim_outliers_until_stable
from demandloom.schema import KEYS
from demandloom.sources.store import StoredTable
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    make_daily_df,
    day,
    read_daily_demand,
    make_df,
    write_tables,
)


def trim_outliers(values):
    remaining = values
    for n_passes in itertools.count():
        q1, q3 = np.quantile(remaining, [0.25, 0.75])
        lower, upper = 2.5 * q1 - 1.5 * q3, 2.5 * q3 - 1.5 * q1
        inliers = [
            value for value in remaining if lower - 1e-6 <= value <= upper + 1e-6
        ]
        if inliers == remaining:
            return (
                n_passes,
                len(remaining),
                len(values) - len(remaining),
                lower,
                upper,
                np.mean(remaining),
            )
        remaining = inliers


def shifts(weeks, levels, depth=1):
    def sse(values):
        return np.var(values) * len(values)

    splits = range(4, len(levels) - 3)
    split = min(
        splits,
        key=lambda split: sse(levels[:split]) + sse(levels[split:]),
        default=None,
    )
    if split is None or sse(levels[:split]) + sse(levels[split:]) >= sse(levels) / 2:
        return
    before = np.mean(levels[:split])
    after = np.mean(levels[split:])
    if abs(before - after) > max(abs(before), abs(after)) / 10:
        yield weeks[split], depth, before, after
        yield from shifts(weeks[:split], levels[:split], depth + 1)
        yield from shifts(weeks[split:], levels[split:], depth + 1)


def fit_smoothing_model(demands, params=SmoothingParams()):
    """Apply exponential smoothing one calendar day at a time and return a forecast function."""
    current_day, last_day = min(demands), max(demands)
    level = previous = demands[current_day]
    trend, seasonal = 0.0, [0.0] * 7
    while current_day < last_day:
        current_day += timedelta(days=1)
        error = 0.0
        if current_day in demands:
            error = demands[current_day] - (
                level + trend + seasonal[current_day.weekday()]
            )
            if np.isfinite(params.error_limit):
                limit = params.error_limit * max(abs(level + trend), abs(previous))
                error = max(-limit, min(limit, error))
            previous = demands[current_day]
        level += trend + params.level_gain * error
        trend += params.trend_gain * error
        seasonal[current_day.weekday()] += params.weekday_gain * error
    return lambda date: max(
        0.0, level + (date - last_day).days * trend + seasonal[date.weekday()]
    )


def expected_trimming(data_dir):
    history_pdf = (
        run_reference_sql(data_dir, "finite_history")
        .to_pandas()
        .dropna(subset="demand_units")
    )
    return [
        (*keys, *trim_outliers(list(group.demand_units)))
        for keys, group in history_pdf.groupby(list(KEYS))
    ]


def test_trimming(spark, any_dir):
    assert_same_rows(
        trim_outliers_until_stable(spark, any_dir), expected_trimming(any_dir)
    )


def test_trimming_series_exceeding_task_row_limit(spark, awkward_dir, small_tasks):
    assert_same_rows(
        trim_outliers_until_stable(spark, awkward_dir), expected_trimming(awkward_dir)
    )


def test_level_shifts(spark, any_dir):
    expected = []
    for keys, demands in read_daily_demand(any_dir).items():
        by_week = itertools.groupby(
            demands, lambda date: date - timedelta(date.weekday())
        )
        medians = {
            week: np.median([demands[date] for date in dates])
            for week, dates in by_week
        }
        expected += [
            (*keys, *shift) for shift in shifts(list(medians), list(medians.values()))
        ]
    assert_same_rows(demand_level_shifts(spark, any_dir), expected)


def test_level_shifts_break_ties_by_earliest_split(spark):
    series = {
        "stairs": np.repeat([0.1, 0.2, 0.3], 28),
        "flat": [0.1] * 84,
        "idle": [0.0] * 84,
    }
    actual_df = find_level_shifts(make_daily_df(spark, series)).drop(*KEYS)
    assert_same_rows(actual_df, [(day(28), 1, 0.1, 0.25), (day(56), 2, 0.2, 0.3)])


def test_smoothing(spark, any_dir):
    expected = []
    for keys, demands in read_daily_demand(any_dir).items():
        forecast = fit_smoothing_model(demands)
        days = [
            max(demands) + timedelta(horizon)
            for horizon in range(1, 15)
            if len(demands) >= 14
        ]
        expected += [
            (*keys, n, date, forecast(date)) for n, date in enumerate(days, start=1)
        ]
    assert_same_rows(smooth_and_forecast(spark, any_dir), expected)


def test_model_selection(spark, any_dir, tmp_path):
    series = read_daily_demand(any_dir)
    selected = select_series_models(spark, any_dir, tmp_path).collect()
    scores = {}
    for row in StoredTable(spark, tmp_path / "backtests").read().collect():
        demands, errors = series[row.region, row.service_type], []
        for origin in (max(demands) - timedelta(14 * fold) for fold in range(1, 5)):
            train = {date: value for date, value in demands.items() if date <= origin}
            if len(train) >= 14:
                forecast = fit_smoothing_model(train, SmoothingParams(*row.gains))
                test_dates = [
                    date for date in demands if 0 < (date - origin).days <= 14
                ]
                errors += [abs(demands[date] - forecast(date)) for date in test_dates]
        assert row.backtest_mae == pytest.approx(np.mean(errors), abs=1e-9)
        scores.setdefault((row.region, row.service_type), []).append(row)

    assert len(selected) == 14 * len(series)
    for row in selected:
        keys = (row.region, row.service_type)
        params = SmoothingParams(1, 0, 0)
        if keys in scores:
            best = min(
                scores[keys], key=lambda x: (round(x.backtest_mae, 9), x.simplicity)
            )
            assert (row.model, row.backtest_mae) == (best.model, best.backtest_mae)
            params = SmoothingParams(*best.gains)
        assert row.forecast == pytest.approx(
            fit_smoothing_model(series[keys], params)(row.forecast_day)
        )


def test_capacity_schedule_matches_brute_force_minimum_cost(spark):
    rng, change_fee = np.random.default_rng(0), 40.0
    requirements = rng.choice([0.0, 80.0, 100.0, 130.0, 200.0], (25, 5))
    prices = rng.uniform(0.01, 0.2, (25, 5))
    current_units = rng.choice([0.0, 100.0, 210.0], 25)
    weekly_rows = [
        (f"{n:02d}", "Compute", day(7 * week), requirements[n, week], prices[n, week])
        for n, week in np.ndindex(requirements.shape)
    ]
    key_ddl = "region string, service_type string"
    capacity_rows = [
        (f"{n:02d}", "Compute", units) for n, units in enumerate(current_units)
    ]
    plan_pdf = schedule_capacity(
        make_df(
            spark,
            f"{key_ddl}, week_start date, required_units double, unit_price double",
            weekly_rows,
        ),
        make_df(spark, f"{key_ddl}, current_units double", capacity_rows),
        change_fee,
    ).toPandas()
    assert (plan_pdf.planned_units >= plan_pdf.required_units).all()
    costs = (
        (plan_pdf.holding_cost + plan_pdf.change_cost).groupby(plan_pdf.region).sum()
    )
    for required, price, initial, cost in zip(
        requirements, prices, current_units, costs
    ):
        candidates = np.array(list(itertools.product({*required, initial}, repeat=5)))
        candidates = candidates[(candidates >= required).all(axis=1)]
        n_changes = (np.diff(candidates, prepend=initial) != 0).sum(axis=1)
        assert cost == pytest.approx(
            (7 * candidates @ price + change_fee * n_changes).min()
        )


def test_purchase_plan_meets_requirements_and_transfers_only_released_capacity(
    spark, any_dir
):
    plan_pdf = plan_capacity_purchases(spark, any_dir).toPandas()
    assert set(plan_pdf.groupby(list(KEYS)).size()) == {13}
    assert (plan_pdf.planned_units >= plan_pdf.required_units).all()
    added = plan_pdf.change_units.clip(lower=0)
    released = (-plan_pdf.change_units).clip(lower=0)
    np.testing.assert_allclose(
        plan_pdf.transferred_units + plan_pdf.purchased_units, added
    )
    daily_pdf = run_reference_sql(any_dir, "series_days").to_pandas()
    valid_pdf = daily_pdf[
        daily_pdf.demand_units.notna() | (daily_pdf.capacity_allocated >= 0)
    ]
    assert set(zip(plan_pdf.region, plan_pdf.service_type)) == set(
        zip(valid_pdf.region, valid_pdf.service_type)
    )
    added = added * ~plan_pdf.needs_review
    released = released * ~plan_pdf.needs_review
    pool_keys = [plan_pdf.geography, plan_pdf.service_type, plan_pdf.week_start]
    transferable = np.minimum(
        added.groupby(pool_keys).sum(), released.groupby(pool_keys).sum()
    )
    np.testing.assert_allclose(
        plan_pdf.transferred_units.groupby(pool_keys).sum(), transferable
    )
    assert (plan_pdf.transferred_units[plan_pdf.geography.isna()] == 0).all()


def test_purchase_plan_reports_basis_for_series_with_short_or_incomplete_history(
    spark, tmp_path
):
    reports = {
        "young": [(n, 100.0, 90.0) for n in (98, 99)],
        "fitting": [(99, 100.0, 110.0)],
        "silent": [(n, 100.0 if n < 30 else None, 5000.0) for n in range(100)],
        "closed": [(n, 100.0, 5000.0) for n in range(30)],
        "unmeasured": [(n, 100.0, None) for n in range(100)],
    }
    rows = [
        (at(n), name, "Compute", *metrics)
        for name in reports
        for n, *metrics in reports[name]
    ]
    input_dir = write_tables(
        tmp_path, demand_history=[(n, *row) for n, row in enumerate(rows)]
    )
    plan_df = plan_capacity_purchases(spark, input_dir)
    assert plan_df.filter("needs_review").count() == 13 * len(reports)
    first_week_df = plan_df.filter(plan_df.week_start == day(100))
    assert_same_rows(
        first_week_df.select("region", "need_basis", "capacity_basis", "change_units"),
        [
            ("young", "recent_peak", "reported", 10),
            ("fitting", "recent_peak", "reported", 0),
            ("silent", "no_recent_demand", "reported", -5000),
            ("closed", "no_recent_demand", "stale", -5000),
            ("unmeasured", "forecast", "unknown", 0),
        ],
    )
