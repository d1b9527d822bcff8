"""Small hand-computed test cases for jobs that are otherwise only compared with reference SQL."""

from demandloom.plans.capacity.cost_changes import explain_cost_changes
from demandloom.plans.capacity.failover import check_failover_capacity
from demandloom.plans.capacity.outages import shared_outages
from demandloom.plans.capacity.pooling import rebalance_capacity
from demandloom.plans.features.lags import point_in_time_lags
from demandloom.plans.features.splits import train_test_drift
from demandloom.plans.quality.settling import feed_settling_times
from demandloom.plans.repair.costs import monthly_billing_check
from demandloom.plans.repair.daily_grid import resample_readings_daily
from demandloom.schema import KEYS
from tests.support import assert_same_rows, at, day, write_tables

DIRECTORY = [("a", "Upland"), ("b", "Upland"), ("c", "Upland"), ("d", "Coast")]


def write_history_tables(data_dir, *records, **tables):
    """Write input tables from history records of (day offset, region, service, *metrics)."""
    history = [(n, at(days), *rest) for n, (days, *rest) in enumerate(records)]
    return write_tables(
        data_dir, demand_history=history, region_directory=DIRECTORY, **tables
    )


def write_feed_tables(data_dir, *records):
    """Write input tables from single-series feed records of (arrival time, January day, demand)."""
    feed = [
        (n, arrival, f"2024-1-{date}", "a", "X", x)
        for n, (arrival, date, x) in enumerate(records)
    ]
    return write_tables(data_dir, demand_feed=feed)


def test_rebalance_uses_max_min_fairness_during_shortage(spark, tmp_path):
    upland = [(0, "a", "X", 8, 50), (0, "b", "X", 48, 30), (0, "c", "X", 80, 20)]
    allocations_df = rebalance_capacity(
        spark, write_history_tables(tmp_path, *upland, (0, "d", "X", 4, 9))
    )
    assert_same_rows(
        allocations_df.select("region", "granted_units"), zip("abcd", [10, 45, 45, 5])
    )


def test_detects_outages_and_ignores_overloads(spark, tmp_path):
    regional = [(0, "a", "X", 1, 95), (0, "a", "Y", 1, 99.5), (0, "b", "X", 1, 100)]
    overload = [(1, "a", "X", 3, 99), (1, "a", "Y", 3, 99), (1, "a", "Z", 1, 99)]
    multi_region = [
        (2, "a", "X", 2, 99.2),
        (2, "b", "X", None, 99.4),
        (2, "c", "X", 3, 99),
    ]
    records = [(*row[:4], 2, 0, row[4]) for row in regional + overload + multi_region]
    assert_same_rows(
        shared_outages(spark, write_history_tables(tmp_path, *records)),
        [
            ("region", "a", day(0), 2, 2, 0, 1, 99.25),
            ("geography", "Upland", day(2), 2, 2, 1, 2, 99.3),
        ],
    )


def test_failover_counts_only_spare_capacity_of_other_members(spark, tmp_path):
    records = [(0, "a", "X", 10, 40), (0, "b", "X", 30, 25), (0, "d", "X", 5, 20)]
    margins_df = check_failover_capacity(
        spark, write_history_tables(tmp_path, *records)
    )
    expected_regions = [("a", 1, 10, -10), ("b", 0, 0, 0), ("d", 1, 5, -5)]
    assert_same_rows(
        margins_df.select("member", "n_uncovered", "unserved_units", "worst_margin"),
        [*expected_regions, ("Upland", 1, 25, -25), ("Coast", 0, 0, 25)],
    )


def test_decomposes_cost_change_by_driver(spark, tmp_path):
    ongoing = [
        (0, "a", "X", 10, 0, 20),
        (31, "a", "X", 15, 0, 45),
        (32, "a", "X", 15, 0, 45),
    ]
    closed = (0, "b", "X", 1, 0, 7)
    opened = (40, "c", "X", 1, 0, 2)
    changes_df = explain_cost_changes(
        spark, write_history_tables(tmp_path, *ongoing, closed, opened)
    )
    assert_same_rows(changes_df, [("Upland", "X", day(31), 27, 92, 20, 20, 30, -5)])


def test_resampling_forward_fills_readings_for_up_to_two_hours(spark, tmp_path):
    levels = [(22, 99), (22, 10), (23.5, 50)]
    readings = [
        (n, at(0, hour), at(2), "a", "X", x) for n, (hour, x) in enumerate(levels)
    ]
    daily_df = resample_readings_daily(
        spark, write_tables(tmp_path, usage_readings=readings)
    )
    assert_same_rows(
        daily_df.drop(*KEYS), [(day(0), 2, 7200, 20, 50), (day(1), 1, 5400, 50, 50)]
    )


def test_point_in_time_lags_use_only_records_received_by_noon(spark, tmp_path):
    records = [
        (at(1, 12), 1, "10"),
        (at(1, 13), 1, "11"),
        (at(20), 2, "20"),
        (at(8), 8, "80"),
    ]
    lags_df = point_in_time_lags(spark, write_feed_tables(tmp_path, *records)).drop(
        *KEYS
    )
    expected = [
        (day(0), *[None] * 4),
        (day(1), 10, None, 11, None),
        (day(7), None, 11, None, 11),
    ]
    assert_same_rows(lags_df, expected)


def test_drift_equals_kolmogorov_smirnov_statistic(spark, tmp_path):
    records = [
        (n, "a", "X", x) for n, x in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 6.5, 9.5])
    ]
    drift_df = train_test_drift(spark, write_history_tables(tmp_path, *records))
    assert_same_rows(
        drift_df.filter("n_train > 0"), [("demand_units", 8, 2, 4.5, 8, 0.75)]
    )


def test_settling_time_uses_last_change_and_ignores_duplicates(spark, tmp_path):
    records = [
        (at(1, 2), 1, "10"),
        (at(1, 30), 1, "11"),
        (at(9), 1, "10.0"),
        (at(2, 4), 2, "10"),
    ]
    times_df = feed_settling_times(spark, write_feed_tables(tmp_path, *records))
    actual_df = times_df.select("milestone", "n_series_days", "p50_hours", "max_hours")
    assert_same_rows(actual_df, [("first_report", 2, 3, 4), ("last_change", 2, 17, 30)])


def test_billing_check_uses_rate_effective_on_usage_day(spark, tmp_path):
    records = [
        (n, "a", "X", 10, 0, cost) for n, cost in enumerate([99, 21, 23, 26, None])
    ]
    rates = [(1, "X", day(1), 2.0), (2, "X", day(3), 3.0)]
    actual_df = monthly_billing_check(
        spark, write_history_tables(tmp_path, *records, service_rates=rates)
    )
    assert_same_rows(actual_df, [("a", "X", day(0), 3, 1, 1, 70, 70)])
