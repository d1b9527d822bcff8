"""Unit tests for individual operators, using inputs small enough to verify by hand."""

import math
from datetime import timedelta

import pytest

from demandloom.operators import cleaning
from demandloom.operators.continuity import (
    summarize_continuity,
    find_series_with_gaps,
    time_deltas,
)
from demandloom.operators.features import add_calendar, add_history, time_split
from demandloom.operators.ordering import preview, sort_series
from demandloom.operators.profiling import describe, null_counts, shape
from demandloom.spec import SeriesSpec
from tests.support import assert_same_rows, at, make_df, to_tuples

SERIES_SPEC = SeriesSpec(("key",), "time")
TIME_SERIES_SCHEMA = "key string, time timestamp_ntz, value double"


def column(spark, *values):
    return make_df(spark, "value double", zip(values))


def test_deduplication_compares_all_columns_and_is_null_safe(spark):
    df = make_df(spark, "id int, a int, b int", [(3, 1, None), (2, 1, None), (1, 1, 5)])
    assert_same_rows(
        cleaning.deduplicate(df, keep_lowest="id"), [(2, 1, None), (1, 1, 5)]
    )
    assert_same_rows(cleaning.deduplicate(df.drop("id")), [(1, None), (1, 5)])


@pytest.mark.parametrize(("erase", "unkeyed"), [(True, None), (False, 50.0)])
def test_group_median_imputation(spark, erase, unkeyed):
    unchanged_rows = [
        ("a", 1.0),
        ("a", 2.0),
        ("a", 3.0),
        ("a", 4.0),
        ("empty", None),
        (None, None),
    ]
    df = make_df(
        spark, "key string, value double", [*unchanged_rows, ("a", None), (None, 50.0)]
    )
    filled_df = cleaning.fill_group_median(df, ["value"], ["key"], erase_unkeyed=erase)
    assert_same_rows(filled_df, [*unchanged_rows, ("a", 2.5), (None, unkeyed)])


def test_ratio_and_price_imputation_preserve_existing_values(spark):
    rows = [("Compute", 100.0, None), ("compute", 100.0, None), (None, 100.0, None)]
    rows += [("Compute", None, None), ("Compute", 100.0, 7.0)]
    df = make_df(spark, "service string, units double, target double", rows)
    by_ratio_df = cleaning.fill_from_ratio(df, "target", "units")
    by_price_df = cleaning.fill_from_prices(df, "target", "units", "service")
    assert [row.target for row in by_ratio_df.collect()] == [125, 125, 125, None, 7]
    assert [row.target for row in by_price_df.collect()] == pytest.approx(
        [8.5, 2.2, 2.2, None, 7]
    )


def test_replace_and_clip_preserve_nulls_and_boundary_values(spark):
    df = column(spark, 100.5, 100.0, 99.0, 97.0, None)
    clipped_df = cleaning.clip(
        cleaning.replace_above(df, "value", 100, 99.99), "value", 99, 100
    )
    assert [row.value for row in clipped_df.collect()] == [99.99, 100, 99, 99, None]


def test_iqr_bounds_use_interpolated_quartiles(spark):
    bounds_df = cleaning.compute_iqr_bounds(
        column(spark, 1.0, 2.0, 3.0, 4.0, None), ["value"]
    )
    assert to_tuples(bounds_df) == [("value", 1.75, 3.25, -0.5, 5.5)]


@pytest.mark.parametrize(
    ("given", "capped"),
    [
        ([5.0, 5.0, 5.0, 5.0, 100.0, None], [5.0] * 5 + [None]),
        ([None] * 2, [None] * 2),
        ([], []),
    ],
)
def test_outlier_capping_preserves_all_rows(spark, given, capped):
    assert_same_rows(
        cleaning.cap_outliers(column(spark, *given), ["value"]), zip(capped)
    )


def test_non_finite_numbers_count_as_missing(spark):
    values = [1.0, 3.0, math.nan, math.inf]
    df = make_df(spark, "key string, value double", [("a", value) for value in values])
    filled_df = cleaning.fill_group_median(df, ["value"], ["key"])
    assert_same_rows(filled_df.select("value"), zip([1.0, 3.0, 2.0, 2.0]))
    capped_df = cleaning.cap_outliers(df, ["value"])
    assert_same_rows(capped_df.select("value"), zip([1.0, 3.0, None, None]))
    assert cleaning.compute_iqr_bounds(df, ["value"]).first().q3 == 2.5


def test_profiling_reports_shape_null_counts_and_statistics(spark):
    rows = [(3, 0.1, None), (None, 0.1, None), (None, 0.1, None)]
    df = make_df(spark, "one double, same double, none double", rows)
    assert to_tuples(shape(df)) == [(3, 3)]
    assert to_tuples(null_counts(df)) == [("one", 2), ("same", 0), ("none", 3)]
    assert_same_rows(
        describe(df, df.columns),
        [
            ("one", 1, 2, 3.0, None, 3.0, 3.0, 3.0, 3.0, 3.0),
            ("same", 3, 0, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
            ("none", 0, 3, *[None] * 7),
        ],
    )


def test_only_intervals_exceeding_cadence_are_gaps(spark):
    interval_hours = {"repeat": 0, "daily": 24, "slow": 36, None: 100}
    rows = [
        (key, at(0, 6 + offset))
        for key, hours in interval_hours.items()
        for offset in (0, hours)
    ]
    df = make_df(spark, TIME_SERIES_SCHEMA, [*rows, ("single", at(9))])
    deltas_df = time_deltas(df, SERIES_SPEC).selectExpr("key", "step_micros / 3600e6")
    assert_same_rows(deltas_df, [("repeat", 0), ("daily", 24), ("slow", 36)])
    assert to_tuples(find_series_with_gaps(df, SERIES_SPEC)) == [("slow",)]
    assert to_tuples(summarize_continuity(find_series_with_gaps(df, SERIES_SPEC))) == [
        (1, False)
    ]
    assert to_tuples(
        summarize_continuity(find_series_with_gaps(df, SERIES_SPEC, timedelta(2)))
    ) == [(0, True)]


def test_day_of_week_ranges_from_monday_0_to_sunday_6(spark):
    df = add_calendar(
        make_df(spark, "time timestamp_ntz", [(at(0),), (at(97, 23),)]), "time"
    )
    assert to_tuples(df.drop("time")) == [(2024, 1, 1, 0, 1), (2024, 4, 7, 6, 2)]


def test_lags_are_deterministic_for_tied_timestamps(spark, any_group_size):
    input_rows = [("a", at(0), 2.0), ("a", at(0), 1.0)] + [("a", at(1), 3.0)] * 40
    expected = [(1.0, None), (2.0, 1.0), (3.0, 2.0)] + [(3.0, 3.0)] * 39
    for rows in (input_rows, input_rows[::-1]):
        lagged_df = add_history(
            make_df(spark, TIME_SERIES_SCHEMA, rows), "value", SERIES_SPEC, lags=[1]
        )
        assert_same_rows(lagged_df.select("value", "lag_1"), expected)


def test_rolling_mean_requires_full_window_of_finite_values(spark):
    values = [1.0, 3.0, None, 5.0, math.inf, 1e300, 7.0, 9.0]
    df = make_df(
        spark,
        TIME_SERIES_SCHEMA,
        [("a", at(n), value) for n, value in enumerate(values)],
    )
    means = (
        add_history(df, "value", SERIES_SPEC, rolling_means=[2])
        .orderBy("time")
        .collect()
    )
    assert [row.rolling_mean_2 for row in means] == [
        None,
        2,
        None,
        None,
        None,
        None,
        5e299,
        8,
    ]


def test_add_history_rejects_non_positive_lag(spark):
    with pytest.raises(ValueError, match="positive"):
        add_history(
            make_df(spark, TIME_SERIES_SCHEMA, []), "value", SERIES_SPEC, lags=[0]
        )


@pytest.mark.parametrize(
    ("days", "sizes"), [(range(10), [8, 2]), ([3] * 10, [10, 0]), ([], [0, 0])]
)
def test_time_split_sizes(spark, days, sizes):
    splits = time_split(
        make_df(spark, TIME_SERIES_SCHEMA, [("a", at(n)) for n in days]), "time"
    )
    assert [split_df.count() for split_df in splits] == sizes


def test_sorts_by_code_point_with_nulls_last(spark):
    sorted_keys = [" z", "B", "a", "ｶ", "𠮷", None]
    df = make_df(
        spark, TIME_SERIES_SCHEMA, [(key, at(0)) for key in reversed(sorted_keys)]
    )
    assert [row.key for row in sort_series(df, SERIES_SPEC).collect()] == sorted_keys
    preview_df = preview(df, ["key"], n=9).select("sort_position", "key")
    assert to_tuples(preview_df) == list(enumerate(sorted_keys, start=1))
