"""Check that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from demandloom.plans.capacity.percentiles import approx_utilization_percentiles
from demandloom.plans.patterns.similarity import find_similar_series, similar_series
from demandloom.plans.preparation.cleaning import approx_clean_demand
from demandloom.plans.quality.coverage import approx_active_series
from demandloom.plans.quality.distributions import approx_describe
from demandloom.sources.store import StoredTable
from tests.support import assert_same_rows, run_reference_sql, make_daily_df, to_tuples


def assert_near_rank(estimate, values, quantile, rank_error):
    values = np.asarray(values)
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_describe(spark, any_dir):
    values_by_column = (
        run_reference_sql(any_dir, "history_numbers")
        .to_pandas()
        .groupby("column_name")["value"]
    )
    profile = approx_describe(spark, any_dir).collect()
    assert len(profile) == 8
    for row in profile:
        column = values_by_column.get_group(row.column_name)
        values = column.dropna()
        assert (row.n, row.n_null) == (len(values), column.isna().sum())
        exact = [values.mean(), values.std(), values.min(), values.max()]
        assert [row.mean, row.std, row.min, row.max] == pytest.approx(exact)
        for percentile in (1, 25, 50, 75, 99):
            assert_near_rank(row[f"p{percentile:02d}"], values, percentile / 100, 0.001)


def test_cleaning_with_approx_iqr_bounds(spark, any_dir):
    cleaned_df = approx_clean_demand(spark, any_dir)
    capped_cols = ["demand_units", "capacity_allocated"]
    exact = run_reference_sql(any_dir, "clean_demand").drop_columns(capped_cols)
    assert_same_rows(cleaned_df.select(*exact.column_names), exact)
    cleaned_pdf = cleaned_df.orderBy("line_id").toPandas()
    steps_pdf = (
        run_reference_sql(any_dir, "cleaning_steps").sort_by("line_id").to_pandas()
    )
    for column, label in zip(capped_cols, ["demand", "capacity"]):
        (q1,), (q3,) = (
            cleaned_pdf[f"{label}_q1"].unique(),
            cleaned_pdf[f"{label}_q3"].unique(),
        )
        filled = steps_pdf[f"filled_{label}"]
        assert_near_rank(q1, filled.dropna(), 0.25, 0.001)
        assert_near_rank(q3, filled.dropna(), 0.75, 0.001)
        margin = 1.5 * (q3 - q1)
        np.testing.assert_allclose(
            cleaned_pdf[column], filled.clip(q1 - margin, q3 + margin)
        )


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_approx_utilization_percentiles(
    spark, data_root, awkward_dir, tmp_path, tables
):
    input_dir = str(data_root / "sf0.1") if tables == "large" else awkward_dir
    exact = {
        row[:3]: row[3]
        for row in to_tuples(run_reference_sql(input_dir, "utilization_by_period"))
    }
    actual = to_tuples(approx_utilization_percentiles(spark, input_dir, tmp_path))
    assert {row[:4] for row in actual} == {
        (*key, len(values)) for key, values in exact.items()
    }
    for row in actual:
        for estimate, quantile in zip(row[4:], (0.5, 0.95, 0.99)):
            assert_near_rank(estimate, exact[row[:3]], quantile, 0.005)
    summaries_df = StoredTable(spark, tmp_path / "daily_summaries").read()
    assert summaries_df.filter("length(sketch) > 60000").isEmpty()


def test_approx_active_series(spark, any_dir):
    actual = sorted(to_tuples(approx_active_series(spark, any_dir)))
    exact = sorted(to_tuples(run_reference_sql(any_dir, "exact_active_series")))
    assert [row[:2] for row in actual] == [row[:2] for row in exact]
    for approx_row, exact_row in zip(actual, exact):
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_similar_series_recall_on_sample_data(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    exact = {
        row[:4]: row[4]
        for row in to_tuples(run_reference_sql(input_dir, "all_similar_series"))
    }
    actual = to_tuples(similar_series(spark, input_dir))
    assert len(actual) == len({row[:4] for row in actual}) >= 0.97 * len(exact) > 0
    assert [row[4] for row in actual] == pytest.approx(
        [exact[row[:4]] for row in actual]
    )


def test_finds_all_pairs_with_large_buckets_and_identical_series(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(100, 10, 120)
    series = {f"near-{n}": base + rng.normal(0, 2, 120) for n in range(12)}
    series |= {f"same-{n}": base for n in range(3)}
    non_matching = {"opposite": 200 - base, "flat": [5.0] * 120, "short": base[:30]}
    actual_df = find_similar_series(
        make_daily_df(spark, series | non_matching), tile_size=2
    )
    expected_pairs = [(a, b) for a in series for b in series if a < b]
    assert_same_rows(actual_df.select("region_a", "region_b"), expected_pairs)
