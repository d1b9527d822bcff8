"""Evaluate pool forecasts, model promotion and key recovery on held-out data."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from demandloom.operators.skew import TASK_ROWS_SETTING
from demandloom.plans.forecasting.geographies import forecast_geographies
from demandloom.plans.forecasting.promotion import (
    retrain_and_promote_models,
    run_champion_challenger,
)
from demandloom.plans.repair.keys import recover_missing_keys
from demandloom.schema import KEYS
from demandloom.sources.store import StoredTable
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    make_daily_df,
    day,
    read_daily_demand,
    setting,
    spark_stages,
    to_tuples,
    write_tables,
)


def test_pool_forecasts_report_actuals_and_excluded_series(
    spark, awkward_dir, tmp_path
):
    forecast_df = forecast_geographies(spark, awkward_dir, tmp_path)
    geography_by_region = dict(
        to_tuples(pq.read_table(f"{awkward_dir}/region_directory.parquet"))
    )
    last_day = max(
        run_reference_sql(awkward_dir, "finite_history")["date"].to_pylist()
    ).date()
    pools, excluded = {}, []
    for origin in (last_day - timedelta(28 * period) for period in range(4)):
        for (region, service), demands in read_daily_demand(awkward_dir).items():
            recent = [
                value
                for date, value in demands.items()
                if 0 <= (origin - date).days < 28
            ]
            if recent and not geography_by_region.get(region):
                excluded.append((origin, region, service))
            elif recent:
                for target in (origin + timedelta(horizon) for horizon in range(1, 29)):
                    latest = demands[max(date for date in demands if date <= target)]
                    key = origin, geography_by_region[region], service, target
                    pools[key] = pools.get(key, 0) + np.array(
                        [1, latest, np.mean(recent)]
                    )
    expected = [
        (*key, n, x if key[0] < last_day else None, y)
        for key, (n, x, y) in pools.items()
    ]
    assert_same_rows(forecast_df.drop("forecast", "lower_80", "upper_80"), expected)
    assert forecast_df.filter("forecast BETWEEN lower_80 AND upper_80").count() == len(
        expected
    )
    assert_same_rows(StoredTable(spark, tmp_path / "left_out").read(), excluded)


def test_pool_forecasts_beat_baseline_with_80_percent_coverage(
    spark, data_root, tmp_path
):
    pdf = (
        forecast_geographies(spark, str(data_root / "sf0.1"), tmp_path)
        .dropna()
        .toPandas()
    )
    mae = pdf[["forecast", "baseline"]].sub(pdf.actual, axis=0).abs().mean()
    is_covered = pdf.actual.between(pdf.lower_80, pdf.upper_80)
    assert mae.forecast <= 0.8 * mae.baseline
    assert is_covered.groupby(pdf.n_series < 10).mean().between(0.72, 0.88).all()
    coverage_df = StoredTable(spark, tmp_path / "coverage").read()
    assert_same_rows(coverage_df, [(len(pdf), is_covered.mean())])


def test_correlated_series_widen_interval_and_future_data_does_not_leak(
    spark, tmp_path
):
    noise = np.random.default_rng(0).normal(0, 10, 84)
    signs = {
        ("a", "Alike"): 1,
        ("b", "Alike"): 1,
        ("a", "Opposed"): 1,
        ("b", "Opposed"): -1,
    }
    results = []
    for level_shift in (0, 500):
        demands = [
            (at(n), *keys, 100 + sign * deviation + level_shift * (n >= 56))
            for keys, sign in signs.items()
            for n, deviation in enumerate(noise)
        ]
        history = [(n, *row) for n, row in enumerate(demands)]
        regions = zip("ab", "GG")
        input_dir = write_tables(
            tmp_path / str(level_shift),
            demand_history=history,
            region_directory=regions,
        )
        forecast_df = forecast_geographies(spark, input_dir)
        results.append(forecast_df.filter(forecast_df.origin == day(55)).drop("actual"))
    assert_same_rows(*results)
    widths = dict(
        to_tuples(results[0].selectExpr("service_type", "upper_80 - lower_80"))
    )
    assert widths["Alike"] > 3 * widths["Opposed"]


def test_promotes_challenger_only_if_it_beats_champion(spark, data_dir, tmp_path):
    result_pdf = retrain_and_promote_models(spark, data_dir, tmp_path).toPandas()
    daily_pdf = (
        run_reference_sql(data_dir, "merge_feed_into_history")
        .to_pandas()
        .dropna(subset="demand_units")
    )
    daily_pdf["baseline"] = (
        daily_pdf.sort_values("usage_day").groupby(list(KEYS)).demand_units.shift()
    )
    cutoff = max(
        run_reference_sql(data_dir, "finite_history")["date"].to_pylist()
    ).date()
    cols = [*KEYS, "usage_day", "demand_units", "baseline"]
    assert_same_rows(
        *(
            x[cols].fillna(-1).values
            for x in (result_pdf, daily_pdf[daily_pdf.usage_day > cutoff])
        )
    )

    forecast_cols = ["challenger_forecast", "champion_forecast"]
    errors = (
        result_pdf[[*forecast_cols, "baseline"]]
        .sub(result_pdf.demand_units, axis=0)
        .abs()
    )
    assert np.isfinite(errors[forecast_cols]).all(axis=None)
    assert (
        errors.dropna()[forecast_cols].mean() <= 0.75 * errors.baseline.mean()
    ).all()
    champion, decisions = 1, []
    for version, quarter in result_pdf.groupby("challenger_version"):
        new_mae, old_mae = errors.loc[quarter.index, forecast_cols].mean()
        assert set(quarter.champion_version) == {champion}
        decisions.append(
            (
                min(quarter.usage_day),
                version,
                champion,
                new_mae,
                old_mae,
                new_mae < old_mae,
            )
        )
        champion = version if new_mae < old_mae else champion
        training_df = StoredTable(
            spark, tmp_path / f"models/version-{version}/training"
        ).read()
        assert training_df.first().last_training_day < min(quarter.usage_day)
    assert_same_rows(StoredTable(spark, tmp_path / "decisions").read(), decisions)
    assert to_tuples(StoredTable(spark, tmp_path / "in_service").read()) == [
        (champion,)
    ]


def test_champion_challenger_uses_only_past_data_and_handles_new_series(
    spark, tmp_path
):
    daily_df = make_daily_df(
        spark, {"old": [10] * 30 + [900], "new": [None] * 30 + [5]}
    )
    actual_df = run_champion_challenger(daily_df, day(29), f"{tmp_path}/a").select(
        "baseline", "champion_forecast"
    )
    assert_same_rows(actual_df, [(10, 10), (None, 10)])
    assert run_champion_challenger(daily_df, day(30), f"{tmp_path}/b").isEmpty()


@pytest.mark.parametrize(
    "limit", [200_000, 3_000], ids=["few_series", "too_many_to_broadcast"]
)
def test_retraining_does_not_reshuffle_history(spark, tmp_path, limit):
    n_series, n_days = 3_200, 50
    daily_df = spark.range(n_series * n_days).selectExpr(
        f"string(id % {n_series}) AS region",
        "'Compute' AS service_type",
        f"date_add(DATE '{day(0)}', int(id / {n_series})) AS usage_day",
        "double(100 + id % 13) AS demand_units",
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        with setting(spark, TASK_ROWS_SETTING, limit), spark_stages(spark) as stages:
            assert (
                run_champion_challenger(
                    daily_df, day(n_days - 2), str(tmp_path)
                ).count()
                == n_series
            )
    assert (
        0 < sum(stage.shuffleWriteRecords() for stage in stages) < 2 * n_series * n_days
    )


def test_recovers_masked_keys(spark, data_dir):
    result_pdf = recover_missing_keys(spark, data_dir).toPandas()
    masked_pdf = result_pdf.dropna(subset=[f"actual_{key}" for key in KEYS])
    inferred_pdf = masked_pdf.dropna()
    is_correct = [
        inferred_pdf[f"guessed_{key}"] == inferred_pdf[f"actual_{key}"] for key in KEYS
    ]
    assert (
        len(inferred_pdf) >= 0.95 * len(masked_pdf) > 500
        and np.all(is_correct, axis=0).mean() >= 0.98
    )


@pytest.mark.usefixtures("any_group_size")
def test_fills_keys_only_for_unambiguous_matches(spark, tmp_path):
    records = [
        (0, "east", "Compute", 1.0),
        (0, "west", "Compute", 2.0),
        (0, "north", "Compute", 2.0),
        (1, None, "Compute", 1.0),
        (1, "west", None, 2.0),
        (1, None, None, 1.0),
        (1, None, "Compute", 2.0),
        (1, None, "Storage", 1.0),
        (9, "misspelled", None, 1.0),
    ]
    feature_cols = ("capacity_allocated", "customer_growth_rate", "industry_mix_index")
    history = [
        {
            "record_id": n,
            "date": at(days),
            **dict(zip(KEYS, keys)),
            **dict.fromkeys(feature_cols, value),
        }
        for n, (days, *keys, value) in enumerate(records)
    ]
    inferred_df = recover_missing_keys(
        spark, write_tables(tmp_path, demand_history=history), tmp_path
    )
    regions = ["east", "west", "east", None, None, "east"]
    assert_same_rows(
        inferred_df.select("record_id", "guessed_region"), enumerate(regions, start=3)
    )
    recovered = {n: (regions[n - 3], "Compute") for n in (3, 4, 5)}
    expected = [
        (n, *recovered.get(n, row[1:3]), n in recovered)
        for n, row in enumerate(records)
    ]
    stored_df = StoredTable(spark, tmp_path / "keyed_history").read()
    assert_same_rows(stored_df.select("record_id", *KEYS, "keys_recovered"), expected)
