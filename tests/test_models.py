"""Tests for the ML models: holdout accuracy, data leakage, and edge cases."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, expr, lit

from demandloom.operators.skew import TASK_ROWS_SETTING
from demandloom.plans.forecasting.baselines import (
    FEATURE_COLUMNS,
    fit_linear_demand_model,
)
from demandloom.plans.forecasting.imputation import impute_demand_learned
from demandloom.plans.forecasting.one_step import OneStepModel, predict_test_demand
from demandloom.plans.forecasting.outlook import forecast_four_weeks, recommend_capacity
from demandloom.plans.forecasting.seasonal import forecast_demand
from demandloom.plans.forecasting.shortfall_risk import predict_shortfall_risk
from demandloom.plans.patterns.weekly_shapes import (
    assign_clusters,
    cluster_weekly_shapes,
    fit_centroids,
    load_centroids,
    compute_weekly_shapes,
)
from demandloom.plans.quality.unusual_records import (
    rank_anomalies,
    score_unusual_records,
)
from demandloom.schema import COVARIATES, HISTORY_SCHEMA, KEYS
from demandloom.sources.store import StoredModel, StoredTable
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    make_daily_df,
    day,
    read_daily_demand,
    make_df,
    setting,
    spark_stages,
    to_tuples,
    write_tables,
)

WEEK = [100.0, 110.0, 120.0, 110.0, 100.0, 50.0, 40.0]


def mean_absolute_error(pdf, predicted_col, actual_col="actual"):
    return (pdf[predicted_col] - pdf[actual_col]).abs().mean()


def write_corrupted_history(source_dir, target_dir, should_corrupt):
    """Write a copy of the history with non-null demand inflated on the selected dates."""
    records = pq.read_table(f"{source_dir}/demand_history.parquet").to_pylist()
    for record in records:
        if should_corrupt(record["date"].date()) and record["demand_units"] is not None:
            record["demand_units"] += 1e6
    return write_tables(target_dir, demand_history=records)


def get_holdout_days(input_dir, horizon):
    """Yield the actual demand and baseline for each active series and holdout day.

    The baseline is the mean demand over the week ending at the forecast origin.
    """
    series = read_daily_demand(input_dir)
    origin = max(max(demands) for demands in series.values()) - timedelta(horizon)
    for keys, demands in series.items():
        last_week = [
            value for date, value in demands.items() if 0 <= (origin - date).days < 7
        ]
        if last_week and sum(date <= origin for date in demands) >= 28:
            for forecast_day in (
                origin + timedelta(offset + 1) for offset in range(horizon)
            ):
                yield (
                    *keys,
                    forecast_day,
                    demands.get(forecast_day),
                    np.mean(last_week),
                )


def test_linear_model_matches_least_squares_fit(spark, any_dir, tmp_path):
    pdf = run_reference_sql(any_dir, "featurize_demand").to_pandas()
    pdf = pdf[pdf.is_complete].dropna(subset=list(COVARIATES)).assign(intercept=1.0)
    pdf = pdf.assign(**{f"day_of_week_{n}": pdf.day_of_week == n for n in range(1, 7)})
    design = pdf[["intercept", *FEATURE_COLUMNS]].to_numpy(float)
    is_train = pdf.split == "train"
    coefficients = np.linalg.lstsq(design[is_train], pdf.demand_units[is_train])[0]
    errors = [
        (pdf.demand_units - design @ coefficients)[mask]
        for mask in (is_train, ~is_train)
    ]
    metrics = [*map(len, errors), *[np.sqrt(np.mean(error**2)) for error in errors]]

    actual = {
        row[0]: row[1:]
        for row in to_tuples(fit_linear_demand_model(spark, any_dir, tmp_path))
    }
    for term, coefficient in zip(["intercept", *FEATURE_COLUMNS], coefficients):
        assert actual[term] == pytest.approx((coefficient, *metrics), rel=1e-7)
    saved_model = StoredModel(spark, tmp_path / "model").load(LinearRegressionModel)
    assert saved_model.intercept == actual["intercept"][0]


@pytest.mark.parametrize(("n_days", "n_terms"), [(5, 0), (30, 13)])
def test_linear_model_handles_collinear_features_or_no_rows(
    spark, tmp_path, n_days, n_terms
):
    feed_rows = [
        (n, at(n), str(day(n)), "east", "Compute", str(WEEK[n % 7] + n), *["99"] * 7)
        for n in range(n_days)
    ]
    terms = fit_linear_demand_model(
        spark, write_tables(tmp_path, demand_feed=feed_rows)
    ).collect()
    assert len(terms) == n_terms
    assert all(row.train_rmse < 1e-6 for row in terms)


def test_one_step_model_beats_naive_baseline(spark, data_dir, tmp_path):
    result_df = predict_test_demand(spark, data_dir, tmp_path)
    features = run_reference_sql(data_dir, "prepare_demand_end_to_end").to_pylist()
    columns = result_df.columns[:-1]
    expected = [
        [row[name] for name in columns] for row in features if row["split"] == "test"
    ]
    assert_same_rows(result_df.select(*columns), expected)
    pdf = result_df.toPandas()
    errors = [
        mean_absolute_error(pdf, name, "demand_units")
        for name in ("predicted_demand", "lag_1")
    ]
    assert np.isfinite(pdf.predicted_demand).all() and errors[0] < 0.7 * errors[1]
    assert_same_rows(
        StoredTable(spark, tmp_path / "test_error").read(), [(len(pdf), *errors)]
    )


def test_one_step_predictions_handle_edge_cases_and_large_groups(spark, awkward_dir):
    result_df = predict_test_demand(spark, awkward_dir)
    assert np.isfinite(result_df.toPandas().predicted_demand).all()
    with setting(spark, TASK_ROWS_SETTING, 120):
        assert_same_rows(predict_test_demand(spark, awkward_dir), result_df)


def test_one_step_model_has_no_lookahead_and_handles_unseen_series(spark):
    series = {
        "known": WEEK * 6,
        "new": WEEK * 6,
        "idle": [0.0] * 42,
        "negative": [-3.0] * 42,
    }
    daily_df = make_daily_df(spark, series).withColumns(
        {"date": col("usage_day").cast("timestamp_ntz"), "line_id": lit(0)}
    )
    model = OneStepModel.fit(daily_df.filter("region = 'known'"))
    corrupted_df = daily_df.withColumn(
        "demand_units", expr("if(month(date) = 2, 1e6, demand_units)")
    )
    predictions = [
        model.predict(df)
        .filter("usage_day = '2024-02-01'")
        .select("region", "predicted_demand")
        for df in (daily_df, corrupted_df)
    ]
    assert_same_rows(*predictions)
    expected = {"known": 110, "new": 100, "idle": 0, "negative": -3}
    assert dict(to_tuples(predictions[0])) == pytest.approx(expected, rel=0.2)


def test_forecasts_beat_baseline_and_intervals_are_calibrated(
    spark, data_dir, tmp_path
):
    forecast_df = forecast_four_weeks(spark, data_dir, tmp_path)
    assert_same_rows(
        forecast_df.select(*forecast_df.columns[:5]), get_holdout_days(data_dir, 28)
    )
    pdf = forecast_df.toPandas()
    assert pdf.forecast.between(pdf.lower_80, pdf.upper_80).all()
    pdf = pdf.dropna()
    assert mean_absolute_error(pdf, "forecast") < 0.6 * mean_absolute_error(
        pdf, "baseline"
    )
    assert 0.72 < pdf.actual.between(pdf.lower_80, pdf.upper_80).mean() < 0.9
    saved_df = StoredTable(spark, tmp_path / "forecasts").read()
    assert to_tuples(saved_df.select("origin").distinct()) == [
        (pdf.forecast_day.min() - timedelta(1),)
    ]


def test_recommended_capacity_covers_demand_with_lower_pinball_loss(spark, data_dir):
    result_df = recommend_capacity(spark, data_dir)
    scaled_df = result_df.select(*result_df.columns[:4], col("ratio_capacity") / 1.25)
    assert_same_rows(scaled_df, get_holdout_days(data_dir, 14))
    pdf = result_df.toPandas().dropna()
    shortfalls = [
        pdf.actual - pdf[name] for name in ("recommended_capacity", "ratio_capacity")
    ]
    model_loss, ratio_loss = (
        np.maximum(0.95 * units, -0.05 * units).sum() for units in shortfalls
    )
    assert (shortfalls[0] <= 0).mean() > 0.92 and model_loss < 0.95 * ratio_loss


@pytest.mark.parametrize(
    ("job", "horizon"), [(forecast_four_weeks, 28), (recommend_capacity, 14)]
)
def test_forecast_jobs_do_not_leak_holdout_data(
    spark, awkward_dir, tmp_path, job, horizon
):
    records = pq.read_table(f"{awkward_dir}/demand_history.parquet").to_pylist()
    records.append({"record_id": -1, "date": at(7 + horizon)})
    extended_dir = write_tables(tmp_path / "longer", demand_history=records)
    corrupted_dir = write_corrupted_history(
        extended_dir, tmp_path / "spoiled", lambda date: date > day(7)
    )
    result_df = job(spark, extended_dir).drop("actual")
    assert_same_rows(result_df, job(spark, corrupted_dir).drop("actual"))
    numeric_pdf = result_df.toPandas().select_dtypes(float)
    assert len(numeric_pdf) >= 9 * horizon and np.isfinite(numeric_pdf).all(axis=None)


def test_upper_quantile_covers_intermittent_demand_peaks(spark):
    has_demand = np.random.default_rng(0).random(200) < 0.25
    series = {"bursts": 500.0 * has_demand, "shut down": [500.0] * 172 + [0.0] * 28}
    forecast_df = forecast_demand(
        make_daily_df(spark, series), day(199), 7, {"high": 0.95}
    )
    expected = [("bursts", 0, 500), ("shut down", 0, 0)]
    assert_same_rows(forecast_df.select("region", "forecast", "high"), expected * 7)


def test_forecasts_ignore_outliers_and_future_data(spark):
    series = {
        "weekly": WEEK * 7 + [9000.0, *WEEK[1:]] + [1e6] * 7,
        "workdays": [100.0] * 5 + [0.0] * 2 + ([100.0] * 5 + [0.0] * 2) * 7,
        "idle": [0.0] * 56,
        "negative": [-5.0] * 56,
        "closed": WEEK * 6,
        "young": [None] * 42 + WEEK * 2,
    }
    forecast_df = forecast_demand(
        make_daily_df(spark, series), day(55), 70, {"low": 0.1, "high": 0.9}
    )
    pdf = forecast_df.orderBy("forecast_day").toPandas()
    assert pdf.forecast.between(pdf.low, pdf.high).all() and np.isfinite(pdf.high).all()
    forecasts = {
        region: list(values)[:7] for region, values in pdf.groupby("region").forecast
    }
    assert forecasts.keys() == {"weekly", "workdays", "idle", "negative"}
    assert forecasts["weekly"] == pytest.approx(WEEK, rel=0.01)
    assert forecasts["workdays"] == pytest.approx([100] * 5 + [0] * 2, abs=1)
    assert forecasts["idle"] == forecasts["negative"] == [0] * 7


def test_shortfall_risk_has_high_auc_and_is_calibrated(spark, data_dir, tmp_path):
    risk_df = predict_shortfall_risk(spark, data_dir, tmp_path)
    daily_pdf = run_reference_sql(data_dir, "series_days").to_pandas()
    daily_pdf = daily_pdf[
        daily_pdf.usage_day > daily_pdf.usage_day.max() - timedelta(28)
    ]
    daily_pdf = daily_pdf.dropna(subset=["demand_units", "capacity_allocated"])
    daily_pdf["is_short"] = daily_pdf.demand_units > daily_pdf.capacity_allocated
    assert_same_rows(
        risk_df.drop("risk"), daily_pdf[risk_df.columns[:-1]].itertuples(index=False)
    )
    pdf = risk_df.toPandas()
    n_positive = pdf.is_short.sum()
    n_negative = (~pdf.is_short).sum()
    auc = (pdf.risk.rank()[pdf.is_short].mean() - (n_positive + 1) / 2) / n_negative
    assert auc > 0.85 and abs(pdf.risk.mean() - pdf.is_short.mean()) < 0.02
    assert (
        StoredModel(spark, tmp_path / "model").load(LogisticRegressionModel).numClasses
        == 2
    )


def test_shortfall_risk_has_no_lookahead(spark, awkward_dir, tmp_path):
    corrupted_dir = write_corrupted_history(
        awkward_dir, tmp_path, lambda date: date >= day(5)
    )
    risk_dfs = [
        predict_shortfall_risk(spark, input_dir)
        .filter(col("usage_day") <= day(5))
        .drop("is_short")
        for input_dir in (awkward_dir, corrupted_dir)
    ]
    assert_same_rows(*risk_dfs)
    assert risk_dfs[0].filter("risk BETWEEN 0 AND 1").count() == risk_dfs[0].count() > 0


def test_learned_imputation_beats_median_baseline(spark, data_dir):
    pdf = impute_demand_learned(spark, data_dir).toPandas()
    assert np.isfinite(pdf.learned_fill).all()
    assert mean_absolute_error(pdf, "learned_fill") < 0.4 * mean_absolute_error(
        pdf, "median_fill"
    )


def test_learned_imputation_does_not_leak_masked_demand(spark, awkward_dir, tmp_path):
    imputed_df = impute_demand_learned(spark, awkward_dir)
    daily_pdf = run_reference_sql(awkward_dir, "series_days").to_pandas()
    observed = daily_pdf.demand_units.where(~daily_pdf.date.dt.day.isin([5, 15, 25]))
    daily_pdf["median"] = observed.groupby(
        [daily_pdf.region, daily_pdf.service_type]
    ).transform("median")
    imputable_pdf = daily_pdf[observed.isna() & daily_pdf["median"].notna()].replace(
        np.nan, None
    )
    expected = imputable_pdf[[*KEYS, "usage_day", "demand_units", "median"]].itertuples(
        index=False
    )
    assert_same_rows(imputed_df.drop("learned_fill"), expected)
    assert np.isfinite(imputed_df.toPandas().learned_fill).all()
    corrupted_dir = write_corrupted_history(
        awkward_dir, tmp_path, lambda date: date.day % 10 == 5
    )
    assert_same_rows(
        imputed_df.drop("actual"),
        impute_demand_learned(spark, corrupted_dir).drop("actual"),
    )


def test_learned_imputation_respects_task_row_limit(spark, tmp_path):
    row_limit = 200
    n_series = 20 * spark.sparkContext.defaultParallelism
    records = [
        (
            n,
            at(n // n_series),
            f"r{n % n_series}",
            "Compute",
            100.0 + n % 13,
            150.0,
            8.0,
        )
        for n in range(40 * n_series)
    ]
    input_dir = write_tables(tmp_path, demand_history=records)
    with setting(spark, TASK_ROWS_SETTING, row_limit), spark_stages(spark) as stages:
        actual = to_tuples(impute_demand_learned(spark, input_dir))
    write_stages = [stage for stage in stages if stage.outputRecords()]
    assert (
        0
        < max(
            stage.outputRecords() / stage.numCompleteTasks() for stage in write_stages
        )
        <= row_limit
    )
    assert len(actual) == 4 * n_series
    assert_same_rows(actual, impute_demand_learned(spark, input_dir))


def test_weekly_shapes_form_four_compact_clusters(spark, data_dir, tmp_path):
    pdf = (
        cluster_weekly_shapes(spark, data_dir, tmp_path)
        .orderBy(*KEYS, "day_of_week")
        .toPandas()
    )
    expected = []
    for _, demands in sorted(read_daily_demand(data_dir).items()):
        by_weekday = [
            [v for date, v in demands.items() if date.weekday() == n] for n in range(7)
        ]
        if all(len(values) >= 4 and np.median(values) > 0 for values in by_weekday):
            medians = np.array([np.median(values) for values in by_weekday])
            expected.append(medians / medians.mean())
    shapes, assigned_centroids = (
        pdf[name].to_numpy().reshape(-1, 7) for name in ("shape", "centre")
    )
    np.testing.assert_allclose(shapes, expected)

    labels = pdf.cluster_id.to_numpy()[::7]
    centroids = np.array(load_centroids(spark, tmp_path))
    np.testing.assert_allclose(
        centroids, [shapes[labels == n].mean(axis=0) for n in range(4)]
    )
    np.testing.assert_allclose(assigned_centroids, centroids[labels])
    assert (
        np.linalg.norm(shapes[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).all()
    assert ((shapes - assigned_centroids) ** 2).sum() < 0.2 * (
        (shapes - shapes.mean(axis=0)) ** 2
    ).sum()


def test_clustering_handles_fewer_shapes_than_clusters(spark):
    series = {
        "a": WEEK * 4,
        "b": WEEK * 4,
        "flat": [3.0] * 28,
        "idle": [0.0] * 28,
        "young": WEEK,
    }
    shapes_df = compute_weekly_shapes(make_daily_df(spark, series))
    result_df = assign_clusters(shapes_df, fit_centroids(shapes_df)).select(
        "region", "cluster_id"
    )
    assert_same_rows(result_df, [("flat", 0), ("a", 1), ("b", 1)])


def test_injected_anomalies_are_ranked_first(spark, any_group_size):
    rng = np.random.default_rng(0)
    demands = rng.uniform(60, 140, 300)
    inliers = [
        (units, 150.0, units * rng.normal(0.1, 0.001), 99.95) for units in demands
    ]
    anomalies = [(65.0, 150.0, 13.0, 99.95), (130.0, 150.0, 9.0, 99.95)]
    out_of_bounds = [(900, 150, 10, 99.95), (100, 150, 10, 50), (100, None, 0, 99.9)]
    measures = enumerate(anomalies + out_of_bounds + inliers)
    history_df = make_df(
        spark, HISTORY_SCHEMA, [(n, at(n), "east", "Compute", *m) for n, m in measures]
    )
    ranked_df = rank_anomalies(history_df).select("unusual_rank", "record_id", "reason")
    assert_same_rows(ranked_df, [(1, 0, "high_unit_cost"), (2, 1, "low_unit_cost")])


def test_anomaly_detection_scores_zeros_and_short_series(spark):
    rng = np.random.default_rng(0)
    demands = rng.uniform(90, 110, 312)
    inliers = [
        (units, 150.0, units * rng.normal(0.1, 0.001), 99.95) for units in demands
    ]
    edge_cases = [
        (150, 150, 0),
        (0, 150, 15),
        (100, 0, 10),
        (0, 150, 0),
        (100, 150, 19),
    ]
    measures = [(*values, 99.95) for values in edge_cases] + inliers
    regions = ["east"] * 4 + ["young"] * 13 + ["east"] * 300
    records = [(n, at(n), regions[n], "Compute", *m) for n, m in enumerate(measures)]
    ranked_df = rank_anomalies(make_df(spark, HISTORY_SCHEMA, records)).select(
        "record_id", "reason"
    )
    reasons = {
        0: "low_unit_cost",
        1: "high_unit_cost",
        2: "high_utilization",
        4: "high_unit_cost",
    }
    assert_same_rows(ranked_df, reasons.items())


def test_anomalies_are_rare_and_ranked_consecutively(spark, any_dir):
    pdf = score_unusual_records(spark, any_dir).orderBy("unusual_rank").toPandas()
    assert list(pdf.unusual_rank) == list(range(1, len(pdf) + 1))
    assert pdf.score.round(9).is_monotonic_decreasing
    assert 0 < len(pdf) < 0.1 * run_reference_sql(any_dir, "finite_history").num_rows
