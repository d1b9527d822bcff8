"""Tests for jobs that persist tables, including out-of-order delivery and failure recovery."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, expr

from demandloom.operators.cleaning import drop_missing
from demandloom.operators.skew import TASK_ROWS_SETTING
from demandloom.plans.features.leak_free import TrainStatistics, leak_free_features
from demandloom.plans.history.corrections import CorrectedHistory
from demandloom.plans.history.feature_refresh import (
    FeatureStore,
    refresh_corrected_features,
)
from demandloom.plans.history.loads import DailyStore
from demandloom.plans.quality.validation import validate_feed
from demandloom.schema import FEED_SCHEMA, HISTORY_SCHEMA, KEYS
from demandloom.sources.folders import Folder
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_corrections, read_feed, read_history
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    day,
    make_df,
    count_written_rows,
    run_sql,
    setting,
    spark_stages,
)


def stop(*_):
    raise InterruptedError


def test_merge_handles_late_duplicate_and_retried_loads(
    spark, awkward_dir, tmp_path, monkeypatch
):
    feed_df = read_feed(spark, awkward_dir)
    loads = {
        "old": feed_df.filter("line_id < 900"),
        "new": feed_df.filter("line_id >= 900"),
    }
    DailyStore(spark, tmp_path).create(read_history(spark, awkward_dir))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "create_text", stop)
        DailyStore(spark, tmp_path).merge_load(loads["new"], "new")
    store = DailyStore(spark, tmp_path)
    for name in ("new", "old", "old"):
        store.merge_load(loads[name], name)
    assert_same_rows(
        store.daily.read(), run_reference_sql(awkward_dir, "merge_feed_into_history")
    )
    n_valid = run_reference_sql(awkward_dir, "series_lines").num_rows
    assert store.rejected_lines.read().count() == feed_df.count() - n_valid

    old_partitions = dict(store.daily.commit.parts)
    store.merge_load(
        make_df(spark, FEED_SCHEMA, [(1, at(0), "2024-02-03", "x", "y")]), "small"
    )
    changed_months = {
        month for month, _ in store.daily.commit.parts.items() ^ old_partitions.items()
    }
    assert changed_months == {"2024-02-01"}


def test_corrections_can_be_applied_out_of_order(spark, awkward_dir, tmp_path):
    changes_df = read_corrections(spark, awkward_dir)
    history = CorrectedHistory(spark, tmp_path)
    is_recent = dayofmonth("issued_at") > 22
    history.create(read_history(spark, awkward_dir))
    history.apply(changes_df.filter(is_recent), "recent")
    history.compact()
    for _ in range(2):
        CorrectedHistory(spark, tmp_path).apply(changes_df.filter(~is_recent), "older")
    history = CorrectedHistory(spark, tmp_path)
    assert_same_rows(
        history.read(), run_reference_sql(awkward_dir, "apply_corrections")
    )
    invalid_changes_sql = """SELECT DISTINCT change_id FROM demand_corrections
        WHERE (change_type = 'delete' OR change_type = 'upsert' AND date IS NOT NULL) IS NOT TRUE"""
    rejected_df = history.rejected_changes.read().select("change_id")
    assert_same_rows(rejected_df, run_sql(awkward_dir, invalid_changes_sql))


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    changes_df = refresh_corrected_features(spark, awkward_dir, tmp_path / "patched")
    n_records = read_history(spark, awkward_dir).count()
    assert count_written_rows(tmp_path / "patched") == n_records + changes_df.count()
    patched = FeatureStore(spark, tmp_path / "patched")
    rebuilt = FeatureStore(spark, tmp_path)
    corrected_rows = run_reference_sql(awkward_dir, "apply_corrections").to_pylist()
    rebuilt.rebuild(
        make_df(spark, read_history(spark, awkward_dir).schema, corrected_rows)
    )
    assert_same_rows(patched.features.read(), rebuilt.features.read())
    assert patched.refresh(read_corrections(spark, awkward_dir)).isEmpty()


def test_validation_saves_every_line_unchanged(spark, awkward_dir, tmp_path):
    problems_df = validate_feed(spark, awkward_dir, tmp_path)
    accepted_df, quarantine_df, counts_df = (
        StoredTable(spark, tmp_path / name).read()
        for name in ("accepted", "quarantine", "problem_counts")
    )
    assert_same_rows(
        accepted_df.union(quarantine_df.drop("reason")), read_feed(spark, awkward_dir)
    )
    reasons_df = problems_df.filter("column_name = 'date'").selectExpr(
        "line_id", "problem || '_date'"
    )
    assert_same_rows(quarantine_df.select("line_id", "reason"), reasons_df)
    assert counts_df.agg(F.sum("n_lines")).first()[0] == problems_df.count()


def test_saved_train_statistics_exclude_test_split(spark, awkward_dir, tmp_path):
    features_df = leak_free_features(spark, awkward_dir, tmp_path)
    train_stats = TrainStatistics.load(spark, tmp_path)
    history_df = drop_missing(read_history(spark, awkward_dir), KEYS)
    assert_same_rows(
        train_stats.featurize(history_df).select(*features_df.columns), features_df
    )

    perturbed_demand = expr(
        f"if(date > TIMESTAMP_NTZ '{train_stats.cutoff}', 1e9, demand_units)"
    )
    history_df = history_df.withColumn("demand_units", perturbed_demand)
    refitted_df = (
        TrainStatistics.fit(history_df)
        .featurize(history_df)
        .select(*features_df.columns)
    )
    assert_same_rows(
        refitted_df.filter("split = 'train'"), features_df.filter("split = 'train'")
    )


def test_daily_store_deduplicates_restated_days_before_shuffle(spark, tmp_path):
    keys = [(f"r{series}", n) for series in range(50) for n in range(60)]
    row_keys = list(enumerate(keys + [("r0", 0)] * 3_000))
    records = [
        (row_id, at(n), region, "Compute", 1.0) for row_id, (region, n) in row_keys
    ]
    lines = [
        (row_id, at(n), str(day(n)), region, "Compute", "2")
        for row_id, (region, n) in row_keys
    ]
    store = DailyStore(spark, tmp_path)
    with setting(spark, TASK_ROWS_SETTING, 2_000):
        with spark_stages(spark) as create_stages:
            store.create(make_df(spark, HISTORY_SCHEMA, records))
        with spark_stages(spark) as merge_stages:
            store.merge_load(make_df(spark, FEED_SCHEMA, lines), "load")
    for stages, n_inputs in [(create_stages, 1), (merge_stages, 2)]:
        assert sum(
            stage.shuffleWriteRecords() for stage in stages
        ) < 1.3 * n_inputs * len(keys)
    latest_ids = {key: row_id for row_id, key in row_keys}
    expected = [
        (region, day(n), row_id, row_id, 2.0)
        for (region, n), row_id in latest_ids.items()
    ]
    columns = ["region", "usage_day", "record_id", "line_id", "demand_units"]
    assert_same_rows(store.daily.read().select(columns), expected)
