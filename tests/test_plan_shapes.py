"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

from demandloom import featurize
from demandloom.operators.joins import lookup_join
from demandloom.plans.capacity.headroom import capacity_runway
from demandloom.plans.capacity.usage import idle_capacity_ranking
from demandloom.plans.history.export import preview_history
from demandloom.plans.preparation.cleaning import deduplicate_lines, type_feed_fields
from demandloom.plans.quality.coverage import gap_intervals
from demandloom.plans.quality.validation import find_validation_errors
from demandloom.plans.uploads.cleaning import parse_dates_by_file
from demandloom.plans.uploads.records import filter_well_formed_records, parse_uploads
from demandloom.sources.csv_files import read_feed_csv
from demandloom.sources.replay import replay_feed_as_csv
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_history, read_uploads
from tests.support import setting

# The JVM does not JIT-compile methods above this bytecode size; interpreting is ten times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def plan(df, capsys, mode="simple"):
    df.explain(mode)
    return capsys.readouterr().out


def test_featurize_uses_one_shuffle_and_no_python_udfs(spark, data_dir, capsys):
    plan_text = plan(featurize(read_history(spark, data_dir)), capsys)
    assert (
        plan_text.count("Exchange"),
        plan_text.count("Sort ["),
        plan_text.count("Python"),
    ) == (1, 1, 0)


def test_preview_avoids_global_sort_and_shuffle(spark, data_dir, capsys):
    plan_text = plan(preview_history(spark, data_dir), capsys)
    assert "TakeOrdered" in plan_text and "Exchange" not in plan_text


def test_gap_intervals_uses_column_pruning_and_partial_aggregation(
    spark, data_dir, capsys
):
    plan_text = plan(gap_intervals(spark, data_dir), capsys, "formatted")
    assert (
        "ReadSchema: struct<date:timestamp_ntz,region:string,service_type:string>"
        in plan_text
    )
    assert "partial_min" in plan_text


def test_capacity_runway_pushes_down_date_filter(spark, data_dir, capsys):
    plan_text = plan(capacity_runway(spark, data_dir), capsys, "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date", plan_text)


def test_ranking_applies_window_group_limit_before_shuffle(spark, data_dir, capsys):
    plan_text = plan(idle_capacity_ranking(spark, data_dir), capsys)
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_text)


def test_lookup_with_few_wide_rows_is_not_broadcast(spark, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        for width, is_broadcast in [(10, True), (400_000, False)]:
            lookup_df = stage(
                spark.range(100).selectExpr("id", f"struct(repeat(id, {width})) AS x")
            )
            plan_text = plan(lookup_join(spark.range(1000), lookup_df, ["id"]), capsys)
            assert ("Broadcast" in plan_text) == is_broadcast


def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, awkward_dir, tmp_path, capsys
):
    feed_df = read_feed_csv(spark, replay_feed_as_csv(spark, awkward_dir, tmp_path))
    records_df = parse_dates_by_file(
        filter_well_formed_records(parse_uploads(read_uploads(spark, awkward_dir)))
    )
    with setting(spark, "spark.sql.adaptive.enabled", False):
        for df in (
            type_feed_fields(spark, awkward_dir),
            deduplicate_lines(feed_df),
            deduplicate_lines(records_df, line_id="record_no"),
            find_validation_errors(feed_df),
        ):
            method_sizes = re.findall(
                r"maxMethodCodeSize:(\d+)", plan(df, capsys, "codegen")
            )
            assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
