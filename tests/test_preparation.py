"""Tests for cleaning, auditing and featurizing raw CSV input. The dirty records are synthetic."""

import json

import pytest
from pyspark.sql.functions import spark_partition_id

from demandloom import CleaningRules, audit, clean, featurize, prepare
from demandloom.__main__ import main
from demandloom.plans.preparation import end_to_end
from demandloom.plans.preparation.audit import audit_history
from demandloom.plans.preparation.cleaning import (
    clean_csv,
    clean_history,
    get_cleaned_table,
)
from demandloom.plans.preparation.featurize import FEATURE_TABLES
from demandloom.schema import FEED_SCHEMA, FIELDS, KEYS, MEASURES
from demandloom.sources.csv_files import read_feed_csv
from demandloom.sources.folders import Folder
from demandloom.sources.store import StoredTable
from demandloom.spec import INFERRED_LAYOUT
from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    make_df,
    setting,
    to_tuples,
)

HEADER = ",".join(FIELDS)
DIRTY_CSV = f"""{HEADER}
2024-01-01,east,Compute,10,12,1,99.5,100,2,1,0.5
2024-01-01,east,Compute,10.0,12,1,99.5,100,2,1,0.5
2024-01-02,east,Compute,,,,101,unknown,2,1,0.5
2024-01-03,east,Compute,30,36,3,100,100,N/A,1,0.5
2024-01-05,east,Compute,1000,,,97,100,2,1,0.5
not-a-date,east,Compute,500,600,50,99.5,100,2,1,0.5
,east,Compute,700,800,70,99.5,100,2,1,0.5
2024-01-01,east,Storage,40,48,,,100,2,1,0.5
2024-01-01,west,compute,20,24,,99,100,2,1,0.5
2024-01-01,west,Storage,,,,99.5,100,2,1,0.5
2024-01-01,NA,Compute,50,60,,99.5,100,2,1,0.5
"""
CLEAN_CSV = HEADER + "".join(
    f"\n2024-1-{n},east,Compute,{n},20,1,99.5,1,1,1,1" for n in range(1, 13)
)


def raw_folder(tmp_path, csv_text):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir(exist_ok=True)
    (raw_dir / "export.csv").write_bytes(csv_text.encode())
    return str(raw_dir)


def lines(spark, *rows):
    defaults = {"date": "2024-01-01", "region": "east", "service_type": "Compute"}
    return make_df(
        spark,
        FEED_SCHEMA,
        [{"line_id": n, **defaults, **row} for n, row in enumerate(rows)],
    )


def read_output_tables(spark, output_dir):
    tables = [
        StoredTable(spark, f"{output_dir}/{name}")
        for name in ("audit", *FEATURE_TABLES)
    ]
    return [get_cleaned_table(spark, output_dir), *tables]


def test_cleaning_and_audit_match_hand_computed_values(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    report = clean_csv(spark, raw_folder(tmp_path, DIRTY_CSV), output_dir)
    cleaned_df = get_cleaned_table(spark, output_dir).read()
    assert [row.line_id for row in cleaned_df.collect()] == [1, 3, 4, 5, 8, 10, 9, 11]
    assert_same_rows(
        cleaned_df.select("date", *KEYS, *MEASURES),
        [
            (at(0), "east", "Compute", 10, 12, 1, 99.5),
            (at(1), "east", "Compute", 30, 37.5, 2.55, 99.99),
            (at(2), "east", "Compute", 30, 36, 3, 100),
            (at(4), "east", "Compute", 60, 90, 85, 99),
            (at(0), "east", "Storage", 40, 48, 0.88, None),
            (at(0), "west", "Storage", None, None, None, 99.5),
            (at(0), "west", "compute", 20, 24, 0.44, 99),
            (at(0), None, "Compute", None, 60, None, 99.5),
        ],
    )
    assert (report.raw_rows, report.raw_columns) == (11, 11)
    assert (report.cleaned_rows, report.cleaned_columns) == (8, 11)
    first_demands = [line["demand_units"] for line in report.first_lines]
    assert first_demands == ["10", "10.0", None, "30", "1000"]
    (report_path,) = (tmp_path / "out" / "reports").glob("*.json")
    assert json.loads(report_path.read_text())["cleaned_nulls"]["demand_units"] == 2

    metrics = {row[:4]: row[4] for row in to_tuples(audit(cleaned_df))}
    assert metrics["has_gap", None, "east", "Compute"] == 1
    assert metrics["n_series_with_gaps", None, None, None] == 1
    assert metrics["gap_free", None, None, None] == 0
    stat_names = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
    demand_stats = [metrics[name, "demand_units", None, None] for name in stat_names]
    assert demand_stats == pytest.approx(
        [6, 31.666667, 17.224014, 10, 22.5, 30, 37.5, 60]
    )


def test_malformed_demand_is_imputed_but_malformed_cost_is_not(spark):
    feed_df = lines(
        spark,
        {"demand_units": "10", "cost_usd": "junk"},
        {"demand_units": "10", "cost_usd": "other junk"},
        {"demand_units": "junk"},
        {"demand_units": "other junk"},
    )
    cleaned_df = clean(feed_df).select("line_id", "demand_units", "cost_usd")
    assert_same_rows(cleaned_df, [(0, 10, None), (1, 10, None), (2, 10, 0.85)])


def test_cleaning_rules_are_configurable(spark):
    rules = CleaningRules("dmy_slash", 2.0, {"Cache": 3.0}, erase_unkeyed_demand=False)
    line = {
        "date": "02/01/2024",
        "region": None,
        "service_type": "Cache",
        "demand_units": "10",
    }
    cleaned_df = clean(lines(spark, line), rules).select("date", *MEASURES)
    assert to_tuples(cleaned_df) == [(at(1), 10, 20, 30, None)]


@pytest.mark.parametrize(
    ("first", "dates"),
    [
        ("13/01/2024", [at(12), at(1)]),
        ("2024-01-13", [at(12), at(2)]),
        ("soon", [at(31), at(2)]),
    ],
)
def test_date_format_is_inferred_from_first_date(spark, first, dates):
    raw_dates = ["NA", first, "02/01/2024", "2024-01-03"]
    feed_df = lines(
        spark, *[{"date": raw_date, "region": "NA"} for raw_date in raw_dates]
    )
    cleaned_df = clean(feed_df, CleaningRules(INFERRED_LAYOUT)).select("date", "region")
    assert_same_rows(cleaned_df, [(date, None) for date in dates])


def test_extra_columns_are_preserved_and_used_in_deduplication(spark, tmp_path):
    line = "2024-01-01,east,Compute,10,12,1,99.5,100,2,1,0.5"
    csv_text = f"\ufeffsent.by,{HEADER}\r\nx,{line}\r\ny,{line}\r\nx,{line}\r\n"
    output_dir = str(tmp_path / "out")
    prepare(spark, raw_folder(tmp_path, csv_text), output_dir)
    train_df = StoredTable(spark, f"{output_dir}/train").read()
    assert_same_rows(train_df.select("line_id", "`sent.by`"), [(1, "x"), (2, "y")])


@pytest.mark.parametrize(
    ("region", "is_split"), [('"a, ""b"""', True), ('"two\nlines"', False)]
)
def test_large_file_is_split_unless_it_has_multiline_records(
    spark, tmp_path, region, is_split
):
    records = "".join(
        f"\n2024-01-01,{region},Compute,{n},,,,,,," for n in range(1, 501)
    )
    raw_dir = raw_folder(tmp_path, HEADER + records)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        feed_df = read_feed_csv(spark, raw_dir)
    expected = [(n, str(n)) for n in range(1, 501)]
    assert_same_rows(feed_df.select("line_id", "demand_units"), expected)
    n_partitions = feed_df.select(spark_partition_id()).distinct().count()
    assert (n_partitions > 1) == is_split


@pytest.mark.parametrize("region", ["a,b", "two\nlines"])
def test_missing_fields_are_null_padded_and_extra_fields_fail(spark, tmp_path, region):
    csv_text = f'line_id,{HEADER}\n1,2024-01-01,"{region}"'
    cleaned_df = clean(read_feed_csv(spark, raw_folder(tmp_path, csv_text)))
    assert to_tuples(cleaned_df) == [(1, at(0), region, *[None] * 9)]
    with pytest.raises(Exception, match="too many fields"):
        clean(read_feed_csv(spark, raw_folder(tmp_path, csv_text + ",1" * 10)))


@pytest.mark.parametrize(
    "faults",
    [
        {10: '2024-01-01,"east,Compute,1,1,1,99,1,1,1,1'},
        {10: '2024-01-01,east,Compute,1,1,1,99,1,1,1,"1'},
        {499: '2024-01-01,east,Compute,1,1,1,99,1,1,1,"1'},
        {10: '2024-01-01,"east,Compute', 300: '2024-01-01,"west,Compute'},
        {10: '2024-01-01,"east,Compute', 300: '2024-01-01,"a, b",Compute'},
        {10: '2024-01-01,"two\nlines","and\n""more""', 20: '2024-01-01,"",Compute'},
    ],
)
def test_unclosed_quote_fails_before_writing_output(spark, tmp_path, faults):
    records = [faults.get(n, f"2024-01-01,east,Compute,{n}") for n in range(500)]
    raw_dir = raw_folder(tmp_path, "\n".join([HEADER, *records]))
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        with pytest.raises(ValueError, match="left open in .*export.csv"):
            prepare(spark, raw_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_multiline_file_leaves_other_files_splittable(spark, tmp_path):
    raw_dir = raw_folder(tmp_path, HEADER + "\n2024-01-01,east" * 500)
    multiline_csv = '\n2024-01-01,"two\n","a,\n""b""\n\nc"\n2024-01-01,"x, y",5" disks'
    (tmp_path / "raw" / "a 100%.csv").write_bytes((HEADER + multiline_csv).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2000):
        feed_df = read_feed_csv(spark, raw_dir)
    multiline_file_rows = [(1, "two\n", 'a,\n"b"\n\nc'), (2, "x, y", '5" disks')]
    splittable_file_rows = [(n, "east", None) for n in range(3, 503)]
    assert_same_rows(
        feed_df.select("line_id", *KEYS), multiline_file_rows + splittable_file_rows
    )
    assert (
        feed_df.filter("line_id > 2").select(spark_partition_id()).distinct().count()
        > 1
    )


def test_cli_accepts_custom_date_formats_and_column_types(
    spark, tmp_path, capsys, caplog
):
    dates = [
        "2024-01-01T06:00:00.25",
        "2024-01-02 12:00",
        "01-03-2024",
        "01-03-2024",
        "soon",
    ]
    records = [
        f"{batch},{date},east"
        for date, batch in zip(dates, ["1", "x", "7", "7.0", "9"])
    ]
    raw_dir = raw_folder(tmp_path, "\n".join([f"batch,{HEADER}", *records]))
    output_dir = f"{tmp_path}/out"
    assert clean_csv(spark, raw_dir, output_dir).undated_rows == 5
    (stale_dir,) = get_cleaned_table(spark, output_dir).folders()
    options = "--date-layout iso --date-layout MM-dd-yyyy --column-type batch double"
    main(["prepare", raw_dir, output_dir, *options.split()])
    table = get_cleaned_table(spark, output_dir)
    stdout = capsys.readouterr().out
    expected = [(at(0, 6 + 0.25 / 3600), 1.0), (at(1, 12), None), (at(2), 7.0)]
    assert_same_rows(table.read().select("date", "batch"), expected)
    assert "Dropped 1 of 5 lines" in caplog.text
    assert f"files: {table.folders()[0]}" in stdout and f"delete: {stale_dir}" in stdout

    for index, rules in enumerate([[], [CleaningRules(INFERRED_LAYOUT)]]):
        prepare(spark, table.folders()[0], f"{output_dir}{index}", *rules)
        round_trip_df = get_cleaned_table(spark, f"{output_dir}{index}").read()
        assert_same_rows(round_trip_df.select("date"), table.read().select("date"))


def test_clean_and_featurize_do_not_require_line_id(spark, awkward_dir):
    cleaned_df = clean_history(spark, awkward_dir)
    expected = to_tuples(
        featurize(cleaned_df.withColumnRenamed("record_id", "line_id"))
    )
    assert_same_rows(featurize(cleaned_df), expected)
    assert_same_rows(
        featurize(cleaned_df.withColumnRenamed("record_id", "n"), sequence="n"),
        expected,
    )
    rows = [{"date": f"2024-01-0{n}", "demand_units": str(n)} for n in (2, 1, 2, 3)]
    features_df = featurize(clean(lines(spark, *rows).drop("line_id")))
    assert_same_rows(
        features_df.select("demand_units", "lag_1"), [(1, None), (2, 1), (3, 2)]
    )


def test_malformed_line_id_fails(spark, tmp_path):
    with pytest.raises(Exception, match="has no line_id"):
        clean(
            read_feed_csv(
                spark, raw_folder(tmp_path, f"line_id,{HEADER}\none,2024-01-01")
            )
        )


def test_mismatched_headers_fail_before_writing_output(spark, tmp_path):
    raw_dir = raw_folder(tmp_path, DIRTY_CSV)
    (tmp_path / "raw" / "other.csv").write_text("date,region\n2024-01-01,east\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|lack the columns"):
        prepare(spark, raw_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_features_match_hand_computed_values(spark):
    series = {
        ("east", "Compute"): [(n, n + 1.0) for n in range(10)],
        ("east", "Storage"): list(zip([0, 1, 2, 3, 5, 6, 7, 8], range(10, 90, 10))),
        ("west", "Compute"): [(0, 5.0), (1, 5.0), (2, 5.0)],
    }
    rows = [
        (0, *keys, at(n), value)
        for keys, points in series.items()
        for n, value in points
    ]
    base_schema = "line_id long, region string, service_type string, date timestamp_ntz"
    features_df = featurize(make_df(spark, f"{base_schema}, demand_units double", rows))
    assert_same_rows(
        features_df.filter("is_complete").select(
            "date", "lag_1", "lag_7", "rolling_mean_7"
        ),
        [(at(7), 7, 1, 5), (at(8), 8, 2, 6), (at(9), 9, 3, 7), (at(8), 70, 10, 50)],
    )
    assert_same_rows(features_df.groupBy("split").count(), [("train", 18), ("test", 3)])


def test_missing_column_fails_before_writing_output(spark, tmp_path):
    raw_dir = raw_folder(tmp_path, DIRTY_CSV.replace("cost_usd", "price"))
    with pytest.raises(ValueError, match="cost_usd"):
        prepare(spark, raw_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_header_only_file_produces_empty_tables(spark, tmp_path):
    assert prepare(spark, raw_folder(tmp_path, HEADER), str(tmp_path / "out")).isEmpty()


def test_resumed_run_matches_uninterrupted_run(spark, tmp_path, monkeypatch):
    raw_dir = raw_folder(tmp_path, CLEAN_CSV)
    baseline_dir = f"{tmp_path}/a"
    resumed_dir = f"{tmp_path}/b"
    main(["prepare", raw_dir, baseline_dir])
    original_create_text = Folder.create_text

    for table in ("cleaned", "test"):

        def fail_before_commit(self, name, text, table=table):
            if self.path.endswith(f"/{table}/commits"):
                raise InterruptedError
            original_create_text(self, name, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "create_text", fail_before_commit)
            prepare(spark, raw_dir, resumed_dir)

    monkeypatch.setattr(
        end_to_end, "clean_csv", lambda *_: pytest.fail("cleaned again")
    )
    for _ in range(2):
        assert prepare(spark, raw_dir, resumed_dir).count() == 5
    for resumed, expected in zip(
        read_output_tables(spark, resumed_dir), read_output_tables(spark, baseline_dir)
    ):
        assert resumed.commit.version == 1
        assert_same_rows(resumed.read(), expected.read())


def test_changed_input_overwrites_previous_output(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    assert prepare(spark, raw_folder(tmp_path, CLEAN_CSV), output_dir).count() == 5
    assert prepare(spark, raw_folder(tmp_path, DIRTY_CSV), output_dir).count() == 0
    assert get_cleaned_table(spark, output_dir).read().count() == 8


def test_raw_history_audit_matches_reference_sql(spark, awkward_dir):
    metrics = {row[:4]: row[4] for row in to_tuples(audit_history(spark, awkward_dir))}
    series_with_gaps = {
        row[:2] for row in to_tuples(run_reference_sql(awkward_dir, "gap_intervals"))
    }
    assert {key[2:] for key in metrics if key[0] == "has_gap"} == series_with_gaps
    for column_stats in run_reference_sql(awkward_dir, "outlier_fences").to_pylist():
        name = column_stats["column_name"]
        assert metrics["n_null", name, None, None] == column_stats["n_null"]
        if name in ("demand_units", "capacity_allocated"):
            assert metrics["p25", name, None, None] == pytest.approx(column_stats["q1"])
