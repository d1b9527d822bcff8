"""Tests for streaming jobs, including mid-batch failure recovery and late-arriving data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from demandloom.catalog import find_jobs
from demandloom.operators.skew import TASK_ROWS_SETTING
from demandloom.schema import FEED_SCHEMA, READINGS_SCHEMA
from demandloom.sources.folders import Folder
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_feed, stream_files
from demandloom.streaming.feed_cleaning import stream_clean_feed
from demandloom.streaming.gap_watch import stream_gap_watch, watch_gaps
from demandloom.streaming.latest_features import serve_latest_features
from demandloom.streaming.overloads import track_overloads
from demandloom.streaming.reconciliation import reconcile, classify_days
from demandloom.streaming.utilization import track_utilization
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    run_reference_sql,
    day,
    count_written_rows,
    setting,
    to_tuples,
    write_tables,
)

STREAMING_JOBS = {
    name: job for name, job in find_jobs().items() if name.startswith("stream_")
}


def append_to_stream(spark, folder, schema, rows):
    """Write rows to a new Parquet file in the folder and return a stream over that folder."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )
    return stream_files(spark, str(folder), schema)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_batch_replay_is_idempotent_after_failure_before_checkpoint(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    create_text = Folder.create_text

    def fail_after_table_commit(self, file_name, text):
        create_text(self, file_name, text)
        if '"tag": "batch-1"' in text:
            raise InterruptedError("stopped")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patched.setattr(Folder, "create_text", fail_after_table_commit)
        STREAMING_JOBS[name](spark, awkward_dir, tmp_path)
    assert_same_rows(
        STREAMING_JOBS[name](spark, awkward_dir, tmp_path),
        run_reference_sql(awkward_dir, name),
    )
    assert Path(tmp_path, "checkpoint", "commits", "2").exists()


def test_late_lines_split_and_close_a_gap(spark, tmp_path):
    steps = [
        ([1, 5], [(day(1), day(3), 3)]),
        ([3], [(day(1), day(1), 1), (day(3), day(3), 1)]),
    ]
    for days, expected_gaps in [*steps, ([2, 4, 4], [])]:
        lines = [(n, at(400), f"2024-1-{n}", "east", "Compute") for n in days]
        watch_gaps(
            append_to_stream(spark, tmp_path / "in", FEED_SCHEMA, lines), tmp_path
        ).awaitTermination()
        gaps_df = StoredTable(spark, tmp_path / "open_gaps").read()
        assert_same_rows(gaps_df.drop("region", "service_type"), expected_gaps)


def test_late_reading_merges_incidents_across_weeks_ignoring_duplicates(
    spark, tmp_path
):
    sunday, monday = at(0, -1), at(0, 2)
    first, second, late_reading = (
        (n, time, at(0, 5), "east", "Compute", 110.0 + n, 100.0)
        for n, time in enumerate([sunday, monday, at(0, 0.5)])
    )
    for readings, expected_incidents in [
        ([first, second], [(sunday, sunday, 1, 10), (monday, monday, 1, 11)]),
        ([late_reading, first], [(sunday, monday, 3, 12)]),
    ]:
        stream_df = append_to_stream(spark, tmp_path / "in", READINGS_SCHEMA, readings)
        track_overloads(stream_df, tmp_path).awaitTermination()
        incidents_df = StoredTable(spark, tmp_path / "incidents").read()
        assert_same_rows(
            incidents_df.drop("region", "service_type"), expected_incidents
        )


def test_far_future_timestamp_does_not_drop_other_readings(spark, tmp_path):
    future_reading, first, second = (
        (n, at(0, n), received_at, "east", "Compute", 110.0, 100.0)
        for n, received_at in enumerate([at(9000), at(0, 1), at(0, 2)])
    )
    for readings in (
        [future_reading],
        [first, future_reading],
        [second, first, second],
    ):
        stream_df = append_to_stream(spark, tmp_path / "in", READINGS_SCHEMA, readings)
        for job in (track_utilization, track_overloads):
            job(stream_df, tmp_path / job.__name__).awaitTermination()
    windows_df, late_df, incidents_df = (
        StoredTable(spark, tmp_path / f"track_{path}").read()
        for path in (
            "utilization/windows",
            "utilization/late_readings",
            "overloads/incidents",
        )
    )
    assert to_tuples(windows_df.select("n_readings")) == [(2,)] * 4
    assert to_tuples(late_df) == [future_reading]
    assert to_tuples(incidents_df) == [("east", "Compute", at(0, 1), at(0, 2), 2, 10)]


def test_reconcile_uses_no_streaming_state_and_limits_rows_per_task(spark, tmp_path):
    max_rows = 400
    row_keys = list(enumerate((f"r{n % 100}", n // 100) for n in range(2_000)))
    readings = [
        (row_id, at(n), at(n), region, "Compute", 10.0)
        for row_id, (region, n) in row_keys
    ]
    lines = [
        (row_id, at(n), str(day(n)), region, "Compute", "9")
        for row_id, (region, n) in row_keys
    ]
    duplicated = readings + readings[:1] * 1_000
    for new_readings, new_lines in [
        ([], lines[:500]),
        (readings[:900], lines),
        (duplicated, []),
    ]:
        readings_df = append_to_stream(
            spark, tmp_path / "readings", READINGS_SCHEMA, new_readings
        )
        feed_df = append_to_stream(spark, tmp_path / "lines", FEED_SCHEMA, new_lines)
        with setting(spark, TASK_ROWS_SETTING, max_rows):
            query = reconcile(readings_df, feed_df, tmp_path / "out")
            query.awaitTermination()
    table = StoredTable(spark, tmp_path / "out/series_days")
    expected = [
        (region, "Compute", day(n), 1, 10.0, 9.0, "match")
        for _, (region, n) in row_keys
    ]
    assert_same_rows(classify_days(table.read()), expected)
    files = [
        path for folder in table.folders() for path in Path(folder).glob("*.parquet")
    ]
    assert max(pq.read_metadata(path).num_rows for path in files) <= max_rows
    assert not query.lastProgress.stateOperators


def test_lines_without_valid_date_are_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    stream_clean_feed(spark, awkward_dir, tmp_path)
    undated_ids = {
        row[0]
        for row in to_tuples(run_reference_sql(awkward_dir, "type_feed_fields"))
        if not row[1]
    }
    lines = [
        line
        for line in to_tuples(read_feed(spark, awkward_dir))
        if line[0] in undated_ids
    ]
    assert lines
    assert_same_rows(StoredTable(spark, tmp_path / "quarantine").read(), lines)


def test_replay_fails_when_input_has_changed(spark, tmp_path):
    lines = [(n, at(9), f"2024-1-{n}", "east", "Compute") for n in (1, 3, 2)]
    folder = write_tables(tmp_path / "in", demand_feed=lines[:2])
    assert stream_gap_watch(spark, folder, tmp_path / "out").count() == 1
    write_tables(folder, demand_feed=lines)
    with pytest.raises(ValueError, match="input has changed"):
        stream_gap_watch(spark, folder, tmp_path / "out")


@pytest.mark.parametrize(
    ("job", "name"),
    [(watch_gaps, "open_gaps"), (serve_latest_features, "latest_features")],
)
def test_small_batch_writes_only_affected_series(spark, tmp_path, job, name):
    for n_series, days in [(5000, [1, 4]), (50, [2])]:
        keys = [(f"r{series}", n) for series in range(n_series) for n in days]
        lines = [
            (n, at(9), f"2024-1-{n}", region, "Compute", str(n)) for region, n in keys
        ]
        stream_df = append_to_stream(spark, tmp_path / "in", FEED_SCHEMA, lines)
        job(stream_df, tmp_path / "live").awaitTermination()
    assert count_written_rows(tmp_path / "live" / name) == 5050
    job(stream_df, tmp_path / "rebuilt").awaitTermination()
    live, rebuilt = (
        StoredTable(spark, tmp_path / run / name) for run in ("live", "rebuilt")
    )
    assert_same_rows(live.read().drop("recent"), rebuilt.read().drop("recent"))
