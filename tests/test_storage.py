"""Tests for stored tables, CSV I/O and scratch storage. The corrupt files are synthetic."""

import itertools
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from demandloom.concurrency import run_concurrently
from demandloom.operators.cleaning import drop_missing
from demandloom.schema import FEED_SCHEMA, FIELDS
from demandloom.sources.csv_files import (
    CsvTable,
    first_lines,
    read_feed_csv,
    with_file_position,
    write_csv,
)
from demandloom.sources.folders import Folder
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.sizes import estimate_size_bytes, get_row_bound
from demandloom.sources.store import PartitionedTable, PatchedTable, StoredTable
from tests.support import assert_same_rows, at, make_df, spark_jobs, to_tuples


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    StoredTable(spark, tmp_path).replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(9).filter("raise_error('stopped') IS NULL")
        StoredTable(spark, tmp_path).replace(failing_df)
    assert_same_rows(StoredTable(spark, tmp_path).read(), spark.range(3))


def test_replace_supersedes_old_rows_without_deleting_files(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    old_df = table.replace(spark.range(3))
    old_folders = table.folders()
    table.replace(spark.range(5, 6))
    assert to_tuples(StoredTable(spark, tmp_path).read()) == [(5,)]
    assert old_df.count() == 3
    assert table.obsolete_folders() == old_folders


def test_put_is_idempotent(spark, tmp_path):
    for name, start in [("a", 0), ("b", 1), ("a", 0)]:
        StoredTable(spark, tmp_path).put(name, spark.range(start, start + 1))
    assert_same_rows(StoredTable(spark, tmp_path).read(), [(0,), (1,)])


def test_write_from_stale_snapshot_is_rejected(spark, tmp_path):
    writer = StoredTable(spark, tmp_path)
    stale_writer = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        writer.read()
    writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2))


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, col("id") % 3)
    table.replace(spark.range(3))
    unaffected_folders = table.folders(["0", "2"])
    for _ in range(2):
        table.merge(
            spark.range(4, 5), lambda stored, new: stored.union(new), tag="batch-0"
        )
    assert_same_rows(table.read(), [(0,), (1,), (2,), (4,)])
    assert table.folders(["0", "2"]) == unaffected_folders


def test_replace_parts_allows_empty_input_but_rejects_other_partitions(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path, col("id") % 2)
    table.replace(spark.range(2))
    with pytest.raises(ValueError, match="outside"):
        table.replace_parts(["0"], spark.range(3, 4))
    table.replace_parts(["0", "1"], spark.range(0))
    assert table.read().columns == ["id"] and table.read().isEmpty()


def test_patches_upsert_and_delete_keys_and_trigger_compaction(spark, tmp_path):
    table = PatchedTable(spark, tmp_path, ["key"])
    expected = {n: [n] for n in range(1000)}
    table.replace(
        spark.range(1000, numPartitions=1).selectExpr("id AS value", "id AS key")
    )
    part_counts = []
    for step in range(30):
        key = step % 4 * 400
        expected[key] = [step] * (step % 3)
        patch_df = make_df(
            spark, "key long, value long", [(key, value) for value in expected[key]]
        )
        for _ in range(2):
            table.patch(
                make_df(spark, "key long", [(key,)] * 2), patch_df, f"batch-{step}"
            )
        part_counts.append(len(table.folders()))
        if step % 5 == 4:
            stored_df = StoredTable(spark, tmp_path).read()
            assert_same_rows(
                stored_df, [(x, n) for n, values in expected.items() for x in values]
            )
    assert max(part_counts) <= 16 and table.commit.version > 31


def test_append_bounds_part_count_without_listing_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Folder, "names", lambda _: pytest.fail("listed a folder"))
    for batch in range(200):
        table = StoredTable(spark, tmp_path)
        table.append(
            spark.range(batch, batch + (batch % 4 > 0), 1, 1), f"batch-{batch}"
        )
        assert len(table.folders()) <= 16
    table.append(spark.range(5), "batch-199")
    assert table.commit.version == 151
    assert_same_rows(table.read(), [(batch,) for batch in range(200) if batch % 4])


def test_size_stats_are_cached_and_row_bound_propagates(spark):
    df = spark.range(10).selectExpr(
        "id", "struct(repeat('x', 1000), array(id, id)) AS nested"
    )
    staged_df = stage(df)
    with spark_jobs(spark) as jobs:
        assert 10_000 < estimate_size_bytes(staged_df) < 11_000
        assert (
            get_row_bound(staged_df)
            == get_row_bound(drop_missing(staged_df, ["id"]))
            == 10
        )
    assert len(jobs) <= 1
    assert (estimate_size_bytes(df), estimate_size_bytes(df.limit(0))) == (
        estimate_size_bytes(staged_df),
        0,
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    chars = [",", '"', "\\", " ", "\t", "\n", "\r", "\x00", "#", "\ufeff", "𠮷", "a"]
    keys = [
        "".join(text) for n in (1, 2, 3) for text in itertools.product(chars, repeat=n)
    ]
    numbers = itertools.cycle(
        [0.1 + 0.2, 1.2e7, 5e-324, -1.7976931348623157e308, 2e23, None]
    )
    times = itertools.cycle(
        [at(0, 1e-9), datetime(2024, 3, 10, 2, 30), datetime.max, datetime.min]
    )
    rows = list(zip([*keys, "x" * 50_000, None], times, numbers, [*keys, None, None]))
    df = make_df(
        spark, "first string, date timestamp_ntz, value double, last string", rows
    )
    assert set(to_tuples(CsvTable(spark, tmp_path).replace(df))) == set(rows)


def test_splittable_reader_preserves_raw_fields(spark, tmp_path):
    texts = [
        "".join(text) for text in itertools.product(',"\\ \t\x00#\u2028a', repeat=3)
    ]
    rows = [(n, at(0), *[text] * len(FIELDS)) for n, text in enumerate(texts)]
    write_csv(make_df(spark, FEED_SCHEMA, rows), f"{tmp_path}/raw")
    assert_same_rows(read_feed_csv(spark, f"{tmp_path}/raw"), rows)


@pytest.mark.parametrize("line", ["1,someday", "1,"])
def test_csv_read_fails_on_malformed_or_missing_date(spark, tmp_path, line):
    table = CsvTable(spark, tmp_path)
    table.replace(make_df(spark, "id int, date timestamp_ntz", [(0, at(0))]))
    Path(table.folders()[0], "edited.csv").write_text(f"id,date\n{line}\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED|has no date"):
        table.read().collect()


def test_sorted_files_are_read_back_in_order(spark, tmp_path, any_group_size):
    df = spark.range(1, 301).repartitionByRange(30, "id").sortWithinPartitions("id")
    indexed_df = with_file_position(
        CsvTable(spark, tmp_path, required=()).replace(df), "place"
    )
    assert_same_rows(indexed_df, [(n, n) for n in range(1, 301)])


def test_first_lines_reads_files_in_name_order(spark, tmp_path):
    (tmp_path / "b.csv").write_text("n\n" + "\n".join("3456789"))
    (tmp_path / "a 1.csv").write_text("n\n1\nNA\n")
    assert [line["n"] for line in first_lines(spark, str(tmp_path))] == [
        "1",
        "NA",
        "3",
        "4",
        "5",
    ]


def test_scratch_storage_uses_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in stage(spark.range(3)).inputFiles())
    assert resolve_output_folder(spark, None, "job").startswith(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    def stage_file():
        return Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file://"))

    unscoped_path = stage_file()
    with scratch_scope():
        with scratch_scope():
            inner_path = stage_file()
        outer_paths = run_concurrently(spark, stage_file, stage_file)
        assert not inner_path.exists() and all(path.exists() for path in outer_paths)
    assert not any(path.exists() for path in outer_paths)
    assert unscoped_path.exists() and stage_file().exists()


def test_cluster_without_checkpoint_dir_is_rejected():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        resolve_output_folder(
            SimpleNamespace(conf={}, sparkContext=context), None, "job"
        )
