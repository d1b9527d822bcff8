"""Tests for the command-line interface."""

import pytest

from demandloom.__main__ import main
from demandloom.catalog import find_jobs
from demandloom.sources.store import StoredTable
from tests.support import assert_same_rows, run_reference_sql


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_jobs().keys() and all(descriptions.values())


def test_run_saves_job_result(spark, awkward_dir, tmp_path):
    main(["run", "gap_intervals", awkward_dir, "--output", str(tmp_path)])
    saved_df = StoredTable(spark, tmp_path / "result").read()
    assert_same_rows(saved_df, run_reference_sql(awkward_dir, "gap_intervals"))


def test_run_rejects_unknown_job():
    with pytest.raises(SystemExit):
        main(["run", "make_coffee", "anywhere"])
