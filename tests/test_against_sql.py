"""Compare every job that has a reference SQL query with the DuckDB result."""

from pathlib import Path

import pytest

import demandloom
from demandloom.catalog import find_jobs
from tests.support import assert_same_table, run_reference_sql

JOBS = find_jobs()
JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(demandloom.__file__).parent.rglob("*.sql")} & set(JOBS)
)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_same_table(JOBS[name](spark, data_dir), run_reference_sql(data_dir, name))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_groups_sliced(
    spark, awkward_dir, small_tasks, name
):
    expected = run_reference_sql(awkward_dir, name)
    assert expected.num_rows > 0
    assert_same_table(JOBS[name](spark, awkward_dir), expected)
