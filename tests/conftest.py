"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from demandloom import build_session
from demandloom.operators.skew import TASK_ROWS_SETTING
from tests.awkward import write_edge_case_tables
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession configured to catch accidental cross joins and time zone dependence."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.crossJoin.enabled": "false",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Root directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    """Directory of sample tables with about 15,000 records each."""
    return str(data_root / "sf0.01")


@pytest.fixture(params=[1_000_000, 24], ids=["whole_groups", "sliced_groups"])
def any_group_size(request, spark):
    """Run a test with a high task row limit, then with one low enough to trigger skew handling."""
    with setting(spark, TASK_ROWS_SETTING, request.param):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small synthetic tables with nulls, ties, bad values, unusual keys and skew."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def small_tasks(spark):
    """Set a task row limit that only the hot key in the edge-case tables exceeds."""
    with setting(spark, TASK_ROWS_SETTING, 120):
        yield


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request):
    """Run a test against both the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)
