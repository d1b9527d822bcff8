"""Helpers for building small tables and comparing results."""

import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from demandloom import schema
from demandloom.cross_checks import load_sql

TABLES = {
    "demand_feed": schema.FEED_SCHEMA,
    "demand_history": schema.HISTORY_SCHEMA,
    "demand_corrections": schema.CORRECTIONS_SCHEMA,
    "demand_files": schema.UPLOADS_SCHEMA,
    "usage_readings": schema.READINGS_SCHEMA,
    "region_directory": schema.DIRECTORY_SCHEMA,
    "service_rates": schema.RATES_SCHEMA,
}

MONDAY = datetime(2024, 1, 1)


def at(days, hours=0.0):
    """Return the timestamp at the given offset from Monday, 1 January 2024."""
    return MONDAY + timedelta(days=days, hours=hours)


def day(days) -> date:
    """Return the date at the given offset from Monday, 1 January 2024."""
    return at(days).date()


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config value."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


@contextmanager
def spark_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


@contextmanager
def spark_stages(spark):
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc, stages = spark.sparkContext, []
    with spark_jobs(spark) as job_ids:
        yield stages
        sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {stage for job in job_ids for stage in tracker.getJobInfo(job).stageIds}
    attempts = [
        store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]
    stages += [attempt for attempt in attempts if attempt.numCompleteTasks()]


def count_written_rows(directory):
    """Count the rows in all Parquet files under a directory, including superseded files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    )


def make_arrow_table(spark_schema, rows):
    """Build an Arrow table from tuples or dicts. Missing fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def make_df(spark, df_schema, rows):
    """Build a DataFrame from tuples or partial dicts, given a StructType or DDL string."""
    df_schema = (
        StructType.fromDDL(df_schema) if isinstance(df_schema, str) else df_schema
    )
    return spark.createDataFrame(make_arrow_table(df_schema, rows), df_schema)


def make_daily_df(spark, demands_by_region):
    """Build one daily series per region from day 0, omitting days whose demand is None."""
    rows = [
        (region, "Compute", day(n), float(demand))
        for region, demands in demands_by_region.items()
        for n, demand in enumerate(demands)
        if demand is not None
    ]
    ddl = "region string, service_type string, usage_day date, demand_units double"
    return make_df(spark, ddl, rows)


def write_tables(data_dir, **rows):
    """Write all input tables to a directory as Parquet. Unspecified tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, spark_schema in TABLES.items():
        pq.write_table(
            make_arrow_table(spark_schema, rows.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in a directory."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir, name):
    """Run one of the library's reference SQL queries by name."""
    return run_sql(data_dir, load_sql(name))


def read_daily_demand(data_dir):
    """Return the non-null daily demand history for each series, ordered by date."""
    series = {}
    for row in (
        run_reference_sql(data_dir, "series_days").sort_by("usage_day").to_pylist()
    ):
        if row["demand_units"] is not None:
            keys = row["region"], row["service_type"]
            series.setdefault(keys, {})[row["usage_day"]] = row["demand_units"]
    return series


def to_tuples(result):
    """Convert a DataFrame, Arrow table or list of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*[column.to_pylist() for column in result.columns]))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that two results have the same rows in any order, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def assert_same_table(actual, expected):
    """Assert that a DataFrame and an Arrow table have the same column names, types and rows."""
    actual = actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row):
    return [
        (0, 0) if v is None else (1, round(v, 5) if isinstance(v, float) else v)
        for v in row
    ]
