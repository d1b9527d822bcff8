"""Readers for the input tables, each stored as ``<name>.parquet`` in the data directory.

NaN and infinite values mean "unknown" in every table, so they are converted to null once, on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from demandloom import schema
from demandloom.functions.values import finite_or_null
from demandloom.sources.folders import Folder

_MIN_SPLIT_BYTES = 4 * 2**20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    return (
        df.withColumns({col: finite_or_null(col) for col in double_cols})
        if double_cols
        else df
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily export, with one row of string fields per line."""
    lines = _read_table(spark, data_dir, "demand_feed", schema.FEED_SCHEMA)
    n_cores = spark.sparkContext.defaultParallelism
    feed_dir = Folder(spark, table_path(data_dir, "demand_feed"))
    is_small = (
        len(lines.inputFiles()) < n_cores
        and feed_dir.size() < n_cores * _MIN_SPLIT_BYTES
    )
    # A few small files yield fewer input splits than cores. Parsing is expensive, so repartition.
    return lines.repartition(n_cores, "line_id") if is_small else lines


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned records from earlier loads."""
    return _read_table(spark, data_dir, "demand_history", schema.HISTORY_SCHEMA)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read upserts and deletes for the history, delivered at least once and out of order."""
    return _read_table(spark, data_dir, "demand_corrections", schema.CORRECTIONS_SCHEMA)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files, with one row per file containing its full text."""
    return _read_table(spark, data_dir, "demand_files", schema.UPLOADS_SCHEMA)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the meter readings, which are delivered at least once."""
    return _read_table(spark, data_dir, "usage_readings", schema.READINGS_SCHEMA)


def read_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the region-to-geography lookup table."""
    return _read_table(spark, data_dir, "region_directory", schema.DIRECTORY_SCHEMA)


def read_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the effective-dated service prices."""
    return _read_table(spark, data_dir, "service_rates", schema.RATES_SCHEMA)


def stream_files(
    spark: SparkSession,
    folder: str,
    read_schema: StructType,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, oldest first."""
    reader = spark.readStream.schema(read_schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return nullify_non_finite(reader.parquet(folder))


def _read_table(
    spark: SparkSession, data_dir: str, name: str, read_schema: StructType
) -> DataFrame:
    return nullify_non_finite(
        spark.read.schema(read_schema).parquet(table_path(data_dir, name))
    )
