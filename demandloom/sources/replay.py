"""Replay a stored table as it was ingested: as CSV files, incremental loads or a file stream.

This lets jobs written for incoming data run on archived data. The rows are never modified.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from demandloom.functions.parsing import quoted
from demandloom.functions.times import time_literal
from demandloom.sources.csv_files import CsvTable, fingerprint_folder
from demandloom.sources.folders import Folder
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_feed, read_readings, stream_files, table_path

REPLAY_BATCHES = 3

_ROWS_PER_FILE = 20_000_000


def replay_feed_as_csv(spark: SparkSession, data_dir: str, output: str) -> str:
    """Export the feed as raw CSV files and return their folder. Rewrite only if it has changed."""
    table = CsvTable(spark, f"{output}/replayed_feed_csv", required=())
    tag = fingerprint_folder(spark, table_path(data_dir, "demand_feed"))
    table.replace(read_feed(spark, data_dir).drop("received_at"), tag)
    return table.folders()[0]


def split_into_loads(
    df: DataFrame, time_column: str, n_loads: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into loads that cover equal intervals of the non-null ``time_column``."""
    min_time, max_time = df.agg(F.min(time_column), F.max(time_column)).first()
    if min_time is None:
        return [df]
    starts = [
        time_literal(min_time + (max_time - min_time) * i / n_loads)
        for i in range(n_loads)
    ]
    loads = [df.filter(col(time_column) >= start) for start in starts]
    return [
        load_df.filter(col(time_column) < end)
        for load_df, end in zip(loads, starts[1:])
    ] + loads[-1:]


def replay_feed(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Replay the feed as a stream, from files stored in the job's output folder."""
    tag = fingerprint_folder(spark, table_path(data_dir, "demand_feed"))
    return replay_as_stream(read_feed(spark, data_dir), f"{output}/replayed_feed", tag)


def replay_readings(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Replay the readings as a stream in arrival order, from files in the job's output folder."""
    readings_df = read_readings(spark, data_dir)
    order_by = ["received_at", "reading_id"]
    tag = fingerprint_folder(spark, table_path(data_dir, "usage_readings"))
    return replay_as_stream(readings_df, f"{output}/replayed_readings", tag, order_by)


def replay_as_stream(
    df: DataFrame,
    path: str,
    tag: str,
    order_by: Sequence[str] = (),
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream ``df`` in about ``n_batches`` micro-batches, ordered by ``order_by`` if given.

    The files are written to ``path`` only once, so a restarted query finds the same files that its
    checkpoint refers to.

    Raises:
        ValueError: If ``path`` contains the replay of an input with a different ``tag``.
    """
    spark = df.sparkSession
    table = StoredTable(spark, path)
    if table.exists() and not table.has_tag(tag):
        raise ValueError(
            f"The input has changed since {path} was made; use a new output folder"
        )
    if not table.exists():
        if order_by:
            n_cores = spark.sparkContext.defaultParallelism
            n_files = max(df.count() // _ROWS_PER_FILE, n_cores, n_batches)
            # The input partition ID is only a tiebreaker, so duplicate rows can span files.
            with_partition_df = df.withColumn("_source", spark_partition_id())
            df = with_partition_df.repartitionByRange(
                n_files, *order_by, "_source"
            ).drop("_source")
        elif len(df.inputFiles()) < n_batches:
            # Use hash partitioning, as round-robin would first sort each split in memory.
            n_files = max(spark.sparkContext.defaultParallelism, n_batches)
            df = df.repartition(n_files, *map(quoted, df.columns))
        table.replace(df, tag)
    folder = Folder(spark, table.folders()[0])
    file_names = folder.names()
    for epoch_seconds, name in enumerate(file_names, start=1):
        folder.set_modified(name, epoch_seconds * 1000)
    return stream_files(
        spark, folder.path, df.schema, math.ceil(len(file_names) / n_batches)
    )
