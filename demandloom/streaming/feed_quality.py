"""Monitor hourly data quality metrics for the incoming feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, window, year
from pyspark.sql.streaming import StreamingQuery

from demandloom.functions.values import all_not_null, is_implausible_availability
from demandloom.operators.feed import parse_fields
from demandloom.schema import AVAILABILITY, DATE, DEMAND, KEYS
from demandloom.sources.replay import replay_feed
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.store import PartitionedTable, StoredTable
from demandloom.streaming.running import start

LATENESS_THRESHOLD = timedelta(hours=48)


def count_by_hour(lines: DataFrame) -> DataFrame:
    """Count total lines and failures of each check per arrival hour, including duplicates."""
    failure_conditions = {
        "n_bad_date": isnull(DATE),
        "n_missing_key": ~all_not_null(KEYS),
        "n_null_demand": isnull(DEMAND),
        "n_bad_availability": is_implausible_availability(col(AVAILABILITY)),
        "n_late": col("received_at") - col(DATE) > lit(LATENESS_THRESHOLD),
    }
    counts = [
        count_if(condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return (
        parse_fields(lines)
        .groupBy(window("received_at", "1 hour"))
        .agg(count("*").alias("n_lines"), *counts)
        .select(col("window.start").alias("hour_start"), "n_lines", *failure_conditions)
    )


def monitor_feed(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert data quality counts into the ``hourly`` table.

    The state is only one row per hour, so no watermark is needed and late lines are always counted.
    """
    hourly = PartitionedTable(
        lines.sparkSession, f"{output}/hourly", year("hour_start")
    )

    def apply_batch(updated_hours: DataFrame, tag: str) -> None:
        hourly.upsert(updated_hours, ["hour_start"], tag)

    return start(count_by_hour(lines), output, apply_batch, interval)


def stream_feed_quality(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed and return hourly counts of invalid dates, missing values and late lines."""
    output = resolve_output_folder(spark, output, "stream_feed_quality")
    monitor_feed(replay_feed(spark, data_dir, output), output).awaitTermination()
    return StoredTable(spark, f"{output}/hourly").read()
