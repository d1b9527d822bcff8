"""Measure reporting latency: the time until a day's first report and its last revision."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from demandloom.functions.times import MICROS_PER_HOUR, epoch_micros
from demandloom.operators.feed import series_lines
from demandloom.operators.profiling import describe
from demandloom.schema import DATE, DAY, KEYS, NUMERIC_COLUMNS
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_feed

MILESTONES = ("first_report", "last_change")


def measure_reporting_latency(
    feed_df: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact latency percentiles per service and ``milestone``.

    Latency is measured in hours from the end of the reported day. A line counts as a change only
    if its values are new for that series and day, so resent duplicates are ignored.
    """
    latency_hours = (
        epoch_micros(col("received_at")) - epoch_micros(col(DATE))
    ) / MICROS_PER_HOUR - 24
    latency_df = (
        series_lines(feed_df)
        .groupBy(*KEYS, DAY, *NUMERIC_COLUMNS)
        .agg(F.min(latency_hours).alias("hours"))
        .groupBy(*KEYS, DAY)
        .agg(F.min("hours").alias("first_report"), F.max("hours").alias("last_change"))
        .select("service_type", *MILESTONES)
    )
    stat_columns = [*[f"p{percentile:02d}" for percentile in percentiles], "max"]
    return describe(
        stage(latency_df), MILESTONES, ["service_type"], percentiles
    ).select(
        "service_type",
        col("column_name").alias("milestone"),
        col("n").alias("n_series_days"),
        *[col(name).alias(f"{name}_hours") for name in stat_columns],
    )


def feed_settling_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival and revision latency per service, to decide how long to wait for late data."""
    return measure_reporting_latency(read_feed(spark, data_dir))
