"""Track open date gaps in each series and close them when late lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    date_add,
    date_sub,
    datediff,
    inline,
    size,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery

from demandloom.operators.feed import series_lines
from demandloom.schema import DAY, KEYS
from demandloom.sources.replay import replay_feed
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.store import PatchedTable, StoredTable
from demandloom.streaming.running import start


def watch_gaps(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``open_gaps`` table of missing date ranges between reported days.

    The state per series is its set of reported days, so it is bounded by the date range rather
    than the line count. Each micro-batch replaces the gaps of the series it contains.
    """
    table = PatchedTable(lines.sparkSession, f"{output}/open_gaps", KEYS)

    def apply_batch(updated_series: DataFrame, tag: str) -> None:
        table.patch(updated_series, _find_gaps(updated_series), tag)

    days = sort_array(collect_set(DAY)).alias("days")
    return start(
        series_lines(lines).groupBy(*KEYS).agg(days), output, apply_batch, interval
    )


def stream_gap_watch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed through gap detection and return the gaps still open at the end."""
    output = resolve_output_folder(spark, output, "stream_gap_watch")
    watch_gaps(replay_feed(spark, data_dir, output), output).awaitTermination()
    return StoredTable(spark, f"{output}/open_gaps").read()


def _find_gaps(series: DataFrame) -> DataFrame:
    next_days = F.slice("days", 2, size("days")).alias("next_day")
    day_pairs = series.select(
        *KEYS, inline(arrays_zip(col("days").alias("day"), next_days))
    )
    return day_pairs.select(
        *KEYS,
        date_add("day", 1).alias("first_missing_day"),
        date_sub("next_day", 1).alias("last_missing_day"),
        (datediff("next_day", "day") - 1).alias("n_missing_days"),
    ).filter(col("n_missing_days") > 0)
