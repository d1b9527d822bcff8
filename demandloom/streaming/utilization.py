"""Track each series' utilization over sliding 24-hour windows of streaming meter readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, try_divide, window
from pyspark.sql.streaming import StreamingQuery

from demandloom.operators.cleaning import drop_missing
from demandloom.schema import CAPACITY, DEMAND, KEYS
from demandloom.sources.replay import replay_readings
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.store import PartitionedTable, StoredTable
from demandloom.streaming.readings import is_too_late, start_deduplicated

WINDOW, SLIDE = "24 hours", "6 hours"


def track_utilization(
    readings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``windows`` table, including open windows; route late data to ``late_readings``.

    Each window stores running totals, so a micro-batch updates only the affected week partitions.
    """
    spark = readings.sparkSession
    windows = PartitionedTable(
        spark, f"{output}/windows", trunc("window_start", "week")
    )
    late_readings = StoredTable(spark, f"{output}/late_readings")

    def apply_batch(batch: DataFrame, tag: str) -> None:
        late_readings.append(batch.filter(is_too_late()), tag)
        valid = drop_missing(batch, [*KEYS, DEMAND]).filter(
            ~is_too_late() & (col(CAPACITY) > 0)
        )
        additions = valid.select(
            *KEYS,
            window("read_at", WINDOW, SLIDE)["start"].alias("window_start"),
            lit(1).alias("n_readings"),
            try_divide(DEMAND, CAPACITY).alias("peak_utilization"),
            col(DEMAND).alias("total_demand"),
            col(CAPACITY).alias("total_capacity"),
        )
        windows.merge(additions, _merge_window_totals, tag)

    return start_deduplicated(readings, output, apply_batch, interval)


def stream_rolling_utilization(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the readings and return overall and peak utilization per series and window."""
    output = resolve_output_folder(spark, output, "stream_rolling_utilization")
    track_utilization(
        replay_readings(spark, data_dir, output), output
    ).awaitTermination()
    return (
        StoredTable(spark, f"{output}/windows")
        .read()
        .drop("total_demand", "total_capacity")
    )


def _merge_window_totals(stored: DataFrame, additions: DataFrame) -> DataFrame:
    return (
        stored.unionByName(additions, allowMissingColumns=True)
        .groupBy(*KEYS, "window_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            (F.sum("total_demand") / F.sum("total_capacity")).alias("utilization"),
            F.max("peak_utilization").alias("peak_utilization"),
            F.sum("total_demand").alias("total_demand"),
            F.sum("total_capacity").alias("total_capacity"),
        )
    )
