"""Sessionize streaming readings whose demand exceeds capacity into overload incidents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, trunc
from pyspark.sql.streaming import StreamingQuery

from demandloom.functions.times import epoch_micros, floor_to
from demandloom.operators.cleaning import drop_missing
from demandloom.schema import CAPACITY, DEMAND, KEYS
from demandloom.sources.replay import replay_readings
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.store import PartitionedTable, StoredTable
from demandloom.streaming.readings import is_too_late, start_deduplicated

MAX_INCIDENT_GAP = timedelta(minutes=90)


def track_overloads(
    readings: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``incidents``: per-series sessions of overloaded readings at most 90 minutes apart.

    A session window would emit an incident only two days after it ends, once no late reading can
    extend it. Merging each micro-batch into the table makes ongoing incidents visible. The table
    is partitioned by the week an incident ends, so a batch doesn't rewrite earlier weeks.
    """
    end_week = trunc("ended_at", "week")
    incidents = PartitionedTable(readings.sparkSession, f"{output}/incidents", end_week)
    is_overloaded = col(DEMAND) > col(CAPACITY)
    overloads = drop_missing(readings, KEYS).filter(is_overloaded & ~is_too_late())

    def apply_batch(batch: DataFrame, tag: str) -> None:
        events = batch.select(
            *KEYS,
            col("read_at").alias("started_at"),
            col("read_at").alias("ended_at"),
            lit(1).alias("n_readings"),
            (col(DEMAND) - col(CAPACITY)).alias("peak_shortfall"),
        )
        incidents.merge(
            events, _merge_incidents, tag, _find_affected_weeks(incidents, events)
        )

    return start_deduplicated(overloads, output, apply_batch, interval)


def stream_overload_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the readings and return all overload incidents, including those still open."""
    output = resolve_output_folder(spark, output, "stream_overload_sessions")
    track_overloads(replay_readings(spark, data_dir, output), output).awaitTermination()
    return StoredTable(spark, f"{output}/incidents").read()


def _find_affected_weeks(incidents: PartitionedTable, events: DataFrame) -> list[str]:
    """Return the week partitions that ``events`` could affect.

    A reading can only join incidents that end after it or at most ``MAX_INCIDENT_GAP`` before it.
    """
    lookback_bounds = explode(
        array("ended_at", col("ended_at") - lit(MAX_INCIDENT_GAP))
    )
    weeks = incidents.parts_of(events.withColumn("ended_at", lookback_bounds))
    later_weeks = [
        week for week in incidents.commit.parts if weeks and week > min(weeks)
    ]
    return sorted({*weeks, *later_weeks})


def _merge_incidents(stored: DataFrame, new: DataFrame) -> DataFrame:
    # Intervals that start in the same 90-minute bucket always belong to the same incident.
    # Pre-aggregating them limits the window's input to 16 rows per series per day.
    bucket = floor_to(
        epoch_micros(col("started_at")), MAX_INCIDENT_GAP // timedelta(microseconds=1)
    )
    intervals = _aggregate_incidents(stored.unionByName(new), bucket)
    window = Window.partitionBy(*KEYS).orderBy("started_at")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "is_apart", col("started_at") - prev_end > lit(MAX_INCIDENT_GAP)
    )
    return _aggregate_incidents(flagged, count_if("is_apart").over(window))


def _aggregate_incidents(intervals: DataFrame, incident_id: Column) -> DataFrame:
    return (
        intervals.withColumn("incident", incident_id)
        .groupBy(*KEYS, "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_readings").alias("n_readings"),
            F.max("peak_shortfall").alias("peak_shortfall"),
        )
        .drop("incident")
    )
