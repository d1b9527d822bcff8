"""Reconcile the daily feed with streaming meter readings, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    isnotnull,
    lit,
    max_by,
    to_date,
    trunc,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from demandloom.operators.cleaning import drop_missing
from demandloom.operators.daily import aggregate_days
from demandloom.operators.feed import series_lines
from demandloom.operators.groups import aggregate_in_ranges
from demandloom.operators.skew import compute_task_count
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.replay import replay_feed, replay_readings
from demandloom.sources.scratch import resolve_output_folder, stage
from demandloom.sources.store import PartitionedTable, StoredTable
from demandloom.streaming.running import start

MAX_RELATIVE_DIFFERENCE = 0.1

_READING_COLUMNS = (DAY, "reading_id", *KEYS, "metered_total")


def reconcile(
    readings: DataFrame, lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``series_days`` table of metered and reported demand, partitioned by month.

    Late data must not be dropped, so a stream-stream join would need unbounded state. Instead,
    both streams are aggregated into one stored row per series and day. Processed readings are
    tracked in the ``seen_readings`` table, partitioned by day, rather than in executor memory.
    """
    spark = lines.sparkSession
    month = trunc(DAY, "month")
    table = PartitionedTable(spark, f"{output}/series_days", month, clustered=True)
    seen = PartitionedTable(spark, f"{output}/seen_readings", col(DAY), clustered=True)
    valid_readings = drop_missing(readings, [*KEYS, "read_at", DEMAND]).select(
        "reading_id",
        *KEYS,
        to_date("read_at").alias(DAY),
        col(DEMAND).alias("metered_total"),
    )
    reported = series_lines(lines).select(
        *KEYS, DAY, "line_id", col(DEMAND).alias("reported_demand")
    )
    combined = valid_readings.unionByName(reported, allowMissingColumns=True)

    def apply_batch(batch: DataFrame, tag: str) -> None:
        if seen.has_tag(tag):
            return
        is_reading = isnotnull("metered_total")
        incoming = batch.filter(is_reading).select(*_READING_COLUMNS)
        days = seen.parts_of(incoming)
        flagged = stage(
            _flag_new_readings(
                seen.read(days) if seen.exists() else incoming.limit(0), incoming
            )
        )
        new_readings = flagged.filter("is_new").select(*KEYS, DAY, "metered_total")
        metered = new_readings.withColumn("n_readings", lit(1))
        reports = batch.filter(~is_reading).select(*reported.columns)
        table.merge(
            metered.unionByName(reports, allowMissingColumns=True),
            _merge_series_days,
            tag,
        )
        # Commit seen readings last so a retried batch treats the same readings as new.
        if days:
            by_day = flagged.repartitionByRange(
                compute_task_count(flagged), DAY, "reading_id"
            )
            seen.replace_parts(days, by_day.drop("is_new"), tag)

    return start(combined, output, apply_batch, interval)


def classify_days(series_days: DataFrame) -> DataFrame:
    """Return the days that have readings, labeled ``match``, ``mismatch`` or ``unreported``."""
    metered = col("metered_total") / col("n_readings")
    reported = col("reported_demand")
    status = (
        when(reported.isNull(), "unreported")
        .when(
            F.abs(reported - metered) > F.abs(metered) * MAX_RELATIVE_DIFFERENCE,
            "mismatch",
        )
        .otherwise("match")
    )
    return series_days.filter(col("n_readings") > 0).select(
        *KEYS,
        DAY,
        "n_readings",
        metered.alias("metered_demand"),
        reported,
        status.alias("status"),
    )


def stream_reconcile_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the readings and the feed together, and flag the days on which they disagree."""
    output = resolve_output_folder(spark, output, "stream_reconcile_readings")
    readings = replay_readings(spark, data_dir, output)
    lines = replay_feed(spark, data_dir, output)
    reconcile(readings, lines, output).awaitTermination()
    return classify_days(StoredTable(spark, f"{output}/series_days").read())


def _flag_new_readings(seen: DataFrame, batch: DataFrame) -> DataFrame:
    """Union and deduplicate the readings, setting ``is_new`` for those not in ``seen``."""
    combined = seen.withColumn("is_new", lit(False)).union(
        batch.withColumn("is_new", lit(True))
    )
    return aggregate_in_ranges(
        combined, _READING_COLUMNS, bool_and("is_new").alias("is_new")
    )


def _merge_series_days(stored: DataFrame, new: DataFrame) -> DataFrame:
    return aggregate_days(
        stored.unionByName(new),
        F.sum("n_readings").alias("n_readings"),
        F.sum("metered_total").alias("metered_total"),
        F.max("line_id").alias("line_id"),
        max_by("reported_demand", "line_id").alias("reported_demand"),
    )
