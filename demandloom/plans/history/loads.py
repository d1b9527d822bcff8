"""Upsert incremental feed loads into a table with one row per series and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit, max_by, struct, trunc, when

from demandloom.concurrency import run_concurrently
from demandloom.functions.values import all_not_null
from demandloom.operators.daily import aggregate_days, get_latest_per_day_in_ranges
from demandloom.operators.feed import RAW, series_lines, parse_fields
from demandloom.schema import DATE, DAY, KEYS, NUMERIC_COLUMNS
from demandloom.sources.replay import split_into_loads
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.store import PartitionedTable, StoredTable
from demandloom.sources.tables import read_feed, read_history


class DailyStore:
    """Manages ``daily`` (partitioned by month), ``rejected_records`` and ``rejected_lines``.

    For each series and day, the feed line with the highest id takes precedence, and feed lines
    always override history records. Merges are therefore order-independent and idempotent, so
    late or duplicate loads are safe.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        month = trunc(DAY, "month")
        self.daily = PartitionedTable(spark, f"{output}/daily", month, clustered=True)
        self.rejected_records = StoredTable(spark, f"{output}/rejected_records")
        self.rejected_lines = StoredTable(spark, f"{output}/rejected_lines")

    def create(self, history_df: DataFrame) -> None:
        """Initialize the daily table with the latest history record per series and day."""
        missing_key_df = history_df.filter(~all_not_null(KEYS))
        rejected_df = missing_key_df.withColumn("reason", lit("missing_key"))
        latest_df = get_latest_per_day_in_ranges(
            history_df, ["record_id", *NUMERIC_COLUMNS]
        )
        daily_df = _with_status(latest_df.withColumn("line_id", lit(None).cast("long")))
        self.rejected_records.replace(rejected_df)
        self.daily.replace(daily_df)

    @scratch_scope()
    def merge_load(self, lines: DataFrame, load_name: str) -> None:
        """Upsert raw feed lines, rewriting only the affected month partitions."""
        reason = when(isnull(DATE), "bad_date").when(~all_not_null(KEYS), "missing_key")
        rejected_df = (
            parse_fields(lines).withColumn("reason", reason).filter(isnotnull("reason"))
        )
        rejected_df = rejected_df.select("line_id", "received_at", f"{RAW}.*", "reason")
        valid_df = series_lines(lines).select(*KEYS, DAY, "line_id", *NUMERIC_COLUMNS)
        run_concurrently(
            lines.sparkSession,
            lambda: self.rejected_lines.put(load_name, rejected_df),
            lambda: self.daily.merge(stage(valid_df), _upsert_latest),
        )


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create the daily table from the history if needed, merge each feed load, and return it.

    ``status`` indicates whether a row was ``kept`` from the history, ``inserted`` or ``updated``.
    """
    store = DailyStore(
        spark, resolve_output_folder(spark, output, "merge_feed_into_history")
    )
    if not store.daily.exists():
        store.create(read_history(spark, data_dir))
    for index, load_df in enumerate(
        split_into_loads(read_feed(spark, data_dir), "received_at")
    ):
        store.merge_load(load_df, f"load-{index}")
    return store.daily.read()


def _upsert_latest(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the measures with the highest line id per series and day; ties keep the stored row."""
    stored = stored.drop("status").withColumn("is_stored", lit(True))
    combined_df = stored.unionByName(lines, allowMissingColumns=True)
    latest = max_by(struct("line_id", *NUMERIC_COLUMNS), struct("line_id", "is_stored"))
    daily_df = aggregate_days(
        combined_df, F.max("record_id").alias("record_id"), latest.alias("winner")
    )
    return _with_status(daily_df.select("*", "winner.*"))


def _with_status(df: DataFrame) -> DataFrame:
    status = when(isnull("line_id"), "kept").when(isnull("record_id"), "inserted")
    status = status.otherwise("updated").alias("status")
    return df.select(*KEYS, DAY, "record_id", "line_id", *NUMERIC_COLUMNS, status)
