"""Apply upserts and deletes to a copy of the history, handling duplicate and out-of-order changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, max_by, struct, when

from demandloom.concurrency import run_concurrently
from demandloom.schema import DATE
from demandloom.sources.replay import split_into_loads
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_corrections, read_history


def rejection_reason() -> Column:
    """Return the reason a change is invalid, or null for a delete or an upsert with a date."""
    change_type = col("change_type")
    is_unknown_type = change_type.isNull() | ~change_type.isin("upsert", "delete")
    return when(is_unknown_type, "unknown_type").when(
        (change_type == "upsert") & isnull(DATE), "missing_date"
    )


def winning_changes(changes_df: DataFrame) -> DataFrame:
    """Return each record's latest issued valid change, breaking ties by highest ``change_id``."""
    latest_change = max_by(
        struct(*changes_df.columns), struct("issued_at", "change_id")
    )
    valid_df = changes_df.filter(rejection_reason().isNull())
    return (
        valid_df.groupBy("record_id")
        .agg(latest_change.alias("winner"))
        .select("winner.*")
    )


def is_upsert() -> Column:
    """Return whether a change is an upsert."""
    return col("change_type") == "upsert"


class CorrectedHistory:
    """Merge-on-read history stored in ``records``, ``winning_changes`` and ``rejected_changes``.

    Corrections are few but scattered, so merging each batch into the records would rewrite the whole
    table. Instead, a batch only updates the latest change per record, which ``read`` merges with the
    records and ``compact`` writes into them. Latest changes are retained indefinitely, including
    delete tombstones, so duplicate changes and late-arriving older changes have no effect.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.records = StoredTable(spark, f"{output}/records")
        self.winners = StoredTable(spark, f"{output}/winning_changes")
        self.rejected_changes = StoredTable(spark, f"{output}/rejected_changes")

    def create(self, history_df: DataFrame) -> None:
        """Initialise ``records`` with a copy of the uncorrected history."""
        self.records.replace(history_df.withColumn("change_id", lit(None).cast("long")))

    def apply(self, changes_df: DataFrame, batch_name: str) -> None:
        """Apply a batch of changes, quarantining invalid ones in ``rejected_changes``."""
        rejected_df = changes_df.withColumn("reason", rejection_reason()).filter(
            isnotnull("reason")
        )
        combined_df = (
            changes_df.unionByName(self.winners.read())
            if self.winners.exists()
            else changes_df
        )
        run_concurrently(
            changes_df.sparkSession,
            lambda: self.rejected_changes.put(batch_name, rejected_df.distinct()),
            lambda: self.winners.replace(winning_changes(combined_df)),
        )

    def read(self) -> DataFrame:
        """Return the records with all changes applied. Upserted rows carry their ``change_id``."""
        records_df = self.records.read()
        if not self.winners.exists():
            return records_df
        latest_changes_df = self.winners.read()
        unchanged_df = records_df.join(latest_changes_df, "record_id", "left_anti")
        return unchanged_df.union(
            latest_changes_df.filter(is_upsert()).select(*unchanged_df.columns)
        )

    def compact(self) -> DataFrame:
        """Merge all applied changes into ``records`` and return that table."""
        return self.records.replace(self.read())


def apply_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the history, apply the corrections batch by batch, and return the corrected records."""
    corrected_history = CorrectedHistory(
        spark, resolve_output_folder(spark, output, "apply_corrections")
    )
    if not corrected_history.records.exists():
        corrected_history.create(read_history(spark, data_dir))
    for batch_id, batch_df in enumerate(
        split_into_loads(read_corrections(spark, data_dir), "issued_at")
    ):
        corrected_history.apply(batch_df, f"batch-{batch_id}")
    return corrected_history.compact()
