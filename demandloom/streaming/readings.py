"""Deduplication and late-data handling shared by the streaming jobs on meter readings."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from demandloom.sources.scratch import stage
from demandloom.sources.store import PartitionedTable
from demandloom.streaming.running import start

MAX_DELAY = timedelta(hours=48)


def is_too_late() -> Column:
    """Return whether a reading was received more than ``MAX_DELAY`` after it was measured.

    Unlike a watermark, this depends only on the reading itself and not on batch boundaries.
    """
    return col("received_at") - col("read_at") > lit(MAX_DELAY)


def start_deduplicated(
    readings: DataFrame,
    output: str,
    apply_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Like ``start``, but deduplicate readings so each is processed only in its first batch.

    The ``seen_readings`` table stores the IDs, partitioned by the date of ``read_at``. Duplicates
    are exact copies, so a batch reads only the partitions for its own dates. Unlike with a
    watermark, clock skew on one meter can't cause other readings to be treated as late.
    """
    read_day = coalesce(to_date("read_at").cast("string"), lit("undated"))
    seen = PartitionedTable(readings.sparkSession, f"{output}/seen_readings", read_day)

    def deduplicate_and_apply(batch: DataFrame, tag: str) -> None:
        if seen.has_tag(tag):
            return
        deduped = batch.distinct()
        days = seen.parts_of(batch)
        if seen.exists():
            deduped = deduped.join(seen.read(days), "reading_id", "left_anti")
        deduped = stage(deduped)
        apply_batch(deduped, tag)
        # Commit the IDs last so a batch retried after a restart treats the same readings as new.
        seen.merge(
            deduped.select("reading_id", "read_at"),
            lambda old, new: old.union(new),
            tag,
            days,
        )

    return start(readings, output, deduplicate_and_apply, interval)
