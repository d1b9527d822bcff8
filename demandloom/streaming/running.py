"""Start streaming queries with exactly-once writes to stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from demandloom.sources.scratch import scratch_scope, stage


def start(
    stream: DataFrame,
    output: str,
    apply_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``apply_batch(batch, tag)`` on each batch's new or updated rows.

    After a restart, Spark retries the last micro-batch with the same ID, and so the same tag.
    Passing that tag to the stored tables makes the retry idempotent.

    Args:
        stream: Streaming DataFrame to process.
        output: Folder in which to write the query's checkpoint.
        apply_batch: Callback that receives the materialized batch and may read it repeatedly.
        interval: Trigger interval, such as ``1 minute``. If omitted, the query processes all
            available data and then stops.
    """
    spark = stream.sparkSession

    @scratch_scope()
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        # Use the outer session, since a stateful query's own has adaptive execution disabled.
        apply_batch(stage(batch, spark), f"batch-{batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(run_batch)
        .start()
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row doesn't cause task skew. In a stream, ``current_timestamp`` is the batch
    timestamp, so a row is new if it has been seen with only one timestamp.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
