"""Clean incoming feed lines using statistics precomputed from the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from demandloom.concurrency import run_concurrently
from demandloom.operators.cleaning import clamp_to_iqr_bounds, nullify_where_key_missing
from demandloom.operators.feed import JUNK_COLUMNS, RAW, parse_fields_for_dedup
from demandloom.operators.joins import collect_as_literals, fill_from_lookup
from demandloom.operators.quantiles import QUARTILES, medians, quantiles
from demandloom.plans.preparation.cleaning import CAPPED_COLUMNS, repair_measures
from demandloom.schema import DATE, DEMAND, FIELDS, KEYS
from demandloom.sources.replay import replay_feed
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_history
from demandloom.spec import DEFAULT_RULES, CleaningRules
from demandloom.streaming.running import deduplicate_stream, start


def clean_feed_stream(
    lines: DataFrame,
    history: DataFrame,
    output: str,
    rules: CleaningRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Append cleaned rows to ``cleaned``, and lines without a valid date to ``quarantine``.

    The first run saves ``medians`` and ``quartiles``; later runs reuse them so that all rows are
    cleaned consistently. Duplicates can arrive arbitrarily late, so the state store retains one
    entry per distinct line.
    """
    table_names = ("medians", "quartiles", "cleaned", "quarantine")
    medians_table, quartiles_table, cleaned_table, quarantine_table = (
        StoredTable(lines.sparkSession, f"{output}/{name}") for name in table_names
    )
    if not quartiles_table.exists():
        medians_table.replace(medians(history, [DEMAND], KEYS))
        quartiles_table.replace(quantiles(history, CAPPED_COLUMNS, QUARTILES))
    quartiles = collect_as_literals(quartiles_table.read())

    def apply_batch(batch: DataFrame, tag: str) -> None:
        rejected = batch.filter(isnull(DATE)).select("undated.*")
        valid = batch.filter(isnotnull(DATE)).drop("undated")
        imputed = fill_from_lookup(valid, medians_table.read(), KEYS)
        if rules.erase_unkeyed_demand:
            imputed = nullify_where_key_missing(imputed, [DEMAND], KEYS)
        repaired = repair_measures(imputed, rules).withColumns(quartiles)
        capped = clamp_to_iqr_bounds(
            repaired, CAPPED_COLUMNS, rules.fence_width
        ).select(*FIELDS)
        run_concurrently(
            batch.sparkSession,
            lambda: quarantine_table.append(rejected, tag),
            lambda: cleaned_table.append(capped, tag),
        )

    undated = when(isnull(DATE), struct("line_id", "received_at", f"{RAW}.*"))
    parsed = parse_fields_for_dedup(lines, rules.date_layout)
    deduped = deduplicate_stream(
        parsed.select(*FIELDS, *JUNK_COLUMNS, undated.alias("undated"))
    )
    return start(deduped, output, apply_batch, interval)


def stream_clean_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed as a stream and clean it using historical medians and IQR bounds."""
    output = resolve_output_folder(spark, output, "stream_clean_feed")
    lines = replay_feed(spark, data_dir, output)
    clean_feed_stream(lines, read_history(spark, data_dir), output).awaitTermination()
    return StoredTable(spark, f"{output}/cleaned").read()
