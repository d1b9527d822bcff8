"""Maintain the latest scoring features for each series, handling late and restated lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, get, inline, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from demandloom.operators.daily import get_latest_per_day
from demandloom.operators.feed import series_lines
from demandloom.schema import DATE, DAY, DEMAND, KEYS
from demandloom.sources.replay import replay_feed
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.store import PatchedTable, StoredTable
from demandloom.streaming.running import start

_DAYS_PER_WEEK = 7


def serve_latest_features(
    lines: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the ``latest_features`` table, with one row per series.

    That row holds all of the series' state: ``recent`` stores the latest line for each of its last
    eight reported days. Days are only ever added, so an evicted day is never needed again.
    """
    table = PatchedTable(lines.sparkSession, f"{output}/latest_features", KEYS)

    def apply_batch(batch: DataFrame, tag: str) -> None:
        candidates = (
            _union_stored_days(batch, table.read()) if table.exists() else batch
        )
        table.patch(batch, _compute_features(candidates), tag)

    demand_lines = series_lines(lines).select(*KEYS, DATE, "line_id", DEMAND)
    return start(demand_lines, output, apply_batch, interval)


def stream_latest_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the feed and return each series' latest demand, two lags and rolling mean."""
    output = resolve_output_folder(spark, output, "stream_latest_features")
    serve_latest_features(
        replay_feed(spark, data_dir, output), output
    ).awaitTermination()
    return StoredTable(spark, f"{output}/latest_features").read().drop("recent")


def _union_stored_days(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Union the new lines with the stored recent days of the same series."""
    changed_keys = lines.select(*KEYS).distinct()
    recent = stored.join(changed_keys, list(KEYS), "left_semi").select(
        *KEYS, inline("recent")
    )
    return lines.unionByName(recent.withColumnRenamed(DAY, DATE))


def _compute_features(lines: DataFrame) -> DataFrame:
    newest_first = sort_array(collect_list(struct(DAY, "line_id", DEMAND)), asc=False)
    series = (
        get_latest_per_day(lines, ["line_id", DEMAND], sequence="line_id")
        .groupBy(*KEYS)
        .agg(F.slice(newest_first, 1, _DAYS_PER_WEEK + 1).alias("recent"))
    )
    demand_lags = [get("recent", lag)[DEMAND] for lag in range(_DAYS_PER_WEEK + 1)]
    return series.select(
        *KEYS,
        get("recent", 0)[DAY].alias("latest_day"),
        get("recent", 0)["line_id"].alias("line_id"),
        demand_lags[0].alias(DEMAND),
        demand_lags[1].alias("lag_1"),
        demand_lags[_DAYS_PER_WEEK].alias("lag_7"),
        (sum(demand_lags[:_DAYS_PER_WEEK]) / _DAYS_PER_WEEK).alias("rolling_mean_7"),
        "recent",
    )
