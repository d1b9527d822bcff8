"""Estimate utilization percentiles for any period from one KLL sketch per geography and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    to_date,
    trunc,
)

from demandloom.operators.cleaning import drop_missing
from demandloom.operators.joins import lookup_join
from demandloom.schema import CAPACITY, DAY, DEMAND
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_directory, read_readings

# A KLL sketch of this size takes about 50 kB and has a maximum rank error of about 0.15%.
_SKETCH_SIZE = 2048


def build_daily_sketches(readings: DataFrame, directory: DataFrame) -> DataFrame:
    """Deduplicate readings and build a mergeable utilization ``sketch`` per geography and day."""
    valid_df = drop_missing(readings, ["read_at", DEMAND]).filter(col(CAPACITY) > 0)
    valid_df = valid_df.select(
        "reading_id",
        "region",
        to_date("read_at").alias(DAY),
        (col(DEMAND) / col(CAPACITY)).alias("utilization"),
    )
    return (
        lookup_join(
            valid_df, drop_missing(directory, ["geography"]), ["region"], "inner"
        )
        .drop("region")
        .distinct()
        .groupBy("geography", DAY)
        .agg(kll_sketch_agg_double("utilization", _SKETCH_SIZE).alias("sketch"))
    )


def compute_period_percentiles(
    sketches: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Merge daily sketches by day, week (starting Monday) and month, and estimate percentiles."""
    period_starts = {
        "day": col(DAY),
        "week": trunc(DAY, "week"),
        "month": trunc(DAY, "month"),
    }
    group_keys = ["geography", "grain", "period_start"]
    merged_df = (
        sketches.withColumns(period_starts)
        .unpivot(["geography", "sketch"], list(period_starts), "grain", "period_start")
        .groupBy(*group_keys)
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
    )
    estimates = [
        kll_sketch_get_quantile_double("sketch", lit(percentile / 100)).alias(
            f"p{percentile}"
        )
        for percentile in percentiles
    ]
    n_readings = kll_sketch_get_n_double("sketch").alias("n_readings")
    return merged_df.select(*group_keys, n_readings, *estimates)


def approx_utilization_percentiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write meter reading sketches to ``daily_summaries`` and compute percentiles from it."""
    output = resolve_output_folder(spark, output, "approx_utilization_percentiles")
    sketches = build_daily_sketches(
        read_readings(spark, data_dir), read_directory(spark, data_dir)
    )
    return compute_period_percentiles(
        StoredTable(spark, f"{output}/daily_summaries").replace(sketches)
    )
