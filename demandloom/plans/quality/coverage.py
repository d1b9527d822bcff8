"""Report calendar coverage and gaps for each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    to_date,
    when,
    xxhash64,
)

from demandloom.functions.times import MICROS_PER_SECOND
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.continuity import ONE_DAY, find_gaps, time_deltas
from demandloom.operators.daily import group_consecutive_days, run_extent_aggregates
from demandloom.operators.feed import series_lines
from demandloom.schema import DATE, DAY, KEYS
from demandloom.sources.tables import read_feed, read_history
from demandloom.spec import HISTORY_SERIES

TRAILING_DAYS = 28

# 2^14 registers give a standard error of 0.8 percent.
_SKETCH_PRECISION = 14


def count_time_steps(history_df: DataFrame) -> DataFrame:
    """Count each time step (in seconds, rounded up) between consecutive rows of a series."""
    step_seconds = expr(
        f"(step_micros + {MICROS_PER_SECOND - 1}) div {MICROS_PER_SECOND}"
    )
    return (
        time_deltas(history_df.select("record_id", *KEYS, DATE), HISTORY_SERIES)
        .groupBy(*KEYS, step_seconds.alias("step_seconds"))
        .agg(count("*").alias("n_steps"))
        .withColumn("is_gap", col("step_seconds") > int(ONE_DAY.total_seconds()))
    )


def list_gaps(history_df: DataFrame) -> DataFrame:
    """List gaps over 24 hours with their count of whole missing days (a 36-hour gap can have 0)."""
    n_missing_days = datediff("first_after", "last_before") - 1
    return find_gaps(history_df, HISTORY_SERIES).withColumn(
        "n_missing_days", n_missing_days
    )


def measure_coverage(history_df: DataFrame) -> DataFrame:
    """Compute each series' span, missing days, longest run and offsets from the overall span."""
    days_df = drop_missing(history_df, KEYS).select(*KEYS, to_date(DATE).alias(DAY))
    runs = group_consecutive_days(days_df.groupBy(*KEYS, DAY).count())
    runs = runs.agg(*run_extent_aggregates(), F.sum("count").alias("n_rows"))
    first_day = F.min("first_day")
    last_day = F.max("last_day")
    n_days = F.sum("n_days").cast("int")
    coverage_df = runs.groupBy(*KEYS).agg(
        first_day.alias("first_day"),
        last_day.alias("last_day"),
        F.sum("n_rows").alias("n_rows"),
        n_days.alias("n_days"),
        (datediff(last_day, first_day) + 1 - n_days).alias("n_missing_days"),
        F.max("n_days").alias("longest_run"),
    )
    return coverage_df.withColumns(
        {
            "days_late": datediff("first_day", days_df.agg(F.min(DAY)).scalar()),
            "days_early": datediff(days_df.agg(F.max(DAY)).scalar(), "last_day"),
        }
    )


def estimate_active_series(feed_df: DataFrame) -> DataFrame:
    """Count lines per day and estimate distinct series for that day and the trailing 28 days.

    The feed is scanned once to build one HyperLogLog sketch per day. Each trailing window is a
    union of daily sketches.
    """
    sketch = hll_sketch_agg(xxhash64(*KEYS), _SKETCH_PRECISION)
    daily_df = (
        series_lines(feed_df)
        .groupBy(DAY)
        .agg(count("*").alias("n"), sketch.alias("sketch"))
    )
    day_offset = explode(sequence(lit(0), lit(TRAILING_DAYS - 1)))
    is_current_day = col("age") == 0
    return (
        daily_df.withColumn("age", day_offset)
        .groupBy(date_add(DAY, "age").alias(DAY))
        .agg(
            F.max(when(is_current_day, col("n"))).alias("n_lines"),
            _estimate_distinct_count(
                hll_union_agg(when(is_current_day, col("sketch")))
            ).alias("series_1d"),
            _estimate_distinct_count(hll_union_agg("sketch")).alias(
                f"series_{TRAILING_DAYS}d"
            ),
        )
        .filter(isnotnull("n_lines"))
    )


def series_time_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed cadence of each series in the history."""
    return count_time_steps(read_history(spark, data_dir))


def gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every gap in the history so that the missing days can be backfilled."""
    return list_gaps(read_history(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each history series' completeness, including late starts and early ends.

    The gap check cannot detect days missing at either end of a series.
    """
    return measure_coverage(read_history(spark, data_dir))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's daily active series to detect sources that stop reporting."""
    return estimate_active_series(read_feed(spark, data_dir))


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, as an unmerged sketch depends on insertion order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))
