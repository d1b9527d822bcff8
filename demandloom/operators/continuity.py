"""Time deltas and gap detection for time series. Rows with a null key are ignored."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit

from demandloom.functions.times import epoch_micros, floor_to
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.windows import with_series_window
from demandloom.spec import SeriesSpec

ONE_DAY = timedelta(days=1)


def time_deltas(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add ``step_micros``, the time since the previous row, and drop each series' first row."""
    valid_df = drop_missing(df, [*series.keys, series.time])
    lagged_df = with_series_window(
        valid_df, series, 1, lambda window: {"_previous": lag(series.time).over(window)}
    )
    delta = epoch_micros(col(series.time)) - epoch_micros(col("_previous"))
    return (
        drop_missing(lagged_df, ["_previous"])
        .withColumn("step_micros", delta)
        .drop("_previous")
    )


def find_gaps(
    df: DataFrame, series: SeriesSpec, step: timedelta = ONE_DAY
) -> DataFrame:
    """Find consecutive timestamps (``last_before``, ``first_after``) more than ``step`` apart.

    A gap can't fit inside a time bucket one step wide, so only each bucket's first and last
    timestamps matter. Aggregating before the shuffle limits each series to one row per bucket.
    """
    bucket = floor_to(epoch_micros(col(series.time)), step // timedelta(microseconds=1))
    bucket_bounds = (
        drop_missing(df, [*series.keys, series.time])
        .groupBy(*series.keys, bucket.alias("period"))
        .agg(F.min(series.time).alias("first_after"), F.max(series.time).alias("last"))
    )
    last_before = lag("last").over(Window.partitionBy(*series.keys).orderBy("period"))
    return bucket_bounds.select(
        *series.keys, last_before.alias("last_before"), "first_after"
    ).filter(col("first_after") - col("last_before") > lit(step))


def find_series_with_gaps(
    df: DataFrame, series: SeriesSpec, step: timedelta = ONE_DAY
) -> DataFrame:
    """Return the keys of series that have a gap. Late starts and early ends are not gaps."""
    return find_gaps(df, series, step).select(*series.keys).distinct()


def summarize_continuity(series_with_gaps: DataFrame) -> DataFrame:
    """Summarize ``find_series_with_gaps`` in one row: the count, and ``gap_free`` if it is zero."""
    summary = series_with_gaps.agg(count("*").alias("n_series_with_gaps"))
    return summary.withColumn("gap_free", col("n_series_with_gaps") == 0)
