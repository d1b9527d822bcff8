"""Build a daily grid (one row per series and day) from records with gaps or irregular readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    try_divide,
    when,
)

from demandloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to,
    from_epoch_micros,
)
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.daily import daily_window, get_latest_per_day
from demandloom.operators.windows import with_trailing_window
from demandloom.schema import CAPACITY, DAY, DEMAND, KEYS
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_history, read_readings


def interpolate_days(daily_df: DataFrame) -> DataFrame:
    """Return one row per calendar day from each series' first to its last non-null demand.

    Missing demand is interpolated linearly and flagged ``is_filled``. Capacity is forward-filled.
    """
    observation = when(isnotnull(DEMAND), struct(DAY, DEMAND))
    descending_window = Window.partitionBy(*KEYS).orderBy(desc(DAY))
    with_neighbors_df = daily_df.withColumns(
        {
            "before": last(observation, ignorenulls=True).over(daily_window()),
            "after": last(observation, ignorenulls=True).over(
                descending_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_row": lead(DAY).over(daily_window()),
            CAPACITY: last(CAPACITY, ignorenulls=True).over(daily_window()),
        }
    ).filter(isnotnull(DEMAND) | (isnotnull("before") & isnotnull("after")))

    # Explode each row to cover the missing days up to the next row.
    fill_end = when(isnotnull("after"), date_sub("next_row", 1)).otherwise(col(DAY))
    before, after = col("before"), col("after")
    is_filled = col(DAY) > before[DAY]
    fraction = try_divide(datediff(DAY, before[DAY]), datediff(after[DAY], before[DAY]))
    delta = when(is_filled, (after[DEMAND] - before[DEMAND]) * fraction).otherwise(0.0)
    return with_neighbors_df.withColumn(DAY, explode(sequence(DAY, fill_end))).select(
        *KEYS,
        DAY,
        (before[DEMAND] + delta).alias(DEMAND),
        CAPACITY,
        is_filled.alias("is_filled"),
    )


def resample_daily(readings_df: DataFrame, max_hold_hours: int = 2) -> DataFrame:
    """Compute the time-weighted mean and the peak demand per series and UTC day.

    A reading is valid until the next one, for at most ``max_hold_hours``, so an outage lowers
    ``covered_seconds``. Readings with the same timestamp are deduplicated, keeping the highest ID.
    """
    deduplicated_df = stage(
        drop_missing(readings_df, [*KEYS, "read_at", DEMAND])
        .groupBy(*KEYS, epoch_micros(col("read_at")).alias("start"))
        .agg(max_by(DEMAND, "reading_id").alias(DEMAND))
    )
    start = col("start")
    intervals_df = with_trailing_window(
        deduplicated_df.withColumn("countdown", -start),
        KEYS,
        ["countdown"],
        1,
        lambda window: {"next_start": lag(start).over(window)},
    ).withColumn("end", least("next_start", start + max_hold_hours * MICROS_PER_HOUR))

    first_day = floor_to(start, MICROS_PER_DAY)
    last_day = floor_to(col("end") - 1, MICROS_PER_DAY)
    midnight = col("midnight")
    overlap_micros = least("end", midnight + MICROS_PER_DAY) - greatest(start, midnight)
    return (
        intervals_df.withColumn(
            "midnight", explode(sequence(first_day, last_day, lit(MICROS_PER_DAY)))
        )
        .groupBy(*KEYS, to_date(from_epoch_micros(midnight)).alias(DAY))
        .agg(
            count("*").alias("n_readings"),
            (F.sum(overlap_micros) / MICROS_PER_SECOND).alias("covered_seconds"),
            (F.sum(overlap_micros * col(DEMAND)) / F.sum(overlap_micros)).alias(
                "mean_demand"
            ),
            F.max(DEMAND).alias("peak_demand"),
        )
    )


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in the history so that every series has one row per day."""
    return interpolate_days(
        get_latest_per_day(read_history(spark, data_dir), [DEMAND, CAPACITY])
    )


def resample_readings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the meter readings to the daily series that downstream jobs expect."""
    return resample_daily(read_readings(spark, data_dir))
