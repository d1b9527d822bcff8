"""Skew-aware trailing windows for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    monotonically_increasing_id,
    row_number,
    when,
)

from demandloom.functions.values import all_not_null
from demandloom.operators.ordering import series_sort_columns
from demandloom.operators.skew import SLICE, plan_slices
from demandloom.sources.scratch import stage
from demandloom.spec import SeriesSpec

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: WindowColumns,
) -> DataFrame:
    """Add ``build_columns(window)``, which may read up to ``lookback`` preceding rows in a group.

    Large groups are processed in overlapping slices. Each slice gets a copy of the previous
    slice's last ``lookback`` rows, so results match a window over the whole group. ``order_by``
    must be unique within each group.
    """
    slice_plan = plan_slices(df, keys, order_by, min_rows=lookback)
    if slice_plan is None:
        return df.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*order_by))
        )
    slice_window = Window.partitionBy(*keys, SLICE)
    overlap_df = (
        slice_plan.assign(df, only_cut=True)
        .withColumn(
            "_from_end", row_number().over(slice_window.orderBy(*map(desc, order_by)))
        )
        .filter(col("_from_end") <= lookback)
        .withColumn(SLICE, col(SLICE) + 1)
    )
    return (
        slice_plan.assign(df)
        .unionByName(overlap_df, allowMissingColumns=True)
        .withColumns(build_columns(slice_window.orderBy(*order_by)))
        .filter(isnull("_from_end"))
        .drop(SLICE, "_from_end")
    )


def with_series_window(
    df: DataFrame, series: SeriesSpec, lookback: int, build_columns: WindowColumns
) -> DataFrame:
    """Add trailing-window columns for each series. They are null for rows with a null key."""
    has_keys = all_not_null(series.keys)

    def build_series_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: when(has_keys, column)
            for name, column in build_columns(window).items()
        }

    order_by = series_sort_columns(df, series)[len(series.keys) :]
    if not series.sequence:
        df = stage(df.withColumn("_copy", monotonically_increasing_id()))
        order_by.append("_copy")
    return with_trailing_window(
        df, series.keys, order_by, lookback, build_series_columns
    ).drop("_copy")
