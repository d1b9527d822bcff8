"""Sorted output and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from demandloom.functions.parsing import quoted
from demandloom.spec import SeriesSpec


def series_sort_columns(df: DataFrame, series: SeriesSpec) -> list[str]:
    """Return the columns that sort rows by series and time, including tiebreakers."""
    leading_columns = [*series.keys, series.time]
    if series.sequence:
        return [*leading_columns, series.sequence]
    return [
        *leading_columns,
        *[quoted(name) for name in df.columns if name not in leading_columns],
    ]


def sort_series(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Sort by series and time, strings by code point and nulls last. Only sinks need this."""
    return df.orderBy(*map(asc_nulls_last, series_sort_columns(df, series)))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, numbered by ``sort_position``.

    Each task keeps only its local top ``n`` rows, which avoids a full sort and shuffle.
    """
    top_n_df = df.orderBy(*map(asc_nulls_last, order_by)).limit(n)
    sort_key = struct(
        *[part for name in order_by for part in (isnull(name), col(name))]
    )
    keyed_row = struct(sort_key.alias("place"), struct("*").alias("row"))
    numbered_df = top_n_df.agg(posexplode(sort_array(collect_list(keyed_row))))
    return numbered_df.select((col("pos") + 1).alias("sort_position"), "col.row.*")
