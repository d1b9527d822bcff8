"""Calendar, lag and rolling features, and time-based train/test splits."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, row_number, when

from demandloom.functions.times import calendar_fields, time_literal
from demandloom.functions.values import finite_or_null
from demandloom.operators.quantiles import time_quantiles
from demandloom.operators.windows import with_series_window
from demandloom.sources.sizes import adds_no_rows
from demandloom.spec import SeriesSpec

TRAIN_FRACTION = 0.8

_BLOCK_ROWS = 7


@adds_no_rows
def add_calendar(rows: DataFrame, time: str) -> DataFrame:
    """Add ``year``, ``month``, ``day``, ``day_of_week`` (Monday = 0) and ``quarter``."""
    return rows.withColumns(calendar_fields(col(time)))


def add_history(
    rows: DataFrame,
    column: str,
    series: SeriesSpec,
    lags: Sequence[int] = (),
    rolling_means: Sequence[int] = (),
    prior_means: Sequence[int] = (),
) -> DataFrame:
    """Add lag and rolling mean features using a single shuffle and sort.

    Windows are row-based: date gaps aren't filled and duplicate dates count as separate rows.
    A mean is null unless every value in its window is present.

    Args:
        rows: The input DataFrame.
        column: The column to compute features from.
        series: The keys and ordering that define each series.
        lags: Each ``k`` adds ``lag_<k>``, the value ``k`` rows earlier.
        rolling_means: Each ``k`` adds ``rolling_mean_<k>`` over the last ``k`` rows, including the
            current row. Using it to predict the current value would leak the target.
        prior_means: Each ``k`` adds ``prior_mean_<k>`` over the ``k`` preceding rows.
    """
    sizes = [*lags, *rolling_means, *prior_means]
    if not sizes or min(sizes) < 1:
        raise ValueError(
            f"Lags and window sizes must be given and positive, but are {sizes}"
        )
    # Unlike null, NaN propagates through a sum, so no separate count is needed.
    value = coalesce(finite_or_null(column), lit(math.nan))

    def build_features(window: WindowSpec) -> dict[str, Column]:
        columns = {f"lag_{lag}": F.lag(column, lag).over(window) for lag in lags}
        for prefix, offset, window_sizes in (
            ("rolling", 0, rolling_means),
            ("prior", 1, prior_means),
        ):
            for size in window_sizes:
                is_full_window = row_number().over(window) >= size + offset
                mean = nanvl(
                    _rolling_sum(value, window, size, offset) / size, lit(None)
                )
                columns[f"{prefix}_mean_{size}"] = when(is_full_window, mean)
        return columns

    return with_series_window(rows, series, max(sizes), build_features)


def compute_split_cutoff(
    rows: DataFrame, time: str, train_fraction: float = TRAIN_FRACTION
) -> datetime | None:
    """Return the exact quantile of ``time`` over rows, not distinct times. It may be intraday."""
    return time_quantiles(rows, time, [train_fraction])[0]


def label_split(rows: DataFrame, time: str, cutoff: datetime | None) -> DataFrame:
    """Add ``split``: ``train`` on or before the cutoff, ``test`` after it."""
    is_train = col(time) <= time_literal(cutoff)
    return rows.withColumn("split", when(is_train, "train").when(~is_train, "test"))


def time_split(
    rows: DataFrame, time: str, train_fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets. They never share a timestamp, so test may be empty."""
    is_train = col(time) <= time_literal(
        compute_split_cutoff(rows, time, train_fraction)
    )
    return rows.filter(is_train), rows.filter(~is_train)


def _rolling_sum(value: Column, window: WindowSpec, size: int, offset: int) -> Column:
    """Sum the ``size`` rows ending ``offset`` rows before the current row.

    Spark recomputes a sliding frame for every row, so long frames are built from the sums of short
    blocks. Subtracting cumulative sums would lose precision after a very large value.
    """
    if size < 2 * _BLOCK_ROWS:
        return F.sum(value).over(window.rowsBetween(1 - size - offset, -offset))
    n_blocks, remainder = divmod(size, _BLOCK_ROWS)
    block_sum = _rolling_sum(value, window, _BLOCK_ROWS, 0)
    block_lags = [offset + remainder + _BLOCK_ROWS * i for i in range(n_blocks)]
    total = sum(F.lag(block_sum, lag).over(window) for lag in block_lags)
    return (
        total + _rolling_sum(value, window, remainder, offset) if remainder else total
    )
