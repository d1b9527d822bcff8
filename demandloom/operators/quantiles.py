"""Exact quantiles for groups of any size, or for a whole table.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory, and
``percentile_approx`` doesn't interpolate. This module sorts groups known to be small as arrays.
For large groups, it counts the values per slice to find which slices contain the target
positions, then shuffles and sorts only those slices.

Quantile ``p`` of ``n`` non-null values is at the zero-based position ``p * (n - 1)``.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    get,
    isnotnull,
    lit,
    percentile_approx,
    sort_array,
    struct,
    to_date,
    when,
    zeroifnull,
)

from demandloom.functions.values import all_not_null, finite_or_null
from demandloom.operators.groups import transform_by_group_size
from demandloom.operators.joins import join_group_aggregates
from demandloom.operators.skew import SLICE, plan_slices
from demandloom.sources.sizes import propagate_row_bound

QUARTILES = (0.25, 0.75)

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
ESTIMATE_ACCURACY = 4_000


def quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Return one row per group with ``<column>_quantiles``, an array in ``probabilities`` order.

    Rows with a null key are excluded. A column with no finite values yields nulls. With
    ``exact=False``, quantiles are approximated in a single pass.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError(
            f"Probabilities must lie from 0 to 1, but are {list(probabilities)}"
        )
    finite_columns = [
        finite_or_null(name).cast("double").alias(name) for name in columns
    ]
    rows = propagate_row_bound(
        rows, rows.select(*keys, *finite_columns).filter(all_not_null(keys))
    )
    if not exact:
        estimates = [
            approx_quantiles(name, probabilities).alias(f"{name}_quantiles")
            for name in columns
        ]
        return rows.groupBy(*keys).agg(*estimates)
    interpolate_sql = "at -> at.lower + (at.upper - at.lower) * double(at.weight)"
    return _find_neighbours(rows, keys, columns, probabilities).selectExpr(
        *keys,
        *[
            f"transform(`{name}`, {interpolate_sql}) AS `{name}_quantiles`"
            for name in columns
        ],
    )


def medians(rows: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Return one row per group with the exact median of each column, keeping the column names."""
    quantiles_df = quantiles(rows, columns, [0.5], keys)
    return quantiles_df.select(
        *keys, *[get(f"{name}_quantiles", 0).alias(name) for name in columns]
    )


def approx_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Build an aggregate that approximates quantiles with a mergeable, bounded-size sketch."""
    probabilities_sql = ", ".join(f"{probability}D" for probability in probabilities)
    return percentile_approx(
        column, expr(f"array({probabilities_sql})"), ESTIMATE_ACCURACY
    )


def with_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Add ``<column>_quantiles`` to each row, computed per group, or globally without keys."""
    return join_group_aggregates(
        rows, quantiles(rows, columns, probabilities, keys, exact), keys
    )


def time_quantiles(
    rows: DataFrame, time_col: str, probabilities: Sequence[float]
) -> list[datetime | None]:
    """Return exact quantiles of a time column over all rows, rounded down to the microsecond.

    No timestamp lies between a result and the unrounded quantile, so comparisons are exact.
    """
    timestamps_df = propagate_row_bound(
        rows, rows.select(col(time_col).cast("timestamp_ntz"))
    )
    neighbours = _neighbours_by_day(timestamps_df, probabilities)
    neighbours = (
        neighbours
        or _find_neighbours(timestamps_df, (), [time_col], probabilities).first()[
            time_col
        ]
    )
    if not neighbours or neighbours[0].lower is None:
        return [None] * len(probabilities)
    microsecond = timedelta(microseconds=1)
    return [
        pair.lower
        + microsecond * int((pair.upper - pair.lower) // microsecond * pair.weight)
        for pair in neighbours
    ]


def _neighbours_by_day(
    timestamps_df: DataFrame, probabilities: Sequence[float]
) -> list[Row] | None:
    """Find the timestamps on either side of each quantile position using daily row counts.

    Return None if there are no timestamps or a required day has multiple distinct timestamps.
    """
    timestamp = col(timestamps_df.columns[0])
    daily_df = (
        timestamps_df.dropna()
        .groupBy(to_date(timestamp))
        .agg(F.min(timestamp), F.max(timestamp), count("*"))
    )
    daily_stats = sorted(daily_df.collect())
    if not daily_stats:
        return None
    cumulative_counts = list(accumulate(n_rows for *_, n_rows in daily_stats))
    neighbours = []
    for probability in probabilities:
        position = Decimal(str(probability)) * (cumulative_counts[-1] - 1)
        indices = math.floor(position), math.ceil(position)
        (_, lower, lower_max, _), (_, upper, upper_max, _) = (
            daily_stats[bisect_right(cumulative_counts, i)] for i in indices
        )
        if (lower, upper) != (lower_max, upper_max):
            return None
        neighbours.append(Row(lower=lower, upper=upper, weight=position % 1))
    return neighbours


def _find_neighbours(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    probabilities: Sequence[float],
) -> DataFrame:
    """Find the ``lower`` and ``upper`` values around each quantile position, per group and column.

    ``weight`` is the fractional part of the position, used for interpolation. Positions are
    decimals because floating-point error can put an integer position just below its true value.
    """
    shares = ", ".join(
        f"{Decimal(str(probability)):f}BD" for probability in probabilities
    )
    kwargs = {"keys": keys, "columns": columns, "shares": shares}
    return transform_by_group_size(
        rows,
        keys,
        partial(_neighbours_from_arrays, **kwargs),
        partial(_neighbours_from_slices, **kwargs),
    )


def _neighbours_from_arrays(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], shares: str
) -> DataFrame:
    """Find quantile neighbours using sorted arrays, for groups that fit in memory."""
    arrays_df = rows.groupBy(*keys).agg(
        *[sort_array(collect_list(name)).alias(name) for name in columns]
    )
    neighbour_columns = [expr(f"""
            transform({_positions_sql(shares, f"size(`{name}`)")}, position -> named_struct(
                'lower', get(`{name}`, int(floor(position))),
                'upper', get(`{name}`, int(ceil(position))),
                'weight', position % 1
            ))""").alias(name) for name in columns]
    return arrays_df.select(*keys, *neighbour_columns)


def _neighbours_from_slices(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], shares: str
) -> DataFrame:
    """Find quantile neighbours for groups of any size, covering all columns in two passes."""
    group_keys = [*keys, "_column"]
    values_df = rows.unpivot(list(keys), list(columns), "_column", "_value")
    values_df = propagate_row_bound(
        rows, values_df.filter(isnotnull("_value")), len(columns)
    )
    # Few enough values remain that both aggregations below can share one shuffle.
    candidates_df = _values_at_positions(values_df, group_keys, shares).repartition(
        *(keys or [1])
    )
    neighbours = expr(f"""
        transform({_positions_sql(shares, "_n")}, position -> named_struct(
            'lower', filter(_found, it -> it._end > floor(position))[0]._value,
            'upper', filter(_found, it -> it._end > ceil(position))[0]._value,
            'weight', position % 1
        ))""")
    return (
        candidates_df.groupBy(*group_keys, "_n")
        .agg(sort_array(collect_list(struct("_end", "_value"))).alias("_found"))
        .withColumn("_picked", neighbours)
        .groupBy(*keys)
        .agg(
            *[
                first(when(col("_column") == name, col("_picked")), True).alias(name)
                for name in columns
            ]
        )
    )


def _values_at_positions(
    values_df: DataFrame, group_keys: Sequence[str], shares: str
) -> DataFrame:
    """Return the distinct values adjacent to each position, at most two per group and probability.

    ``_end`` is the group's cumulative count through the current value, and ``_n`` its total count.
    """
    slice_plan = plan_slices(values_df, group_keys, ["_value"])
    if slice_plan:
        contains_neighbour = expr(
            _contains_neighbour_sql(
                shares, "_n_total", "_n_before", "_n_before + _n_within"
            )
        )
        offsets_df = slice_plan.offsets(values_df, {"_n": lit(1)}).withColumn(
            "_is_wanted", contains_neighbour
        )
        values_df = slice_plan.assign_with(values_df, offsets_df).filter(
            "_is_wanted IS NOT FALSE"
        )
    else:
        null_slice_columns = dict.fromkeys(
            [SLICE, "_n_before", "_n_total"], lit(None).cast("long")
        )
        values_df = values_df.withColumns(null_slice_columns)
    window = Window.partitionBy(*group_keys, SLICE).orderBy("_value")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        values_df.groupBy(*group_keys, SLICE, "_n_before", "_n_total", "_value")
        .count()
        .withColumns(
            {
                "_end": zeroifnull("_n_before") + F.sum("count").over(window),
                "_n": coalesce("_n_total", F.sum("count").over(full_window)),
            }
        )
        .filter(_contains_neighbour_sql(shares, "_n", "_end - count", "_end"))
    )


def _positions_sql(shares: str, n: str) -> str:
    """Build SQL for the array of quantile positions among ``n`` values."""
    return f"transform(array({shares}), share -> share * (bigint({n}) - 1))"


def _contains_neighbour_sql(shares: str, n: str, start: str, end: str) -> str:
    """Build SQL that checks whether the index range ``[start, end)`` has a quantile neighbour."""
    return f"exists({_positions_sql(shares, n)}, at -> at > {start} - 1 AND at < {end})"
