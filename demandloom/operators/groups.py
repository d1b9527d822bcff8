"""Route small groups to an in-memory transform and large groups to a distributed one."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnull

from demandloom.operators.joins import lookup_join
from demandloom.operators.skew import (
    broadcast_join,
    find_skewed_groups,
    compute_task_count,
    get_max_task_rows,
)
from demandloom.sources.scratch import stage
from demandloom.sources.sizes import (
    propagate_row_bound,
    estimate_size_bytes,
    get_row_bound,
)

Transform = Callable[[DataFrame], DataFrame]


def transform_by_group_size(
    df: DataFrame, keys: Sequence[str], small_fn: Transform, large_fn: Transform
) -> DataFrame:
    """Apply ``small_fn`` to groups that fit in one task's memory and ``large_fn`` to the rest.

    Group sizes are exact, so ``small_fn`` can safely collect each group into an array. Keys must
    not be null; without keys, the table is one group. Both transforms must return the same columns.
    """
    max_task_rows = get_max_task_rows(df.sparkSession)
    if get_row_bound(df) <= max_task_rows:
        return small_fn(df)
    if not keys:
        return large_fn(df)
    group_sizes_df = df.groupBy(*keys).agg(count("*").alias("_size"))
    oversized_keys_df = stage(group_sizes_df.filter(col("_size") > max_task_rows))
    if not estimate_size_bytes(oversized_keys_df):
        return small_fn(df)
    flagged_df = lookup_join(df, oversized_keys_df, keys, reused=True)
    is_small = isnull("_size")
    small_result_df = small_fn(flagged_df.filter(is_small).drop("_size"))
    large_groups_df = propagate_row_bound(
        df, stage(flagged_df.filter(~is_small).drop("_size"))
    )
    return small_result_df.unionByName(large_fn(large_groups_df))


def aggregate_in_ranges(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a materialized DataFrame by nearly unique keys. Null keys also form groups.

    Map-side partial aggregation would buffer or spill a whole input split for almost no reduction.
    Range partitioning gives each task about ``get_max_task_rows`` rows, so the task count grows
    with the table rather than the task size. Only skewed groups are aggregated before the shuffle.
    """
    hot_keys_df = find_skewed_groups(df, keys)
    unskewed_df = (
        df
        if hot_keys_df is None
        else broadcast_join(df, hot_keys_df, keys, "left_anti")
    )
    aggregated_df = (
        unskewed_df.repartitionByRange(compute_task_count(df), *keys)
        .groupBy(*keys)
        .agg(*aggregates)
    )
    if hot_keys_df is None:
        return aggregated_df
    return aggregated_df.union(
        broadcast_join(df, hot_keys_df, keys, "left_semi")
        .groupBy(*keys)
        .agg(*aggregates)
    )
