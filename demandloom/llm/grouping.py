"""Skew-resistant group aggregates, cumulative offsets and id joins.

All of them use built-in functions only, and salt every group the same way regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    min_by,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from demandloom.sources.scratch import stage

# With one or two longs per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000

_MIN_SLICES = 64
_SLICE = "_slice"


def count_blocks(spark: SparkSession, total: int | None, per_block: int) -> int:
    """Return the block count for an average size of at most ``per_block``, at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil((total or 0) / per_block)
    )


def group_by_block(df: DataFrame, block: str, *extra_keys: str) -> GroupedData:
    """Group by block id. Round-robin assignment balances tasks better than hash partitioning."""
    return df.repartitionById(_get_shuffle_partitions(df.sparkSession), block).groupBy(
        block, *extra_keys
    )


def join_ids(df: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Join a materialized table of one or two id columns.

    A small table is broadcast to avoid shuffling ``df``.
    """
    right_df = broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return df.join(right_df, df[key] == right_df[key], how).drop(right_df[key])


def deduplicate_by_id(df: DataFrame, key: str) -> DataFrame:
    """Drop rows with a null id and keep one row per id.

    The row whose JSON serialization sorts first is kept, which prefers values to nulls and is
    independent of partitioning. If ids are already unique, the check scans only the id column.
    """
    df = df.filter(col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = stage(duplicate_ids)
    duplicates_df = join_ids(df, duplicate_ids, key, "left_semi").select(
        struct("*").alias("row")
    )
    deduped_df = duplicates_df.groupBy(col("row")[key]).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return join_ids(df, duplicate_ids, key, "left_anti").union(
        deduped_df.select("row.*")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    minima: Mapping[str, Column] | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named ``minima`` and ``sums`` of each group of non-null ``keys`` to its rows.

    Groups are salted into slices by a hash of ``salt_col``, then aggregated and joined back per
    slice. Only one partial aggregate per slice is shuffled by ``keys`` alone. ``df`` is read twice,
    so it should be materialized.
    """
    aggregations = {name: (F.min, value) for name, value in (minima or {}).items()}
    aggregations |= {name: (F.sum, value) for name, value in (sums or {}).items()}
    df = df.withColumn(_SLICE, _hash_to_slice(df.sparkSession, xxhash64(salt_col)))
    slices_df = df.groupBy(*keys, _SLICE).agg(
        *[
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        ]
    )
    group_window = Window.partitionBy(*keys)
    group_aggs = {
        name: agg_func(name).over(group_window)
        for name, (agg_func, _) in aggregations.items()
    }
    return df.join(slices_df.withColumns(group_aggs), [*keys, _SLICE]).drop(_SLICE)


def with_offsets(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: Column,
    group_attrs_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``: the total ``weight`` of the preceding rows in each group of non-null ``keys``.

    The first column of ``order_by`` must be a 64-bit hash. Its leading bits split each group into
    evenly sized slices, each with its own running sum, offset by the totals of the preceding slices.
    ``group_attrs_df`` has one row per group and is joined to the slices, so that a large group
    doesn't skew that join; groups without a match are dropped. ``df`` is read twice, so it should
    be materialized.
    """
    df = df.withColumn(_SLICE, _hash_to_slice(df.sparkSession, col(order_by[0])))
    slice_offset = F.sum("_weight").over(_cumulative_window(keys, [_SLICE])) - col(
        "_weight"
    )
    slices_df = (
        df.groupBy(*keys, _SLICE)
        .agg(F.sum(weight).alias("_weight"))
        .select(*keys, _SLICE, slice_offset.alias("before"))
    )
    if group_attrs_df is not None:
        slices_df = slices_df.join(group_attrs_df, list(keys))
    offset_in_slice = (
        F.sum(weight).over(_cumulative_window([*keys, _SLICE], order_by)) - weight
    )
    joined_df = df.join(slices_df, [*keys, _SLICE])
    return joined_df.withColumn("before", col("before") + offset_in_slice).drop(_SLICE)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _cumulative_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _hash_to_slice(spark: SparkSession, hashed: Column) -> Column:
    """Take enough leading bits of a 64-bit hash for at least one slice per shuffle partition."""
    n_slices = max(_get_shuffle_partitions(spark), _MIN_SLICES)
    return shiftright(hashed, 64 - (n_slices - 1).bit_length())
