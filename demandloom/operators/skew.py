"""Detect skewed groups that are too large for one task and split them into ordered slices.

One series may account for a third of a table, and a window or join on its key would send all of it
to one task. Each operator therefore checks its input size first. Above ``get_max_task_rows``, the
input is sampled to find skewed groups and their slice boundaries. Sampling only affects how work
is partitioned, never the results.

The input is read more than once, so it should be a materialized table or a cheap projection of one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from demandloom.sources.sizes import get_row_bound

TASK_ROWS_SETTING = "spark.demandloom.taskRows"
DEFAULT_TASK_ROWS = 200_000

# Past this limit, slices grow in size rather than in number. This bounds the sample and everything
# this module collects or broadcasts, regardless of table size.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 64

SLICE = "_slice"


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a task may hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def compute_task_count(df: DataFrame) -> int:
    """Return a task count that uses all cores, with up to about ``get_max_task_rows`` rows each."""
    spark = df.sparkSession
    n_tasks = min(math.ceil(get_row_bound(df) / get_max_task_rows(spark)), MAX_SLICES)
    return max(n_tasks, spark.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class SlicePlan:
    """Range boundaries that split a table's skewed groups into slices.

    Slice ``i`` of a group spans its ``i``-th bound (inclusive) to the next bound (exclusive), so
    rows that tie on ``order`` always share a slice. Null keys are grouped like any other value.
    """

    keys: Sequence[str]
    order: Sequence[str]
    bounds: DataFrame
    most_bounds: int

    def assign(self, df: DataFrame, only_cut: bool = False) -> DataFrame:
        """Add each row's ``SLICE``. Unsplit groups get slice 0, or are dropped if ``only_cut``."""
        df = broadcast_join(df, self.bounds, self.keys, "inner" if only_cut else "left")
        df = df.withColumns({"_place": _place(self.order), SLICE: lit(0)})
        # An unrolled binary search supports codegen, unlike a higher-order function.
        for bit in reversed(range(self.most_bounds.bit_length())):
            reaches_bound = f"get(_bounds, {SLICE} + {2**bit - 1}) <= _place"
            df = df.withColumn(
                SLICE, expr(f"{SLICE} + if({reaches_bound}, {2**bit}, 0)")
            )
        return df.drop("_bounds", "_place")

    def offsets(self, df: DataFrame, weights: dict[str, Column]) -> DataFrame:
        """Return one row per slice of each split group, with the sums needed to combine slices.

        For each weight, ``<name>_before`` sums the group's preceding slices, ``<name>_within``
        the current slice and ``<name>_total`` the whole group.
        """
        slice_sums_df = (
            self.assign(df, only_cut=True)
            .groupBy(*self.keys, SLICE)
            .agg(
                *[
                    F.sum(weight).alias(f"{name}_within")
                    for name, weight in weights.items()
                ]
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(SLICE)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {}
        for name in weights:
            columns[f"{name}_before"] = zeroifnull(
                F.sum(f"{name}_within").over(preceding_window)
            )
            columns[f"{name}_total"] = F.sum(f"{name}_within").over(full_window)
        return slice_sums_df.withColumns(columns)

    def assign_with(self, df: DataFrame, offsets_df: DataFrame) -> DataFrame:
        """Assign slices and join their offsets, which are null for unsplit groups."""
        return broadcast_join(self.assign(df), offsets_df, [*self.keys, SLICE])


def plan_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_rows: int = 1
) -> SlicePlan | None:
    """Choose slice boundaries for all skewed groups, or return None if none needs splitting.

    Bounds are sampled rows spaced at least ``min_rows`` sampled rows apart. If ``order_by`` is
    unique within a group, every slice between two bounds therefore has at least ``min_rows`` rows.
    """
    sample_result = _sample(
        df.select(*keys, _place(order_by).alias("_place")), get_row_bound(df), min_rows
    )
    if sample_result is None:
        return None
    sample_df, samples_per_slice = sample_result
    rank = row_number().over(Window.partitionBy(*keys).orderBy("_place"))
    bounds_df = (
        sample_df.withColumn("_rank", rank)
        .filter(col("_rank") % samples_per_slice == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_set("_place")).alias("_bounds"))
    )
    # Collect the bounds to the driver so that task retries can't sample different ones.
    arrow_table = bounds_df.toArrow()
    if not arrow_table.num_rows:
        return None
    max_bounds = max(len(group_bounds) for group_bounds in arrow_table["_bounds"])
    local_bounds_df = df.sparkSession.createDataFrame(arrow_table, bounds_df.schema)
    return SlicePlan(keys, order_by, local_bounds_df, max_bounds)


def find_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each skewed group's keys and required ``_n_slices``, or None if there are none."""
    sample_result = _sample(df.select(*keys), get_row_bound(df))
    if sample_result is None:
        return None
    sample_df, samples_per_slice = sample_result
    n_slices = ceil(count("*") / samples_per_slice).cast("int").alias("_n_slices")
    hot_keys_df = sample_df.groupBy(*keys).agg(n_slices).filter(col("_n_slices") > 1)
    arrow_table = hot_keys_df.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys_df.schema)
        if arrow_table.num_rows
        else None
    )


def broadcast_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast ``lookup_df`` (at most one row per slice) and join it using null-safe equality."""
    aliases = {key: f"_fact_key_{i}" for i, key in enumerate(keys)}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined_df = df.join(
        broadcast(lookup_df.withColumnsRenamed(aliases)), condition, how
    )
    return joined_df.drop(*aliases.values())


def _place(order_by: Sequence[str]) -> Column:
    """Build a sort key. A single column is left unwrapped because structs compare much slower."""
    return col(order_by[0]) if len(order_by) == 1 else struct(*order_by)


def _sample(
    df: DataFrame, n_rows: int, min_per_slice: int = 1
) -> tuple[DataFrame, int] | None:
    """Return a sample and its row count per slice, or None if the table fits in one task."""
    max_task_rows = get_max_task_rows(df.sparkSession)
    if n_rows <= max_task_rows:
        return None
    # Several slices may hash to the same task, so each gets a fraction of the limit.
    rows_per_slice = max(math.ceil(max_task_rows / 4), math.ceil(n_rows / MAX_SLICES))
    samples_per_slice = max(min(SAMPLES_PER_SLICE, rows_per_slice), min_per_slice)
    return (
        df.sample(min(1.0, samples_per_slice / rows_per_slice), seed=0),
        samples_per_slice,
    )
