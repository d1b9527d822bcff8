"""Iteratively trim each series' outliers until its IQR bounds converge.

Trimming only removes the tails of a series' sorted values, so the values are sorted once and the
retained values form a contiguous index range. Series that fit in memory are processed in one task
each. Larger series are processed together, iterating over a staged table of cumulative counts until
each converges.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    greatest,
    lit,
    pandas_udf,
    sort_array,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from demandloom.functions.values import TOLERANCE, iqr_bounds
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.groups import transform_by_group_size
from demandloom.operators.joins import lookup_join
from demandloom.operators.ranks import with_running_totals
from demandloom.schema import DEMAND, KEYS
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_history
from demandloom.spec import DEFAULT_RULES

_FENCE_WIDTH = DEFAULT_RULES.fence_width
_RESULT_SCHEMA = StructType(
    [
        StructField("n_rounds", IntegerType()),
        StructField("n_kept", LongType()),
        StructField("n_removed", LongType()),
        StructField("lower_fence", DoubleType()),
        StructField("upper_fence", DoubleType()),
        StructField("kept_mean", DoubleType()),
    ]
)


def trim_until_stable(history_df: DataFrame) -> DataFrame:
    """Trim each series to convergence and return its final bounds and summary statistics.

    ``n_rounds`` counts only the iterations that removed values.
    """
    demands = drop_missing(history_df, [*KEYS, DEMAND]).select(*KEYS, DEMAND)
    return transform_by_group_size(demands, KEYS, _trim_in_memory, _trim_distributed)


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand IQR bounds that are robust to large spikes for each series in the history."""
    return trim_until_stable(read_history(spark, data_dir))


def _trim_in_memory(demands: DataFrame) -> DataFrame:
    result = _trim_sorted(sort_array(collect_list(DEMAND)))
    return demands.groupBy(*KEYS).agg(result.alias("result")).select(*KEYS, "result.*")


@pandas_udf(_RESULT_SCHEMA)
def _trim_sorted(series: pd.Series) -> pd.DataFrame:
    def trim(values: np.ndarray) -> tuple:
        retained, n_rounds = values, 0
        while True:
            last_index = len(retained) - 1
            q1, q3 = np.interp(
                [0.25 * last_index, 0.75 * last_index],
                np.arange(last_index + 1),
                retained,
            )
            lower = q1 - _FENCE_WIDTH * (q3 - q1)
            upper = q3 + _FENCE_WIDTH * (q3 - q1)
            inliers = retained[
                (lower - retained <= TOLERANCE) & (retained - upper <= TOLERANCE)
            ]
            if len(inliers) == len(retained):
                return (
                    n_rounds,
                    len(retained),
                    len(values) - len(retained),
                    lower,
                    upper,
                    retained.mean(),
                )
            retained, n_rounds = inliers, n_rounds + 1

    return pd.DataFrame(map(trim, series), columns=_RESULT_SCHEMA.names)


def _trim_distributed(demands: DataFrame) -> DataFrame:
    counts_df = stage(demands.groupBy(*KEYS, DEMAND).agg(count("*").alias("n")))
    cumulative_counts_df = stage(with_running_totals(counts_df, KEYS, [DEMAND], ["n"]))
    state_df = stage(
        counts_df.groupBy(*KEYS).agg(
            lit(0).alias("n_rounds"), lit(0).alias("start"), F.sum("n").alias("n_kept")
        )
    )
    converged_dfs = []
    while True:
        state_df = _trim_once(cumulative_counts_df, state_df)
        converged_dfs.append(
            state_df.filter("NOT has_shrunk").select(*KEYS, *_RESULT_SCHEMA.names)
        )
        state_df = state_df.filter("has_shrunk")
        if state_df.isEmpty():
            return reduce(DataFrame.union, converged_dfs)


def _trim_once(cumulative_counts_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Run one iteration over each series' ``n_kept`` sorted values, starting at index ``start``."""
    value = col(DEMAND)
    first_index = col("n_running") - col("n")
    is_retained = first_index.between(col("start"), col("start") + col("n_kept") - 1)
    state_df = state_df.select(*KEYS, "n_rounds", "start", "n_kept")

    def interpolate_quantile(probability: float) -> Column:
        position = col("start") + (col("n_kept") - 1) * probability
        lower_value, upper_value = (
            F.min(when(col("n_running") > index, value))
            for index in (floor(position), ceil(position))
        )
        return lower_value + (upper_value - lower_value) * (position % 1)

    lower, upper = iqr_bounds(
        interpolate_quantile(0.25), interpolate_quantile(0.75), _FENCE_WIDTH
    )
    bounds_df = stage(
        lookup_join(cumulative_counts_df, state_df, KEYS, "inner", is_retained)
        .groupBy(*state_df.columns)
        .agg(lower.alias("lower_fence"), upper.alias("upper_fence"))
    )
    is_inlier = (
        greatest(col("lower_fence") - value, value - col("upper_fence")) <= TOLERANCE
    )
    has_shrunk = col("n_inside") < col("n_kept")
    return stage(
        lookup_join(
            cumulative_counts_df, bounds_df, KEYS, "inner", is_retained & is_inlier
        )
        .groupBy(*bounds_df.columns)
        .agg(
            F.min(first_index).alias("first_inside"),
            F.sum("n").alias("n_inside"),
            (F.max("n_total") - F.sum("n")).alias("n_removed"),
            (F.sum(value * col("n")) / F.sum("n")).alias("kept_mean"),
        )
        .withColumns(
            {
                "has_shrunk": has_shrunk,
                "n_rounds": col("n_rounds") + has_shrunk.cast("int"),
                "start": col("first_inside"),
                "n_kept": col("n_inside"),
            }
        )
    )
