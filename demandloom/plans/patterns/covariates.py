"""Correlate demand with the market covariates.

Spearman correlation ranks each value among its group's pairwise-complete observations. Groups that
fit in memory are ranked in a single task. For larger groups, including the whole table, only the
distinct values are ranked, using cumulative counts, and the ranks are joined back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    pandas_udf,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from demandloom.functions.values import all_not_null, pearson
from demandloom.operators.cleaning import drop_missing
from demandloom.operators.groups import transform_by_group_size
from demandloom.operators.joins import lookup_join
from demandloom.operators.ranks import with_running_totals
from demandloom.schema import COVARIATES, DEMAND, KEYS
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_history

_CORRELATION_COLUMNS = (DEMAND, *COVARIATES)


def correlate_covariates(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Correlate demand with each covariate (Pearson and Spearman), per group or overall."""
    records = drop_missing(records, keys).select(
        "record_id", *keys, *_CORRELATION_COLUMNS
    )
    pearson_structs = []
    for name in COVARIATES:
        x, y = (
            when(all_not_null([DEMAND, name]), col(column)) for column in (DEMAND, name)
        )
        metrics = [count(x).alias("n_pairs"), pearson(x, y).alias("pearson")]
        pearson_structs.append(struct(lit(name).alias("covariate"), *metrics))
    pearson_df = records.groupBy(*keys).agg(array(*pearson_structs).alias("linear"))
    spearman_df = transform_by_group_size(
        records,
        keys,
        partial(_spearman_in_memory, keys=keys),
        partial(_spearman_from_counts, keys=keys),
    )
    by_covariate = explode(map_from_arrays(lit(list(COVARIATES)), "spearman"))
    spearman_df = spearman_df.select(*keys, by_covariate.alias("covariate", "spearman"))
    return (
        pearson_df.select(*keys, inline("linear"))
        .join(spearman_df, [*keys, "covariate"])
        .withColumn("spearman", when(isnotnull("pearson"), col("spearman")))
    )


def covariate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate historical demand with covariates per series; null keys mark overall results."""
    history_df = read_history(spark, data_dir)
    by_series_df = correlate_covariates(history_df, KEYS)
    overall_df = correlate_covariates(history_df)
    return by_series_df.unionByName(overall_df, allowMissingColumns=True)


def _spearman_in_memory(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    flat_rows = flatten(collect_list(array(*_CORRELATION_COLUMNS)))
    return records.groupBy(*keys).agg(_spearman(flat_rows).alias("spearman"))


def _spearman_from_counts(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    group_keys = [*keys, "column_name"]
    pair_flags = [f"with_{name}" for name in COVARIATES]
    records = records.withColumns(
        {
            flag: all_not_null([DEMAND, name])
            for flag, name in zip(pair_flags, COVARIATES)
        }
    )
    counts_df = stage(
        records.unpivot(
            [*keys, *pair_flags], list(_CORRELATION_COLUMNS), "column_name", "value"
        )
        .filter(isnotnull("value"))
        .groupBy(*group_keys, "value")
        .agg(*[count_if(flag).alias(flag) for flag in pair_flags])
    )
    mean_ranks = array(
        *[col(f"{flag}_running") - (col(flag) - 1) / 2 for flag in pair_flags]
    )
    ranks_df = with_running_totals(counts_df, group_keys, ["value"], pair_flags)
    ranks_df = stage(ranks_df.select(*group_keys, "value", mean_ranks.alias("ranks")))
    for name in _CORRELATION_COLUMNS:
        lookup_df = ranks_df.filter(col("column_name") == name)
        lookup_df = lookup_df.select(
            *keys, col("value").alias(name), col("ranks").alias(f"{name}_ranks")
        )
        records = lookup_join(
            records, lookup_df, [*keys, name], reused=name != _CORRELATION_COLUMNS[-1]
        )
    correlations = [
        pearson(
            *[
                when(col(flag), get(f"{column}_ranks", index))
                for column in (DEMAND, name)
            ]
        )
        for index, (flag, name) in enumerate(zip(pair_flags, COVARIATES))
    ]
    return records.groupBy(*keys).agg(array(*correlations).alias("spearman"))


@pandas_udf(ArrayType(DoubleType()))
def _spearman(groups: pd.Series) -> pd.Series:
    def compute_centred_ranks(values: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        return (np.cumsum(counts) - (counts + len(values)) / 2)[inverse]

    def correlate(demand: np.ndarray, covariate: np.ndarray) -> float:
        is_complete = ~np.isnan(demand) & ~np.isnan(covariate)
        x = compute_centred_ranks(demand[is_complete])
        y = compute_centred_ranks(covariate[is_complete])
        return x @ y / (np.sqrt((x @ x) * (y @ y)) or np.nan)

    matrices = (np.reshape(flat, (-1, len(_CORRELATION_COLUMNS))).T for flat in groups)
    return pd.Series(
        [
            [correlate(demand, covariate) for covariate in covariates]
            for demand, *covariates in matrices
        ]
    )
