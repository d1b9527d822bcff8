"""Impute nulls and cap outliers in the history using per-series statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, isnull, struct

from demandloom.functions.values import moved
from demandloom.operators.cleaning import cap_outliers, fill_group_median
from demandloom.schema import CAPACITY, COVARIATES, DEMAND, KEYS
from demandloom.sources.tables import read_history


def fill_by_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls with series medians, counted in ``n_filled``. Null-key rows are unchanged."""
    n_null = sum(isnull(name).cast("int") for name in columns)
    imputed_df = fill_group_median(df.withColumn("n_filled", n_null), columns, KEYS)
    return imputed_df.withColumn("n_filled", col("n_filled") - n_null)


def cap_by_series(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cap values at series IQR bounds, flagged in ``is_capped``. Null-key rows are unchanged."""
    capped_df = cap_outliers(df.withColumn("before", struct(*columns)), columns, KEYS)
    changed_flags = [moved(col(f"before.{name}"), col(name)) for name in columns]
    return capped_df.withColumn("is_capped", array_max(array(*changed_flags))).drop(
        "before"
    )


def fill_series_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records with missing demand and covariates imputed from series medians."""
    columns = [DEMAND, *COVARIATES]
    history_df = read_history(spark, data_dir).select("record_id", *KEYS, *columns)
    return fill_by_series(history_df, columns)


def cap_outliers_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records capped per series, so small series don't set the bounds for large ones."""
    columns = [DEMAND, CAPACITY]
    history_df = read_history(spark, data_dir).select("record_id", *KEYS, *columns)
    return cap_by_series(history_df, columns)
