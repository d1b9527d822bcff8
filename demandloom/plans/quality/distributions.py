"""Profile the distributions of the history's numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, first, get, struct

from demandloom.functions.values import TOLERANCE, iqr_bounds
from demandloom.operators.profiling import describe
from demandloom.operators.quantiles import QUARTILES, with_quantiles
from demandloom.schema import KEYS, MEASURES, NUMERIC_COLUMNS
from demandloom.sources.tables import read_history


def count_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact quartiles, IQR bounds and counts of low and high outliers."""
    aggregates = []
    for name in columns:
        value = col(name)
        quartiles = col(f"{name}_quantiles")
        q1, q3 = get(quartiles, 0), get(quartiles, 1)
        lower, upper = iqr_bounds(q1, q3)
        column_stats = struct(
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_null"),
            first(q1).alias("q1"),
            first(q3).alias("q3"),
            first(lower).alias("lower_fence"),
            first(upper).alias("upper_fence"),
            count_if(lower - value > TOLERANCE).alias("n_below"),
            count_if(value - upper > TOLERANCE).alias("n_above"),
        )
        aggregates.append(column_stats.alias(name))
    wide_df = with_quantiles(df, columns, QUARTILES).agg(*aggregates)
    long_df = wide_df.unpivot([], list(columns), "column_name", "report")
    return long_df.select("column_name", "report.*")


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report global IQR bounds for all eight numeric columns and count the values to be capped."""
    return count_outliers(read_history(spark, data_dir), NUMERIC_COLUMNS)


def describe_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, mean, spread and exact quartiles of the four measures per series."""
    return describe(read_history(spark, data_dir), MEASURES, KEYS)


def approx_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all eight numeric columns in one pass: exact moments and approximate percentiles."""
    history_df = read_history(spark, data_dir)
    return describe(
        history_df, NUMERIC_COLUMNS, percents=(1, 25, 50, 75, 99), exact=False
    )
