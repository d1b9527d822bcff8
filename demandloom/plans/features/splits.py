"""Check the sizes and distribution drift of a chronological train/test split before training."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from demandloom.functions.times import time_literal
from demandloom.functions.values import all_not_null
from demandloom.operators.features import label_split, compute_split_cutoff
from demandloom.operators.quantiles import time_quantiles
from demandloom.operators.ranks import with_running_totals
from demandloom.schema import DATE, KEYS, NUMERIC_COLUMNS
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_history

_SPLIT_NAMES = ("train", "test")


def compare_splits(
    df: DataFrame, train_percents: Sequence[int] = (50, 60, 70, 80, 90)
) -> DataFrame:
    """Return each split's cutoff (to the second), train/test sizes and test-only series count."""
    cutoffs = dict(
        zip(
            train_percents,
            time_quantiles(df, DATE, [percent / 100 for percent in train_percents]),
        )
    )
    series_counts = df.groupBy(*KEYS).agg(
        count("*").alias("n"),
        *[
            count_if(col(DATE) <= time_literal(cutoff)).alias(f"n_{percent}")
            for percent, cutoff in cutoffs.items()
        ],
    )
    splits = [
        struct(
            lit(percent).alias("train_percent"),
            time_literal(_round_to_second(cutoff)).alias("cutoff"),
            zeroifnull(F.sum(f"n_{percent}")).alias("n_train"),
            zeroifnull(F.sum(col("n") - col(f"n_{percent}"))).alias("n_test"),
            count_if(all_not_null(KEYS) & (col(f"n_{percent}") == 0)).alias(
                "n_unseen_series"
            ),
        )
        for percent, cutoff in cutoffs.items()
    ]
    return series_counts.agg(array(*splits).alias("splits")).select(inline("splits"))


def measure_drift(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count and mean per ``split``, and the exact train/test ``ks_distance``.

    The Kolmogorov-Smirnov distance is the largest gap between the two cumulative distributions.
    It is computed from running totals over the distinct values.
    """
    value_counts = stage(
        df.unpivot("split", list(columns), "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(*[count_if(col("split") == split).alias(split) for split in _SPLIT_NAMES])
    )
    train_cdf, test_cdf = (
        try_divide(f"{split}_running", f"{split}_total") for split in _SPLIT_NAMES
    )
    means = [
        try_divide(F.sum(col("value") * col(split)), F.sum(split))
        for split in _SPLIT_NAMES
    ]
    drift_df = (
        with_running_totals(value_counts, ["column_name"], ["value"], _SPLIT_NAMES)
        .groupBy("column_name")
        .agg(
            *[F.sum(split).alias(f"n_{split}") for split in _SPLIT_NAMES],
            *[mean.alias(f"mean_{split}") for split, mean in zip(_SPLIT_NAMES, means)],
            F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"),
        )
    )
    column_names_df = df.sparkSession.tvf.explode(lit(list(columns))).toDF(
        "column_name"
    )
    return column_names_df.join(drift_df, "column_name", "left").fillna(
        0, ["n_train", "n_test"]
    )


def split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare splits that use 50% to 90% of the history's rows for training."""
    return compare_splits(read_history(spark, data_dir))


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in all eight numeric columns across the 80/20 split."""
    history = read_history(spark, data_dir)
    return measure_drift(
        label_split(history, DATE, compute_split_cutoff(history, DATE)), NUMERIC_COLUMNS
    )


def _round_to_second(timestamp: datetime | None) -> datetime | None:
    return timestamp and (timestamp + timedelta(milliseconds=500)).replace(
        microsecond=0
    )
