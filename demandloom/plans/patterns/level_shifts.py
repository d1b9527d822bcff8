"""Detect sustained level shifts in weekly demand using binary segmentation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    get,
    inline,
    median,
    pandas_udf,
    sort_array,
    struct,
    trunc,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from demandloom.operators.daily import daily_demand
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.tables import read_history

MIN_WEEKS_PER_SIDE = 4
MAX_RESIDUAL_ERROR_RATIO = 0.5
MIN_RELATIVE_SHIFT = 0.1

_CHANGE_POINT_SCHEMA = StructType(
    [
        StructField("place", IntegerType()),
        StructField("depth", IntegerType()),
        StructField("mean_before", DoubleType()),
        StructField("mean_after", DoubleType()),
    ]
)


def find_level_shifts(daily_df: DataFrame) -> DataFrame:
    """Return one row per level shift, with its first week and the means before and after it.

    Each series' weekly medians are split at the point that minimizes the squared error around the
    two segment means. A split is accepted if it more than halves the error and the means differ by
    over 10%. Both segments are then split recursively, with ``depth`` incremented.
    """
    weekly_df = (
        daily_df.repartition(*KEYS)
        .groupBy(*KEYS, trunc(DAY, "week").alias("week_start"))
        .agg(median(DEMAND).alias("level"))
        .groupBy(*KEYS)
        .agg(sort_array(collect_list(struct("week_start", "level"))).alias("weeks"))
    )
    return weekly_df.select(
        *KEYS, "weeks", inline(_detect_change_points("weeks.level"))
    ).select(
        *KEYS,
        get("weeks.week_start", "place").alias("week_start"),
        *_CHANGE_POINT_SCHEMA.names[1:],
    )


def demand_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained level shifts in each series of the demand history."""
    return find_level_shifts(daily_demand(read_history(spark, data_dir)))


@pandas_udf(ArrayType(_CHANGE_POINT_SCHEMA))
def _detect_change_points(series: pd.Series) -> pd.Series:
    def split_segment(
        levels: np.ndarray, offset: int = 0, depth: int = 1
    ) -> list[dict]:
        splits = np.arange(MIN_WEEKS_PER_SIDE, len(levels) - MIN_WEEKS_PER_SIDE + 1)
        if not splits.size:
            return []
        centred = levels - levels.mean()
        sse = centred @ centred
        gains = (
            np.cumsum(centred)[splits - 1] ** 2
            * len(levels)
            / (splits * (len(levels) - splits))
        )
        # Treat gains within floating-point tolerance as ties and choose the earliest split.
        best_index = np.argmax(gains >= gains.max() * (1 - 1e-12))
        split = int(splits[best_index])
        mean_before = levels[:split].mean()
        mean_after = levels[split:].mean()
        is_good_fit = sse - gains[best_index] < MAX_RESIDUAL_ERROR_RATIO * sse
        is_large_shift = abs(mean_after - mean_before) > MIN_RELATIVE_SHIFT * max(
            abs(mean_before), abs(mean_after)
        )
        if not (is_good_fit and is_large_shift):
            return []
        return [
            dict(
                zip(
                    _CHANGE_POINT_SCHEMA.names,
                    (offset + split, depth, mean_before, mean_after),
                )
            ),
            *split_segment(levels[:split], offset, depth + 1),
            *split_segment(levels[split:], offset + split, depth + 1),
        ]

    return series.map(split_segment)
