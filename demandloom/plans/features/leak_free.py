"""Prevent data leakage: split first, impute and cap with training statistics, then add lags."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandloom.functions.times import time_literal
from demandloom.functions.values import clamp
from demandloom.operators.cleaning import drop_missing, compute_iqr_bounds
from demandloom.operators.features import add_history, label_split, compute_split_cutoff
from demandloom.operators.joins import fill_from_lookup
from demandloom.operators.quantiles import medians
from demandloom.schema import DATE, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, stage
from demandloom.sources.store import StoredTable, save_tables
from demandloom.sources.tables import read_history
from demandloom.spec import HISTORY_SERIES

PREPARED_DEMAND = "prepared_demand"


@dataclass(frozen=True)
class TrainStatistics:
    """The split cutoff, plus per-series medians and IQR bounds of demand in the training set."""

    medians: DataFrame
    cutoff: datetime | None
    lower_fence: float | None
    upper_fence: float | None

    @classmethod
    def fit(cls, records: DataFrame) -> TrainStatistics:
        """Fit on the earliest 80% of records. Both keys must be non-null in every record."""
        cutoff = compute_split_cutoff(records, DATE)
        train_df = records.filter(col(DATE) <= time_literal(cutoff))
        series_medians = stage(medians(train_df, [DEMAND], KEYS))
        bounds = compute_iqr_bounds(
            _fill_missing_demand(train_df, series_medians), [PREPARED_DEMAND]
        ).first()
        return cls(series_medians, cutoff, bounds.lower_fence, bounds.upper_fence)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrainStatistics:
        """Load statistics written by ``save``, to apply the same preprocessing to new data."""
        limits = StoredTable(spark, f"{folder}/limits").read().first()
        return cls(StoredTable(spark, f"{folder}/medians").read(), *limits)

    def save(self, folder: str) -> None:
        """Write the tables ``medians`` and ``limits``."""
        limits = self.medians.sparkSession.range(1, numPartitions=1).select(
            time_literal(self.cutoff).alias("cutoff"),
            lit(self.lower_fence).cast("double").alias("lower_fence"),
            lit(self.upper_fence).cast("double").alias("upper_fence"),
        )
        save_tables(folder, {"medians": self.medians, "limits": limits})

    def featurize(self, records: DataFrame) -> DataFrame:
        """Add ``split``, ``prepared_demand``, its two lags and its mean over the prior 7 rows."""
        imputed_df = _fill_missing_demand(
            label_split(records, DATE, self.cutoff), self.medians
        )
        capped = clamp(
            col(PREPARED_DEMAND), lit(self.lower_fence), lit(self.upper_fence)
        )
        prepared_df = imputed_df.withColumn(PREPARED_DEMAND, capped)
        return add_history(
            prepared_df, PREPARED_DEMAND, HISTORY_SERIES, lags=[1, 7], prior_means=[7]
        )


def leak_free_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build features from the history without leaking test values into training rows."""
    records = drop_missing(read_history(spark, data_dir), KEYS)
    records = records.select("record_id", *KEYS, DATE, DEMAND)
    statistics = TrainStatistics.fit(records)
    statistics.save(resolve_output_folder(spark, output, "leak_free_features"))
    return statistics.featurize(records).select(
        "record_id",
        *KEYS,
        DATE,
        "split",
        DEMAND,
        PREPARED_DEMAND,
        "lag_1",
        "lag_7",
        "prior_mean_7",
    )


def _fill_missing_demand(records: DataFrame, series_medians: DataFrame) -> DataFrame:
    prepared_df = records.withColumn(PREPARED_DEMAND, col(DEMAND))
    return fill_from_lookup(
        prepared_df, series_medians.withColumnRenamed(DEMAND, PREPARED_DEMAND), KEYS
    )
