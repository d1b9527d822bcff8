"""One-step-ahead demand forecasting from the preceding rows of each series."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lag,
    lit,
    sort_array,
    weekday,
    when,
)

from demandloom.functions.values import clamp, sorted_quantile
from demandloom.operators.daily import get_latest_per_day
from demandloom.operators.joins import lookup_join
from demandloom.operators.windows import with_series_window
from demandloom.plans.forecasting.blend import LogLinearBlend
from demandloom.plans.forecasting.seasonal import by_weekday, with_weekday_factor
from demandloom.plans.preparation.cleaning import clean
from demandloom.plans.preparation.featurize import featurize
from demandloom.schema import DATE, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_feed
from demandloom.spec import FEED_SERIES

_PREDICTOR_COLUMNS = ("previous", "second_previous", "same_day")
LEVEL_ROWS = 7

# Lagged predictors are clamped to within this fraction of the base estimate.
_MAX_DEVIATION = 0.25


@dataclass(frozen=True)
class OneStepModel:
    """One-step-ahead model with per-series weekday ``factors`` and a global ``blend``.

    The base estimate is the median of the previous seven rows, rescaled to the target weekday. The
    blend adjusts it towards the last two rows and any earlier record for the same date.
    """

    factors: DataFrame
    blend: LogLinearBlend

    @classmethod
    def fit(cls, train_df: DataFrame, by_series: bool = False) -> OneStepModel:
        """Fit on cleaned rows. Set ``by_series`` to preserve existing partitioning by series."""
        daily_df = with_weekday_factor(
            get_latest_per_day(train_df, [DEMAND], sequence="line_id")
        )
        factors_df = stage(
            daily_df.groupBy(*KEYS).agg(by_weekday("factor", lit(1.0)).alias("factors"))
        )
        estimates_df = _with_estimates(train_df, factors_df, by_series)
        return cls(
            factors_df,
            LogLinearBlend.fit(estimates_df, DEMAND, "base", _PREDICTOR_COLUMNS),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> OneStepModel:
        """Load a model written by ``save``."""
        factors_df = StoredTable(spark, f"{folder}/factors").read()
        return cls(factors_df, LogLinearBlend.load(spark, f"{folder}/blend"))

    def save(self, folder: str) -> None:
        """Write the ``factors`` and ``blend`` tables."""
        spark = self.factors.sparkSession
        StoredTable(spark, f"{folder}/factors").replace(self.factors)
        self.blend.save(spark, f"{folder}/blend")

    def predict(self, df: DataFrame, by_series: bool = False) -> DataFrame:
        """Add ``predicted_demand`` for rows following an observed demand, even in unseen series."""
        estimates_df = _with_estimates(df, self.factors, by_series)
        prediction = self.blend.estimate("base").alias("predicted_demand")
        return estimates_df.select(*df.columns, prediction)


@scratch_scope()
def predict_test_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ``model`` on the feed's train split, then score the complete test rows.

    Writes ``predictions``, and the MAE of the model and the ``lag_1`` baseline as ``test_error``.
    """
    output = resolve_output_folder(spark, output, "predict_test_demand")
    output_cols = ["line_id", *KEYS, DATE, DEMAND, "lag_1"]
    features_df = featurize(clean(read_feed(spark, data_dir)))
    features_df = stage(features_df.select(*output_cols, "is_complete", "split"))
    OneStepModel.fit(features_df.filter("split = 'train'")).save(f"{output}/model")
    scored_df = OneStepModel.load(spark, f"{output}/model").predict(features_df)
    predictions_df = StoredTable(spark, f"{output}/predictions").replace(
        scored_df.filter("split = 'test' AND is_complete").select(
            *output_cols, "predicted_demand"
        )
    )
    StoredTable(spark, f"{output}/test_error").replace(
        predictions_df.agg(
            count("*").alias("n_rows"),
            avg(F.abs(col(DEMAND) - col("predicted_demand"))).alias("model_mae"),
            avg(F.abs(col(DEMAND) - col("lag_1"))).alias("lag_1_mae"),
        )
    )
    return predictions_df


def _with_estimates(df: DataFrame, factors_df: DataFrame, by_series: bool) -> DataFrame:
    factor = coalesce(get("factors", weekday(DATE)), lit(1.0))
    df = lookup_join(df, factors_df, KEYS, reused=not by_series).withColumn(
        "factor", factor
    )
    adjusted = col(DEMAND) / col("factor")

    def build_lag_features(window: WindowSpec) -> dict:
        is_restated = lag(DATE).over(window) == col(DATE)
        recent_values = collect_list(adjusted).over(window.rowsBetween(-LEVEL_ROWS, -1))
        return {
            "recent": sort_array(recent_values),
            "previous": lag(adjusted).over(window),
            "second_previous": lag(adjusted, 2).over(window),
            "same_day": when(is_restated, lag(adjusted).over(window)),
        }

    base = col("base")
    lower_bound = base * (1 - _MAX_DEVIATION)
    upper_bound = base * (1 + _MAX_DEVIATION)
    return (
        with_series_window(
            df.drop("factors"), FEED_SERIES, LEVEL_ROWS, build_lag_features
        )
        .withColumn("base", sorted_quantile(col("recent"), 0.5) * col("factor"))
        .withColumns(
            {
                name: clamp(col(name) * col("factor"), lower_bound, upper_bound)
                for name in _PREDICTOR_COLUMNS
            }
        )
    )
