"""Quarterly retraining and champion/challenger promotion of the demand model."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lag, lit, row_number, trunc, unix_date

from demandloom.operators.cleaning import drop_missing
from demandloom.operators.daily import daily_window, kept_by_series, latest_day
from demandloom.operators.joins import fill_from_lookup
from demandloom.operators.quantiles import medians
from demandloom.plans.forecasting.one_step import LEVEL_ROWS, OneStepModel
from demandloom.plans.history.loads import DailyStore
from demandloom.schema import DATE, DAY, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.sizes import propagate_row_bound
from demandloom.sources.store import StoredTable, save_tables
from demandloom.sources.tables import read_feed, read_history

_MODEL_ROLES = ("challenger", "champion")
_DECISION_SCHEMA = pa.schema(
    {
        "first_day": pa.date32(),
        **{f"{role}_version": pa.int32() for role in _MODEL_ROLES},
        **{f"{role}_mae": pa.float64() for role in _MODEL_ROLES},
        "promoted": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of versioned one-step models, each saved in a subfolder of ``folder``.

    Training and prediction scan their input several times, so prepare it with ``kept_by_series``.
    """

    spark: SparkSession
    folder: str

    def train(self, version: int, daily_df: DataFrame) -> None:
        """Fit and save a model, along with its last training day and per-service median demand."""
        path = f"{self.folder}/version-{version}"
        OneStepModel.fit(_to_feed_lines(daily_df), by_series=True).save(path)
        metadata_df = daily_df.agg(F.max(DAY).alias("last_training_day"))
        medians_df = medians(daily_df, [DEMAND], ["service_type"])
        save_tables(path, {"training": metadata_df, "usual": medians_df})

    def predict(self, version: int, daily_df: DataFrame, output_col: str) -> DataFrame:
        """Add a saved version's forecasts. A series' first day gets its service's median, or 0."""
        path = f"{self.folder}/version-{version}"
        predictions_df = OneStepModel.load(self.spark, path).predict(
            _to_feed_lines(daily_df), by_series=True
        )
        predictions_df = predictions_df.select(
            *daily_df.columns, col("predicted_demand").alias(output_col)
        )
        medians_df = (
            StoredTable(self.spark, f"{path}/usual")
            .read()
            .withColumnRenamed(DEMAND, output_col)
        )
        filled_df = fill_from_lookup(
            predictions_df, medians_df, ["service_type"]
        ).fillna(0.0, [output_col])
        return propagate_row_bound(daily_df, filled_df)


def run_champion_challenger(
    daily_df: DataFrame, cutoff_day: date, output: str
) -> DataFrame:
    """Compare champion and challenger on the stored daily demand, by quarter after ``cutoff_day``.

    Each quarter's challenger is trained on all earlier days and becomes champion from the next
    quarter if its MAE is lower. Writes ``models``, ``forecasts``, ``decisions`` (each quarter's
    errors and outcome) and ``in_service`` (the final champion version).
    """
    with kept_by_series(daily_df) as partitioned_df:
        return _run_quarterly_trials(partitioned_df, cutoff_day, output)


def _run_quarterly_trials(
    daily_df: DataFrame, cutoff_day: date, output: str
) -> DataFrame:
    spark = daily_df.sparkSession
    champion = 1
    decisions = []
    registry = ModelRegistry(spark, f"{output}/models")
    forecasts_table = StoredTable(spark, f"{output}/forecasts")
    placeholder_cols = {f"{role}_forecast": lit(0.0) for role in _MODEL_ROLES}
    forecasts_table.replace(
        _format_trial_results(daily_df.limit(0).withColumns(placeholder_cols), 0, 0)
    )
    quarters = daily_df.filter(col(DAY) > cutoff_day).groupBy(trunc(DAY, "quarter"))
    quarters = sorted(quarters.agg(F.min(DAY), F.max(DAY)).collect())
    for challenger, (_, first_day, last_day) in enumerate(quarters, start=1):
        with scratch_scope(), kept_by_series(
            _select_period_with_lookback(daily_df, first_day, last_day)
        ) as trial_df:
            registry.train(
                challenger,
                propagate_row_bound(daily_df, daily_df.filter(col(DAY) < first_day)),
            )
            for role, version in zip(_MODEL_ROLES, (challenger, champion)):
                trial_df = registry.predict(version, trial_df, f"{role}_forecast")
            partition = first_day.isoformat()
            forecasts_table.put(
                partition,
                _format_trial_results(trial_df, challenger, champion).filter(
                    col(DAY) >= first_day
                ),
            )
        mae_exprs = [
            avg(F.abs(col(f"{role}_forecast") - col(DEMAND))) for role in _MODEL_ROLES
        ]
        maes = forecasts_table.read([partition]).agg(*mae_exprs).first()
        promoted = maes[0] < maes[1]
        decision = (first_day, challenger, champion, *maes, promoted)
        decisions.append(dict(zip(_DECISION_SCHEMA.names, decision)))
        champion = challenger if promoted else champion
    tables = {
        "decisions": spark.createDataFrame(
            pa.Table.from_pylist(decisions, _DECISION_SCHEMA)
        ),
        "in_service": spark.range(1 if quarters else 0).select(
            lit(champion).alias("version")
        ),
    }
    save_tables(output, tables)
    return forecasts_table.read()


@scratch_scope()
def retrain_and_promote_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate a retrained challenger against the champion in each quarter after the history."""
    output = resolve_output_folder(spark, output, "retrain_and_promote_models")
    history_df = read_history(spark, data_dir)
    store = DailyStore(spark, output)
    store.create(history_df)
    store.merge_load(read_feed(spark, data_dir), "feed")
    daily_df = stage(
        drop_missing(store.daily.read(), [DEMAND]).select(*KEYS, DAY, DEMAND)
    )
    return run_champion_challenger(daily_df, latest_day(history_df), output)


def _to_feed_lines(daily_df: DataFrame) -> DataFrame:
    columns = {DATE: col(DAY).cast("timestamp_ntz"), "line_id": unix_date(DAY)}
    return propagate_row_bound(daily_df, daily_df.withColumns(columns))


def _select_period_with_lookback(
    daily_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Select a period's rows, plus the ``LEVEL_ROWS`` preceding rows of each series as lookback."""
    recency_rank = row_number().over(Window.partitionBy(*KEYS).orderBy(desc(DAY)))
    preceding_df = daily_df.filter(col(DAY) < first_day).withColumn("age", recency_rank)
    lookback_df = preceding_df.filter(col("age") <= LEVEL_ROWS).drop("age")
    return daily_df.filter(col(DAY).between(first_day, last_day)).union(lookback_df)


def _format_trial_results(
    trial_df: DataFrame, challenger: int, champion: int
) -> DataFrame:
    return trial_df.select(
        *KEYS,
        DAY,
        DEMAND,
        lag(DEMAND).over(daily_window()).alias("baseline"),
        lit(challenger).alias("challenger_version"),
        "challenger_forecast",
        lit(champion).alias("champion_version"),
        "champion_forecast",
    )
