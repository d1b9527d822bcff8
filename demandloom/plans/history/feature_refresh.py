"""Incrementally refresh features for corrected series, matching the result of a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from demandloom.functions.values import all_not_null, moved
from demandloom.operators.features import add_history
from demandloom.operators.joins import lookup_join
from demandloom.plans.history.corrections import is_upsert, winning_changes
from demandloom.plans.preparation.featurize import HISTORY_FEATURES
from demandloom.schema import DATE, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, stage
from demandloom.sources.store import PatchedTable
from demandloom.sources.tables import read_corrections, read_history
from demandloom.spec import HISTORY_SERIES

_POSITION_COLUMNS = (DATE, *KEYS)
_INPUT_COLUMNS = ("record_id", *_POSITION_COLUMNS, DEMAND)
_VALUE_COLUMNS = (*_POSITION_COLUMNS, DEMAND, *HISTORY_FEATURES)


class FeatureStore:
    """Incrementally maintains the ``features`` table of per-record lags and rolling means."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.features = PatchedTable(spark, f"{output}/features", ["record_id"])

    def rebuild(self, history_df: DataFrame) -> None:
        """Compute features for the full history and overwrite the table."""
        self.features.replace(_with_features(history_df))

    def refresh(self, corrections_df: DataFrame) -> DataFrame:
        """Apply the cumulative set of corrections to the table and return the changed rows.

        ``effect`` is ``insert``, ``update`` or ``delete``. Changing a record's date or series key
        affects the features of neighbouring records at both its old and new positions.
        """
        latest_df = stage(
            winning_changes(corrections_df).select(*_INPUT_COLUMNS, "change_type")
        )
        upserts_df = latest_df.filter(is_upsert()).drop("change_type")
        before_df = stage(self._affected_rows(latest_df, upserts_df))
        unchanged_df = lookup_join(
            before_df.select(*_INPUT_COLUMNS),
            latest_df,
            ["record_id"],
            "left_anti",
            reused=True,
        )
        after_df = _with_features(unchanged_df.unionByName(upserts_df))
        changes_df = stage(_diff_features(before_df, after_df))
        new_rows_df = changes_df.filter(isnotnull("after")).select(
            "record_id", "after.*"
        )
        self.features.patch(changes_df, new_rows_df)
        return changes_df.select("record_id", "effect", "after.*")

    def _affected_rows(self, changes_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        """Return all stored rows of affected series, plus changed rows with a null series key."""
        stored_df = self.features.read()
        matched_df = stored_df.join(changes_df, "record_id", "left_semi")
        series_keys_df = (
            matched_df.select(*KEYS).union(upserts_df.select(*KEYS)).distinct()
        )
        series_rows_df = lookup_join(
            stored_df, stage(series_keys_df), KEYS, "left_semi"
        )
        return series_rows_df.unionByName(matched_df.filter(~all_not_null(KEYS)))


def refresh_corrected_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table from the history, apply corrections, and return the changed rows."""
    store = FeatureStore(
        spark, resolve_output_folder(spark, output, "refresh_corrected_features")
    )
    store.rebuild(read_history(spark, data_dir))
    return store.refresh(read_corrections(spark, data_dir))


def _with_features(df: DataFrame) -> DataFrame:
    input_df = df.select(*_INPUT_COLUMNS)
    return add_history(input_df, DEMAND, HISTORY_SERIES, lags=[1, 7], rolling_means=[7])


def _diff_features(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    has_changed = lit(False)
    for name in _VALUE_COLUMNS:
        old = col(f"before.{name}")
        new = col(f"after.{name}")
        has_changed |= (
            ~old.eqNullSafe(new) if name in _POSITION_COLUMNS else moved(old, new)
        )
    effect = when(isnull("before"), "insert").when(isnull("after"), "delete")
    return (
        before_df.select("record_id", struct(*_VALUE_COLUMNS).alias("before"))
        .join(
            after_df.select("record_id", struct(*_VALUE_COLUMNS).alias("after")),
            "record_id",
            "full",
        )
        .withColumn("effect", effect.when(has_changed, "update"))
        .filter(isnotnull("effect"))
    )
