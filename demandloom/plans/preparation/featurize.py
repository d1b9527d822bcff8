"""Build model input from a cleaned table: calendar features, lags, a rolling mean and a split."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from demandloom.functions.values import all_not_null
from demandloom.operators.features import (
    add_calendar,
    add_history,
    label_split,
    compute_split_cutoff,
)
from demandloom.operators.ordering import preview, series_sort_columns
from demandloom.plans.preparation.cleaning import clean_and_reload
from demandloom.schema import DATE, DEMAND
from demandloom.sources.scratch import resolve_output_folder, stage
from demandloom.sources.store import save_tables
from demandloom.sources.tables import read_feed
from demandloom.spec import FEED_SERIES, HISTORY_SERIES, SeriesSpec

log = logging.getLogger(__name__)

HISTORY_FEATURES = ("lag_1", "lag_7", "rolling_mean_7")
FEATURE_TABLES = ("train", "test", "final", "final_preview")


def featurize(
    cleaned: DataFrame, prior_means: tuple[int, ...] = (), sequence: str | None = None
) -> DataFrame:
    """Add features, an ``is_complete`` flag and an 80/20 train/test ``split`` label to each row.

    A row is complete when both lags and the rolling mean are non-null. The split cutoff also counts
    incomplete rows. The rolling mean includes the current row's demand, and cleaning uses both
    train and test data; ``plans.features.leak_free`` avoids both sources of leakage.

    Date ties within a series are broken by the ``sequence`` column, which defaults to ``line_id``
    or ``record_id``. A table with neither is ordered by all its other columns.
    """
    features_df = add_history(
        add_calendar(cleaned, DATE),
        DEMAND,
        _resolve_series_spec(cleaned, sequence),
        lags=[1, 7],
        rolling_means=[7],
        prior_means=prior_means,
    ).withColumn("is_complete", all_not_null(HISTORY_FEATURES))
    return label_split(features_df, DATE, compute_split_cutoff(cleaned, DATE))


def save_features(
    cleaned: DataFrame, output: str, tag: str | None = None, sequence: str | None = None
) -> DataFrame:
    """Save the feature tables and return all feature rows.

    ``train`` and ``test`` include incomplete rows. ``final`` contains the complete rows from both
    splits, and ``final_preview`` contains the first five of those.
    """
    features_df = stage(featurize(cleaned, sequence=sequence))
    complete_df = features_df.filter("is_complete").drop("is_complete")
    train_df, test_df = (
        features_df.filter(col("split") == split) for split in ("train", "test")
    )
    preview_df = preview(
        complete_df,
        series_sort_columns(complete_df, _resolve_series_spec(cleaned, sequence)),
    )
    saved_tables = save_tables(
        output,
        dict(zip(FEATURE_TABLES, (train_df, test_df, complete_df, preview_df))),
        tag,
    )
    if log.isEnabledFor(logging.INFO):
        log.info(
            "First complete rows:\n%s",
            "\n".join(map(str, saved_tables["final_preview"].collect())),
        )
    return features_df


def featurize_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and save the feed, then build the feature tables from the saved CSV table."""
    output = resolve_output_folder(spark, output, "featurize_demand")
    return save_features(clean_and_reload(read_feed(spark, data_dir), output), output)


def _resolve_series_spec(cleaned: DataFrame, sequence: str | None) -> SeriesSpec:
    matching_specs = [
        spec
        for spec in (FEED_SERIES, HISTORY_SERIES)
        if spec.sequence in cleaned.columns
    ]
    return (
        matching_specs[0]
        if matching_specs and not sequence
        else SeriesSpec(sequence=sequence)
    )
