"""Run cleaning, auditing and feature engineering as a single resumable job."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from demandloom.concurrency import run_concurrently
from demandloom.plans.preparation.audit import save_audit
from demandloom.plans.preparation.cleaning import clean_csv, get_cleaned_table
from demandloom.plans.preparation.featurize import FEATURE_TABLES, save_features
from demandloom.sources.csv_files import fingerprint_folder
from demandloom.sources.replay import replay_feed_as_csv
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.store import StoredTable
from demandloom.spec import DEFAULT_RULES, EXPORT_RULES, CleaningRules

log = logging.getLogger(__name__)


@scratch_scope()
def prepare(
    spark: SparkSession,
    raw_folder: str,
    output: str,
    rules: CleaningRules = EXPORT_RULES,
) -> DataFrame:
    """Write ``cleaned``, ``audit``, ``train``, ``test`` and ``final``, and return ``final``.

    Each table is published atomically and tagged with the input fingerprint and rules. Steps whose
    tables already have the current tag are skipped, so an interrupted run resumes where it left
    off. Changing the files or rules triggers a full rerun.

    Raises:
        ValueError: If the files are missing any of the eleven fields or contain an unclosed
            quote. Raised before anything is written.
    """
    tag = f"{fingerprint_folder(spark, raw_folder)} {rules!r}"
    if get_cleaned_table(spark, output).has_tag(tag):
        log.info("Resuming from the cleaned table in %s", output)
    else:
        clean_csv(spark, raw_folder, output, rules, tag)
    pending_steps = [
        step
        for step, tables in ((save_audit, ["audit"]), (save_features, FEATURE_TABLES))
        if not all(
            StoredTable(spark, f"{output}/{name}").has_tag(tag) for name in tables
        )
    ]
    if pending_steps:
        cleaned_df = stage(get_cleaned_table(spark, output).read())
        run_concurrently(
            spark, *[partial(step, cleaned_df, output, tag) for step in pending_steps]
        )
    return StoredTable(spark, f"{output}/final").read()


def prepare_demand_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the preparation pipeline on the raw CSV feed and return the complete rows (``final``)."""
    output = resolve_output_folder(spark, output, "prepare_demand_end_to_end")
    return prepare(
        spark, replay_feed_as_csv(spark, data_dir, output), output, DEFAULT_RULES
    )
