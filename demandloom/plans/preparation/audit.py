"""Audit a cleaned table: its shape, missing values, time gaps and distributions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from demandloom.operators.continuity import summarize_continuity, find_series_with_gaps
from demandloom.operators.profiling import describe, null_counts, shape
from demandloom.plans.preparation.cleaning import clean_and_reload
from demandloom.schema import CAPACITY, DEMAND, KEYS
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.sizes import propagate_row_bound
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_feed, read_history
from demandloom.spec import SeriesSpec

_FINDING_KEYS = ("column_name", *KEYS)


def audit(cleaned: DataFrame) -> DataFrame:
    """Return one row per finding, with its ``metric``, column or series, and ``metric_value``.

    Findings are informational; gaps never fail the job. Undefined statistics still produce a row.
    """
    df = propagate_row_bound(cleaned, cleaned.drop("line_id"))
    stats_df = describe(df, [DEMAND, CAPACITY])
    gaps_df = stage(find_series_with_gaps(df, SeriesSpec()))
    reports = [
        shape(df),
        null_counts(df),
        stats_df.drop("n_null").withColumnRenamed("n", "count"),
        gaps_df.withColumn("has_gap", lit(1)),
        summarize_continuity(gaps_df),
    ]
    return reduce(DataFrame.unionByName, map(_unpivot_findings, reports))


def save_audit(cleaned: DataFrame, output: str, tag: str | None = None) -> DataFrame:
    """Write the findings to the ``audit`` table and return them."""
    return StoredTable(cleaned.sparkSession, f"{output}/audit").replace(
        audit(cleaned), tag
    )


@scratch_scope()
def audit_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean and save the feed, then audit the data as read back from CSV."""
    output = resolve_output_folder(spark, output, "audit_demand")
    return save_audit(clean_and_reload(read_feed(spark, data_dir), output), output)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the uncleaned history to assess how much cleaning it needs."""
    return audit(read_history(spark, data_dir).drop("record_id"))


def _unpivot_findings(report: DataFrame) -> DataFrame:
    key_exprs = [
        name if name in report.columns else f"string(NULL) AS {name}"
        for name in _FINDING_KEYS
    ]
    metrics = [name for name in report.columns if name not in _FINDING_KEYS]
    return (
        report.selectExpr(
            *key_exprs, *[f"double({name}) AS {name}" for name in metrics]
        )
        .unpivot(list(_FINDING_KEYS), metrics, "metric", "metric_value")
        .select("metric", *_FINDING_KEYS, "metric_value")
    )
