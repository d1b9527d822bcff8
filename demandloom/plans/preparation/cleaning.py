"""Clean raw lines: drop invalid dates, deduplicate, impute missing values, and cap outliers.

Step order matters. Capacity and cost are derived from demand after imputation but before capping,
and the IQR bounds are computed with the imputed values included.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, isnull, when

from demandloom.concurrency import run_concurrently
from demandloom.functions.parsing import DATE_FORMATS, ISO_FORMAT, quoted
from demandloom.operators.cleaning import (
    cap_outliers,
    cast_columns,
    clamp_to_iqr_bounds,
    clip,
    deduplicate,
    drop_missing,
    fill_from_prices,
    fill_from_ratio,
    fill_group_median,
    parse_time_with_inferred_format,
    replace_above,
)
from demandloom.operators.feed import (
    JUNK_COLUMNS,
    RAW,
    parse_fields_for_dedup,
    junk,
    parse_fields,
)
from demandloom.operators.ordering import sort_series
from demandloom.operators.quantiles import QUARTILES, with_quantiles
from demandloom.schema import (
    AVAILABILITY,
    CAPACITY,
    COST,
    DATE,
    DEMAND,
    FIELDS,
    KEYS,
    NUMERIC_COLUMNS,
)
from demandloom.sources.csv_files import CsvTable, first_lines, read_feed_csv
from demandloom.sources.folders import Folder
from demandloom.sources.replay import replay_feed_as_csv
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.sizes import (
    adds_no_rows,
    propagate_row_bound,
    compute_global_aggregates,
)
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_feed, read_history
from demandloom.spec import DEFAULT_RULES, FEED_SERIES, INFERRED_LAYOUT, CleaningRules

log = logging.getLogger(__name__)

CAPPED_COLUMNS = (DEMAND, CAPACITY)

_LINE_COUNT_COLUMN = "_n_lines"
# If the first date has a time component, later dates with a different precision must still parse.
_CANDIDATE_DATE_LAYOUTS = (
    *[name for name in DATE_FORMATS if name != "ymd_time"],
    ISO_FORMAT,
)


@dataclass(frozen=True)
class CleaningReport:
    """Statistics before and after cleaning. Column counts exclude line id and arrival time."""

    raw_rows: int
    raw_columns: int
    first_lines: list[dict]
    undated_rows: int
    cleaned_rows: int
    cleaned_columns: int
    cleaned_nulls: dict[str, int]
    cleaned_folder: str
    obsolete_folders: list[str]


def deduplicate_lines(
    df: DataFrame, rules: CleaningRules = DEFAULT_RULES, line_id: str = "line_id"
) -> DataFrame:
    """Parse lines, drop those without a valid date, and deduplicate, keeping the first occurrence.

    Lines are compared by parsed value, so ``10`` equals ``10.0``, on all columns except the id and
    arrival time. Lines for the same day with different values are all kept.
    """
    return _drop_undated_lines(_deduplicate_with_counts(df, rules, line_id))


@adds_no_rows
def repair_measures(rows: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Impute missing capacity and cost from demand, and correct out-of-range availability."""
    floor = rules.availability_floor
    ceiling = rules.availability_ceiling
    return (
        rows.transform(fill_from_ratio, CAPACITY, DEMAND, rules.capacity_ratio)
        .transform(fill_from_prices, COST, DEMAND, "service_type", rules)
        .withColumn(COST, when(isnull(f"{COST}_junk"), col(COST)))
        .transform(replace_above, AVAILABILITY, ceiling, rules.availability_replacement)
        .transform(clip, AVAILABILITY, floor, ceiling)
        .drop(*JUNK_COLUMNS)
    )


def impute_lines(
    deduped_df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Impute missing demand with series medians, then repair the other measures.

    Expects staged, deduplicated lines.
    """
    keys = [*scope, *KEYS]
    imputed_df = fill_group_median(
        deduped_df, [DEMAND], keys, rules.erase_unkeyed_demand
    )
    return repair_measures(imputed_df, rules)


def clean(
    df: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    line_id: str = "line_id",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Apply all cleaning steps, without reading source files or writing output tables.

    Args:
        df: Lines with the eleven feed fields, raw or typed. Extra columns pass through.
        rules: Business constants used for cleaning.
        line_id: Column that defines the line order, if present.
        scope: Grouping columns for independent inputs, each with its own medians and IQR bounds.
    """
    return _impute_and_cap(
        stage(_deduplicate_with_counts(df, rules, line_id, scope)), rules, scope
    )


def get_cleaned_table(spark: SparkSession, output: str) -> CsvTable:
    """Return the ``cleaned`` CSV table in the output folder."""
    return CsvTable(spark, f"{output}/cleaned")


def save_cleaned(
    cleaned_df: DataFrame, output: str, tag: str | None = None
) -> DataFrame:
    """Write cleaned rows sorted by series and date, and return them as read back."""
    table = get_cleaned_table(cleaned_df.sparkSession, output)
    return table.replace(sort_series(cleaned_df, FEED_SERIES), tag)


def clean_and_reload(df: DataFrame, output: str) -> DataFrame:
    """Clean lines, write the ``cleaned`` table, and stage the data read back from CSV."""
    with scratch_scope():
        saved_df = save_cleaned(clean(df), output)
    return stage(saved_df)


@scratch_scope()
def clean_csv(
    spark: SparkSession,
    raw_folder: str,
    output: str,
    rules: CleaningRules = DEFAULT_RULES,
    tag: str | None = None,
) -> CleaningReport:
    """Clean a folder of raw CSV files into the ``cleaned`` table and write a report to ``reports``.

    Logs a warning if lines are dropped for invalid dates, as the date format may be misconfigured.
    """
    raw_df = read_feed_csv(spark, raw_folder).drop("received_at")
    deduped_df, preview_lines = run_concurrently(
        spark,
        lambda: stage(_deduplicate_with_counts(raw_df, rules)),
        lambda: first_lines(spark, raw_folder),
    )
    raw_rows, undated_rows = compute_global_aggregates(
        deduped_df,
        f"nvl(sum({_LINE_COUNT_COLUMN}), 0)",
        f"nvl(sum(if({DATE} IS NULL, {_LINE_COUNT_COLUMN}, 0)), 0)",
    )
    cleaned_df = _impute_and_cap(deduped_df, rules)
    columns = cleaned_df.drop("line_id").columns
    counts_df = cleaned_df.agg(count("*"), *[count(quoted(name)) for name in columns])
    (cleaned_rows, *non_null_counts), _ = run_concurrently(
        spark, counts_df.first, lambda: save_cleaned(cleaned_df, output, tag)
    )
    table = get_cleaned_table(spark, output)
    report = CleaningReport(
        raw_rows=raw_rows,
        raw_columns=len(raw_df.columns) - 1,
        first_lines=preview_lines,
        undated_rows=undated_rows,
        cleaned_rows=cleaned_rows,
        cleaned_columns=len(columns),
        cleaned_nulls={
            name: cleaned_rows - n for name, n in zip(columns, non_null_counts)
        },
        cleaned_folder=table.folders()[0],
        obsolete_folders=table.obsolete_folders(),
    )
    report_json = json.dumps(asdict(report), indent=2)
    name = f"cleaning-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}.json"
    Folder(spark, f"{output}/reports").create_text(name, report_json)
    log.info("Cleaned %s: %s", raw_folder, report_json)
    if undated_rows:
        message = "Dropped %d of %d lines that have no date in the layout %s"
        log.warning(message, undated_rows, raw_rows, rules.date_layout)
    return report


def type_feed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every feed line into typed fields and count the unparseable ones in ``n_junk``."""
    n_malformed = sum(
        junk(name).isNotNull().cast("int") for name in (DATE, *NUMERIC_COLUMNS)
    )
    parsed_df = parse_fields(read_feed(spark, data_dir))
    return parsed_df.select("line_id", *FIELDS, n_malformed.alias("n_junk"))


def clean_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the feed's raw CSV files into a sorted CSV table and return it."""
    output = resolve_output_folder(spark, output, "clean_demand")
    clean_csv(spark, replay_feed_as_csv(spark, data_dir, output), output)
    return get_cleaned_table(spark, output).read()


def clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed's cleaning rules to the history, which is stored uncleaned."""
    return clean(read_history(spark, data_dir), line_id="record_id")


@scratch_scope()
def approx_clean_demand(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the feed using IQR bounds from single-pass approximate quartiles.

    The quartiles are included in every row. Deduplication, medians and imputation remain exact.
    Writes the ``cleaned_approx`` Parquet table.
    """
    imputed_df = impute_lines(stage(deduplicate_lines(read_feed(spark, data_dir))))
    with_quartiles_df = with_quantiles(
        imputed_df, CAPPED_COLUMNS, QUARTILES, exact=False
    )
    quartile_columns = [
        get(f"{column}_quantiles", index).alias(f"{label}_{quartile}")
        for label, column in (("demand", DEMAND), ("capacity", CAPACITY))
        for index, quartile in enumerate(("q1", "q3"))
    ]
    capped_df = clamp_to_iqr_bounds(
        with_quartiles_df, CAPPED_COLUMNS, DEFAULT_RULES.fence_width
    )
    output = resolve_output_folder(spark, output, "approx_clean_demand")
    table = StoredTable(spark, f"{output}/cleaned_approx")
    return table.replace(capped_df.select("line_id", *FIELDS, *quartile_columns))


def _deduplicate_with_counts(
    df: DataFrame,
    rules: CleaningRules,
    line_id: str = "line_id",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the first occurrence and count of each distinct line, including undated lines."""
    order_column = line_id if line_id in df.columns else None
    if rules.date_layout == INFERRED_LAYOUT and dict(df.dtypes)[DATE] == "string":
        inference_order = order_column or DATE
        df = parse_time_with_inferred_format(
            df, DATE, inference_order, scope, candidates=_CANDIDATE_DATE_LAYOUTS
        )
    parsed_df = parse_fields_for_dedup(
        cast_columns(df, rules.column_types), rules.date_layout
    )
    return deduplicate(
        parsed_df.drop(RAW, "received_at"), order_column, _LINE_COUNT_COLUMN
    )


def _drop_undated_lines(df: DataFrame) -> DataFrame:
    return propagate_row_bound(df, drop_missing(df, [DATE]).drop(_LINE_COUNT_COLUMN))


def _impute_and_cap(
    df: DataFrame, rules: CleaningRules, scope: Sequence[str] = ()
) -> DataFrame:
    return cap_outliers(
        impute_lines(_drop_undated_lines(df), rules, scope),
        CAPPED_COLUMNS,
        scope,
        rules.fence_width,
    )
