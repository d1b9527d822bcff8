"""Clean multiple uploads in one job, processing each file independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from demandloom.operators.cleaning import parse_time_with_inferred_format
from demandloom.plans.preparation.cleaning import clean
from demandloom.plans.uploads.records import (
    RECORD_KEY,
    filter_well_formed_records,
    parse_uploads,
)
from demandloom.schema import DATE
from demandloom.sources.scratch import resolve_output_folder, scratch_scope
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_uploads
from demandloom.spec import DEFAULT_RULES, CleaningRules


def parse_dates_by_file(records_df: DataFrame) -> DataFrame:
    """Parse each file's dates using the format (``layout``) inferred from its first date."""
    return parse_time_with_inferred_format(
        records_df, DATE, "record_no", ["file_id"], layout_column="layout"
    )


@scratch_scope()
def clean_uploads(
    uploads: DataFrame, output: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Clean the uploads, then save and return them as ``cleaned_files``.

    Also saves each file's row count before and after cleaning as ``row_counts``.
    """
    spark = uploads.sparkSession
    records_df = parse_dates_by_file(
        filter_well_formed_records(parse_uploads(uploads))
    ).drop("layout")
    cleaned_df = StoredTable(spark, f"{output}/cleaned_files").replace(
        clean(records_df, rules, line_id="record_no", scope=["file_id"])
    )
    counts_df = uploads.select("file_id", "file_name")
    for name, df in (("n_before", records_df), ("n_after", cleaned_df)):
        per_file_df = df.groupBy("file_id").agg(count("*").alias(name))
        counts_df = counts_df.join(per_file_df, "file_id", "left")
    StoredTable(spark, f"{output}/row_counts").replace(counts_df.fillna(0))
    return cleaned_df


def parse_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed uploaded record's parsed date and its file's inferred format."""
    records_df = filter_well_formed_records(
        parse_uploads(read_uploads(spark, data_dir))
    )
    parsed_df = parse_dates_by_file(records_df.select(*RECORD_KEY, DATE))
    return parsed_df.select(*RECORD_KEY, "layout", DATE)


def clean_files_separately(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean all uploads with per-file date formats, deduplication, medians and outlier bounds."""
    output = resolve_output_folder(spark, output, "clean_files_separately")
    return clean_uploads(read_uploads(spark, data_dir), output)
