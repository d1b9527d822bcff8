"""Validate every raw feed field and quarantine lines without a valid date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from demandloom.functions.parsing import parse_date, null_if_missing
from demandloom.functions.values import is_implausible_availability
from demandloom.operators.feed import RAW, parse_fields
from demandloom.schema import AVAILABILITY, CAPACITY, COST, DATE, DEMAND, FIELDS
from demandloom.sources.scratch import resolve_output_folder
from demandloom.sources.store import save_tables
from demandloom.sources.tables import read_feed
from demandloom.spec import DEFAULT_RULES, CleaningRules


def find_validation_errors(
    feed_df: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per line and invalid field; ``problem`` is missing, junk or out_of_range.

    ``is_rejected`` is set on all errors of a line without a valid date. No other error rejects a
    line.
    """
    out_of_range = {name: col(name) < 0 for name in (DEMAND, CAPACITY, COST)}
    out_of_range[AVAILABILITY] = is_implausible_availability(col(AVAILABILITY), rules)

    def build_field_error(name: str) -> Column:
        is_unparsed = isnull(name)
        raw_value = col(f"{RAW}.{name}")
        error = struct(is_unparsed.alias("is_unread"), raw_value.alias("raw_value"))
        return when(is_unparsed | out_of_range.get(name, False), error).alias(name)

    error_type = when(col("cell.is_unread"), _parse_failure_reason("cell", "raw_value"))
    return (
        parse_fields(feed_df, rules.date_layout)
        .select(
            "line_id",
            isnull(DATE).alias("is_rejected"),
            *map(build_field_error, FIELDS),
        )
        .unpivot(["line_id", "is_rejected"], list(FIELDS), "column_name", "cell")
        .filter(isnotnull("cell"))
        .withColumn("problem", error_type.otherwise("out_of_range"))
        .select("line_id", "column_name", "problem", "cell.raw_value", "is_rejected")
    )


def validate_lines(
    feed_df: DataFrame, output: str, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Save ``accepted``, ``quarantine``, ``problems`` and ``problem_counts``; return ``problems``.

    Lines are saved unmodified, with a ``reason`` column added to quarantined lines.
    """
    is_rejected = parse_date(col(DATE), rules.date_layout).isNull()
    reason = concat(_parse_failure_reason(DATE), lit("_date"))
    tables = {
        "accepted": feed_df.filter(~is_rejected),
        "quarantine": feed_df.filter(is_rejected).withColumn("reason", reason),
        "problems": find_validation_errors(feed_df, rules),
    }
    errors_df = save_tables(output, tables)["problems"]
    error_counts_df = errors_df.groupBy("column_name", "problem").agg(
        count("*").alias("n_lines")
    )
    save_tables(output, {"problem_counts": error_counts_df})
    return errors_df


def validate_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the feed's invalid fields and quarantine lines that cleaning drops for invalid dates."""
    return validate_lines(
        read_feed(spark, data_dir),
        resolve_output_folder(spark, output, "validate_feed"),
    )


def _parse_failure_reason(*field_path: str) -> Column:
    return when(null_if_missing(*field_path).isNull(), "missing").otherwise("junk")
