"""Detect duplicate and conflicting lines in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, xxhash64

from demandloom.operators.cleaning import drop_missing
from demandloom.operators.feed import (
    JUNK_COLUMNS,
    RAW,
    parse_fields_for_dedup,
    series_lines,
)
from demandloom.operators.joins import lookup_join
from demandloom.schema import DATE, DAY, DEMAND, FIELDS, KEYS, NUMERIC_COLUMNS
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_feed


def trace_duplicates(feed_df: DataFrame) -> DataFrame:
    """Return each line removed by deduplication, with its ``kept_line_id`` and ``group_size``.

    ``same_text`` distinguishes verbatim duplicates from those that only match after parsing.
    """
    # Prefilter by content hash so that only the few candidate duplicates are compared in full.
    hashes_df = stage(
        _parse_line_contents(feed_df).select(
            "line_id", xxhash64("content").alias("hash")
        )
    )
    duplicate_hashes_df = stage(
        hashes_df.groupBy("hash").count().filter(col("count") > 1)
    )
    candidate_ids_df = stage(
        lookup_join(hashes_df, duplicate_hashes_df, ["hash"], "left_semi").select(
            "line_id"
        )
    )
    candidates_df = stage(
        _parse_line_contents(
            lookup_join(feed_df, candidate_ids_df, ["line_id"], "left_semi")
        )
    )
    duplicate_groups_df = (
        candidates_df.groupBy("content")
        .agg(F.min("line_id").alias("line_id"), count("*").alias("group_size"))
        .filter(col("group_size") > 1)
        .join(candidates_df.select("line_id", RAW), "line_id")
        .withColumnsRenamed({"line_id": "kept_line_id", RAW: "kept_text"})
    )
    same_text = (col(RAW) == col("kept_text")).alias("same_text")
    return (
        lookup_join(candidates_df, stage(duplicate_groups_df), ["content"], "inner")
        .filter(col("line_id") != col("kept_line_id"))
        .select("line_id", "kept_line_id", "group_size", same_text)
    )


def find_conflicts(feed_df: DataFrame) -> DataFrame:
    """Find series days with conflicting numeric values and summarize how their demand differs."""
    versions_df = (
        series_lines(feed_df)
        .groupBy(*KEYS, DAY, *NUMERIC_COLUMNS)
        .agg(
            count("*").alias("n_lines"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )
    daily_df = versions_df.groupBy(*KEYS, DAY).agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_versions"),
        F.max("last_line_id").alias("last_line_id"),
        min_by(DEMAND, "first_line_id").alias("first_demand"),
        max_by(DEMAND, "last_line_id").alias("last_demand"),
        F.min(DEMAND).alias("min_demand"),
        F.max(DEMAND).alias("max_demand"),
    )
    return daily_df.filter(col("n_versions") > 1)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed line removed by deduplication to the retained line."""
    return trace_duplicates(read_feed(spark, data_dir))


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with conflicting lines, which survive deduplication and shift the lag features."""
    return find_conflicts(read_feed(spark, data_dir))


def _parse_line_contents(feed_df: DataFrame) -> DataFrame:
    parsed_df = drop_missing(parse_fields_for_dedup(feed_df), [DATE])
    return parsed_df.select(
        "line_id", struct(*FIELDS, *JUNK_COLUMNS).alias("content"), RAW
    )
