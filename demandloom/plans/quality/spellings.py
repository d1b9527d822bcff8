"""Detect and normalize key spelling variants, which split a series or match the wrong price."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    min_by,
    pandas_udf,
    struct,
)
from pyspark.sql.types import StringType

from demandloom.functions.parsing import null_if_missing
from demandloom.operators.joins import lookup_join
from demandloom.schema import KEYS
from demandloom.sources.scratch import stage
from demandloom.sources.tables import read_feed


def find_spelling_variants(feed_df: DataFrame) -> DataFrame:
    """Return spellings that share a normalized (``folded``) form, with the ``preferred`` spelling.

    Normalization trims spaces, lowercases and applies Unicode NFC. The most frequent spelling is
    preferred, with ties broken by ascending code point order.
    """
    group_keys = ["column_name", "folded"]
    spellings_df = stage(
        feed_df.unpivot([], list(KEYS), "column_name", "spelling")
        .filter(null_if_missing("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("n_lines"))
        .select(
            "column_name",
            "spelling",
            _normalize_spellings("spelling").alias("folded"),
            "n_lines",
        )
    )
    preferred = min_by("spelling", struct(-col("n_lines"), "spelling")).alias(
        "preferred"
    )
    variant_groups_df = (
        spellings_df.groupBy(*group_keys)
        .agg(preferred, count("*").alias("n"))
        .filter("n > 1")
    )
    return spellings_df.join(variant_groups_df, group_keys).select(
        *spellings_df.columns, "preferred"
    )


def normalize_key_spellings(feed_df: DataFrame) -> DataFrame:
    """Replace both keys with their preferred spelling and flag changes in ``is_respelled``."""
    variants_df = stage(find_spelling_variants(feed_df).filter("spelling != preferred"))
    feed_df = feed_df.withColumn("is_respelled", lit(False))
    for key in KEYS:
        mapping_df = variants_df.filter(col("column_name") == key)
        mapping_df = mapping_df.select(col("spelling").alias(key), "preferred")
        updates = {
            key: coalesce("preferred", key),
            "is_respelled": col("is_respelled") | isnotnull("preferred"),
        }
        feed_df = (
            lookup_join(feed_df, mapping_df, [key])
            .withColumns(updates)
            .drop("preferred")
        )
    return feed_df


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's region and service names that have more than one spelling."""
    return find_spelling_variants(read_feed(spark, data_dir))


def unify_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw feed's key spellings to merge split series before cleaning."""
    return normalize_key_spellings(read_feed(spark, data_dir))


@pandas_udf(StringType())
def _normalize_spellings(spellings: pd.Series) -> pd.Series:
    """Trim spaces, lowercase and apply Unicode NFC.

    Uses a UDF because Spark has no Unicode normalization. Each distinct spelling is processed once.
    """
    return spellings.str.strip(" ").str.lower().str.normalize("NFC")
