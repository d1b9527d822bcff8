"""Merge-on-read patches: per-key upserts and deletes that are applied when a table is read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import BooleanType, LongType, StructType


def patch_schema(table_schema: StructType) -> StructType:
    """Return the table schema extended with the patch metadata columns."""
    return (
        StructType(list(table_schema))
        .add("_is_row", BooleanType())
        .add("_patch", LongType())
    )


def build_patch(
    changed_keys_df: DataFrame,
    upserts_df: DataFrame,
    keys: Sequence[str],
    patch_number: int,
) -> DataFrame:
    """Build a patch with the new rows of each changed key, or a tombstone if it has none."""
    flagged_df = upserts_df.withColumn("_is_row", lit(True))
    patch_df = (
        changed_keys_df.select(*keys).distinct().join(flagged_df, list(keys), "left")
    )
    return patch_df.withColumn("_patch", lit(patch_number).cast("long"))


def apply_patches(
    base_df: DataFrame, patches_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's rows from its highest-numbered patch, or from ``base_df`` if unpatched."""
    patch_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("_patch")))
    latest_df = patches_df.withColumn("_patch", patch_rank).filter(
        "_patch = 1 AND _is_row"
    )
    unpatched_df = base_df.join(patches_df, list(keys), "left_anti")
    return latest_df.select(*base_df.columns).unionByName(unpatched_df)
