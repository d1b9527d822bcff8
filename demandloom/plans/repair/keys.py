"""Infer the series keys of records with a missing region or service type.

Capacity and most covariates are stable for weeks, so their values can identify a series within a
month. Each combination of values is hashed into a match key and mapped to the series with the
majority of its records. Matching is then a lookup join, regardless of the number of series.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    trunc,
    when,
    xxhash64,
)

from demandloom.functions.values import all_not_null
from demandloom.operators.joins import lookup_join
from demandloom.schema import CAPACITY, DATE, KEYS
from demandloom.sources.scratch import resolve_output_folder, scratch_scope, stage
from demandloom.sources.store import StoredTable
from demandloom.sources.tables import read_history

# Day of the month on which each key is masked, as a holdout for measuring inference accuracy.
HOLDOUT_DAY_BY_KEY = dict(zip(KEYS, (10, 20)))

_STABLE_COLUMNS = (CAPACITY, "customer_growth_rate", "industry_mix_index")
# Pairs tolerate a missing value. Larger column sets are more selective and get a higher weight.
_MATCH_COLUMN_SETS = (
    *combinations(_STABLE_COLUMNS, 2),
    _STABLE_COLUMNS,
    (*_STABLE_COLUMNS, "gdp_growth"),
)


def infer_series_keys(records_df: DataFrame) -> DataFrame:
    """Return each ``record_id`` with a null key and its inferred ``series`` (null if unmatched).

    The inferred series must agree with any non-null key and win a weighted majority vote.
    """
    keys = struct(*KEYS).alias("series")
    features = struct(
        keys, trunc(DATE, "month").alias("month"), *_MATCH_COLUMN_SETS[-1]
    ).alias("traits")
    keyed_df = (
        records_df.filter(all_not_null(KEYS))
        .groupBy(features)
        .agg(count("*").alias("weight"))
    )
    # Index each series under every possible pattern of missing keys.
    null_key = lit(None).cast("string")
    partial_keys = [
        struct(
            *[
                (col("traits.series")[k] if k in present_keys else null_key).alias(k)
                for k in KEYS
            ]
        )
        for present_keys in (KEYS[:1], KEYS[1:], ())
    ]
    candidates_df = keyed_df.withColumn("view", explode(array(*partial_keys)))
    candidates_df = candidates_df.select(
        "traits.series", "weight", _explode_match_keys(col("view"))
    )
    lookup_df = stage(_weighted_majority_vote(candidates_df, "clue"))

    unkeyed_df = stage(
        records_df.filter(~all_not_null(KEYS)).select("record_id", features)
    )
    probe_df = (
        unkeyed_df.select("traits")
        .distinct()
        .select("traits", _explode_match_keys(col("traits.series")))
    )
    votes_df = lookup_join(probe_df, lookup_df, ["clue"], "inner").withColumn(
        "weight", F.pow(4, "n_values")
    )
    return lookup_join(
        unkeyed_df, stage(_weighted_majority_vote(votes_df, "traits")), ["traits"]
    ).drop("traits")


def fill_keys(records_df: DataFrame, inferred_df: DataFrame) -> DataFrame:
    """Fill null keys from inferred series that conflict with no key, and set ``keys_recovered``."""
    can_fill = ~all_not_null(KEYS) & isnotnull("series")
    for key in KEYS:
        can_fill &= isnull(key) | (col(key) == col("series")[key])
    filled_keys = {
        key: coalesce(key, when(can_fill, col("series")[key])) for key in KEYS
    }
    joined_df = lookup_join(records_df, inferred_df, ["record_id"])
    return joined_df.withColumns({**filled_keys, "keys_recovered": can_fill}).drop(
        "series"
    )


@scratch_scope()
def recover_missing_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer the history's missing keys, plus the keys masked on two holdout days per month.

    Saves and returns the inferred and actual keys as ``guesses``. Also saves the full history with
    its keys filled in as ``keyed_history``.
    """
    output = resolve_output_folder(spark, output, "recover_missing_keys")
    history_df = read_history(spark, data_dir)
    masked_keys = {
        key: when(dayofmonth(DATE) != day, col(key))
        for key, day in HOLDOUT_DAY_BY_KEY.items()
    }
    inferred_df = stage(infer_series_keys(history_df.withColumns(masked_keys)))
    StoredTable(spark, f"{output}/keyed_history").replace(
        fill_keys(history_df, inferred_df)
    )
    comparison_df = lookup_join(history_df, inferred_df, ["record_id"], "inner").select(
        "record_id",
        *[col(key).alias(f"actual_{key}") for key in KEYS],
        *[col("series")[key].alias(f"guessed_{key}") for key in KEYS],
    )
    return StoredTable(spark, f"{output}/guesses").replace(comparison_df)


def _explode_match_keys(partial_keys: Column) -> Column:
    """Explode ``traits`` into one row per non-null column set, with its hash and ``n_values``."""
    match_keys = []
    for set_index, names in enumerate(_MATCH_COLUMN_SETS):
        columns = [f"traits.{name}" for name in names]
        match_key = xxhash64(
            lit(set_index), to_json(partial_keys), "traits.month", *columns
        )
        entry = struct(match_key.alias("clue"), lit(len(names)).alias("n_values"))
        match_keys.append(when(all_not_null(columns), entry))
    return inline(array_compact(array(*match_keys)))


def _weighted_majority_vote(votes_df: DataFrame, group_key: str) -> DataFrame:
    """Return the ``series`` with over half of the total ``weight`` per ``group_key``, if any."""
    totals_df = votes_df.groupBy(group_key, "series").agg(
        F.sum("weight").alias("weight")
    )
    has_majority = (2 * F.max("weight") > F.sum("weight")).alias("is_clear")
    winners_df = totals_df.groupBy(group_key).agg(
        max_by("series", "weight").alias("series"), has_majority
    )
    return winners_df.filter("is_clear").drop("is_clear")
