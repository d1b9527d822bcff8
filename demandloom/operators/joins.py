"""Skew-aware lookup joins, where a single join key may account for most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, pmod, sequence

from demandloom.functions.parsing import quoted
from demandloom.functions.values import all_not_null
from demandloom.operators.skew import (
    broadcast_join,
    find_skewed_groups,
    get_max_task_rows,
)
from demandloom.sources.scratch import stage
from demandloom.sources.sizes import estimate_size_bytes, get_row_bound

MAX_BROADCAST_BYTES = 32 * 2**20

_SALT = "_salt"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    reused: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, preserving column order.

    The lookup may grow with the data, so it is broadcast only if both its row count and byte size
    are within limits. Otherwise both sides are shuffled: skewed keys are salted across several
    tasks, and only the lookup rows for those keys are replicated.

    Args:
        df: The large side. The salt is a hash of the row, so rows should not all be identical.
        lookup_df: The side with few rows per key. It is read twice, so it should be materialized.
        keys: The join keys, present on both sides. Null keys never match.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        where: An additional join condition.
        reused: Whether the result is read more than once, and so worth staging after a shuffle.
    """
    if _can_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), keys, how, where)
    joined_df = _salted_join(df, lookup_df, keys, how, where)
    return stage(joined_df) if reused else joined_df


def fill_from_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls from the columns of the same name in ``lookup_df``.

    The lookup must be materialized and unique per key. If it is too large to broadcast, only the
    rows with missing values are shuffled.
    """
    fill_aliases = {
        name: f"_fill_{name}" for name in lookup_df.columns if name not in keys
    }
    use_broadcast, lookup_df = _can_broadcast(lookup_df), lookup_df.withColumnsRenamed(
        fill_aliases
    )
    if use_broadcast:
        joined_df = _join(df, broadcast(lookup_df), keys)
    else:
        is_complete = all_not_null(fill_aliases)
        incomplete_df = stage(_salted_join(df.filter(~is_complete), lookup_df, keys))
        null_fills = dict.fromkeys(fill_aliases.values(), lit(None))
        joined_df = incomplete_df.unionByName(
            df.filter(is_complete).withColumns(null_fills)
        )
    filled_columns = {
        name: coalesce(name, alias) for name, alias in fill_aliases.items()
    }
    return joined_df.withColumns(filled_columns).drop(*fill_aliases.values())


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Evaluate the per-group aggregates once and add their columns to each group's rows."""
    if keys:
        return lookup_join(df, stage(aggregates_df), keys)
    return df.withColumns(collect_as_literals(aggregates_df))


def collect_as_literals(single_row_df: DataFrame) -> dict[str, Column]:
    """Collect the numeric or string values of a global aggregate as typed literals."""
    row = single_row_df.first()
    return {
        name: lit(row[name]).cast(data_type) for name, data_type in single_row_df.dtypes
    }


def _can_broadcast(lookup_df: DataFrame) -> bool:
    within_byte_limit = estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES
    return within_byte_limit and get_row_bound(lookup_df) <= get_max_task_rows(
        lookup_df.sparkSession
    )


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    hot_keys_df = find_skewed_groups(df, keys)
    if hot_keys_df is None:
        return _join(df, lookup_df, keys, how, where)
    n_slices = coalesce("_n_slices", lit(1))
    salt = pmod(F.hash(*map(quoted, df.columns)), n_slices)
    all_salts = explode(sequence(lit(0), n_slices - 1))
    df = broadcast_join(df, hot_keys_df, keys).withColumn(_SALT, salt).drop("_n_slices")
    lookup_df = (
        broadcast_join(lookup_df, hot_keys_df, keys)
        .withColumn(_SALT, all_salts)
        .drop("_n_slices")
    )
    return _join(df, lookup_df, [*keys, _SALT], how, where).drop(_SALT)


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    aliases = {key: f"_lookup_key_{i}" for i, key in enumerate(keys)}
    condition = [col(key) == col(alias) for key, alias in aliases.items()]
    if where is not None:
        condition.append(where)
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
