"""Find series with similar demand movements using locality-sensitive hashing (LSH).

Each series is encoded as a bit-packed vector of the signs of its daily week-on-week changes. To
avoid an all-pairs comparison, vectors are hashed with random hyperplanes (Charikar, 2002). Only
vectors that collide in a band are compared, exactly, with one matrix product per bucket. There are
no false positives, and enough bands are used to make false negatives rare. Matrix products are
cheap relative to shuffles, so large buckets and few bands are preferred.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_entries,
    pandas_udf,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from demandloom.operators.daily import daily_demand, lag_days
from demandloom.operators.joins import lookup_join
from demandloom.schema import DAY, DEMAND, KEYS
from demandloom.sources.scratch import stage
from demandloom.sources.sizes import get_row_bound
from demandloom.sources.tables import read_history

# Target number of unrelated patterns per bucket; bits per band grow with the series count.
_PATTERNS_PER_BUCKET = 1_500
_MIN_BAND_BITS = 3
# Limits how many times each series is replicated per shuffle, regardless of the total band count.
_BANDS_PER_PASS = 32

_PAIR_KEYS = [f"{key}_{side}" for side in "ab" for key in KEYS]


def find_similar_series(
    daily_df: DataFrame,
    threshold: float = 0.5,
    min_moves: int = 28,
    false_negative_rate: float = 0.01,
    tile_size: int = 2_000,
) -> DataFrame:
    """Return series pairs whose sign vectors have a cosine ``similarity`` of at least ``threshold``.

    Args:
        daily_df: Daily demand.
        threshold: Minimum similarity, strictly between 0 and 1.
        min_moves: Minimum number of days with a week-on-week change for a series to be included.
        false_negative_rate: Probability of missing a pair exactly at the threshold. It drops
            quickly at higher similarities.
        tile_size: Larger buckets are split into tiles of this many patterns and compared in
            separate tasks.
    """
    patterns_df, n_days = _encode_movement_patterns(daily_df, min_moves)
    band_bits = max(
        _MIN_BAND_BITS,
        (get_row_bound(patterns_df) // _PATTERNS_PER_BUCKET).bit_length(),
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** band_bits
    n_bands = math.ceil(math.log(false_negative_rate) / math.log1p(-collision_prob))

    def unpack_signs(moved: pd.Series, rose: pd.Series) -> np.ndarray:
        has_changed, has_increased = (
            np.unpackbits(np.stack(words).view(np.uint8), axis=1)
            for words in (moved, rose)
        )
        return 2 * has_increased.astype(np.float32) - has_changed

    def hash_band(band: int, signs: np.ndarray) -> np.ndarray:
        # Integer hyperplanes keep the dot products exact, so hashing is deterministic across tasks.
        planes = np.random.default_rng(band).standard_normal(
            (n_days, band_bits), np.float32
        )
        return (signs @ np.rint(256 * planes) > 0) @ (
            1 << np.arange(band_bits)
        ) | band << band_bits

    def match_tile(key: tuple, tile: pd.DataFrame) -> pd.DataFrame:
        bucket, left_part, right_part = key
        tile = tile.sort_values(list(KEYS))
        signs = unpack_signs(tile["moved"], tile["rose"])
        n_moves = tile["n_moves"].to_numpy()
        left, right = (
            np.flatnonzero(tile["part"] == part) for part in (left_part, right_part)
        )
        cosines = (
            signs[left]
            @ signs[right].T
            / np.sqrt(np.outer(n_moves[left], n_moves[right]))
        )
        is_match = cosines >= threshold
        rows, columns = np.nonzero(
            np.triu(is_match, 1) if left_part == right_part else is_match
        )
        pairs = np.sort([left[rows], right[columns]], axis=0)
        cosines = cosines[rows, columns]
        # Emit each pair only from the first band it collides in, to avoid deduplicating later.
        for band in range(bucket >> band_bits):
            if len(cosines):
                matched, inverse = np.unique(pairs, return_inverse=True)
                is_new = np.not_equal(
                    *hash_band(band, signs[matched])[inverse].reshape(2, -1)
                )
                pairs, cosines = pairs[:, is_new], cosines[is_new]
        pair_keys = np.hstack(tile[list(KEYS)].to_numpy()[pairs])
        return pd.DataFrame(pair_keys, columns=_PAIR_KEYS).assign(similarity=cosines)

    def match_bands(bands: range) -> DataFrame:
        @pandas_udf("array<long>")
        def assign_buckets(moved: pd.Series, rose: pd.Series) -> pd.Series:
            signs = unpack_signs(moved, rose)
            return pd.Series(
                list(np.stack([hash_band(band, signs) for band in bands], axis=1))
            )

        tiles_df = _replicate_to_tiles(
            stage(patterns_df.withColumn("buckets", assign_buckets("moved", "rose"))),
            tile_size,
        )
        schema = ", ".join(
            [*[f"{name} string" for name in _PAIR_KEYS], "similarity double"]
        )
        return stage(
            tiles_df.groupBy("bucket", "first", "second").applyInPandas(
                match_tile, schema
            )
        )

    starts = range(0, n_bands, _BANDS_PER_PASS)
    match_dfs = [
        match_bands(range(n_bands)[start : start + _BANDS_PER_PASS]) for start in starts
    ]
    return reduce(DataFrame.union, match_dfs)


def similar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series pairs whose historical demand moves together, making them poor mutual backups."""
    return find_similar_series(daily_demand(read_history(spark, data_dir)))


def _encode_movement_patterns(
    daily_df: DataFrame, min_moves: int
) -> tuple[DataFrame, int]:
    """Return each series' daily ``moved`` and ``rose`` bitmaps, and the bitmap length in bits."""
    day_mask = expr(f"shiftleft(1L, unix_date({DAY}) & 63)")
    words_df = stage(
        daily_df.withColumn("change", col(DEMAND) - lag_days(DEMAND, 7))
        .filter(col("change") != 0)
        .groupBy(*KEYS, shiftright(unix_date(DAY), 6).alias("word"))
        .agg(
            bit_or(day_mask).alias("moved"),
            bit_or(when(col("change") > 0, day_mask)).alias("rose"),
        )
    )
    # Collect one word index per 64-day block that contains a change.
    word_indices = sorted(
        index for (index,) in words_df.select("word").distinct().collect()
    ) or [0]
    words_by_index = map_from_entries(
        collect_list(struct("word", struct("moved", "rose")))
    )
    dense_words = transform(
        lit(word_indices), lambda index: try_element_at("by_number", index)
    )
    bitmaps = [
        transform(dense_words[name], zeroifnull).alias(name)
        for name in ("moved", "rose")
    ]
    patterns_df = (
        words_df.groupBy(*KEYS)
        .agg(
            F.sum(bit_count("moved")).alias("n_moves"),
            words_by_index.alias("by_number"),
        )
        .filter(col("n_moves") >= min_moves)
        .select(*KEYS, "n_moves", *bitmaps)
    )
    return stage(patterns_df), 64 * len(word_indices)


def _replicate_to_tiles(hashed_df: DataFrame, tile_size: int) -> DataFrame:
    """Partition each bucket and replicate each series to every partition pair containing its own.

    Partitioning by a hash of the series keys avoids skew even when patterns are identical.
    """
    exploded_df = hashed_df.withColumn("bucket", explode("buckets")).drop("buckets")
    n_parts = ceil(count("*") / tile_size).cast("int").alias("n_parts")
    large_buckets_df = stage(
        exploded_df.groupBy("bucket").agg(n_parts).filter("n_parts > 1")
    )
    return (
        lookup_join(exploded_df, large_buckets_df, ["bucket"])
        .fillna(1, ["n_parts"])
        .withColumn("part", pmod(F.hash(*KEYS), "n_parts"))
        .withColumn("other", explode(sequence(lit(0), col("n_parts") - 1)))
        .withColumns(
            {"first": least("part", "other"), "second": greatest("part", "other")}
        )
        .drop("n_parts", "other")
    )
