"""Build the sparse document-shingle matrix, pruned to the entries that can produce similar pairs.

Most shingles occur in only one document and contribute to no overlap. Finding them takes one shuffle
of the whole matrix, as packed cells, from row blocks to column blocks; the few shared entries are
then shuffled back to their rows. Shingles are word n-grams, identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, desc, inline, lit, shiftright

from demandloom.llm.arrays import (
    to_list_array,
    hash_to_block,
    pack_cells_by_block,
    pack_cells,
    concat_ranges,
    find_runs,
    mix_hash,
    is_run_start,
    unpack_cells,
)
from demandloom.llm.grouping import group_by_block, count_blocks, with_group_aggregates
from demandloom.llm.words import chunks, ngram_hashes, split_words
from demandloom.sources.scratch import stage

# A shingle found in this many texts of one chunk may be a hot key, too large for one task. Up to
# _MAX_COMMON_SHINGLES of those, 4 MB in total, are partitioned by document instead. Neither setting
# affects the results.
_MIN_COMMON_COUNT_PER_CHUNK = 6
_MAX_COMMON_SHINGLES = 2**18

_PROFILE_SCHEMA = "doc_id long, spread long, size long, digest binary, common array<long>, n_texts array<long>"
_CELLS_SCHEMA = "block int, cell binary"
_ROWS_SCHEMA = (
    "doc_id long, size long, copies long, home long, prefix array<long>, columns binary"
)


class IncidenceMatrix(NamedTuple):
    """Two materialized tables that describe the shingle sets of a corpus.

    Attributes:
        sets: Each ``doc_id`` with the ``size`` of its set, the number of ``copies`` that have the
            same set, and the smallest id among them, their ``representative``. Empty sets are
            never treated as duplicates.
        rows: The representatives with enough shared shingles to reach the similarity threshold.
            ``columns`` packs the column ids of those shingles, rarest first. Similar rows always
            share a column in their ``prefix``, and usually have the same ``home`` (a MinHash key).
    """

    sets: DataFrame
    rows: DataFrame


def build_incidence_matrix(
    documents: DataFrame, shingle_size: int, threshold_pct: int, entries_per_block: int
) -> IncidenceMatrix:
    """Build the matrix for a minimum similarity of ``threshold_pct``. Document ids must be unique."""
    documents = documents.select(col("doc_id").cast("long"), "text")
    profile = stage(
        documents.mapInArrow(
            lambda batches: _profile_shingle_sets(batches, shingle_size),
            _PROFILE_SCHEMA,
        )
    )
    n_entries = profile.agg(F.sum("size")).first()[0]
    n_blocks = count_blocks(documents.sparkSession, n_entries, entries_per_block)
    common_counts = _count_common_shingles(profile)
    sets = with_group_aggregates(
        profile.select("doc_id", "spread", "size", "digest"),
        ["digest", "size"],
        "doc_id",
        minima={"representative": col("doc_id")},
        sums={"copies": lit(1)},
    )
    sets = stage(sets.drop("digest"))

    def to_column_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sizes, shingles in _iter_shingle_sets(batches, shingle_size):
            ids = np.repeat(ids, sizes)
            is_common = common_counts.index.get_indexer(shingles.view(np.int64)) >= 0
            blocks = hash_to_block(
                np.where(is_common, mix_hash(ids), shingles), n_blocks
            )
            yield pack_cells_by_block(blocks, ids, shingles)

    def to_row_blocks(cells: pa.Table) -> pa.Table:
        ids, columns = _find_shared_entries(cells, common_counts)
        return pa.table(
            pack_cells_by_block(hash_to_block(mix_hash(ids), n_blocks), ids, columns)
        )

    def assemble_block(cells: pa.Table, representatives: pa.Table) -> pa.Table:
        return _assemble_rows(cells, representatives, threshold_pct)

    row_block = shiftright(col("spread") * n_blocks, 32).cast("int")
    representatives = sets.filter("doc_id = representative").withColumn(
        "block", row_block
    )
    column_blocks = group_by_block(
        documents.mapInArrow(to_column_blocks, _CELLS_SCHEMA), "block"
    )
    row_blocks = group_by_block(
        column_blocks.applyInArrow(to_row_blocks, _CELLS_SCHEMA), "block"
    )
    rows = row_blocks.cogroup(group_by_block(representatives, "block")).applyInArrow(
        assemble_block, _ROWS_SCHEMA
    )
    return IncidenceMatrix(sets, stage(rows))


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set, and the concatenated sorted hashes of each set.

    Only A to Z are lower-cased. A text with fewer than ``shingle_size`` words is a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    rows, positions = words.rows(), words.places()
    *_, shingles = ngram_hashes(words.hashes(), positions, shingle_size)
    is_complete = positions + 1 >= np.minimum(words.lengths, shingle_size)[rows]
    rows = rows[is_complete]
    shingles = shingles[is_complete]
    for start, length in zip(*find_runs(rows)):
        shingles[start : start + length].sort()
    is_first = is_run_start(rows, shingles)
    return np.bincount(rows[is_first], minlength=len(texts)), shingles[is_first]


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for chunk in chunks(batch["text"]):
            yield batch["doc_id"][chunk].to_numpy(), *shingle_sets(
                batch["text"][chunk], shingle_size
            )


def _profile_shingle_sets(
    batches: Iterator[pa.RecordBatch], shingle_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and 128-bit digest. A chunk's common shingles go in its first row."""
    for ids, sizes, shingles in _iter_shingle_sets(batches, shingle_size):
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        digest_inputs = [
            shingle_set if len(shingle_set) else doc_id
            for shingle_set, doc_id in zip(sets, ids)
        ]
        distinct, n_texts = np.unique(shingles.view(np.int64), return_counts=True)
        is_common = n_texts >= _MIN_COMMON_COUNT_PER_CHUNK
        list_lengths = (np.arange(len(ids)) == 0) * is_common.sum()
        columns = {
            "doc_id": ids,
            "spread": (mix_hash(ids) >> np.uint64(32)).astype(np.int64),
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(value.tobytes()) for value in digest_inputs
            ],
            "common": to_list_array(distinct[is_common], list_lengths),
            "n_texts": to_list_array(n_texts[is_common], list_lengths),
        }
        yield pa.record_batch(columns)


def _count_common_shingles(profile: DataFrame) -> pd.Series:
    """Return a lower bound on the document frequency of each of the most common shingles."""
    counts = profile.select(inline(arrays_zip("common", "n_texts"))).groupBy("common")
    counts = counts.agg(F.sum("n_texts").alias("n")).orderBy(desc("n"), "common")
    top = counts.limit(_MAX_COMMON_SHINGLES).toArrow()
    return pd.Series(top["n"].to_numpy(), top["common"].to_numpy())


def _find_shared_entries(
    cells: pa.Table, common_counts: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document and column ids of a block's entries whose shingle is in multiple texts.

    A column id encodes its frequency bucket, its block and its index within the block. It is the
    same for every document, and sorts rare columns first. Common shingles are assigned block 0.
    """
    (ids, shingles), _ = unpack_cells(cells["cell"].to_pylist(), 2)
    distinct, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    column_ids = (cells["block"][0].as_py() + 1) << 28 | np.cumsum(counts > 1)
    common_idx = common_counts.index.get_indexer(distinct)
    is_common = common_idx >= 0
    column_ids[is_common], counts[is_common] = (
        common_idx[is_common],
        common_counts.values[common_idx[is_common]],
    )
    column_ids |= (2 * np.log2(counts)).astype(np.int64) << 56
    is_shared = (counts > 1)[inverse]
    return ids[is_shared], column_ids[inverse[is_shared]]


def _assemble_rows(
    cells: pa.Table, representatives: pa.Table, threshold_pct: int
) -> pa.Table:
    """Assemble the shared entries of one block of representatives into ``IncidenceMatrix.rows``.

    Uses prefix filtering. A set of n shingles needs an overlap of at least k, where k is
    ``threshold_pct`` percent of n, rounded up. So it must have at least k shared columns, and any
    such overlap includes a column outside the last k - 1.
    """
    (ids, columns), _ = unpack_cells(cells["cell"].to_pylist(), 2)
    row_idx = pd.Index(representatives["doc_id"].to_numpy()).get_indexer(ids)
    row_idx, columns = row_idx[row_idx >= 0], columns[row_idx >= 0]
    n_shared = np.bincount(row_idx, minlength=len(representatives))
    n_prefix = (
        n_shared - (representatives["size"].to_numpy() * threshold_pct + 99) // 100 + 1
    )
    is_candidate = (n_prefix > 0) & (n_shared > 0)
    row_idx, columns = row_idx[is_candidate[row_idx]], columns[is_candidate[row_idx]]
    columns = columns[np.lexsort((columns, row_idx))]
    n_shared = n_shared[is_candidate]
    n_prefix = n_prefix[is_candidate]
    starts = np.cumsum(n_shared) - n_shared

    # "home" is a MinHash that excludes the rarest columns, where near-duplicates differ the most.
    hashes = mix_hash(mix_hash(columns))
    hashes[concat_ranges(starts, n_prefix - 1)] = np.iinfo(np.uint64).max
    candidates = representatives.filter(pa.array(is_candidate))
    rows = {name: candidates[name] for name in ("doc_id", "size", "copies")}
    rows["home"] = np.minimum.reduceat(hashes, starts).view(np.int64)
    rows["prefix"] = to_list_array(columns[concat_ranges(starts, n_prefix)], n_prefix)
    rows["columns"] = pack_cells([columns], n_shared)
    return pa.table(rows)
