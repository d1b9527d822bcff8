"""Score documents with stupid backoff (Brants et al., 2007), using joins on n-gram count tables.

A word's score is the count of its n-gram divided by the count of its context. An unseen n-gram
backs off to 0.4 times the score of the next lower order. The pipeline is relational::

    document shards --explode--> n-grams --group by hash range--> count tables
    n-grams --join by hash range--> counts per shard --sum per document--> scores

Counts are never pruned or broadcast. N-grams are pre-aggregated per shard, so frequent ones cause
no skew, and are shuffled as 64-bit hashes packed into binary cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    sequence,
    try_divide,
    zeroifnull,
)

from demandloom.llm.arrays import (
    hash_to_block,
    pack_cells,
    find_runs,
    mix_hash,
    is_run_start,
    sum_runs,
    unpack_cells,
)
from demandloom.llm.grouping import group_by_block, count_blocks, deduplicate_by_id
from demandloom.llm.tables import read_documents
from demandloom.llm.words import TokenizedTexts, ngram_hashes, split_words

ORDER = 3
BACKOFF = 0.4
SHARD_BYTES = 8 * 2**20

_NGRAMS_SCHEMA = "n int, block int, shard int, cell binary"
_COUNTS_SCHEMA = "n int, block int, n_blocks int, cell binary"
_SCORES_SCHEMA = "doc_id long, n_words long, n_unknown long, log10_score double"


def count_ngrams(
    documents: DataFrame, order: int = ORDER, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Build the n-gram count tables for a corpus, to be saved and passed to ``score_documents``.

    Returns one row per n-gram length ``n`` and hash ``block``. Length 0 holds the total word count.
    """
    shards, n_blocks = _shard_documents(documents, shard_bytes)

    def aggregate_counts(ngrams: pa.Table) -> pa.Table:
        (keys, counts), _ = _unpack(ngrams, 2)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        cell = pack_cells(
            [unique_keys, np.bincount(inverse, counts)], np.array([len(unique_keys)])
        )
        table = ngrams.select(["n", "block"])[:1].append_column(
            "n_blocks", [np.int32([n_blocks])]
        )
        return table.append_column("cell", cell)

    return group_by_block(
        _explode_ngrams(shards, order, n_blocks), "block", "n"
    ).applyInArrow(aggregate_counts, _COUNTS_SCHEMA)


def score_documents(
    documents: DataFrame,
    counts: DataFrame | None = None,
    order: int = ORDER,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Compute ``n_words``, ``n_unknown``, ``log10_score`` and ``perplexity`` for each document.

    Text is split on ASCII whitespace, and only ASCII letters are lowercased. The first words of a
    document use the available context with no penalty. An out-of-vocabulary word backs off once
    more, to a count of 1. Null or empty text scores 0 and has null perplexity. Rows are
    deduplicated by integer ``doc_id``, and rows with a null ID are dropped.

    Args:
        documents: The documents to score.
        counts: The saved output of ``count_ngrams``. If omitted, each document is scored against
            all the others (leave-one-out), so low perplexity indicates duplicates and boilerplate.
        order: Maximum n-gram length.
        shard_bytes: Approximate maximum bytes of text per task. Does not affect the results.
    """
    shards, n_shards = _shard_documents(documents, shard_bytes)
    if counts is None:
        blocks = group_by_block(_explode_ngrams(shards, order, n_shards), "block", "n")
        joined = blocks.applyInArrow(_join_own_counts, _NGRAMS_SCHEMA)
    else:
        n_blocks = counts.agg(F.max("n_blocks")).first()[0] or n_shards
        # If the input is larger than the training corpus, salt the join and replicate the counts.
        n_salts = math.ceil(n_shards / n_blocks)
        ngrams = _explode_ngrams(shards, order, n_blocks).withColumn(
            "turn", col("shard") % n_salts
        )
        replicated_counts = counts.withColumn(
            "turn", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        blocks = ngrams.groupBy("n", "block", "turn").cogroup(
            replicated_counts.groupBy("n", "block", "turn")
        )
        joined = blocks.applyInArrow(_join_counts, _NGRAMS_SCHEMA)
    leave_one_out = counts is None

    def score_shard(shard: pa.Table, shard_counts: pa.Table) -> pa.Table:
        return _sum_per_document(shard, shard_counts, order, leave_one_out)

    scores = shards.cogroup(group_by_block(joined, "shard")).applyInArrow(
        score_shard, _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -try_divide("log10_score", "n_words"))
    )


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's perplexity under a leave-one-out trigram model."""
    return score_documents(read_documents(spark, data_dir))


def _shard_documents(documents: DataFrame, shard_bytes: int) -> tuple[GroupedData, int]:
    """Hash-partition documents by ID into shards of compressed Arrow batches."""
    documents = deduplicate_by_id(
        documents.select(col("doc_id").cast("long"), "text"), "doc_id"
    )
    n_bytes = documents.agg(F.sum(zeroifnull(octet_length("text")) + 8)).first()[0]
    n_shards = count_blocks(documents.sparkSession, n_bytes, shard_bytes)

    def compress_batch(batch: pa.RecordBatch) -> bytes:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", compression_level=3)
        )
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write(batch)
        return sink.getvalue().to_pybytes()

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.set_column(1, "text", pc.ascii_lower(batch["text"]))
            shard_ids = hash_to_block(mix_hash(batch["doc_id"].to_numpy()), n_shards)
            sort_idx = np.argsort(shard_ids)
            starts, _ = find_runs(shard_ids[sort_idx])
            payloads = [
                compress_batch(batch.take(idx))
                for idx in np.split(sort_idx, starts[1:])
            ]
            yield pa.record_batch(
                {"shard": shard_ids[sort_idx[starts]], "texts": payloads}
            )

    return (
        group_by_block(
            documents.mapInArrow(partition_batches, "shard int, texts binary"), "shard"
        ),
        n_shards,
    )


def _tokenize_shard(shard: pa.Table) -> tuple[pa.ChunkedArray, TokenizedTexts]:
    streams = (pa.ipc.open_stream(cell.as_buffer()) for cell in shard["texts"])
    documents = pa.concat_tables(stream.read_all() for stream in streams)
    return documents["doc_id"], split_words(documents["text"].combine_chunks())


def _iter_ngrams(
    words: TokenizedTexts, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each length from 0 to ``order``, a mask of n-gram end positions, and their hashes."""
    positions = words.places()
    yield 0, positions >= 0, np.zeros(len(positions), np.uint64)
    for n, hashes in enumerate(ngram_hashes(words.hashes(), positions, order), start=1):
        yield n, positions + 1 >= n, hashes[positions + 1 >= n]


def _explode_ngrams(shards: GroupedData, order: int, n_blocks: int) -> DataFrame:
    """Return each shard's distinct n-grams, sorted by hash, with their per-shard counts."""

    def explode_shard(shard: pa.Table) -> pa.Table:
        tables = []
        for n, _, hashes in _iter_ngrams(_tokenize_shard(shard)[1], order):
            keys, counts = np.unique(hashes, return_counts=True)
            blocks, lengths = np.unique(
                hash_to_block(keys, n_blocks), return_counts=True
            )
            columns = {"n": np.full_like(blocks, n), "block": blocks}
            columns["shard"] = np.full_like(blocks, shard["shard"][0].as_py())
            tables.append(
                pa.table(columns | {"cell": pack_cells([keys, counts], lengths)})
            )
        return pa.concat_tables(tables)

    return shards.applyInArrow(explode_shard, _NGRAMS_SCHEMA)


def _unpack(cells: pa.Table, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    return unpack_cells(cells["cell"].to_pylist(), n_columns)


def _join_own_counts(ngrams: pa.Table) -> pa.Table:
    """Aggregate one block's n-gram counts and join the totals back without a second shuffle."""
    (keys, counts), lengths = _unpack(ngrams, 2)
    _, inverse = np.unique(keys, return_inverse=True)
    return _pack_counts(ngrams, np.bincount(inverse, counts)[inverse], lengths)


def _join_counts(ngrams: pa.Table, table: pa.Table) -> pa.Table:
    """Left join one block of n-grams to its count table."""
    (keys, _), lengths = _unpack(ngrams, 2)
    (table_keys, counts), _ = _unpack(table, 2)
    start, end = (np.searchsorted(table_keys, keys, side) for side in ("left", "right"))
    return _pack_counts(ngrams, np.append(counts, 0)[start] * (end - start), lengths)


def _pack_counts(ngrams: pa.Table, counts: np.ndarray, lengths: np.ndarray) -> pa.Table:
    """Pack counts into cells in n-gram order, so the hashes don't need to be shuffled back."""
    cells = pack_cells([counts], lengths, ascending=False)
    return ngrams.select(["n", "block", "shard"]).append_column("cell", cells)


def _sum_per_document(
    shard: pa.Table, shard_counts: pa.Table, order: int, leave_one_out: bool
) -> pa.Table:
    doc_ids, words = _tokenize_shard(shard)
    doc_idx, shard_counts = words.rows(), shard_counts.sort_by("block")

    def iter_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for n, has_ngram, hashes in _iter_ngrams(words, order):
            cells = shard_counts.filter(pc.equal(shard_counts["n"], n))[
                "cell"
            ].to_pylist()
            (totals,), _ = unpack_cells(cells, 1, ascending=False)
            counts = np.zeros(len(doc_idx))
            counts[has_ngram] = _expand_counts_to_occurrences(
                hashes, totals, doc_idx[has_ngram], leave_one_out
            )
            yield has_ngram, counts

    counts_by_order = iter_counts()
    (_, n_corpus_words), (_, prev_counts) = next(counts_by_order), next(counts_by_order)
    n_unknown = sum_runs((prev_counts == 0).astype(np.int64), words.lengths)
    scores = np.where(prev_counts == 0, BACKOFF, prev_counts) / np.maximum(
        n_corpus_words, 1
    )
    for has_ngram, counts in counts_by_order:
        scores[has_ngram] *= BACKOFF
        # An n-gram's context is the (n-1)-gram that ends at the previous word.
        np.divide(counts, np.roll(prev_counts, 1), out=scores, where=counts > 0)
        prev_counts = counts
    sums = {
        "n_unknown": n_unknown,
        "log10_score": sum_runs(np.log10(scores), words.lengths),
    }
    return pa.table({"doc_id": doc_ids, "n_words": words.lengths, **sums})


def _expand_counts_to_occurrences(
    hashes: np.ndarray, totals: np.ndarray, doc_idx: np.ndarray, leave_one_out: bool
) -> np.ndarray:
    """Map each distinct n-gram's total to its occurrences in the documents at ``doc_idx``."""
    sort_idx = np.argsort(hashes)
    ranks = np.cumsum(is_run_start(hashes[sort_idx])) - 1
    sorted_counts = totals[ranks]
    if leave_one_out:
        # Breaking ties by text position in a second sort is much faster than one stable sort.
        sort_idx = np.sort(ranks << 32 | sort_idx) & 0xFFFFFFFF
        _, per_doc_counts = find_runs(ranks, doc_idx[sort_idx])
        sorted_counts -= np.repeat(per_doc_counts, per_doc_counts)
    counts = np.empty_like(sorted_counts)
    counts[sort_idx] = sorted_counts
    return counts
