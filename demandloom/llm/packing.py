"""Pack tokenized documents into as few training sequences as possible, splitting only long ones.

The planner receives only a histogram of piece lengths. Its patterns are converted to slot ranges.
Pieces of each length are then ranked across the cluster and assigned to those slots in rank order.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    sort_array,
    struct,
)

from demandloom.llm.grouping import with_offsets
from demandloom.llm.packing_plan import PackingPattern, plan_packing
from demandloom.llm.tables import read_documents
from demandloom.llm.token_ids import ID_TYPE, Encoder
from demandloom.sources.scratch import stage

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter. A null text is treated as empty and yields one
    token. Rows with null or duplicate ids are kept, since a mixture repeats documents on purpose.

    Args:
        documents: Rows with an integer ``doc_id`` and a ``text``.
        tokenizer_path: Path to a ``tokenizers`` JSON file, needed only on the driver. Defaults
            to ``TOKENIZER_FILE`` in the directory set by the env variable ``TOKENIZER_DIR``.
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token id.

    Returns:
        ``doc_id``, the 0-based ``piece`` index, its ``start`` in the document, its ``length``, and
        its ``ids`` as little-endian unsigned 32-bit integers.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = path.read_text(encoding="utf-8")
    end_bytes = np.array(end_id, ID_TYPE).tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for encoded in encoder.encode(batch["text"]):
                yield _pieces(doc_ids, [ids + end_bytes for ids in encoded], capacity)
                doc_ids = doc_ids[len(encoded) :]

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add a 0-based ``sequence_id`` and contiguous ``offset`` to ``tokenize_into_pieces`` rows.

    The pieces are materialized and shuffled once, so drop ``ids`` if only the layout is needed.
    """
    pieces = stage(pieces)
    counts = dict(pieces.groupBy("length").count().collect())
    # Small enough to broadcast: a few slot ranges per possible length, regardless of piece count.
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_packing(counts, capacity))
    )
    slots = broadcast(slots.select(struct("*").alias("slot")))

    hashed = pieces.selectExpr(
        "length", "xxhash64(doc_id, piece) AS draw", "struct(*) AS row"
    )
    ranked = with_offsets(hashed, ["length"], ["draw", "row"], lit(1))
    join_condition = (
        "length = slot.length AND before >= slot.first_rank AND before < slot.end_rank"
    )
    assigned = ranked.join(slots, expr(join_condition)).withColumn(
        "turn", expr("before - slot.first_rank")
    )
    return assigned.selectExpr(
        "row.*",
        "slot.first_sequence + turn DIV slot.each AS sequence_id",
        "slot.first_offset + turn % slot.each * length AS offset",
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def packing_layout(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each piece's sequence and offset, replacing ``ids`` with an ``ids_crc32`` checksum."""
    pieces = tokenize_into_pieces(documents, tokenizer_path)
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing layout of all documents for sequences of 2,048 tokens."""
    return packing_layout(read_documents(spark, data_dir))


def _pieces(doc_ids: pa.Array, encoded: list[bytes], capacity: int) -> pa.RecordBatch:
    pieces, itemsize = [], ID_TYPE.itemsize
    for row, ids in enumerate(encoded):
        ends = range(len(ids) // itemsize, 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append(
                (
                    row,
                    piece_index,
                    start,
                    end - start,
                    ids[start * itemsize : end * itemsize],
                )
            )
    rows, piece_indices, starts, lengths, ids = map(list, zip(*pieces))
    columns = [
        doc_ids.take(rows),
        pa.array(piece_indices, pa.int32()),
        starts,
        lengths,
        ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and piece length, with its rank range and starting position."""
    slots, n_assigned, sequence_id = [], Counter(), 0
    for pieces, n_sequences in patterns:
        offset = 0
        for length, per_sequence in pieces.items():
            first_rank = n_assigned[length]
            n_assigned[length] += per_sequence * n_sequences
            slots.append(
                (
                    length,
                    first_rank,
                    n_assigned[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += n_sequences
    table = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS))
    return pa.table(dict(zip(_SLOT_COLUMNS, table.T)))
