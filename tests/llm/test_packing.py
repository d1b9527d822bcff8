"""Test tokenization and bin packing against reference implementations and with a round trip."""

import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandloom.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_documents,
    packing_layout,
    assign_pieces_to_sequences,
)
from demandloom.llm.packing_plan import best_fit_decreasing, plan_packing
from demandloom.llm.token_ids import ID_TYPE, Encoder
from tests.llm.corpus import documents, read, make_dirty_rows

COUNTS = st.dictionaries(st.integers(1, 30), st.integers(1, 25))
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "a",
    "é",
    "'s",
    "1",
    "!",
    "漢",
    "\xa0",
    "　",
    "\x1c",
    "<|endoftext|>",
]


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_packed_lengths(patterns):
    return sorted(sum(pieces.elements()) for pieces, n in patterns for _ in range(n))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer.to_str())


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        | st.text()
        | st.none()
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    chunks = encoder.encode(pa.array(texts, "string"))
    actual = [list(np.frombuffer(ids, ID_TYPE)) for chunk in chunks for ids in chunk]
    assert actual == [encode_text(tokenizer, text) for text in texts]


def test_encodes_words_shared_across_chunks_of_large_batch(encoder, tokenizer):
    texts = [" alpha beta" * 400_000, " beta gamma" * 400_000, " gamma alpha"]
    chunks = list(encoder.encode(pa.array(texts)))
    assert len(chunks) == 3
    for (ids,), text, repeats in zip(chunks, texts, [400_000, 400_000, 1]):
        phrase_ids = encode_text(tokenizer, text[: len(text) // repeats])
        assert np.array_equal(np.frombuffer(ids, ID_TYPE), np.tile(phrase_ids, repeats))


def test_encoding_matches_tokenizer_across_vocabulary_and_unicode_range(
    encoder, tokenizer
):
    tokens = tokenizer.decode_batch([[n] for n in range(tokenizer.get_vocab_size())])
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x110000, 97)])
    texts = [*tokens, *[f"a{x}'s {x}  {x}1" for x in characters]]
    actual = [ids for chunk in encoder.encode(pa.array(texts)) for ids in chunk]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert actual == [
        np.array(encoding.ids, ID_TYPE).tobytes() for encoding in expected
    ]


def test_encoder_supports_word_bpe_tokenizer():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
        encoding="utf-8"
    )
    ((ids,),) = Encoder(tokenizer_json).encode(pa.array(["Two  Words"]))
    assert list(np.frombuffer(ids, ID_TYPE)) == encode_text(
        Tokenizer.from_str(tokenizer_json), "Two  Words"
    )


@given(COUNTS)
def test_plan_assigns_each_piece_exactly_once(counts):
    patterns = plan_packing(counts, 30)
    assert (
        Counter(x for pieces, n in patterns for x in [*pieces.elements()] * n) == counts
    )
    assert all(0 < seq_len <= 30 for seq_len in get_packed_lengths(patterns))


@given(COUNTS)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    seq_lengths = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_fit = max(
            (seq_len for seq_len in seq_lengths if seq_len + length <= 30), default=0
        )
        if best_fit:
            seq_lengths.remove(best_fit)
        seq_lengths.append(best_fit + length)
    assert get_packed_lengths(best_fit_decreasing(counts, 30)) == sorted(seq_lengths)


def test_exact_fit_pairs_and_triples_outperform_best_fit_at_scale():
    n = 10**12
    counts = {51: 6 * n, 27: 6 * n, 26: 6 * n, 23: 12 * n}
    assert (
        sum(pattern.n_sequences for pattern in best_fit_decreasing(counts, 100))
        == 11 * n
    )
    assert sum(pattern.n_sequences for pattern in plan_packing(counts, 100)) == 9 * n
    with pytest.raises(ValueError, match="between 1 and 50"):
        plan_packing(counts, 50)


def test_layout_covers_all_tokens_without_gaps(spark, any_corpus_dir, tokenizer):
    expected = []
    for row in read(any_corpus_dir, "documents"):
        ids = np.array([*encode_text(tokenizer, row["text"]), 0], ID_TYPE)
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for piece_index, (start, piece) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                (row["doc_id"], piece_index, start, len(piece), zlib.crc32(piece))
            )
    layout = pack_documents(spark, any_corpus_dir).orderBy("offset").collect()
    assert sorted(row[:5] for row in layout) == sorted(expected)
    seq_lengths = defaultdict(int)
    for row in layout:
        assert row.offset == seq_lengths[row.sequence_id]
        seq_lengths[row.sequence_id] += row.length
    assert max(seq_lengths.values()) <= 2048
    assert len(seq_lengths) <= math.ceil(sum(seq_lengths.values()) / 2048) + 1


def test_round_trip_preserves_all_rows_including_duplicates(spark, tokenizer):
    texts = [None, "", "one", "one two three", "a b c d e f g"]
    assigned_df = assign_pieces_to_sequences(
        tokenize_into_pieces(make_dirty_rows(documents(spark, texts)), capacity=8),
        capacity=8,
    )
    actual = []
    for row in assemble_sequences(assigned_df).collect():
        pieces = np.split(np.frombuffer(row.ids, ID_TYPE), np.cumsum(row.lengths)[:-1])
        assert all(piece[-1] == 0 for piece in pieces) and sum(row.lengths) <= 8
        actual += zip(
            row.doc_ids, [tokenizer.decode(piece[:-1].tolist()) for piece in pieces]
        )
    expected = [
        (doc_id, text or "") for n, text in enumerate(texts) for doc_id in (n, n, None)
    ]
    assert Counter(actual) == Counter(expected)


def test_empty_input(no_documents):
    assert packing_layout(no_documents).isEmpty()
