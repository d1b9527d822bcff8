"""Encode texts as token ids with a ``tokenizers`` vocabulary.

For byte-level BPE, words are deduplicated and then encoded with ``tiktoken``, which produces the
same ids many times faster.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from demandloom.llm.words import chunks

ID_TYPE = np.dtype("<u4")

# The byte-level BPE pre-tokenization regex, and the bytes that its alphabet maps to themselves.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# UTF-8 lead bytes that can't start a whitespace character.
_IS_VISIBLE_LEAD_BYTE = np.isin(np.arange(256), np.r_[0x21:0x7F, 0xC3:0xE1, 0xE4:0xF5])
# Size of the text chunk within which words are deduplicated before encoding.
_SHARED_BYTES = 32 * 2**20
_WORDS_PER_CALL = 20_000


class Encoder:
    """Produces ``Tokenizer.encode(text, add_special_tokens=False)`` ids as ``ID_TYPE`` bytes.

    Special tokens in the input are encoded as ordinary text, so a document can't inject an early
    end-of-document token.
    """

    def __init__(self, tokenizer_json: str) -> None:
        """Load the tokenizer from the contents of its JSON file."""
        self._merger = None
        if ranks := _byte_level_ranks(json.loads(tokenizer_json)):
            self._merger = tiktoken.Encoding(
                "byte_level",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
            self._token_bytes = np.bincount(list(ranks.values()), list(map(len, ranks)))
        else:
            self._tokenizer = Tokenizer.from_str(tokenizer_json)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> Iterator[list[bytes]]:
        """Yield each text's token ids, in batches of about 1 MiB of text. Nulls count as empty."""
        for chunk in chunks(texts, _SHARED_BYTES):
            batches = [
                texts[chunk][span].fill_null("") for span in chunks(texts[chunk], 2**20)
            ]
            if self._merger:
                yield from self._encode_by_word([_split(batch) for batch in batches])
            else:
                yield from map(self._encode_whole, batches)

    def _encode_whole(self, texts: pa.Array) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_by_word(self, batches: list[pa.ListArray]) -> Iterator[list[bytes]]:
        words = pa.chunked_array(
            [batch.values for batch in batches]
        ).dictionary_encode()
        codes = pa.chunked_array([chunk.indices for chunk in words.chunks], pa.int32())
        unique_words = words.chunk(0).dictionary if len(words) else words
        starts = range(0, len(unique_words), _WORDS_PER_CALL)
        ids = [
            self._encode_words(unique_words.slice(start, _WORDS_PER_CALL))
            for start in starts
        ]
        ids = pa.chunked_array(ids, pa.binary()).combine_chunks()
        for batch in batches:
            batch_codes = codes[: len(batch.values)].combine_chunks()
            codes = codes[len(batch.values) :]
            ids_by_text = pa.ListArray.from_arrays(batch.offsets, ids.take(batch_codes))
            yield pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode concatenated words to avoid per-word calls, then split the ids by byte offset."""
        data, offsets = _to_byte_buffer(words)
        # A text's first word may not start at a word boundary, in which case it needs a new segment.
        is_segment_start = ~_is_word_boundary(data, offsets)[offsets] | (offsets == 0)
        segments = (
            _from_byte_buffer(data, offsets[is_segment_start])
            .cast(pa.string())
            .to_pylist()
        )
        encode = self._merger.encode_ordinary
        ids = np.concatenate(
            [np.array(encode(segment), ID_TYPE) for segment in segments]
        )
        id_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), offsets, side="right"
        )
        return _from_byte_buffer(ids, id_offsets * ID_TYPE.itemsize)


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_bpe:
        return None
    byte_decoder = dict(
        enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), start=256)
    )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = [*map(chr, [*_PRINTABLE_BYTES, *byte_decoder]), *merged_tokens]
    ids = [model["vocab"].get(token) for token in tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in zip(tokens, ids)
    }


def _split(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of words, keeping each word's leading space."""
    data, offsets = _to_byte_buffer(texts)
    is_boundary = _is_word_boundary(data, offsets)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    list_offsets = np.searchsorted(word_offsets, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, _from_byte_buffer(data, word_offsets))


def _is_word_boundary(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that are followed by a visible character in the same text.

    Byte-level BPE never merges across these boundaries, so each side can be encoded independently.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_VISIBLE_LEAD_BYTE.take(data[1:])
    is_boundary[offsets - 1] = False
    return is_boundary


def _to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets, including the final end offset."""
    texts = texts.cast(pa.binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
