"""Vectorized word tokenization and n-gram hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from demandloom.llm.arrays import concat_ranges, find_runs, mix_hash

# Bytes of text that a task expands into arrays at a time. A longer text is never split.
CHUNK_BYTES = 4 * 2**20


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, flattened in text order.

    Attributes:
        vocabulary: The distinct words.
        codes: Each word's index in the vocabulary.
        lengths: The number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return concat_ranges(np.zeros_like(self.lengths), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` covering about ``chunk_bytes`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts, lengths = find_runs((np.cumsum(sizes) - sizes) // chunk_bytes)
    yield from map(slice, starts.tolist(), (starts + lengths).tolist())
    # Workers are reused across tasks and would otherwise retain the chunks' Arrow memory.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. Null texts produce no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_nonempty).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    lengths = np.bincount(row_indices, minlength=len(texts))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def ngram_hashes(
    hashes: np.ndarray, positions: np.ndarray, max_n: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to ``max_n``.

    ``positions`` holds each token's zero-based position within its text. N-grams are truncated at
    the start of a text, so the hash covers only the available tokens.
    """
    ngrams, is_text_start = hashes, positions == 0
    yield ngrams
    for _ in range(1, max_n):
        prefix_hashes = mix_hash(np.roll(ngrams, 1))
        prefix_hashes[is_text_start] = 0
        ngrams = prefix_hashes + hashes
        yield ngrams
