"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit has a linear SVM over the byte n-grams of words. A text
gets the language whose codeword is nearest to the classifiers' outputs by loss-weighted decoding
(Escalera, Pujol and Radeva, 2010), so a few wrong bits don't change the prediction. Training uses a
bounded sample; inference is a single pass over whole texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from demandloom.llm.arrays import (
    concat_ranges,
    find_runs,
    mix_hash,
    is_run_start,
    sum_runs,
)
from demandloom.llm.tables import read_documents
from demandloom.llm.training import (
    SampleLimits,
    SparseRow,
    draw_sample,
    fit_linear_svm,
    is_held_out,
)
from demandloom.llm.words import chunks, ngram_hashes, split_words

TRAINING_SAMPLE = SampleLimits(documents=10_000, text_bytes=2 * 2**20)
UNDETERMINED = "und"
# A text is ambiguous unless its top language scores more than this many times the runner-up.
MIN_CONFIDENT_MARGIN = 3.0

_FEATURE_BITS = 18
_MAX_NGRAM_LENGTH = 5
# Train on short passages so the classifiers also generalize to short texts.
_PASSAGE_BYTES = 96
# Up to this many languages, use an exhaustive code with one bit per binary split.
_MAX_EXHAUSTIVE_LANGUAGES = 5


class LanguageModel(NamedTuple):
    """Per-bit classifiers and the codebook used to decode their outputs.

    Attributes:
        languages: The language labels, in sorted order.
        codewords: +1 or -1 for each language and bit.
        weights: One column of n-gram weights per bit, at 1 MB each.
        reliability: Each bit's accuracy on each language, normalized to sum to 1 per language.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def identify(self, text: str | Column = "text") -> Column:
        """Return a struct of ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

        A text that is null or has no letters is ``UNDETERMINED``, scores 0 and is ambiguous. The
        same applies to every text if the model has no languages.
        """

        @arrow_udf("lang_pred string, score double, ambiguous boolean")
        def language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._identify(texts[chunk]) for chunk in chunks(texts, 2**21)]
            )

        return language(text)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Compute each bit classifier's margin for each text, looking up each distinct word once."""
        words = split_words(texts)
        sizes, features = _ngram_features(words.vocabulary)
        norms = np.sqrt(np.maximum(sum_runs(sizes[words.codes], words.lengths), 1))
        byte_scores = sum(self.weights.take(column, axis=0) for column in features.T)
        word_scores = sum_runs(byte_scores, sizes).astype(np.float64)
        return (
            sum_runs(word_scores.take(words.codes, axis=0), words.lengths)
            / norms[:, None]
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from its codeword's weighted logistic loss."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        likelihoods = np.exp(
            margins.shape[1] * (losses.min(axis=1, keepdims=True) - losses)
        )
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        # The first two columns represent "undetermined", the fallback when all probabilities are 0.
        probs = np.zeros((len(texts), 2 + len(self.languages)))
        if self.languages:
            has_letter = np.array(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            probs[:, 2:] = self.decode(self.margins(texts)) * has_letter[:, None]
        predictions = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        second_best, best = np.sort(probs, axis=1)[:, -2:].T
        fields = {
            "lang_pred": predictions,
            "score": best,
            "ambiguous": best <= MIN_CONFIDENT_MARGIN * second_best,
        }
        return pa.record_batch(fields).to_struct_array()


def make_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, any two of which differ in over half of their bits."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        masks = np.arange(1, 2 ** max(n_languages - 1, 1))
        row_idx = 2 ** np.arange(n_languages) // 2
    else:
        masks = np.arange(1, 2 ** (n_languages - 1).bit_length())
        row_idx = np.arange(n_languages)
    # These are rows of a Hadamard matrix, without its constant column.
    return np.where(np.bitwise_count(row_idx[:, None] & masks) % 2, -1, 1).astype(
        np.float32
    )


def fit_language_model(
    documents: DataFrame,
    sample_limits: SampleLimits = TRAINING_SAMPLE,
    cost: float = 0.1,
) -> LanguageModel:
    """Fit a model on a class-balanced sample of the documents with a non-null ``lang``.

    ``sample_limits`` should allow at least a quarter of a megabyte per language.
    """
    labels = documents.selectExpr("doc_id", "lang AS label")
    sample = (
        draw_sample(documents, labels, sample_limits, balanced=True)
        .toArrow()
        .sort_by("doc_id")
    )
    return _fit(sample["text"].combine_chunks(), sample["label"].to_pylist(), cost)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``ambiguous`` columns."""
    predictions_df = documents.withColumn("lang_pred", model.identify())
    fields = ("lang_pred", "score", "ambiguous")
    return predictions_df.withColumns({name: col("lang_pred")[name] for name in fields})


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out documents."""
    documents = read_documents(spark, data_dir)
    predictions_df = with_language(
        documents, fit_language_model(documents.filter(~is_held_out()))
    )
    held_out = is_held_out().alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def _fit(texts: pa.Array, labels: list[str], cost: float) -> LanguageModel:
    languages = sorted(set(labels))
    label_to_id = {language: class_id for class_id, language in enumerate(languages)}
    codewords = make_codewords(len(languages))
    passages = [
        (label_to_id[labels[chunk.start + row]], passage)
        for chunk in chunks(texts, 2**18)
        for row, passage in _featurize_passages(texts[chunk])
    ]
    class_ids = np.array([class_id for class_id, _ in passages], int)
    examples = [passage for _, passage in passages]
    weights = fit_linear_svm(
        examples, codewords[class_ids], 1 << _FEATURE_BITS, cost, max_epochs=4
    )

    n_correct = np.ones(codewords.shape)
    for class_id, (features, values) in passages:
        n_correct[class_id] += (values @ weights.take(features, axis=0)) * codewords[
            class_id
        ] > 0
    reliability = n_correct / n_correct.sum(axis=1, keepdims=True)
    return LanguageModel(languages, codewords, weights, reliability)


def _featurize_passages(texts: pa.Array) -> Iterator[tuple[int, SparseRow]]:
    """Split texts at word boundaries and return (text index, scaled n-gram counts) per passage."""
    words = split_words(texts)
    sizes, features = _ngram_features(words.vocabulary)
    starts = (np.cumsum(sizes) - sizes)[words.codes]
    sizes = sizes[words.codes]
    rows = words.rows()
    is_passage_start = is_run_start(rows, (np.cumsum(sizes) - sizes) // _PASSAGE_BYTES)
    passage_ids = np.cumsum(is_passage_start) - 1
    pairs = (
        np.repeat(passage_ids, sizes)[:, None] << _FEATURE_BITS
        | features[concat_ranges(starts, sizes)]
    )
    pairs = np.sort(pairs, axis=None)
    run_starts, counts = find_runs(pairs)
    run_passage_ids, feature_ids = np.divmod(pairs[run_starts], 1 << _FEATURE_BITS)
    values = counts / np.sqrt(np.bincount(passage_ids, sizes)[run_passage_ids])
    split_idx = np.searchsorted(run_passage_ids, np.arange(1, is_passage_start.sum()))
    parts = np.split(feature_ids.astype(np.int32), split_idx), np.split(
        values.astype(np.float32), split_idx
    )
    return zip(rows[is_passage_start].tolist(), zip(*parts))


def _ngram_features(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's size in bytes, and the hashed n-grams ending at each of those bytes.

    Words are reduced to their letters, lower-cased and padded with a space on each side. A word
    without letters is empty.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+", "")
    encoded = letters.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    joined = b"  ".join(filter(None, encoded))
    sizes = pc.binary_length(letters).to_numpy().astype(np.int64)
    sizes += 2 * (sizes > 0)
    data = np.frombuffer(b" " + joined + b" ", np.uint8, sizes.sum()).astype(np.uint64)
    ngrams = ngram_hashes(
        mix_hash(data), concat_ranges(np.zeros_like(sizes), sizes), _MAX_NGRAM_LENGTH
    )
    features = [
        (ngram >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32) for ngram in ngrams
    ]
    return sizes, np.stack(features).T
