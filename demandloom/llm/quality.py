"""Classify document quality with a Naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Each text is represented by binary hashed n-gram features. Each feature is scaled by its log-count
ratio between the two classes, and a linear SVM is fitted to the scaled vectors. Training uses a
bounded sample; scoring is a single pass over the full texts, without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from demandloom.llm.arrays import to_list_array, mix_hash, is_run_start
from demandloom.llm.tables import read_documents, read_labels
from demandloom.llm.training import (
    SampleLimits,
    draw_sample,
    fit_linear_svm,
    is_held_out,
)
from demandloom.llm.words import chunks, hash_strings, ngram_hashes, split_words

TRAINING_SAMPLE = SampleLimits(documents=20_000, text_bytes=24 * 2**20)
ACCEPTANCE_THRESHOLD = 0.5

_CHUNK_BYTES = 2**20
_FEATURE_BITS = 20
_WORD_NGRAMS = 2
_SHAPE_NGRAMS = 4
# Collapse runs of uppercase letters, other letters and digits; "Hello," has the shape "Aa,".
_WORD_SHAPES = {r"\p{Lu}+": "A", r"[\p{Ll}\p{Lo}\p{Lm}\pM]+": "a", r"\pN+": "0"}
# Pseudocount added to each n-gram's document frequency, split proportionally between the classes.
_SMOOTHING = 40.0
# Sigmoid slope, set so that a text on the SVM's margin scores 0.95 or 0.05.
_STEEPNESS = 3.0
_RATIO_STEP, _WEIGHT_STEP = 2**-4, 2**-10


class QualityModel(NamedTuple):
    """The log-count ratios and SVM weights of all hashed n-grams, and the SVM's ``bias``.

    Both ``tables`` are quantized to fixed point and compressed, so tasks receive well under 1 MB.
    """

    tables: bytes
    bias: float

    def score(self, text: str | Column = "text") -> Column:
        """Return a quality score from 0 to 1. Null or empty texts are scored on the bias alone."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(0.5 + 0.5 * np.tanh(_STEEPNESS / 2 * self.margins(texts)))

        return quality(text)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the SVM decision value for each text; positive means high quality."""
        quantized = np.frombuffer(zstandard.decompress(self.tables), np.int16).reshape(
            2, -1
        )
        ratios, weights = quantized * np.float32([[_RATIO_STEP], [_WEIGHT_STEP]])
        margins = np.full(len(texts), self.bias)
        for chunk in chunks(texts, _CHUNK_BYTES):
            rows, features = _extract_binary_features(texts[chunk])
            terms = _normalize_features(rows, features, ratios) * weights[features]
            margins[chunk] += np.bincount(rows, terms, chunk.stop - chunk.start)
        return margins


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = TRAINING_SAMPLE,
    cost: float = 1.0,
) -> QualityModel:
    """Train a classifier for ``labels.quality`` on a sample of texts bounded by ``limits``.

    Labels other than 0 and 1 are ignored. If only one class is present, it is always predicted.
    If there are no labels, every text scores 0.5.
    """

    @arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        slices = chunks(texts, _CHUNK_BYTES)
        return pa.concat_arrays([_feature_lists(texts[chunk]) for chunk in slices])

    def fit(sample: pa.Table) -> pa.Table:
        doc_ids, classes, features = sample.columns
        order = np.argsort(doc_ids).tolist()
        feature_sets = [features[row].values.to_numpy() for row in order]
        return pa.Table.from_pylist(
            [_fit(feature_sets, np.array(classes)[order], cost)._asdict()]
        )

    valid_labels = labels.filter(col("quality").isin(0, 1)).selectExpr(
        "doc_id", "quality AS label"
    )
    sample = draw_sample(documents, valid_labels, limits).withColumn(
        "text", extract_features("text")
    )
    # Train in a single task: the solver is sequential, and the bounded sample fits in memory.
    model_rows = (
        sample.groupBy().applyInArrow(fit, "tables binary, bias double").collect()
    )
    return QualityModel(*model_rows[0]) if model_rows else _fit([], np.zeros(0), cost)


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` class columns, overwriting them if they already exist."""
    scored = documents.withColumn("score", model.score())
    return scored.withColumn(
        "predicted", (col("score") >= ACCEPTANCE_THRESHOLD).cast("int")
    )


def drop_low_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows that score at least ``ACCEPTANCE_THRESHOLD``, with their columns unchanged."""
    return documents.filter(model.score() >= ACCEPTANCE_THRESHOLD)


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model without the held-out labels, then score every document."""
    documents = read_documents(spark, data_dir)
    model = fit_quality_model(
        documents, read_labels(spark, data_dir).filter(~is_held_out())
    )
    scored = with_quality(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def _fit(
    feature_sets: list[np.ndarray], classes: np.ndarray, cost: float
) -> QualityModel:
    n_features = 1 << _FEATURE_BITS
    counts = np.zeros((2, n_features), np.float32)
    for features, label in zip(feature_sets, classes):
        counts[int(label), features] += 1
    ratios, examples = _log_count_ratios(counts), []
    for features in feature_sets:
        values = _normalize_features(np.zeros_like(features), features, ratios)
        # Append a constant feature of 1, whose weight is the bias.
        features = np.append(features, n_features)
        values = np.append(values, 1)
        examples.append((features.astype(np.int32), values.astype(np.float32)))
    targets = np.where(classes, 1, -1).astype(np.float32)[:, None]
    weights = fit_linear_svm(examples, targets, n_features + 1, cost, max_epochs=20)[
        :, 0
    ]
    quantized = np.rint([ratios / _RATIO_STEP, weights[:-1] / _WEIGHT_STEP]).clip(
        -(2**15), 2**15 - 1
    )
    return QualityModel(
        zstandard.compress(quantized.astype(np.int16).tobytes()), float(weights[-1])
    )


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute positive-to-negative log-count ratios. Smoothing shrinks rare n-grams toward 0."""
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(counts.shape[1], np.float32)
    neg_freq, pos_freq = counts / totals + _SMOOTHING / totals.sum()
    return (np.rint(np.log(pos_freq / neg_freq) / _RATIO_STEP) * _RATIO_STEP).astype(
        np.float32
    )


def _normalize_features(
    rows: np.ndarray, features: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Scale binary features by ``ratios`` and L2-normalize each text to avoid length bias."""
    values = ratios[features]
    norms = np.sqrt(np.bincount(rows, values * values))
    return values / np.maximum(norms, 1e-12)[rows]


def _feature_lists(texts: pa.Array) -> pa.ListArray:
    rows, features = _extract_binary_features(texts)
    return to_list_array(features, np.bincount(rows, minlength=len(texts)))


def _extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row index, feature index) pairs as two arrays.

    Features include both word n-grams and word-shape n-grams. Shapes let signals such as all caps,
    symbols and repeated words generalize to unseen words and languages.
    """
    words = split_words(texts)
    rows, positions = (
        words.rows().astype(np.uint64) << np.uint64(_FEATURE_BITS),
        words.places(),
    )
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shapes = words.vocabulary
    for pattern, symbol in _WORD_SHAPES.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    is_repeat = ~is_run_start(word_hashes, rows)
    shape_hashes = mix_hash(hash_strings(shapes)[words.codes] + is_repeat)
    ngrams = (
        *ngram_hashes(word_hashes, positions, _WORD_NGRAMS),
        *ngram_hashes(shape_hashes, positions, _SHAPE_NGRAMS),
    )
    pairs = np.concatenate(
        [rows | hashes >> np.uint64(64 - _FEATURE_BITS) for hashes in ngrams]
    )
    pairs.sort()
    rows, features = np.divmod(pairs[is_run_start(pairs)], 1 << _FEATURE_BITS)
    return rows.astype(np.int32), features.astype(np.int32)
