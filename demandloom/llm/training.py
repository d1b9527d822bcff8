"""Shared classifier training utilities: holdout split, bounded sampling and a linear SVM solver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from demandloom.llm.grouping import with_group_aggregates

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for a classifier's training sample, which must fit in one process's memory.

    Attributes:
        documents: Maximum number of documents to sample.
        text_bytes: Maximum total text size. Texts that don't fit are skipped, never truncated.
    """

    documents: int
    text_bytes: int


def is_held_out() -> Column:
    """Flag the holdout set: a third of the documents, by id hash, that no model may train on."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def draw_sample(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits,
    balanced: bool = False,
) -> DataFrame:
    """Draw a reproducible random sample of labelled documents: ``doc_id``, ``label`` and ``text``.

    ``labels`` has the columns ``doc_id`` and ``label``. Rows with a null id, label or text are
    excluded. Repeated ids are deduplicated, keeping the minimum label and text. A ``balanced``
    sample has roughly equal class sizes and includes every example of the rare classes.
    """
    labels = labels.dropna().groupBy("doc_id").agg(F.min("label").alias("label"))
    labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sort_key = shiftrightunsigned(xxhash64("doc_id", lit("sample")), 1).cast("double")
    if balanced:
        labels = with_group_aggregates(labels, ["label"], "doc_id", sums={"n": lit(1)})
        sort_key *= col("n")
    sample = labels.select("doc_id", "label", sort_key.alias("turn")).orderBy(
        "turn", "doc_id"
    )
    sample = sample.limit(limits.documents).toArrow()

    def join_texts(selected: pa.Table) -> DataFrame:
        selected_df = broadcast(documents.sparkSession.createDataFrame(selected))
        return documents.select("doc_id", "text").dropna().join(selected_df, "doc_id")

    sizes = (
        join_texts(sample)
        .groupBy(*sample.column_names)
        .agg(F.max(octet_length("text")))
    )
    sizes = sizes.toArrow().sort_by([("turn", "ascending"), ("doc_id", "ascending")])
    fits_budget = []
    remaining_bytes = limits.text_bytes
    for size in sizes.columns[-1].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size if fits_budget[-1] else 0
    bounded_sample = sizes.select(["doc_id", "label"]).filter(
        pa.array(fits_budget, pa.bool_())
    )
    return (
        join_texts(bounded_sample)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def fit_linear_svm(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    max_epochs: int,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Fit one linear SVM per column of ``labels`` by dual coordinate descent (Hsieh et al., 2008).

    Each SVM minimizes ``|w|^2 / 2 + cost * sum(max(0, 1 - label * w.x))``. Each step solves exactly
    for one example's dual variables, constrained to ``[0, cost]``, and updates the weights.

    Args:
        rows: Sparse examples, each a pair of unique feature indices and their values.
        labels: +1 or -1 for each example and classifier.
        n_features: Length of the weight vectors.
        cost: Penalty for margin violations (the SVM ``C`` parameter).
        max_epochs: Maximum number of epochs. Each reshuffles the examples with a seeded generator.
        tolerance: Stop once the largest margin change in an epoch falls below this value.

    Returns:
        The weight matrix, with one row per feature and one column per classifier.
    """
    weights = np.zeros((n_features, labels.shape[1]), np.float32)
    duals = np.zeros(labels.shape, np.float32)
    squared_norms = np.array([values @ values for _, values in rows])
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_margin_change = 0.0
        for i in rng.permutation(np.flatnonzero(squared_norms)):
            indices, values = rows[i]
            active_weights = weights.take(indices, axis=0)
            residual = 1 - labels[i] * (values @ active_weights)
            step = np.minimum(
                np.maximum(residual / squared_norms[i], -duals[i]), cost - duals[i]
            )
            if margin_change := np.abs(step).max() * squared_norms[i]:
                duals[i] += step
                weights[indices] = active_weights + values[:, None] * (step * labels[i])
                max_margin_change = max(max_margin_change, margin_change)
        if max_margin_change < tolerance:
            break
    return weights
