"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory of the corpus tables. All but the last stage return a subset of ``docs``
with its columns unchanged. From the second stage on, rows with a null ``doc_id`` are dropped and
the rest are deduplicated by id. Null text is treated as empty, and empty input gives empty output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from demandloom.llm.exact_copies import IGNORE_WHITE_SPACE_RULES, drop_copies
from demandloom.llm.mixing import STANDARD_RECIPE, mix_documents
from demandloom.llm.near_copies import drop_near_copies
from demandloom.llm.packing import tokenize_into_pieces, assign_pieces_to_sequences
from demandloom.llm.quality import drop_low_quality, fit_quality_model
from demandloom.llm.tables import read_documents, read_labels
from demandloom.llm.training import is_held_out
from demandloom.sources.scratch import resolve_output_folder, scratch_scope

# Upsampling would undo the deduplication, so the target weights are met by downsampling.
RECIPE = replace(STANDARD_RECIPE, size=0.75, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents' labels and drop the documents it rejects."""
    labels = read_labels(spark, sf_dir).filter(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return drop_copies(docs, IGNORE_WHITE_SPACE_RULES)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 75% of the tokens, matching the recipe's weights as closely as possible."""
    return mix_documents(docs, RECIPE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token ids and its position in a 2,048-token sequence."""
    return assign_pieces_to_sequences(tokenize_into_pieces(docs))


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on all documents, writing each stage's result as Parquet for the next.

    Results are written to the new directory ``output``. If it is omitted, they are kept only until
    the application ends.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = resolve_output_folder(spark, output, "corpus")
    for name, apply_stage in PIPELINE_STAGES:
        with scratch_scope():
            apply_stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
