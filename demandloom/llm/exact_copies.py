"""Exact document deduplication using only built-in Spark functions.

Rows are grouped by a 128-bit hash, which shuffles a few dozen bytes per row. Only documents that
share a hash are then reread and compared byte for byte, so collisions can't cause false matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    md5,
    pmod,
    replace,
    sha2,
    size,
    sqrt,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from demandloom.llm.grouping import join_ids, deduplicate_by_id, with_group_aggregates
from demandloom.llm.tables import read_documents
from demandloom.sources.scratch import stage

_ASCII_WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class CopyRules:
    """Rules for matching duplicates and choosing which to keep. Null text is treated as empty.

    Attributes:
        ignore_white_space: Compare texts after removing all ASCII whitespace.
        prefer_longest: Keep the text with the most code points, breaking ties by smallest id. If
            false, keep the document with the smallest id.
        content_hash: Maps content bytes to the hash used to group candidates.
    """

    ignore_white_space: bool = False
    prefer_longest: bool = False
    content_hash: Callable[[Column], Column] = lambda content: unhex(md5(content))

    def content(self) -> Column:
        """Return the normalized text as UTF-8 bytes for comparison."""
        text = coalesce("text", lit(""))
        # Literal replacements work on bytes and are several times faster than a regex.
        for character in _ASCII_WHITE_SPACE if self.ignore_white_space else "":
            text = replace(text, lit(character))
        return text.cast("binary")

    def rank(self) -> Column:
        """Return a struct sort key that is smallest for the document to keep."""
        length_key = -zeroifnull(length("text")) if self.prefer_longest else lit(0)
        return struct(length_key.alias("shortness"), "doc_id")


EXACT_MATCH_RULES = CopyRules()
# Duplicates often differ only in line wrapping, and the longest preserves the most formatting.
IGNORE_WHITE_SPACE_RULES = CopyRules(ignore_white_space=True, prefer_longest=True)


def find_copies(
    documents: DataFrame, rules: CopyRules = EXACT_MATCH_RULES
) -> DataFrame:
    """Return each ``doc_id`` with its canonical ``keep_id``, ``group_size`` and ``kept`` flag.

    Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    documents = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id")
    hash_counts = _with_hash_counts(documents, rules)
    singletons = hash_counts.filter("n_alike = 1").selectExpr(
        "doc_id", "doc_id AS keep_id", "1L"
    )
    groups = _resolve_duplicate_groups(documents, hash_counts, rules).union(singletons)
    return groups.withColumn("kept", col("doc_id") == col("keep_id"))


def drop_copies(
    documents: DataFrame, rules: CopyRules = EXACT_MATCH_RULES
) -> DataFrame:
    """Return one row per document that ``find_copies`` keeps, with its columns unchanged."""
    documents = deduplicate_by_id(documents, "doc_id")
    texts = documents.select("doc_id", "text")
    groups = _resolve_duplicate_groups(texts, _with_hash_counts(texts, rules), rules)
    duplicate_ids = stage(groups.filter("doc_id != keep_id").select("doc_id"))
    return join_ids(documents, duplicate_ids, "doc_id", "left_anti")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group and content digest, ignoring whitespace."""
    documents = deduplicate_by_id(
        read_documents(spark, data_dir).select("doc_id", "text"), "doc_id"
    )
    digest = sha2(IGNORE_WHITE_SPACE_RULES.content(), 256).alias("text_sha256")
    groups = find_copies(documents, IGNORE_WHITE_SPACE_RULES)
    return groups.join(documents.select("doc_id", digest), "doc_id")


def _with_hash_counts(documents: DataFrame, rules: CopyRules) -> DataFrame:
    """Return each ``doc_id`` with ``n_alike``, the number of documents that have its hash."""
    hashes = stage(
        documents.select("doc_id", rules.content_hash(rules.content()).alias("hash"))
    )
    hash_counts = with_group_aggregates(
        hashes, ["hash"], "doc_id", sums={"n_alike": lit(1)}
    )
    return stage(hash_counts.drop("hash"))


def _resolve_duplicate_groups(
    documents: DataFrame, hash_counts: DataFrame, rules: CopyRules
) -> DataFrame:
    """Return the ``keep_id`` and ``group_size`` of each document with a non-unique hash.

    A group of n documents is salted and pre-aggregated before the shuffle, and then one text per
    salt is compared with the others. Neither step holds more than O(sqrt(n)) rows.
    """
    candidates = join_ids(
        documents, hash_counts.filter("n_alike > 1"), "doc_id", "inner"
    )
    salt = pmod(xxhash64("doc_id"), ceil(sqrt("n_alike") / 8))
    partial_groups = (
        candidates.withColumns(
            {"content": rules.content(), "rank": rules.rank(), "part": salt}
        )
        .groupBy(rules.content_hash(col("content")).alias("hash"), "content", "part")
        .agg(F.min("rank").alias("best"), collect_list("rank.doc_id").alias("ids"))
    )
    content_window = Window.partitionBy("hash", "content")
    groups = partial_groups.select(
        "ids",
        F.min("best").over(content_window)["doc_id"].alias("keep_id"),
        F.sum(size("ids")).over(content_window).alias("group_size"),
    )
    return groups.select(explode("ids").alias("doc_id"), "keep_id", "group_size")
