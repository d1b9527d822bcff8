"""Test exact and near-duplicate detection against SQL and plain Python. All texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import length

from demandloom.llm import grouping, near_copies
from demandloom.llm.arrays import pack_cells
from demandloom.llm.exact_copies import (
    IGNORE_WHITE_SPACE_RULES,
    CopyRules,
    drop_copies,
    exact_copy_groups,
    find_copies,
)
from demandloom.llm.near_copies import (
    count_overlaps,
    drop_near_copies,
    find_near_copies,
    near_copy_components,
)
from tests.llm.corpus import run_reference_sql, documents, make_dirty_rows, random_words
from tests.support import assert_same_rows, assert_same_table


@pytest.mark.parametrize("job", [exact_copy_groups, near_copy_components])
def test_matches_reference_sql(spark, any_corpus_dir, job):
    assert_same_table(
        job(spark, any_corpus_dir), run_reference_sql(any_corpus_dir, job.__name__)
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    docs_df = documents(spark, ["ab", "a b", "a\nb", "a\xa0b", None, " ", "AB"])
    actual = find_copies(docs_df, IGNORE_WHITE_SPACE_RULES).orderBy("doc_id").collect()
    assert [row.keep_id for row in actual] == [1, 1, 1, 3, 5, 5, 6]
    assert [row.group_size for row in actual] == [3, 3, 3, 1, 2, 2, 1]


def test_hash_collisions_do_not_merge_distinct_texts_in_large_group(spark, monkeypatch):
    monkeypatch.setattr(grouping, "MAX_BROADCAST_IDS", 0)
    texts = ["ab", "cd", "ef", "long"] + ["cd", "ab", "ab"] * 200
    result_df = find_copies(documents(spark, texts), CopyRules(content_hash=length))
    expected_groups = [
        (n, texts.index(text), texts.count(text)) for n, text in enumerate(texts)
    ]
    assert_same_rows(result_df, [(*row, row[0] == row[1]) for row in expected_groups])


@pytest.mark.parametrize("drop", [drop_copies, drop_near_copies])
def test_deduplication_keeps_one_unmodified_row_per_group(spark, drop):
    dirty_df = make_dirty_rows(
        documents(spark, ["a b c d e f", "other", "a b c d e f", None])
    )
    deduped_df = drop(dirty_df)
    assert deduped_df.columns == dirty_df.columns
    assert_same_rows(deduped_df, dirty_df.filter("doc_id != 2").distinct())


@pytest.mark.parametrize("find", [find_copies, find_near_copies])
def test_empty_input(no_documents, find):
    assert find(no_documents).isEmpty()


def test_similarity_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{n}" for n in range(129)]
    shingle_counts = [125, 100, 80, 63]
    result_df = find_near_copies(
        documents(spark, [" ".join(words[: n + 4]) for n in shingle_counts])
    )
    assert_same_rows(
        result_df, [(0, 125, 0, 1), (1, 100, 0, 2), (2, 80, 0, 1), (3, 63, 3, 0)]
    )


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(5, 80, True), (2, 55, True), (5, 85, False)]
)
def test_small_blocks_match_brute_force_jaccard(spark, width, percent, count_links):
    rng, texts = random.Random(0), [random_words(n, 70) for n in range(6)]
    for n in range(200):
        words = list(rng.choice([texts[0], rng.choice(texts)]))
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = random_words(
            100 + n, rng.randrange(3)
        )
        texts.append(words)
    texts += [texts[1][:45] + random_words(500 + n, n // 3) for n in range(40)]

    shingles = [set(zip(*[words[n:] for n in range(width)])) for words in texts]
    adjacency = np.array(
        [[100 * len(a & b) >= percent * len(a | b) for a in shingles] for b in shingles]
    )
    reachable = np.linalg.matrix_power(adjacency, 256)
    expected = zip(
        range(len(shingles)),
        map(len, shingles),
        reachable.argmax(1),
        adjacency.sum(1) - 1,
    )
    docs_df = documents(spark, map(" ".join, texts))
    result_df = find_near_copies(
        docs_df, width, percent, count_links, block_entries=800
    )
    assert_same_rows(result_df, [row[: 3 + count_links] for row in expected])


def test_large_near_duplicate_cluster_needs_few_tiles_per_row(spark, monkeypatch):
    original_multiply = near_copies._multiply_tiles
    visit_counts = []

    def multiply_tiles_spy(rows_df, visits_df, threshold_pct):
        visit_counts.append(visits_df.count())
        return original_multiply(rows_df, visits_df, threshold_pct)

    monkeypatch.setattr(near_copies, "_multiply_tiles", multiply_tiles_spy)
    words = [f"w{n}" for n in range(104)]
    # In the cluster, only the text with no extra word is similar enough to the 84-word prefix.
    texts = [words[:84], *[[*words, f"x{n}"] for n in range(2000)], words, words[:60]]
    docs_df = documents(spark, map(" ".join, texts))
    result_df = find_near_copies(docs_df, count_links=False, block_entries=4_000)
    assert_same_rows(result_df.groupBy("component_id").count(), [(0, 2002), (2002, 1)])
    assert sum(visit_counts) < 6 * len(texts)


def test_count_overlaps_matches_matrix_product_for_sparse_and_dense_columns():
    rng = np.random.default_rng(0)
    density = np.repeat([0.01, 0.5, 1], [3000, 20_000, 1])
    left, right = (rng.random((n, len(density))) < density for n in (70, 90))
    cells = [
        pack_cells([block.nonzero()[1]], block.sum(1)).to_pylist()
        for block in (left, right)
    ]
    assert (count_overlaps(*cells) == left.astype(float) @ right.T).all()
