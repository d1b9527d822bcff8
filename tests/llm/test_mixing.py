"""Test token budgets against hand-computed values and mixture sampling against plain Python."""

from collections import Counter
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from demandloom.llm.mixing import (
    LEVELS,
    STANDARD_RECIPE,
    MixtureRecipe,
    allocate_budgets,
    mix_documents,
    select_mixture,
    training_mixture,
)
from tests.llm.corpus import documents, read, make_dirty_rows
from tests.support import assert_same_rows, make_df, to_tuples

LEAVES = [
    ("books", "en", "a", 100),
    ("web", "de", "b", 1000),
    ("web", "en", "c", 10),
    ("web", "en", "d", 200),
    ("web", "en", "spam", 690),
]


@pytest.mark.parametrize(
    ("size", "max_epochs", "budgets"),
    [
        pytest.param(0.016, 1, [16, 4, 6, 6], id="enough"),
        pytest.param(0.08, 1, [80, 20, 10, 50], id="a_source_is_short"),
        pytest.param(0.15, 1, [100, 50, 10, 140], id="a_domain_is_short"),
        pytest.param(0.25, 1, [100, 190, 10, 200], id="a_language_is_short"),
        pytest.param(0.25, 2, [200, 75, 20, 205], id="two_epochs"),
        pytest.param(9.0, 1, [100, 1000, 10, 200], id="all_are_short"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, size, max_epochs, budgets
):
    leaves_df = make_df(
        spark, "domain string, lang string, source string, n_tokens long", LEAVES
    )
    recipe = MixtureRecipe(
        {}, {"lang": {"en": 3}, "source": {"spam": 0}}, size, max_epochs
    )
    assert_same_rows(
        allocate_budgets(leaves_df, recipe).select("source", "budget"),
        zip("abcd", budgets),
    )


def test_mixture_meets_leaf_budgets_and_target_size(spark, any_corpus_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read(any_corpus_dir, "documents")
    }
    token_counts = {
        doc_id: len(text.encode().split()) + 1 for doc_id, text in texts.items()
    }
    samples = (
        training_mixture(spark, any_corpus_dir).orderBy(*LEVELS, "offset").collect()
    )
    leaves = [
        list(rows)
        for _, rows in groupby(samples, lambda row: [row[level] for level in LEVELS])
    ]
    for rows in leaves:
        offset = 0
        for row in rows:
            assert (row.offset, row.n_tokens) == (offset, token_counts[row.doc_id])
            offset += row.n_tokens
        assert sum(row.n_taken for row in rows) == rows[0].leaf_budget
    assert (
        abs(sum(row.n_taken for row in samples) - sum(token_counts.values()))
        <= len(leaves) / 2
    )
    assert (
        max(Counter(row.doc_id for row in samples).values())
        == STANDARD_RECIPE.max_epochs
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_leaf_sample_is_prefix_of_seeded_epoch_order(spark, seed):
    docs_df = documents(spark, [""] * 100)
    epochs_df = docs_df.withColumn("epoch", explode(lit([0, 1, 2]))).select(
        "doc_id", "epoch"
    )
    ordered_rows = to_tuples(
        epochs_df.orderBy("epoch", xxhash64(lit(seed), "epoch", "doc_id"))
    )
    sampled_df = select_mixture(
        docs_df, MixtureRecipe(size=1.504, max_epochs=3, seed=seed), lit(10)
    )
    expected = [(*row, 10) for row in ordered_rows[:150]] + [(*ordered_rows[150], 4)]
    assert (
        to_tuples(sampled_df.orderBy("offset").select("doc_id", "epoch", "n_taken"))
        == expected
    )


def test_returns_one_unmodified_row_per_sample(awkward):
    dirty_df = make_dirty_rows(awkward)
    mixed_df = mix_documents(dirty_df, replace(STANDARD_RECIPE, size=2))
    assert mixed_df.columns == dirty_df.columns
    assert_same_rows(
        mixed_df, to_tuples(dirty_df.filter("doc_id IS NOT NULL").distinct()) * 2
    )


def test_empty_input_and_non_positive_weights(spark, no_documents):
    assert mix_documents(no_documents, STANDARD_RECIPE).isEmpty()
    assert select_mixture(
        documents(spark, ["a"]), MixtureRecipe(weights={"lang": {"en": 0}})
    ).isEmpty()
    with pytest.raises(ValueError, match="Weights"):
        MixtureRecipe(weights={"lang": {"en": -1}})
