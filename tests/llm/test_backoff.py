"""Test Stupid Backoff scores against reference SQL, hand-computed values and plain Python."""

import math
from collections import Counter

import pytest

from demandloom.llm.backoff import count_ngrams, document_perplexities, score_documents
from demandloom.sources.scratch import stage
from tests.llm.corpus import run_reference_sql, documents, make_dirty_rows, random_words
from tests.support import assert_same_rows, assert_same_table


def test_matches_reference_sql(spark, any_corpus_dir):
    expected = run_reference_sql(any_corpus_dir, "document_perplexities")
    assert_same_table(document_perplexities(spark, any_corpus_dir), expected)


def test_scores_unaffected_by_small_shards_and_dirty_rows(awkward, awkward_corpus_dir):
    result_df = score_documents(make_dirty_rows(awkward), shard_bytes=10_000)
    assert_same_table(
        result_df, run_reference_sql(awkward_corpus_dir, "document_perplexities")
    )


def test_each_backoff_level_matches_hand_computed_score(spark):
    counts_df = stage(count_ngrams(documents(spark, ["a b c", "A b d a c"])))
    score = 3 / 8 * 2 / 3 * 1 / 2 * (0.4**2 * 1 / 8) * (0.4 * 1 / 1) * (0.4**3 / 8)
    result_df = score_documents(documents(spark, ["a b c d a new", None]), counts_df)
    assert_same_rows(
        result_df, [(0, 6, 1, math.log10(score), score ** (-1 / 6)), (1, 0, 0, 0, None)]
    )


@pytest.mark.parametrize("order", [1, 4])
def test_saved_model_scores_larger_corpus(spark, order):
    texts = [[word[0] for word in random_words(n, 5 * n)] for n in range(40)]
    counts = Counter(
        tuple(text[end - n : end])
        for text in texts[:20]
        for end in range(1, len(text) + 1)
        for n in range(min(order, end) + 1)
    )

    def score_ngram(ngram):
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    expected = [
        sum(
            math.log10(score_ngram(tuple(text[: end + 1][-order:])))
            for end in range(len(text))
        )
        for text in texts
    ]
    docs_df = documents(spark, map(" ".join, texts))
    counts_df = stage(count_ngrams(docs_df.filter("doc_id < 20"), order))
    result_df = score_documents(docs_df, counts_df, order, shard_bytes=300)
    assert_same_rows(result_df.select("doc_id", "log10_score"), enumerate(expected))


def test_empty_corpora(spark, no_documents):
    assert score_documents(no_documents).isEmpty()
    result_df = score_documents(
        documents(spark, ["a"]), stage(count_ngrams(no_documents))
    )
    assert_same_rows(result_df, [(0, 1, 1, math.log10(0.4), 2.5)])
