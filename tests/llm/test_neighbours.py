"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pytest

from demandloom.llm.hnsw import build_layers, search_layers, unflatten_layers
from demandloom.llm.neighbours import build_index, nearest_embeddings, search_index
from demandloom.sources.scratch import stage
from tests.llm.corpus import read, make_dirty_rows
from tests.support import assert_same_rows, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_and_exact_scores_on_sample_data(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    rows = read(input_dir, "embeddings")
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    result_pdf = nearest_embeddings(spark, input_dir).orderBy("rank").toPandas()
    assert set(result_pdf.query_id) == set(ids[ids % 20 == 0])
    recalls = []
    for query_id, hits in result_pdf.groupby("query_id"):
        scores = dict(zip(ids, vectors @ vectors[ids == query_id][0]))
        del scores[query_id]
        assert (
            list(hits["rank"]) == list(range(1, 21))
            and hits.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(hits.score, hits.vec_id.map(scores), rtol=1e-13)
        recalls.append(hits.vec_id.isin(sorted(scores, key=scores.get)[-20:]).mean())
    assert np.mean(recalls) >= 0.99


@pytest.mark.parametrize("kind", ["sphere", "uneven_norms", "tight_clusters"])
def test_recall_on_single_large_hnsw_graph(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 48))
    if kind == "tight_clusters":
        vectors = vectors[rng.choice([0] * 10 + list(range(20)), 4000)] + 0.1 * vectors
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "uneven_norms":
        vectors *= rng.lognormal(0, 0.5, (4000, 1))
    vectors = vectors.astype(np.float32)
    layers = unflatten_layers(
        np.concatenate(build_layers(vectors, 16, 100), axis=None), 4000, 16
    )
    assert [len(layer) for layer in layers] == [4000, 250, 15]
    results = search_layers(vectors, layers, vectors[-200:], 128)
    ground_truth = np.argsort(vectors[-200:] @ vectors.T)[:, -20:]
    assert (
        np.mean(
            [
                np.isin(true_ids, hits).mean()
                for true_ids, hits in zip(ground_truth, results)
            ]
        )
        >= 0.95
    )


def test_handles_ties_duplicates_invalid_vectors_and_query_batches(spark):
    valid = [[1.0, 0.0]] * 120 + [[1.0, 5.0], [0.0, -1.0], [-2.0, 0.5]]
    valid += [[1.0] * 3, [-1.0] * 3, [7.0]]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    dirty_df = make_dirty_rows(
        make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(valid + invalid))), "vec_id"
    )
    expected = []
    for query_id, query in enumerate(valid):
        candidates = [
            (n, x)
            for n, x in enumerate(valid)
            if n != query_id and len(x) == len(query)
        ]
        ranked = sorted((-np.dot(query, vector), n) for n, vector in candidates)[:3]
        expected += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked, 1)
        ]
    assert_same_rows(
        search_index(stage(build_index(dirty_df)), dirty_df, k=3, block_rows=150),
        expected,
    )


def test_empty_index_or_queries(spark):
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    single_row_df = make_df(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    assert search_index(stage(build_index(empty_df)), single_row_df).isEmpty()
    assert search_index(stage(build_index(single_row_df)), empty_df).isEmpty()
