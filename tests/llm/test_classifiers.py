"""Test the quality and language classifiers on held-out data and synthetic edge cases."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from demandloom.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_document_languages,
    make_codewords,
    with_language,
)
from demandloom.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    score_document_quality,
    with_quality,
)
from demandloom.llm.tables import read_documents, read_labels
from demandloom.llm.training import (
    SampleLimits,
    draw_sample,
    fit_linear_svm,
    is_held_out,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    read,
    make_dirty_rows,
    random_words,
)
from tests.support import assert_same_rows, make_df, to_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_svm_solver_minimizes_objective():
    rng, cost = np.random.default_rng(0), 0.5
    points = rng.normal(size=(80, 2)).astype(np.float32)
    targets = np.sign(points @ [[1, -2], [1, 1]] + rng.normal(size=(80, 2))).astype(
        np.float32
    )
    fitted_weights = fit_linear_svm(
        [(np.arange(2), point) for point in points], targets, 2, cost, 2000, 1e-5
    )
    grid = np.array(list(itertools.product(np.linspace(-3, 3, 151), repeat=2)))
    for weights, labels in zip(fitted_weights.T, targets.T):
        candidates = np.vstack([weights, grid])
        losses = np.maximum(0, 1 - labels * (candidates @ points.T)).sum(axis=1)
        objectives = (candidates**2).sum(axis=1) / 2 + cost * losses
        assert objectives[0] <= objectives.min() + 1e-3


def test_sample_respects_limits_and_keeps_full_texts_and_rare_labels(spark):
    docs_df = documents(spark, ["x" * 500, None, *["ten letter"] * 200])
    labels_df = docs_df.selectExpr("doc_id", "if(doc_id < 5, 'rare', 'usual') AS label")
    _, labels, texts = zip(
        *to_tuples(
            draw_sample(docs_df, labels_df, SampleLimits(30, 205), balanced=True)
        )
    )
    assert texts == ("ten letter",) * 20 and labels.count("rare") >= 2
    assert draw_sample(docs_df, labels_df, SampleLimits(7, 10**6)).count() <= 7


def test_quality_accuracy_on_held_out_documents(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in score_document_quality(spark, data_dir).collect()
    }
    assert rows_by_id.keys() == {row["doc_id"] for row in read(data_dir, "documents")}
    for doc_id, row in rows_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for quality in (0, 1):
        class_rows = [
            rows_by_id[x["doc_id"]]
            for x in read(data_dir, "labels")
            if x["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.95
        )


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    true_langs = {row["doc_id"]: row["lang"] for row in read(data_dir, "documents")}
    rows = identify_document_languages(spark, data_dir).collect()
    assert len(rows) == len(true_langs)
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )


def test_no_leakage_from_held_out_labels_or_source_column(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    masked_lang = when(is_held_out(), "xx").otherwise(col("lang"))
    masked_df = read_documents(spark, input_dir).withColumns(
        {"lang": masked_lang, "source": lit("")}
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    flipped_quality = F.abs(col("quality") - is_held_out().cast("int"))
    labels_df = read_labels(spark, input_dir).withColumn("quality", flipped_quality)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    for job in (score_document_quality, identify_document_languages):
        assert_same_rows(job(spark, str(tmp_path)), job(spark, input_dir))


def test_quality_model_scores_full_text_and_handles_dirty_rows(spark):
    good_texts = [" ".join(random_words(n, 50)) for n in range(40)]
    bad_texts = ["!! ".join(random_words(n, 50)).upper() for n in range(40, 80)]
    labels = [(n, int(n < 40)) for n in range(80)]
    labels += [(0, 1), (None, 0), (1, None), (2, 7), (999, 0)]
    model = fit_quality_model(
        make_dirty_rows(documents(spark, good_texts + bad_texts)),
        make_df(spark, LABELS_SCHEMA, labels),
    )

    long_text = " ".join(random_words(99, 50) * 30_000)
    texts = [long_text, f"{long_text} {bad_texts[0]}", *EDGE_CASE_TEXTS]
    scores = dict(
        to_tuples(
            with_quality(documents(spark, texts), model).select("doc_id", "score")
        )
    )
    assert scores[0] > 0.5 and scores[1] < scores[0] - 0.1
    assert scores[2] == scores[3] == scores[4] and all(
        0 <= x <= 1 for x in scores.values()
    )
    dirty_df = make_dirty_rows(documents(spark, [good_texts[0], bad_texts[0]]))
    assert_same_rows(
        drop_low_quality(dirty_df, model), dirty_df.filter(col("text") == good_texts[0])
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_quality_model_with_fewer_than_two_classes(
    spark, no_documents, labels, predicted
):
    docs_df = documents(spark, ["some words", None])
    model = fit_quality_model(docs_df, make_df(spark, LABELS_SCHEMA, labels))
    assert (
        to_tuples(with_quality(docs_df, model).select("predicted"))
        == [(predicted,)] * 2
    )
    assert with_quality(no_documents, model).isEmpty()


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 16, 17])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = make_codewords(n_languages)
    n_bits = codewords.shape[1]
    min_distance = min((a != b).sum() for a, b in itertools.combinations(codewords, 2))
    assert min_distance > n_bits / 2
    model = LanguageModel([], codewords, None, np.full(codewords.shape, 1 / n_bits))
    corrupted = codewords * np.where(np.arange(n_bits) < (min_distance - 1) // 2, -1, 1)
    assert list(model.decode(corrupted).argmax(axis=1)) == list(range(n_languages))


def test_language_model_handles_many_languages_ambiguity_and_non_alphabetic_text(spark):
    rng = random.Random(0)
    alphabets = dict(
        zip("abcdefg", ["abcd", "efgh", "ijkl", "mnop", "абвг", "αβγδ", "日本語字"])
    )

    def make_text(lang, n_words=60):
        return " ".join(
            "".join(rng.choices(alphabets[lang], k=4)) for _ in range(n_words)
        )

    rows = [(n, make_text(lang), lang, None) for n, lang in enumerate([*alphabets] * 8)]
    rows += [(100, None, "a", None), (101, make_text("a"), None, None)]
    model = fit_language_model(make_dirty_rows(make_df(spark, DOCUMENTS_SCHEMA, rows)))
    mixed_text = " ".join([make_text("a")] * 2_000 + [make_text("b")] * 8_000)
    texts = [
        *[make_text(lang, 12) for lang in alphabets],
        mixed_text,
        "zzz",
        None,
        "",
        "12 !?",
    ]
    actual = with_language(make_dirty_rows(documents(spark, texts)), model).filter(
        "doc_id IS NOT NULL"
    )
    actual = sorted(
        set(to_tuples(actual.select("doc_id", "lang_pred", "ambiguous", "score")))
    )
    assert [row[1:3] for row in actual[:8]] == [
        (lang, False) for lang in [*alphabets, "b"]
    ]
    assert actual[8][1] in alphabets and actual[8][2]
    assert [row[1:] for row in actual[9:]] == [("und", True, 0)] * 3


def test_language_model_with_fewer_than_two_languages(spark, no_documents):
    docs_df = documents(spark, ["some words"])
    for train_df, expected in [
        (no_documents, ("und", 0, True)),
        (docs_df, ("en", 1, False)),
    ]:
        model = fit_language_model(train_df)
        assert to_tuples(with_language(docs_df.select("text"), model).drop("text")) == [
            expected
        ]
        assert with_language(no_documents, model).isEmpty()
