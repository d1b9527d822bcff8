"""Test the corpus pipeline end to end, from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from demandloom.llm.tables import read_documents
from tests.llm.corpus import run_reference_sql, read, make_dirty_rows
from tests.support import make_df, to_tuples


def test_each_stage_consumes_previous_stage_output(spark, data_root, tmp_path):
    stage_dirs = [str(data_root / "sf0.001")]
    for name, apply_stage in corpus_pipeline.PIPELINE_STAGES:
        result_df = apply_stage(
            spark, read_documents(spark, stage_dirs[-1]), stage_dirs[0]
        )
        stage_dirs.append(f"{tmp_path}/{name}")
        result_df.write.parquet(f"{stage_dirs[-1]}/documents.parquet")
    tables = [read(stage_dir, "documents") for stage_dir in stage_dirs]
    for before, after in zip(tables, tables[1:-1]):
        assert 0 < len(after) < len(before) and all(row in before for row in after)

    _, quality_ids, exact_dedup_ids, near_dedup_ids, mixed_ids, packed_ids = (
        {row["doc_id"] for row in rows} for rows in tables
    )
    labels = read(stage_dirs[0], "labels")
    assert sum(
        (row["doc_id"] in quality_ids) == row["quality"] for row in labels
    ) >= 0.97 * len(labels)
    assert exact_dedup_ids == set(
        run_reference_sql(stage_dirs[1], "exact_copy_groups")["keep_id"].to_pylist()
    )
    assert near_dedup_ids == set(
        run_reference_sql(stage_dirs[2], "near_copy_components")[
            "component_id"
        ].to_pylist()
    )
    assert packed_ids == mixed_ids
    end_to_end_rows = to_tuples(corpus_pipeline.run(spark, stage_dirs[0]))
    assert Counter(end_to_end_rows) == Counter(
        tuple(row.values()) for row in tables[-1]
    )


def test_handles_dirty_documents_without_labels(spark, awkward, tmp_path):
    make_dirty_rows(awkward).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    pieces = to_tuples(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "piece")
    )
    assert len(pieces) == len(set(pieces)) > 0 and all(
        doc_id is not None for doc_id, _ in pieces
    )


def test_empty_input(spark, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, quality int", [(1, 1)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
