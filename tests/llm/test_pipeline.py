"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import corpus_pipeline
from tests.llm.support import documents, generate_text, write_documents
from tillworks.llm.corpus import DOCUMENT_COLUMNS
from tillworks.scratch import materialize_as_parquet


def test_each_stage_removes_only_expected_documents(spark, vocabulary):
    clean_docs = [
        (n, generate_text(150, n), "en" if n else None, f"s{n % 3}" if n else None)
        for n in range(60)
    ]
    duplicate_docs = [
        clean_docs[1],
        (100, clean_docs[2][1]),
        (101, clean_docs[3][1] + " and so on"),
    ]
    # Synthetic text, deliberately corrupted for this test.
    low_quality_docs = [
        (200, " | ".join(generate_text(150, 200).upper().split())),
        (201, "far too short"),
    ]
    docs_without_words = [(300, None), (301, ""), (302, "1 2 3")]
    docs_df = documents(
        spark,
        clean_docs + duplicate_docs + low_quality_docs + docs_without_words,
        "score",
        "kept",
        "topic",
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize_as_parquet(stage(spark, docs_df, ""))
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    expected = [
        clean_docs + duplicate_docs + low_quality_docs,
        clean_docs + duplicate_docs,
        clean_docs,
    ]
    assert ids_by_stage[:3] == [
        sorted(row[0] for row in stage_docs) for stage_docs in expected
    ]
    assert (
        set(ids_by_stage[3]) < set(ids_by_stage[2]) and 18 <= len(ids_by_stage[3]) <= 42
    )

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, "").collect()
    decode = vocabulary.processor().decode
    assert sorted(row.doc_id for row in encoded_rows) == sorted(ids_by_stage[3] * 2)
    assert all(decode(row.ids) == clean_docs[row.doc_id][1] for row in encoded_rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).count() == 0
