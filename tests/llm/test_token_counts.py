"""Tests that chunked token counts match the counts from encoding each full text."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    document_rows,
    documents,
    generate_text,
    read_arrow_table,
)
from tests.support import row_multiset, rows
from tillworks.llm.queries import document_token_counts
from tillworks.llm.token_counts import count_tokens


def expected_token_counts(docs, vocabulary) -> list[tuple]:
    encode = vocabulary.processor().encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text, *_ in docs
    ]


@pytest.mark.parametrize(("chunk", "overlap"), [(7, 3), (32, 32)])
def test_counts_are_exact_for_edge_case_texts_with_small_chunks(
    spark, vocabulary, chunk, overlap
):
    rng = random.Random(chunk)
    fragments = [
        " ",
        "  ",
        "▁",
        "a",
        "the",
        "ing",
        "\n",
        "\r",
        ";",
        "🙂",
        "𝔘",
        "漢",
        "é",
        "<s>",
        "==",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(300)
    ]
    counts_df = count_tokens(
        documents(spark, texts, "offset", "digest"), vocabulary, chunk, overlap
    )
    expected = expected_token_counts(document_rows(texts), vocabulary)
    assert row_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == row_multiset(
        expected
    )


def test_overlap_widens_only_when_it_contains_no_token_boundary(spark, vocabulary):
    texts = [generate_text(100_000), "a" * 40_000, "x🙂" * 30_000]
    actual = sorted(rows(count_tokens(documents(spark, texts), vocabulary)))
    assert [row[:3] for row in actual] == expected_token_counts(
        document_rows(texts), vocabulary
    )
    assert [row[3] for row in actual] == [-(-len(texts[0]) // 16_384), 1, 4]


def test_preserves_rows_with_duplicate_or_null_ids(spark, vocabulary):
    docs = [(1, generate_text(99)), (2, "a")] * 2 + [
        (1, generate_text(99, 1)),
        (None, generate_text(99)),
    ]
    counts_df = count_tokens(documents(spark, docs), vocabulary, 100, 30)
    assert row_multiset(counts_df, "doc_id", "n_bytes", "n_tokens") == row_multiset(
        expected_token_counts(docs, vocabulary)
    )
    assert count_tokens(documents(spark, []), vocabulary).count() == 0


def test_counts_are_exact_for_sample_documents(spark, vocabulary, data_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_arrow_table(data_dir, "documents").to_pylist()
    ]
    expected = [
        (*row, row[2] > 4096) for row in expected_token_counts(docs, vocabulary)
    ]
    assert row_multiset(
        document_token_counts(spark, data_dir).drop("n_chunks")
    ) == row_multiset(expected)
