"""Tests for weakly supervised quality scoring: text measures, label model and predictions."""

import itertools
import math

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    sample_texts,
    read_arrow_table,
    write_documents,
)
from tests.support import row_multiset, physical_plan, rows
from tillworks.llm import quality
from tillworks.llm.queries import TEXT_MEASURES_SQL, document_quality


def test_text_measures_match_reference_sql(spark, data_dir, tmp_path):
    words = [f"w{n}" for n in range(100)]
    boundary_cases = [
        words[:49],
        words[:50],
        words[:75] + words[:25],
        words[:74] + words[:26],
    ]
    texts = [
        *map(" ".join, boundary_cases),
        "a a a",
        "a a a a",
        "a b c a b c",
        "#*$%&|<>",
    ]
    texts.append(generate_text(60_000))
    input_dir = write_documents(
        tmp_path, texts + EDGE_CASE_TEXTS + sample_texts(data_dir)
    )
    result_df = document_quality(spark, input_dir)
    assert_matches_sql(result_df, TEXT_MEASURES_SQL, input_dir)
    assert rows(result_df.filter("doc_id < 4"), "base_failed") == [
        (True,),
        (False,),
        (False,),
        (True,),
    ]
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_predictions_match_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_arrow_table(data_dir, "labels").to_pylist()
    }
    predictions = document_quality(spark, data_dir).filter("NOT base_failed").collect()
    for label in (0, 1):
        is_correct = [
            row.kept == label for row in predictions if labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_label_model_recovers_accuracies_from_votes_alone():
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]

    def compute_likelihood(votes, true_label) -> float:
        return math.prod(
            (
                0.2
                if vote == quality.ABSTAIN
                else 0.8 * (accuracy if vote == true_label else 1 - accuracy)
            )
            for vote, accuracy in zip(votes, accuracies)
        )

    pattern_counts = {
        votes: round(
            7e5 * compute_likelihood(votes, quality.FOR)
            + 3e5 * compute_likelihood(votes, quality.AGAINST)
        )
        for votes in itertools.product(range(3), repeat=5)
    }
    model = quality.fit_label_model(pattern_counts, 5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.03)


def test_single_failed_rule_does_not_reject_document_in_clean_corpus(spark):
    dollar_sign_text = " ".join(
        word + "$" * (n % 8 == 0)
        for n, word in enumerate(generate_text(200, 999).split())
    )
    scored_df = quality.score_quality(
        documents(
            spark, [dollar_sign_text, *(generate_text(120, n) for n in range(200))]
        )
    )
    assert scored_df.filter("doc_id = 0").first().votes.count(quality.AGAINST) == 1
    assert scored_df.filter("NOT kept").isEmpty()


def test_filter_evaluates_each_row_regardless_of_id_or_duplicate_count(spark):
    # Synthetic text, deliberately corrupted for this test.
    corrupted_text = " ".join(
        word.upper() + "!!! ###" for word in generate_text(100).split()
    )
    clean_docs = [(n, generate_text(100, n)) for n in range(20)] + [
        (None, generate_text(100, 50)),
        (1, generate_text(100, 1)),
    ]
    low_quality_docs = [
        (1, corrupted_text),
        (None, corrupted_text),
        (30, None),
        *((n, corrupted_text) for n in range(100, 400)),
    ]
    docs_df = documents(
        spark, clean_docs + low_quality_docs, "kept", "digest", "words", "votes"
    )
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns and row_multiset(
        filtered_df, "doc_id", "text"
    ) == row_multiset(clean_docs)


def test_text_measures_use_no_python_udfs_and_empty_input_returns_no_rows(spark):
    plan = physical_plan(
        quality.compute_text_measures(documents(spark, ["a"]).repartition(1))
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert quality.score_quality(documents(spark, [])).count() == 0
