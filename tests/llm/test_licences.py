"""Tests for the licence scan: suffix automaton vs. naive search, and match chaining across edits."""

import random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
    sample_texts,
    write_documents,
)
from tests.support import rows
from tillworks.llm.licence_texts import TEMPLATES
from tillworks.llm.licences import (
    TEMPLATE,
    LicenceMatcher,
    tokenize_licence_text,
    scan_licences,
)
from tillworks.llm.queries import LICENCE_PHRASES_SQL, document_licences
from tillworks.llm.suffix_automaton import SuffixAutomaton

TEMPLATE_WORDS = {
    label: tokenize_licence_text(text.encode()) for text, label in TEMPLATES.items()
}
FILLER = tokenize_licence_text(generate_text(100).encode())
MATCHER = LicenceMatcher()


def find_template_spans(words: list[bytes]) -> list:
    return [span for span in MATCHER.spans(words) if span.kind == TEMPLATE]


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_agree_with_naive_search(seed):
    rng = random.Random(seed)
    sequences = ["".join(rng.choices("abc", k=rng.randint(0, 14))) for _ in range(4)]
    text = "".join(rng.choices("aabbcd", k=60))
    automaton = SuffixAutomaton(sequences)
    actual = {
        end: automaton.occurrences(state, length, 2)
        for end, length, state in automaton.matching_statistics(text, 2)
    }
    for end in range(1, len(text) + 1):
        expected = {
            (sequence_id, position): length
            for length in range(2, end + 1)
            for sequence_id, sequence in enumerate(sequences)
            for position in range(len(sequence) + 1)
            if sequence[:position].endswith(text[end - length : end])
        }
        assert actual.get(end, {}) == expected


@pytest.mark.parametrize("label", TEMPLATE_WORDS)
def test_distinguishes_embedded_licence_from_similar_templates(label):
    expected_span = label, TEMPLATE, 100, 100 + len(TEMPLATE_WORDS[label]), 1.0
    assert find_template_spans(FILLER + TEMPLATE_WORDS[label] + FILLER) == [
        expected_span
    ]


def test_chains_matches_across_edits_but_not_long_gaps_or_reordering():
    mit = TEMPLATE_WORDS["mit"]
    (span,) = find_template_spans(
        mit[:50] + [b"example", b"ltd"] + mit[52:90] + mit[110:]
    )
    assert (span.label, span.start, span.coverage) == ("mit", 0, 1 - 22 / len(mit))
    assert find_template_spans(mit[:60] + FILLER + mit[60:120]) == []
    assert find_template_spans(mit[110:] + mit[55:110] + mit[:55]) == []
    assert [
        span.label for span in find_template_spans(mit + TEMPLATE_WORDS["isc"] + mit)
    ] == ["mit", "isc", "mit"]


def test_base_phrases_match_reference_sql_and_labels_are_added(
    spark, data_dir, tmp_path
):
    texts = [
        "CC-BY-NC cc by cc_by_nc; UNDER THE\nMIT license. All rights reserved",
        "Apache License, Version 20, éunder the MIT License, cc by ncé",
        generate_text(150_000) + " Apache License Version 2",
    ]
    folder = write_documents(
        tmp_path, [*texts, *TEMPLATES, *EDGE_CASE_TEXTS, *sample_texts(data_dir)]
    )
    result_df = document_licences(spark, folder)
    assert_matches_sql(result_df, LICENCE_PHRASES_SQL, folder)
    assert rows(
        result_df.filter("doc_id < 3"), "n_base", "last_word", "labels", "score"
    ) == [
        (3, 8, "all-rights-reserved,cc-by-nc,mit", 1),
        (0, None, "", 0),
        (1, 150_000, "apache-2", 1),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = documents(
        spark, [(None, "cc by nc"), (None, "cc by nc"), (1, None)], "spans"
    )
    result_df = scan_licences(docs).selectExpr("doc_id", "n_words", "size(spans)")
    assert rows(result_df) == [(None, 3, 1), (None, 3, 1), (1, 0, 0)]
    assert scan_licences(documents(spark, [])).count() == 0
