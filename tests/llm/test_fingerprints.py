"""Tests for multiset fingerprints: algebraic properties and similarity vs. exact paragraph counts."""

import math
import random
from collections import Counter

from pyspark.sql.functions import array, array_repeat, length, lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import physical_plan, rows
from tillworks.llm import fingerprints


def compute_fingerprints(spark, texts) -> list[tuple]:
    result_df = fingerprints.fingerprint_documents(
        documents(spark, texts, "fingerprint")
    )
    return [tuple(fingerprint) for (fingerprint,) in rows(result_df, "fingerprint")]


def count_paragraphs(text: str | None) -> Counter:
    return Counter(filter(None, (text or "").split("\n")))


def test_fingerprints_match_iff_paragraph_counts_match(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "\n".join(rng.choices(["a", "b", "a b", ""], k=4)) for _ in range(80)
    ]
    pairs = set(
        zip(
            compute_fingerprints(spark, texts),
            (frozenset(count_paragraphs(text).items()) for text in texts),
        )
    )
    assert len(pairs) == len(dict(pairs)) == len({multiset for _, multiset in pairs})
    assert ((0,) * fingerprints.LANES, frozenset()) in pairs


def test_incremental_update_matches_rehash_and_similarity_approximates_cosine(spark):
    lines = [f"paragraph {n}" for n in range(4000)]
    texts = EDGE_CASE_TEXTS + [
        "\n".join(lines[n : n + 2000]) for n in (0, 0, 200, 1000, 2000)
    ]
    texts += [generate_text(300), "\n".join(reversed(generate_text(300).split("\n")))]
    pairs = [(old, new, new) for old, new in zip(texts, texts[1:])]
    revisions_df = spark.createDataFrame(
        pairs, "text string, edited_text string, other_text string"
    )
    comparison_df = fingerprints.compare_revisions(revisions_df)
    assert "Python" not in physical_plan(comparison_df)
    for row in comparison_df.collect():
        old, new = count_paragraphs(row.text), count_paragraphs(row.edited_text)
        norms = math.hypot(*old.values()) * math.hypot(*new.values())
        cosine = (
            sum(old[line] * new[line] for line in old) / norms if norms else old == new
        )
        assert row.edited_fingerprint == row.other_fingerprint
        assert abs(row.near_edited - cosine) < 0.25 and (row.near_edited == 1) == (
            old == new
        )


def test_sums_wrap_on_overflow_and_round_trip_through_hex(spark):
    max_fingerprint = array_repeat(lit(2**31 - 1), fingerprints.LANES)
    paragraphs = array(lit("a"), lit(None), lit("b"))
    encoded = fingerprints.to_hex(
        fingerprints.insert_paragraphs(max_fingerprint, paragraphs)
    )
    restored = fingerprints.delete_paragraphs(
        fingerprints.from_hex(encoded), paragraphs
    )
    assert rows(
        spark.range(1).select(restored == max_fingerprint, length(encoded))
    ) == [(True, 1024)]


def test_group_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    docs = fingerprints.fingerprint_documents(
        documents(spark, ["a\nb", "b", None, "b"])
    )
    ((_, combined),) = rows(fingerprints.combine_fingerprints(docs, ["source"]))
    assert [tuple(combined)] == compute_fingerprints(spark, ["b\nb\na\nb"])
    assert compute_fingerprints(spark, []) == []
