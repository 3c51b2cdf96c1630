"""Tests that the grouped similarity join exactly matches a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_text,
)
from tests.support import row_multiset, rows
from tillworks.llm import jaccard_join, token_groups, token_matrix
from tillworks.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similarity_components,
    similarity_join,
)
from tillworks.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents


def brute_force_similarity_join(texts, width: int, threshold: float) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[n : n + width]) for n in starts})
    min_similarity = Fraction(str(threshold))
    links = [
        [
            m
            for m, b in enumerate(shingle_sets)
            if m != n and a and len(a & b) >= min_similarity * len(a | b)
        ]
        for n, a in enumerate(shingle_sets)
    ]
    labels, next_labels = None, list(range(len(shingle_sets)))
    while next_labels != labels:
        labels = next_labels
        next_labels = [
            min(labels[m] for m in [n, *neighbors]) for n, neighbors in enumerate(links)
        ]
    return [
        (n, len(shingle_sets[n]), labels[n], len(links[n]))
        for n in range(len(shingle_sets))
    ]


def generate_edited_texts(seed: int) -> list[str]:
    """Generate texts by editing earlier ones, many near the threshold and some with boilerplate."""
    rng, texts = random.Random(seed), []
    for size in (3, 8, 20, 40, 90, 200):
        variants = [
            generate_text(size, size).split()
            + generate_text(30, 7).split() * (size in (8, 90))
        ]
        for _ in range(45):
            words = list(rng.choice(variants))
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            inserted = [f"new{rng.randrange(9)}"] * rng.randint(0, 1)
            words[position : position + rng.randint(0, 2)] = inserted
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def generate_near_duplicates(n: int) -> list[str]:
    """Generate `n` variants of one base text, each with one word replaced by a unique word."""
    words = [f"w{k}" for k in range(200)]
    return [
        " ".join([*words[: k % 200], f"own{k}", *words[k % 200 + 1 :]])
        for k in range(n)
    ]


@pytest.fixture
def opened(monkeypatch) -> list[int]:
    """Spy on `jaccard_join._open`, recording the number of candidate group pairs per call."""
    counts, original_open = [], jaccard_join._open

    def open_spy(pairs, *args):
        counts.append(pairs.count())
        return original_open(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_open", open_spy)
    return counts


def test_matches_reference_sql_on_sample_documents(spark, data_dir):
    assert_matches_sql(
        similar_documents(spark, data_dir), SIMILAR_DOCUMENTS_SQL, data_dir
    )


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", JoinSettings()),
        (
            "spark_without_broadcasts",
            JoinSettings(3, 0.9, group_size=3, counter_bits=6),
        ),
        ("spark", JoinSettings(2, 0.6, group_size=1)),
        ("spark", JoinSettings(group_size=4, common_count=5)),
    ],
)
def test_join_matches_brute_force_regardless_of_partitioning(
    request, monkeypatch, session, settings
):
    monkeypatch.setattr(token_matrix, "_GROUPS_PER_SALT", settings.group_size)
    texts = generate_edited_texts(settings.width) + EDGE_CASE_TEXTS * 2
    docs = documents(
        request.getfixturevalue(session), texts, "group", "digest", "n_links"
    )
    expected = brute_force_similarity_join(texts, settings.width, settings.threshold)
    assert sorted(rows(similarity_join(docs, settings))) == expected


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", JoinSettings(3, 0.9, group_size=2, crowd_groups=2)),
        (
            "spark_without_broadcasts",
            JoinSettings(group_size=3, common_count=5, crowd_groups=1),
        ),
    ],
)
def test_preclustering_on_hot_shingles_preserves_components(
    request, monkeypatch, opened, session, settings
):
    monkeypatch.setattr(token_matrix, "_GROUPS_PER_SALT", 2)
    texts = (
        generate_edited_texts(7)
        + generate_near_duplicates(30) * 2
        + EDGE_CASE_TEXTS * 2
    )
    docs = documents(request.getfixturevalue(session), texts, "family", "anchor")
    expected = [
        row[:3]
        for row in brute_force_similarity_join(
            texts, settings.width, settings.threshold
        )
    ]
    assert sorted(rows(similarity_components(docs, settings))) == expected
    assert len(opened) == 2 and min(opened) > 0


def test_candidate_pairs_scale_linearly_with_near_duplicate_groups(spark, opened):
    n_groups, group_size = 400, 10
    docs = documents(spark, generate_near_duplicates(n_groups * group_size))
    deduplicated_df = drop_near_duplicates(
        docs, JoinSettings(group_size=group_size, crowd_groups=2)
    )
    assert rows(deduplicated_df, "doc_id") == [(0,)]
    assert sum(opened) < 8 * n_groups


def test_salted_join_emits_each_pair_once_except_within_largest_family(
    spark, monkeypatch
):
    monkeypatch.setattr(token_matrix, "_GROUPS_PER_SALT", 3)
    families = [1] * 20 + [2] * 4 + [None] * 7
    entries = [(9, group, family, True) for group, family in enumerate(families)]
    schema = "shingle long, group long, family long, `leading` boolean"
    larger_df, smaller_df = token_matrix._salt_join_sides(
        spark.createDataFrame(entries, schema)
    )
    pairs_df = (
        larger_df.alias("a")
        .join(smaller_df.alias("b"), "salt")
        .select("a.group", "b.group")
    )
    group_ids = range(len(families))
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b) for a in group_ids for b in group_ids if max(a, b) >= 20
    ]
    assert max(n for _, n in larger_df.groupBy("salt").count().collect()) <= 3


def test_shared_template_alone_produces_no_candidate_pairs(spark, opened):
    template = [f"t{k}" for k in range(169)]
    texts = [
        " ".join(template + [f"own{n}.{k}" for k in range(35)]) for n in range(200)
    ]
    result_df = similarity_join(documents(spark, texts), JoinSettings(group_size=4))
    assert opened == [0] and result_df.filter("n_links > 0").isEmpty()


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    def make_text(prefix: str, n: int) -> str:
        return " ".join(f"{prefix}{k}" for k in range(n))

    long_text = make_text("c", 300_000)
    texts = [
        make_text("a", 12),
        make_text("a", 11),
        make_text("b", 11),
        make_text("b", 10),
    ]
    texts += [long_text, f"{long_text} end", f"{long_text} {make_text('d', 40_000)}"]
    result_df = similarity_join(documents(spark, texts), JoinSettings(3, 0.9)).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in result_df.collect()] == [0, 0, 2, 3, 4, 4, 6]


def test_group_union_prunes_queries_before_computing_overlaps(monkeypatch):
    def make_group(*ranges):
        shingle_sets = [np.arange(*bounds, dtype=np.uint64) for bounds in ranges]
        return token_groups.Group.of(
            range(len(shingle_sets)), [1] * len(shingle_sets), shingle_sets
        )

    deserialized = token_groups.Group.from_bytes(
        make_group((0, 10), (1, 11)).to_bytes()
    )
    links = token_groups.find_links_between(
        make_group((0, 9), (5, 15)), deserialized, Fraction(9, 10)
    )
    assert links.tolist() == [[True, False], [False, False]]
    monkeypatch.delattr(token_groups, "_overlaps")
    assert not token_groups.find_links_between(
        make_group((5, 15)), deserialized, Fraction(9, 10)
    ).any()


def test_serialized_near_duplicate_group_is_close_to_union_size():
    words = generate_text(500).split()
    texts = (
        " ".join([*words[:n], "edited", *words[n + 1 :]]).encode() for n in range(500)
    )
    shingle_sets = [token_groups.hash_shingles(text, 5) for text in texts]
    group = token_groups.Group.of(range(500), [1] * 500, shingle_sets)
    serialized = group.to_bytes()
    assert all(map(np.array_equal, token_groups.Group.from_bytes(serialized), group))
    assert len(serialized) < group.union.nbytes + group.places.nbytes / 20


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(100)
    other_text = generate_text(100, 1)
    texts = [(5, text), (5, text), (7, text + " end"), (9, other_text), (None, text)]
    docs = documents(spark, [*texts, (3, None), (4, None)], "count", "row")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id") == row_multiset(
        [(5,), (9,), (None,), (3,), (4,)]
    )


def test_join_uses_longest_text_for_duplicate_ids(spark):
    texts = generate_near_duplicates(200)
    longer_rows = [(n, generate_text(250, n)) for n in range(2, 200)]
    result_df = similarity_join(documents(spark, [*enumerate(texts), *longer_rows]))
    expected = brute_force_similarity_join(
        [*texts[:2], *(text for _, text in longer_rows)], 5, 0.8
    )
    assert sorted(rows(result_df)) == expected


def test_empty_input_returns_no_rows(spark):
    assert similarity_join(documents(spark, [])).count() == 0
    assert similarity_components(documents(spark, [])).count() == 0
