"""Tests for segmentation sampling, using exhaustive enumeration and round-trip decoding."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    all_segmentations,
    documents,
    generate_text,
    sample_texts,
)
from tests.support import rows
from tillworks.llm.queries import sampled_segmentations
from tillworks.llm.segmentation import (
    decode_ids,
    piece_log_probabilities,
    sample_segmentations,
)


def exact_segmentation_probabilities(
    text: str, vocabulary, alpha: float
) -> dict[tuple, float]:
    log_weights = alpha * piece_log_probabilities(vocabulary)
    segmentations = all_segmentations(" " + text, vocabulary)
    path_weights = {ids: np.exp(log_weights[list(ids)].sum()) for ids in segmentations}
    total_weight = sum(path_weights.values())
    return {ids: weight / total_weight for ids, weight in path_weights.items()}


def test_large_k_returns_every_segmentation_once(spark, vocabulary):
    probabilities = exact_segmentation_probabilities("the 𝔘 in", vocabulary, 0.5)
    samples = sample_segmentations(
        documents(spark, ["the 𝔘 in"]), vocabulary, k=100
    ).collect()
    assert [row["sample"] for row in samples] == list(range(1, len(probabilities) + 1))
    assert {
        tuple(row.ids): np.exp(row.log_probability) for row in samples
    } == pytest.approx(probabilities)
    assert {row.log_inclusion for row in samples} == {0}


def test_samples_without_replacement_with_unbiased_inclusion_weights(spark, vocabulary):
    num_trials = 6000
    probabilities = exact_segmentation_probabilities("to in", vocabulary, 0.1)
    samples_df = sample_segmentations(
        documents(spark, ["to in"] * num_trials), vocabulary, k=3, alpha=0.1
    )
    frequencies_by_rank = defaultdict(Counter)
    weighted_estimates = Counter()
    for row in samples_df.collect():
        frequencies_by_rank[row["sample"]][tuple(row.ids)] += 1 / num_trials
        weighted_estimates[tuple(row.ids)] += (
            np.exp(row.log_probability - row.log_inclusion) / num_trials
        )
    for ids, probability in probabilities.items():
        second_draw_probability = sum(
            p * probability / (1 - p)
            for other_ids, p in probabilities.items()
            if other_ids != ids
        )
        assert frequencies_by_rank[1][ids] == pytest.approx(probability, abs=0.02)
        assert frequencies_by_rank[2][ids] == pytest.approx(
            second_draw_probability, abs=0.02
        )
        assert weighted_estimates[ids] == pytest.approx(probability, abs=0.02)


def test_edge_case_texts_round_trip_with_spark_and_model_decoders(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000), "a" * 5000, " " * 300]
    samples_df = sample_segmentations(
        documents(spark, texts, "ids", "key", "sample"), vocabulary, k=3
    )
    processor = vocabulary.processor()
    encodings = defaultdict(list)
    for row in samples_df.withColumn(
        "decoded", decode_ids("ids", vocabulary)
    ).collect():
        assert row.round_trips and row.log_inclusion <= 0
        assert row.decoded == processor.decode(row.ids) == (texts[row.doc_id] or "")
        encodings[row.doc_id].append(tuple(row.ids))
    assert encodings[0] == encodings[1] == [()] and len(encodings[len(texts) - 1]) == 3
    assert len(encodings) == len(texts) and all(
        len(set(e)) == len(e) for e in encodings.values()
    )


def test_samples_depend_only_on_row_key_and_seed(spark, vocabulary):
    docs = [
        (1, generate_text(50)),
        (1, generate_text(50)),
        (2, generate_text(50)),
        (None, generate_text(50)),
        (3, generate_text(900, 1)),
    ]

    def collect_second_samples(docs_df, seed=0) -> set:
        samples = (
            sample_segmentations(docs_df, vocabulary, seed=seed)
            .filter("sample = 2")
            .collect()
        )
        return {(row.doc_id, tuple(row.ids)) for row in samples}

    single_partition_samples = collect_second_samples(
        documents(spark, docs).coalesce(1)
    )
    assert len({ids for _, ids in single_partition_samples}) == 4
    assert single_partition_samples == collect_second_samples(
        documents(spark, docs[::-1]).repartition(5)
    )
    assert not single_partition_samples & collect_second_samples(
        documents(spark, docs), seed=1
    )


def test_invalid_ids_decode_to_null_and_empty_input_returns_no_rows(spark, vocabulary):
    sequences = [
        (None,),
        ([-1],),
        ([10**6],),
        ([264, None],),
        ([],),
        ([1, 264, 2],),
        ([258],),
    ]
    encoded_df = spark.createDataFrame(sequences, "ids array<int>")
    decoded_df = encoded_df.select(decode_ids("ids", vocabulary))
    assert [text for (text,) in rows(decoded_df)] == [
        None,
        None,
        None,
        None,
        "",
        "a",
        "�",
    ]
    assert sample_segmentations(documents(spark, []), vocabulary).count() == 0


def test_all_sample_documents_round_trip(spark, data_dir):
    round_trip_flags = rows(sampled_segmentations(spark, data_dir), "round_trips")
    assert round_trip_flags == [(True,)] * 2 * len(sample_texts(data_dir))
