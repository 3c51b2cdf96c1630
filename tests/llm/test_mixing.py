"""Tests that raked probabilities match all three target marginals and that sampling follows them."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tillworks.llm import mixing
from tillworks.llm.mixing import (
    add_token_counts_and_topics,
    sample_mixture,
    fit_mixture,
    compute_mixture_marginals,
)
from tillworks.llm.queries import raked_mixture

TARGETS = {
    "source": {"web": 2, "books": 1, "news": 1},
    "lang": {"en": 1, "de": 1},
    "topic": {"law": 1, "sport": 3},
}
SCHEMA = "doc_id long, source string, lang string, topic string, n_tokens long"


def make_skewed_corpus(spark):
    rng, corpus = random.Random(0), []
    for doc_id in range(9000):
        source = rng.choices(["web", "books", "news"], [6, 2, 1])[0]
        lang = rng.choices(["en", "de"], [4 if source == "web" else 1, 1])[0]
        topic = rng.choices(["law", "sport"], [2 if lang == "de" else 1, 1])[0]
        corpus.append((doc_id, source, lang, topic, rng.randint(50, 150)))
    return spark.createDataFrame(corpus, SCHEMA)


def collect_sampling_result(docs_df, **fit_options) -> pd.DataFrame:
    result_pdf = sample_mixture(docs_df, fit_mixture(docs_df, **fit_options)).toPandas()
    return result_pdf.assign(
        expected=result_pdf.n_tokens * result_pdf.probability
    ).sort_values("doc_id")


def test_probabilities_match_document_level_raking(spark_without_broadcasts):
    result_pdf = collect_sampling_result(
        make_skewed_corpus(spark_without_broadcasts), targets=TARGETS, token_share=0.15
    )
    weights = result_pdf.n_tokens.astype(float)
    for column, target_weights in list(TARGETS.items()) * 50:
        target_tokens = (
            result_pdf[column].map(target_weights)
            / sum(target_weights.values())
            * 0.15
            * result_pdf.n_tokens.sum()
        )
        weights *= target_tokens / weights.groupby(result_pdf[column]).transform("sum")
    assert np.allclose(result_pdf.expected, weights, rtol=0.005)

    sample_pdf = result_pdf[result_pdf.selected]
    for column, target_weights in TARGETS.items():
        shares = sample_pdf.groupby(column).n_tokens.sum() / sample_pdf.n_tokens.sum()
        assert (shares * sum(target_weights.values())).to_dict() == pytest.approx(
            target_weights, rel=0.12
        )


@pytest.mark.parametrize(("max_sweeps", "settled"), [(0, False), (50, True)])
def test_mixture_reports_convergence_and_marginals(spark, max_sweeps, settled):
    docs_df = make_skewed_corpus(spark).withColumn("value", lit("clash"))
    mixture = fit_mixture(docs_df, TARGETS, token_share=0.15, max_sweeps=max_sweeps)
    marginals_pdf = compute_mixture_marginals(
        sample_mixture(docs_df, mixture)
    ).toPandas()
    totals = marginals_pdf.groupby("marginal")[["available", "selected"]].sum()
    expected_tokens = dict(zip(marginals_pdf.value, marginals_pdf.expected))
    assert len(totals) == 3 and len(totals.drop_duplicates()) == 1
    assert (
        mixture.settled
        == settled
        == (expected_tokens["en"] == pytest.approx(expected_tokens["de"], rel=0.01))
    )


def test_marginals_match_targets_when_probabilities_are_capped_at_one(spark):
    result_pdf = collect_sampling_result(
        make_skewed_corpus(spark), targets=TARGETS, token_share=0.33, tolerance=1e-3
    )
    assert result_pdf.probability.max() == 1
    for column, target_weights in TARGETS.items():
        shares = (
            result_pdf.groupby(column).expected.sum()
            / result_pdf.n_tokens.sum()
            * sum(target_weights.values())
        )
        assert (shares / 0.33).to_dict() == pytest.approx(target_weights, rel=0.02)


def test_source_meets_target_with_many_saturated_cells(spark):
    corpus = [(n, "web", "en", f"t{n}", 100) for n in range(60)]
    skewed_factors = {"lang": {}, "topic": {f"t{n}": 1000.0**-n for n in range(60)}}
    sources_df = mixing._aggregate_source_cells(
        spark.createDataFrame(corpus, SCHEMA), None, 0.875, 1
    )
    (factor,) = sources_df.select(mixing._solve_source_factor(skewed_factors)).first()
    expected_tokens = sum(
        100 * min(1, factor * weight) for weight in skewed_factors["topic"].values()
    )
    assert expected_tokens == pytest.approx(0.875 * 6000)


def test_small_source_is_fully_sampled_and_untargeted_source_is_excluded(spark):
    corpus = [
        (1, "a", "en", "x", 10),
        (2, None, "en", None, 1000),
        (3, "b", None, "x", 1000),
    ]
    corpus += [
        (4, "c", "en", "x", None),
        (None, "a", "en", "x", 0),
        (2, None, "en", None, 1000),
    ]
    docs_df = spark.createDataFrame(corpus, SCHEMA).withColumn("factor", lit("clash"))
    result_pdf = collect_sampling_result(
        docs_df, targets={"source": {"a": 1, "": 1, "absent": 5}}
    )
    assert result_pdf.probability.tolist() == pytest.approx(
        [1, 0.37625, 0.37625, 0, 0, 1]
    )
    assert (
        set(result_pdf.factor) == {"clash"}
        and result_pdf[result_pdf.doc_id == 2].selected.nunique() == 1
    )


def test_sample_documents_match_temperature_scaled_marginals(spark, data_dir):
    result_pdf = raked_mixture(spark, data_dir).toPandas()
    for column in TARGETS:
        target_weights = result_pdf.groupby(column).n_tokens.sum() ** 0.7
        expected_tokens = (
            (result_pdf.n_tokens * result_pdf.probability)
            .groupby(result_pdf[column])
            .sum()
        )
        assert np.allclose(
            expected_tokens,
            target_weights / target_weights.sum() * result_pdf.n_tokens.sum() / 2,
            rtol=0.01,
        )


def test_handles_edge_case_texts_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000)]
    result_pdf = collect_sampling_result(
        add_token_counts_and_topics(
            documents(spark, texts, "topic", "selected", "document")
        )
    )
    assert result_pdf.n_tokens.tolist() == [
        len((text or "").encode().split()) for text in texts
    ]
    assert result_pdf.topic.notna().all() and result_pdf.probability.between(0, 1).all()
    assert collect_sampling_result(
        add_token_counts_and_topics(documents(spark, []))
    ).empty
