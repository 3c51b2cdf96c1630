"""Tests for ML models: accuracy on held-out data and behaviour on small or empty inputs."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, upper

from tests import scoring
from tests.awkward import CATALOG as SMALL_CATALOG
from tests.support import row_multiset, make_df, make_line, make_review, rows
from tillworks.models import (
    anomalies,
    categories,
    forecast,
    recommend,
    segments,
    sentiment,
    topics,
)
from tillworks.plans import learning
from tillworks.plans.learning import REVIEW_CUTOFF, SALES_CUTOFF
from tillworks.schemas import CATALOG, CUSTOMER_REVIEWS, TICKET_KEY
from tillworks.scratch import materialize
from tillworks.sources import inputs


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def filter_before_cutoff(sales):
    return sales.where(col("timestamp") < SALES_CUTOFF.isoformat())


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, data_dir):
    result = learning.forecast_store_revenue(spark, data_dir)
    forecasts = table(result)
    revenue = scoring.daily_revenue(data_dir)
    stores = {
        store for store, day in revenue if store is not None and day < SALES_CUTOFF
    }
    horizon = [SALES_CUTOFF + timedelta(offset) for offset in range(14)]
    assert row_multiset(result, "tienda_id", "fecha", "ingresos") == row_multiset(
        [
            (store, day, revenue.get((store, day), 0.0))
            for store in stores
            for day in horizon
        ]
    )
    assert forecasts.prevision.between(0, 1e9).all()
    assert scoring.forecast_error_ratio(forecasts, data_dir) <= 0.9

    train_sales = filter_before_cutoff(inputs.sales(spark, data_dir))
    train_only_result = forecast.forecast_store_revenue(train_sales, SALES_CUTOFF)
    assert row_multiset(train_only_result.drop("ingresos")) == row_multiset(
        result.drop("ingresos")
    )


@pytest.mark.parametrize(
    ("query", "keys", "min_lines", "k", "max_variance_left"),
    [
        (learning.store_segments, ["tienda_id"], 30, 4, 0.4),
        (learning.basket_segments, list(TICKET_KEY), 1, 6, 0.6),
    ],
)
def test_segments_have_low_within_cluster_variance(
    spark, data_dir, query, keys, min_lines, k, max_variance_left
):
    result = table(query(spark, data_dir)).set_index(keys)
    counts = scoring.category_counts(data_dir, keys, min_lines)
    assert result.lineas.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.segmento) == set(range(k))
    nearest_centroid_rate, unexplained_variance = scoring.segment_quality(
        result.segmento, counts
    )
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= max_variance_left


@pytest.mark.parametrize("shares", [[0.5, 0.5], [0.0] * 50 + [0.001, 0.002, 1.0]])
def test_up_to_k_distinct_mixes_get_separate_segments(spark, shares):
    schema_ddl = "x double, mix array<struct<axis int, value double>>"
    mixes = spark.createDataFrame(
        [(x, [(0, x), (1, 1 - x)]) for x in shares], schema_ddl
    )
    assignments = set(rows(segments.cluster_mixes(mixes, 4, tolerance=1e-6)))
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(shares))
    )


def test_mixes_support_high_cardinality_categories(spark):
    catalog = make_df(spark, [(f"p{n}", f"c{n}") for n in range(1500)], CATALOG)
    lines = [
        make_line(tienda_id=f"T{n // 300}", categoria=f"c{n}") for n in range(1500)
    ]
    sales = make_df(
        spark, lines + [row | {"tienda_id": "twin"} for row in lines[-300:]]
    )
    nearest_peer = segments.peer_stores(sales, catalog).where(
        "tienda_id = 'twin' AND puesto = 1"
    )
    assert rows(nearest_peer, "tienda_par", "distancia") == [("T4", 0.0)]
    for cluster_fn, expected_segment_count in [
        (segments.store_segments, 4),
        (segments.basket_segments, 5),
    ]:
        segment_by_store = dict(
            rows(cluster_fn(sales, catalog), "tienda_id", "segmento")
        )
        assert (
            segment_by_store["twin"] == segment_by_store["T4"]
            and len(set(segment_by_store.values())) == expected_segment_count
        )


def test_peer_stores_approximate_exact_nearest_neighbours(spark, data_dir):
    mixes = scoring.normalize_counts(
        scoring.category_counts(data_dir, ["tienda_id"], 30)
    )
    distances = pd.DataFrame(
        scoring.pairwise_distances(mixes.values, mixes.values), mixes.index, mixes.index
    )
    peers = rows(learning.approx_peer_stores(spark, data_dir))
    assert len(peers) == 3 * len(mixes)
    for store, rank, peer, distance in peers:
        assert peer != store and distance == pytest.approx(distances.loc[store, peer])
        assert distance <= 1.25 * np.sort(distances[store])[rank]


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    result = learning.recommend_store_products(spark, data_dir)
    recommendations, (sales_history, _) = table(result), scoring.split_catalog_sales(
        data_dir
    )
    ranks = recommendations.groupby("tienda_id").puesto.agg(sorted).to_dict()
    assert ranks == {
        store: list(range(1, 11)) for store in set(sales_history.tienda_id)
    }
    assert set(recommendations.producto) <= set(sales_history.producto)
    assert not scoring.store_product_pairs(
        recommendations
    ) & scoring.store_product_pairs(sales_history)
    hits, baseline_hits = scoring.recommendation_hits(recommendations, data_dir)
    assert hits >= 1.1 * baseline_hits

    train_sales = filter_before_cutoff(inputs.sales(spark, data_dir))
    catalog = inputs.catalog(spark, data_dir)
    tiled_train_only_result = recommend.recommend_store_products(
        train_sales, catalog, SALES_CUTOFF, tile=40
    )
    assert row_multiset(tiled_train_only_result) == row_multiset(result)


def test_unknown_product_predictions_match_pos_categories(spark, data_dir):
    predictions = table(learning.classify_unknown_products(spark, data_dir))
    assert len(predictions) > 500 and predictions.categoria_prevista.notna().all()
    assert scoring.category_accuracy(predictions, data_dir) >= 0.9


def test_category_is_predicted_from_product_name_only(spark):
    spellings = [" LEJÍA ", "lejia", "Leji\u0301a", "Lejías"]
    sales = make_df(
        spark, [make_line(producto=name, categoria="Bebidas") for name in spellings]
    )
    predictions = categories.classify_unknown_products(
        sales, make_df(spark, SMALL_CATALOG, CATALOG)
    )
    assert row_multiset(predictions) == row_multiset(
        [(name, 1, "Limpieza") for name in spellings]
    )


def test_sentiment_is_accurate_on_held_out_reviews_without_label_leakage(
    spark, data_dir
):
    predictions = table(learning.review_sentiment(spark, data_dir))
    assert predictions.resena_id.is_unique
    assert (predictions.prediccion == (predictions.probabilidad > 0.5)).all()
    assert scoring.balanced_recall(predictions, data_dir) >= 0.85

    is_train = col("fecha_review") < REVIEW_CUTOFF.isoformat()
    perturbed_reviews = inputs.read_reviews(spark, data_dir).withColumns(
        {
            "es_positivo": col("es_positivo") == is_train,
            "review_cliente": upper("review_cliente"),
        }
    )
    perturbed_scores = rows(
        sentiment.review_sentiment(perturbed_reviews, REVIEW_CUTOFF),
        "resena_id",
        "probabilidad",
    )
    assert dict(perturbed_scores) == pytest.approx(
        dict(zip(predictions.resena_id, predictions.probabilidad))
    )


def test_injected_anomalies_get_highest_scores_and_correct_reason(spark):
    normal_lines = [
        make_line(ticket_id=i, timestamp=f"2024-03-04 {10 + i % 8}:00:00")
        for i in range(400)
    ]
    injected_anomalies = {
        "precio": make_line(ticket_id=-1, precio_unitario=100.0),
        "cantidad": make_line(ticket_id=-2, cantidad=120),
        "devoluciones": make_line(ticket_id=-3, cantidad=-1),
        "hora": make_line(ticket_id=-4, timestamp="2024-03-04 03:00:00"),
    }
    night_store_lines = [
        make_line(ticket_id=i, tienda_id="TIENDA_24", timestamp="2024-03-04 03:00:00")
        for i in range(100)
    ]
    sales = make_df(
        spark, [*normal_lines, *night_store_lines, *injected_anomalies.values()]
    )
    scores = table(anomalies.ticket_anomaly_scores(sales))
    assert len(scores) == 504
    top_anomalies = scores.nlargest(4, "puntuacion")
    assert dict(zip(top_anomalies.motivo, top_anomalies.ticket_id)) == {
        reason: row["ticket_id"] for reason, row in injected_anomalies.items()
    }


def test_topic_model_separates_synthetic_topics(spark):
    # The reviews are synthetic test data.
    texts = {
        "Vino": "El aroma y el sabor del corcho",
        "Zumo": "Un envase con el cierre roto",
    }
    reviews = [
        make_review(i, producto=product, review_cliente=text)
        for i, (product, text) in enumerate([*texts.items()] * 60)
    ]
    result = topics.review_topics(
        make_df(spark, reviews * 2, CUSTOMER_REVIEWS), topics=2, terms=3
    )
    dominant_topics = result.where((col("nivel") == "producto") & (col("peso") > 0.7))
    actual = rows(dominant_topics, "producto", "terminos", "resenas")
    assert {
        product: (set(terms.split(", ")), count) for product, terms, count in actual
    } == {
        "Vino": ({"aroma", "sabor", "corcho"}, 60),
        "Zumo": ({"envase", "cierre", "roto"}, 60),
    }


def test_topic_model_beats_unigram_baseline_on_held_out_words(spark, data_dir):
    reviews = inputs.read_reviews(spark, data_dir)
    is_held_out = col("resena_id") % 5 == 0
    train_docs = materialize(topics.tokenize_reviews(reviews.where(~is_held_out)))
    topic_model = topics.fit_topic_model(train_docs, 8, 20)
    unigram_model = topics.fit_topic_model(train_docs, 1, 1)
    held_out_docs = rows(topics.tokenize_reviews(reviews.where(is_held_out)), "slots")
    in_vocab_docs = [
        np.intersect1d(slots, topic_model.slots) for (slots,) in held_out_docs
    ]
    shuffle = np.random.default_rng(0).permutation
    in_vocab_docs = [shuffle(slots) for slots in in_vocab_docs if len(slots) > 1]

    def mean_log_likelihood(model: topics.TopicModel) -> float:
        weights, _, _ = model.infer(pa.array([slots[1:] for slots in in_vocab_docs]))
        held_out_indices = np.searchsorted(
            model.slots, [slots[0] for slots in in_vocab_docs]
        )
        return np.log((weights * model.chances[held_out_indices]).sum(axis=1)).mean()

    assert mean_log_likelihood(topic_model) > mean_log_likelihood(unigram_model)


def test_topic_weights_sum_to_one(spark, data_dir):
    weights = table(learning.review_topics(spark, data_dir))
    totals = weights.groupby(
        ["nivel", "producto", "categoria"], dropna=False
    ).peso.sum()
    assert set(weights.nivel) == {"producto", "categoria"}
    np.testing.assert_allclose(totals, 1)


@pytest.mark.parametrize("any_tables", ["awkward", "empty"], indirect=True)
@pytest.mark.parametrize(
    "query",
    [
        learning.approx_peer_stores,
        learning.basket_segments,
        learning.classify_unknown_products,
        learning.forecast_store_revenue,
        learning.recommend_store_products,
        learning.review_sentiment,
        learning.review_topics,
        learning.store_segments,
        learning.ticket_anomaly_scores,
    ],
)
def test_models_return_finite_values_on_edge_case_and_empty_tables(
    spark, any_tables, query
):
    result = table(query(spark, any_tables))
    assert result.empty == inputs.sales(spark, any_tables).isEmpty()
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)
