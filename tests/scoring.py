"""Model evaluation metrics, computed from the raw tables without Spark."""

import numpy as np
import pandas as pd

from tests.support import connect_duckdb
from tillworks.plans import sql
from tillworks.plans.learning import SALES_CUTOFF

_CATALOG_CATEGORY_FILTER = "categoria IN (SELECT categoria FROM catalogo)"


def category_counts(
    data_dir: str, group_keys: list[str], min_lines: int = 1
) -> pd.DataFrame:
    """Count sales lines per group, with one column per catalog category."""
    sales_pdf = (
        connect_duckdb(data_dir)
        .sql(f"FROM bronze_ventas WHERE {_CATALOG_CATEGORY_FILTER}")
        .df()
    )
    counts = sales_pdf.groupby([*group_keys, "categoria"]).size().unstack(fill_value=0)
    return counts[counts.sum(axis=1) >= min_lines]


def normalize_counts(counts: pd.DataFrame) -> pd.DataFrame:
    return counts.div(counts.sum(axis=1), axis=0)


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - other_points[None], axis=2)


def segment_quality(segments: pd.Series, counts: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of groups nearest their own centroid and the unexplained variance ratio."""
    category_shares = normalize_counts(counts).to_numpy()
    labels, assignments = np.unique(segments.loc[counts.index], return_inverse=True)
    centroids = np.array(
        [
            category_shares[assignments == index].mean(axis=0)
            for index in range(len(labels))
        ]
    )
    centroid_distances = pairwise_distances(category_shares, centroids)
    assigned_distances = centroid_distances[
        np.arange(len(category_shares)), assignments
    ]
    nearest_centroid_rate = np.mean(
        assigned_distances <= centroid_distances.min(axis=1) + 1e-12
    )
    return (
        nearest_centroid_rate,
        (assigned_distances**2).sum()
        / ((category_shares - category_shares.mean(axis=0)) ** 2).sum(),
    )


def daily_revenue(data_dir: str) -> dict[tuple, float]:
    """Return revenue keyed by store and date."""
    daily_totals = connect_duckdb(data_dir).sql(
        f"SELECT tienda_id, fecha, {sql.REVENUE}::DOUBLE FROM {sql.DATED_SALES} GROUP BY ALL"
    )
    return {(store, day): total for store, day, total in daily_totals.fetchall()}


def forecast_error_ratio(forecasts_pdf: pd.DataFrame, data_dir: str) -> float:
    """Return absolute error relative to a naive forecast that repeats the last pre-cutoff week."""
    revenue = daily_revenue(data_dir)
    last_week = [day.date() for day in pd.date_range(end=SALES_CUTOFF, periods=8)[:-1]]
    date_by_weekday = {day.weekday(): day for day in last_week}
    naive_forecast = [
        revenue.get((store, date_by_weekday[day.weekday()]), 0.0)
        for store, day in zip(forecasts_pdf.tienda_id, forecasts_pdf.fecha)
    ]
    actual = forecasts_pdf.ingresos
    return (actual - forecasts_pdf.prevision).abs().sum() / (
        actual - naive_forecast
    ).abs().sum()


def split_catalog_sales(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split catalog sales into (store, product) rows before the cutoff and on or after it."""
    query = f"""
        SELECT tienda_id, producto, fecha < '{SALES_CUTOFF}' AS early FROM {sql.DATED_SALES}
        WHERE tienda_id IS NOT NULL AND producto IN (SELECT producto FROM catalogo)"""
    sales_pdf = connect_duckdb(data_dir).sql(query).df()
    is_before_cutoff = sales_pdf.pop("early")
    return sales_pdf[is_before_cutoff], sales_pdf[~is_before_cutoff]


def store_product_pairs(pdf: pd.DataFrame) -> set[tuple[str, str]]:
    return set(zip(pdf.tienda_id, pdf.producto))


def recommendation_hits(
    recommendations_pdf: pd.DataFrame, data_dir: str
) -> tuple[int, int]:
    """Count hits in held-out sales for the recommendations and for a popularity baseline."""
    train_pdf, test_pdf = split_catalog_sales(data_dir)
    train_pairs = store_product_pairs(train_pdf)
    test_pairs = store_product_pairs(test_pdf)
    line_counts = train_pdf.producto.value_counts().to_dict()
    ranked_products = sorted(
        line_counts, key=lambda product: (-line_counts[product], product)
    )
    baseline_pairs = {
        pair
        for store in set(train_pdf.tienda_id)
        for pair in [
            (store, product)
            for product in ranked_products
            if (store, product) not in train_pairs
        ][:10]
    }
    return len(store_product_pairs(recommendations_pdf) & test_pairs), len(
        baseline_pairs & test_pairs
    )


def category_accuracy(predictions_pdf: pd.DataFrame, data_dir: str) -> float:
    """Return prediction accuracy against each product name's most frequent catalog category."""
    query = f"""
        SELECT producto, categoria FROM bronze_ventas WHERE {_CATALOG_CATEGORY_FILTER}
        GROUP BY producto, categoria
        QUALIFY row_number() OVER (PARTITION BY producto ORDER BY count(*) DESC, categoria) = 1"""
    labeled_pdf = predictions_pdf.merge(
        connect_duckdb(data_dir).sql(query).df(), on="producto"
    )
    return (labeled_pdf.categoria_prevista == labeled_pdf.categoria).mean()


def balanced_recall(predictions_pdf: pd.DataFrame, data_dir: str) -> float:
    """Return the mean recall of both classes on labeled reviews held out from training."""
    query = "SELECT DISTINCT resena_id, es_positivo FROM bronze_resenas"
    labels_pdf = connect_duckdb(data_dir).sql(query).df().dropna()
    held_out_pdf = predictions_pdf[~predictions_pdf.entrenamiento].merge(
        labels_pdf, on="resena_id"
    )
    is_correct = held_out_pdf.prediccion == held_out_pdf.es_positivo
    return is_correct.groupby(held_out_pdf.es_positivo).mean().mean()
