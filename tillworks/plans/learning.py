"""Queries that train and apply machine learning models on the raw tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import (
    anomalies,
    categories,
    forecast,
    recommend,
    segments,
    sentiment,
    topics,
)
from tillworks.sources import inputs

# Default train/test split dates: models train on earlier data; the rest is held out for evaluation.
SALES_CUTOFF = date(2024, 4, 1)
REVIEW_CUTOFF = date(2024, 3, 25)


def forecast_store_revenue(
    spark: SparkSession, data_dir: str, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily revenue per store for the two weeks starting at `cutoff`."""
    return forecast.forecast_store_revenue(inputs.sales(spark, data_dir), cutoff)


def approx_peer_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's three approximate nearest neighbors by category mix."""
    return segments.peer_stores(
        inputs.sales(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def store_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stores into four segments by category mix."""
    return segments.store_segments(
        inputs.sales(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def basket_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all baskets into six segments by category mix."""
    return segments.basket_segments(
        inputs.sales(spark, data_dir), inputs.catalog(spark, data_dir)
    )


def recommend_store_products(
    spark: SparkSession, data_dir: str, cutoff: date = SALES_CUTOFF
) -> DataFrame:
    """Recommend ten catalog products per store that similar stores sell and it has not yet sold."""
    sales = inputs.sales(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return recommend.recommend_store_products(sales, catalog, cutoff)


def classify_unknown_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each unlisted or misspelled product sold, training on catalog names."""
    sales = inputs.sales(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return categories.classify_unknown_products(sales, catalog)


def ticket_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per ticket from its prices, quantities, returns and hour of day."""
    return anomalies.ticket_anomaly_scores(inputs.sales(spark, data_dir))


def review_sentiment(
    spark: SparkSession, data_dir: str, cutoff: date = REVIEW_CUTOFF
) -> DataFrame:
    """Classify every review as positive or negative, training on the labels before `cutoff`."""
    return sentiment.review_sentiment(inputs.read_reviews(spark, data_dir), cutoff)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics and their weights per product and per category."""
    return topics.review_topics(inputs.read_reviews(spark, data_dir))
