"""Approximate queries based on sketches and samples."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.curation import write_sample
from tillworks.jobs.reports import publish_ticket_sketches
from tillworks.operators import estimates
from tillworks.scratch import new_scratch_path
from tillworks.sources import inputs


def approx_ticket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickets per store, week and chain from persisted, mergeable sketches."""
    sketches = publish_ticket_sketches(
        inputs.sales(spark, data_dir), new_scratch_path(spark)
    )
    return estimates.approx_ticket_counts(sketches)


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of receipt amounts, per store and chain-wide."""
    return estimates.approx_ticket_quantiles(inputs.sales(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter products by share of lines, using bounded-size summaries."""
    return estimates.approx_best_sellers(inputs.sales(spark, data_dir))


def sampled_category_revenue(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a reproducible receipt-level sample and estimate category revenue from it."""
    sales = inputs.sales(spark, data_dir)
    sample = write_sample(sales, new_scratch_path(spark), fraction, seed)
    return estimates.estimate_category_revenue(sales, sample, fraction)
