"""The main pipeline: ingest new sales, generate best-seller reviews and rebuild Gold."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tillworks.functions.columns import sum_or_zero
from tillworks.operators.enrichment import (
    ReviewModel,
    complete_prompts,
    review_prompts,
    to_review_records,
)
from tillworks.operators.sales import gold_measures, top_products
from tillworks.schemas import GOLD_KEY
from tillworks.scratch import materialize
from tillworks.sources.bronze import append_bronze, scan_bronze
from tillworks.sources.layers import register_layer_views, overwrite_gold, write_reviews

log = logging.getLogger(__name__)

# Maps a set of Bronze input files to its Gold report and input row count.
ReportCache = dict[frozenset[str], tuple[DataFrame, int]]


@dataclass(frozen=True)
class StageResult:
    """The result of a single refresh stage."""

    stage: Literal["landing", "reviews", "gold"]
    status: Literal["done", "skipped", "failed"]
    detail: str

    def __str__(self) -> str:
        return f"{self.stage}: {self.status} ({self.detail})"


def current_time() -> str:
    """Return the current local time in the `fecha_review` format."""
    return datetime.now().isoformat(" ", "seconds")


def refresh_gold(
    spark: SparkSession, root: str, cache: ReportCache | None = None
) -> StageResult:
    """Rebuild Gold from all of Bronze. Gold is unchanged on error or if Bronze has no files.

    A job that refreshes repeatedly can share one initially empty `cache` across calls. Bronze
    files are immutable, so a cached report for the same set of files is republished without
    rescanning them.
    """
    sales = scan_bronze(spark, root)
    if cache is None:
        report, row_count = _build_report_with_row_count(sales)
    else:
        files = frozenset(sales.inputFiles())
        if files not in cache:
            cache[files] = _build_report_with_row_count(sales)
        report, row_count = cache[files]
    if not row_count and not sales.inputFiles():
        return StageResult("gold", "skipped", "Bronze holds no Parquet file")
    overwrite_gold(report, root)
    return StageResult("gold", "done", f"{row_count} lines read")


def refresh_reviews(
    spark: SparkSession,
    root: str,
    model: ReviewModel = complete_prompts,
    as_of: str | None = None,
    k: int = 5,
) -> StageResult:
    """Generate reviews for the top `k` products and overwrite the table if any call succeeds."""
    sales = scan_bronze(spark, root)
    if sales.isEmpty():
        return StageResult("reviews", "skipped", "Bronze holds no sales")

    responses = model(review_prompts(top_products(sales, k)))
    call_count, success_count, error = responses.agg(
        count("*"), count("completion"), F.min("error")
    ).first()
    detail = f"{success_count} of {call_count} calls succeeded" + (
        f"; one error: {error}" if error else ""
    )
    if not success_count:
        return StageResult("reviews", "failed", detail)
    write_reviews(to_review_records(responses, lit(as_of or current_time())), root)
    return StageResult("reviews", "done", detail)


def run_refresh_stages(
    sales: DataFrame,
    root: str,
    delivery: str | None = None,
    model: ReviewModel | None = complete_prompts,
    as_of: str | None = None,
) -> Iterator[StageResult]:
    """Run a full refresh, yielding each stage's result as it completes.

    Ingestion and Gold rebuild errors are raised. Reviews are optional, so their failures are only
    reported. An interrupted run can safely be retried with the same `delivery` name.
    """
    spark = sales.sparkSession
    if append_bronze(sales, root, delivery):
        yield StageResult("landing", "done", "appended to Bronze")
    else:
        yield StageResult(
            "landing", "skipped", f"delivery {delivery} has landed before"
        )

    yield _try_refresh_reviews(spark, root, model, as_of)

    result = refresh_gold(spark, root)
    register_layer_views(spark, root)
    yield result


def ingest_and_refresh(
    sales: DataFrame,
    root: str,
    delivery: str | None = None,
    model: ReviewModel | None = complete_prompts,
    as_of: str | None = None,
) -> list[StageResult]:
    """Run `run_refresh_stages` to completion, logging and returning the stage results."""
    results = []
    for result in run_refresh_stages(sales, root, delivery, model, as_of):
        log.log(
            logging.WARNING if result.status == "failed" else logging.INFO, "%s", result
        )
        results.append(result)
    return results


def _build_report_with_row_count(sales: DataFrame) -> tuple[DataFrame, int]:
    report = materialize(
        sales.groupBy(*GOLD_KEY).agg(*gold_measures(), count("*").alias("read"))
    )
    (row_count,) = report.agg(sum_or_zero("read")).first()
    return report.drop("read"), row_count


def _try_refresh_reviews(
    spark: SparkSession, root: str, model: ReviewModel | None, as_of: str | None
) -> StageResult:
    if model is None:
        return StageResult("reviews", "skipped", "no model was given")
    try:
        return refresh_reviews(spark, root, model, as_of)
    except Exception as error:
        # Report only the exception type: client initialization errors may contain the API key.
        return StageResult("reviews", "failed", type(error).__name__)
