"""Jobs that maintain the logged, per-store and current review tables."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from tillworks.functions.text import strip_space
from tillworks.jobs.refresh import current_time
from tillworks.operators.enrichment import (
    ReviewModel,
    complete_prompts,
    logged_reviews,
    products_sold,
    review_prompts,
    to_review_records,
)
from tillworks.operators.joins import with_join_hint
from tillworks.operators.ordering import first_per_group
from tillworks.operators.products import best_sellers_by_store
from tillworks.schemas import INT, LONG, PRODUCT_KEY, REVIEWS, STRING, schema
from tillworks.scratch import split_into_chunks, materialize
from tillworks.sources.layers import write_reviews
from tillworks.sources.storage import Storage
from tillworks.sources.tables import Table

log = logging.getLogger(__name__)

LOGGED_REVIEWS = Table(
    "bronze/reviews_por_llamada", schema(schema(llamada_id=LONG), REVIEWS)
)
STORE_REVIEWS = Table(
    "bronze/reviews_por_tienda", schema(schema(tienda_id=STRING, puesto=INT), REVIEWS)
)
CURRENT_REVIEWS = Table("gold/current_reviews", REVIEWS)


def store_logged_reviews(call_log: DataFrame, root: str) -> DataFrame:
    """Write reviews from the successful calls in `call_log`, if any, and return the table."""
    write_reviews(logged_reviews(call_log), root, LOGGED_REVIEWS)
    return LOGGED_REVIEWS.read(call_log.sparkSession, root)


def upsert_current_reviews(incoming: DataFrame, root: str) -> DataFrame:
    """Upsert one review per product into the current reviews and return the published table.

    An existing review is replaced only by a strictly newer one, so the upsert is idempotent.
    """
    snapshot = CURRENT_REVIEWS.open(incoming.sparkSession, root)
    candidates = (
        snapshot.read()
        .withColumn("incoming", lit(False))
        .unionByName(incoming.withColumn("incoming", lit(True)))
    )
    latest_reviews = first_per_group(
        candidates, PRODUCT_KEY, [desc("fecha_review"), "incoming"]
    )
    return snapshot.replace(latest_reviews.drop("incoming")).read()


def fill_missing_reviews(
    sales: DataFrame,
    root: str,
    model: ReviewModel = complete_prompts,
    as_of: str | None = None,
    calls_per_save: int = 10_000,
) -> DataFrame:
    """Generate reviews for sold products that have none and return the current reviews.

    Responses are checkpointed to the lake roughly every `calls_per_save` calls and upserted once
    at the end. An interrupted run loses only unsaved responses, and the next run requests only the
    reviews that are still missing.
    """
    spark = sales.sparkSession
    written_at = lit(as_of or current_time())
    staging_path = f"{root}/bronze/reviews_recibidas"
    join_keys = list(PRODUCT_KEY)
    Storage(spark).create_folder(staging_path)

    def read_staged() -> DataFrame:
        return spark.read.schema(REVIEWS).parquet(
            staging_path, recursiveFileLookup=True
        )

    existing = CURRENT_REVIEWS.read(spark, root)
    missing = products_sold(sales).join(
        existing.unionByName(read_staged()), join_keys, "left_anti"
    )
    for products in split_into_chunks(missing, calls_per_save):
        records = to_review_records(model(review_prompts(products)), written_at)
        records.write.parquet(f"{staging_path}/{uuid.uuid4().hex}")
    return upsert_current_reviews(
        read_staged().join(existing, join_keys, "left_anti"), root
    )


def review_store_best_sellers(
    sales: DataFrame,
    root: str,
    model: ReviewModel = complete_prompts,
    as_of: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Write reviews for each store's top `k` products, calling the model once per product.

    Return each store's best sellers with either `review_cliente` or the call's `error`. If every
    call fails, log an error and leave the existing reviews unchanged.
    """
    ranked = materialize(best_sellers_by_store(sales.dropna(subset=PRODUCT_KEY), k))
    responses = model(review_prompts(ranked.select(*PRODUCT_KEY).distinct()))
    results = ranked.join(with_join_hint(responses), list(PRODUCT_KEY))
    records = to_review_records(
        results, lit(as_of or current_time()), "tienda_id", "puesto"
    )
    if not write_reviews(records, root, STORE_REVIEWS) and (
        failed := responses.first()
    ):
        log.error(
            "Every model call failed, so no review was stored; one error: %s",
            failed.error,
        )
    review = strip_space("completion").alias("review_cliente")
    return results.select(*ranked.columns, review, "error")
