"""LLM review generation and review reporting queries."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import refresh, reports
from tillworks.jobs import reviews as review_jobs
from tillworks.operators import enrichment, reviews
from tillworks.plans import sql
from tillworks.plans.lake import create_lake_with_history
from tillworks.plans.sales import TOP_PRODUCTS_SQL
from tillworks.scratch import new_scratch_path
from tillworks.sources import inputs, layers
from tillworks.sources.chat import ChatClient, FakeChatClient, client_from_environment

_RUN_TIME = "2024-04-18 06:00:00"

_CALLS = """(
    SELECT *, CASE WHEN json_type(reply, '$.choices[0].message.content') = 'VARCHAR'
                   THEN reply ->> '$.choices[0].message.content' END AS completion
    FROM (
        SELECT *, CASE WHEN estado_http = 200 THEN TRY_CAST(cuerpo AS JSON) END AS reply
        FROM respuestas_modelo
    )
)"""
_LATEST_CALL = """row_number() OVER (
    PARTITION BY producto, categoria ORDER BY respondido_en DESC, llamada_id DESC
) = 1"""
_REVIEW_COLUMNS = f"""
    strftime(respondido_en, '%Y-%m-%d %H:%M:%S') AS fecha_review, producto, categoria,
    {sql.strip_whitespace("completion")} AS review_cliente, 'AI_Generated' AS fuente"""


def refresh_reviews(
    spark: SparkSession, data_dir: str, as_of: str = _RUN_TIME
) -> DataFrame:
    """Store a review for each of the five best sellers, replaying responses from the call log."""
    root = create_lake_with_history(spark, data_dir)
    model = enrichment.make_replay_model(inputs.read_model_replies(spark, data_dir))
    refresh.refresh_reviews(spark, root, model, as_of)
    return layers.REVIEWS.read(spark, root)


BEST_SELLER_REVIEWS_SQL = f"""
SELECT r.* REPLACE ('{_RUN_TIME}' AS fecha_review)
FROM ({TOP_PRODUCTS_SQL}) t JOIN (SELECT {_REVIEW_COLUMNS} FROM {_CALLS} QUALIFY {_LATEST_CALL}) r
  ON t.producto IS NOT DISTINCT FROM r.producto AND t.categoria IS NOT DISTINCT FROM r.categoria
WHERE review_cliente IS NOT NULL
"""


def review_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a review prompt for every product sold."""
    return enrichment.review_prompts(
        enrichment.products_sold(inputs.sales(spark, data_dir))
    )


PROMPTS_SQL = f"""
SELECT DISTINCT producto, categoria,
       printf($${enrichment.REVIEW_PROMPT}$$, producto, categoria) AS prompt
FROM bronze_ventas WHERE producto IS NOT NULL AND categoria IS NOT NULL
"""


def complete_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run one model call per product sold with a fake client; failures are isolated per row."""
    return enrichment.complete_prompts(review_prompts(spark, data_dir), FakeChatClient)


FAKE_COMPLETIONS_SQL = f"""
SELECT *, CASE WHEN length(prompt) % 7 <> 0 THEN chr(9) || prompt || chr(10) END AS completion,
       CASE WHEN length(prompt) % 7 = 0 THEN 'rehearsed failure' END AS error
FROM ({PROMPTS_SQL})
"""


def generate_live_model_reviews(
    spark: SparkSession,
    data_dir: str,
    client_factory: Callable[[], ChatClient] = client_from_environment,
) -> DataFrame:
    """Generate reviews for every store's best sellers with the configured hosted or local model.

    Each row contains either the stored review or the call's error (e.g. an unreachable model).
    """
    sales = inputs.sales(spark, data_dir)
    model = partial(enrichment.complete_prompts, client_factory=client_factory)
    return review_jobs.review_store_best_sellers(sales, new_scratch_path(spark), model)


def review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store successful calls from the call log as review records and read them back."""
    replies = inputs.read_model_replies(spark, data_dir)
    return review_jobs.store_logged_reviews(replies, new_scratch_path(spark))


REVIEW_RECORDS_SQL = f"""
SELECT llamada_id, {_REVIEW_COLUMNS} FROM {_CALLS} WHERE completion IS NOT NULL
"""


def write_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the review table from the call log, one review per product, and read it back."""
    root = new_scratch_path(spark)
    replies = inputs.read_model_replies(spark, data_dir)
    layers.write_reviews(enrichment.latest_logged_reviews(replies), root)
    return layers.REVIEWS.read(spark, root)


LATEST_MODEL_REVIEWS_SQL = f"""
SELECT {_REVIEW_COLUMNS} FROM {_CALLS}
WHERE completion IS NOT NULL AND producto IS NOT NULL AND categoria IS NOT NULL
QUALIFY {_LATEST_CALL}
"""


def _create_lake_with_current_reviews(spark: SparkSession, data_dir: str) -> str:
    root = new_scratch_path(spark)
    current_reviews = reviews.current_reviews(inputs.read_reviews(spark, data_dir))
    review_jobs.CURRENT_REVIEWS.replace(current_reviews, root)
    return root


_STORED_REVIEWS = f"""(
    SELECT fecha_review, producto, categoria, review_cliente, fuente
    FROM {sql.with_parsed_dates("bronze_resenas", "fecha_review")}
    WHERE producto IS NOT NULL AND categoria IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY producto, categoria ORDER BY moment DESC, resena_id DESC
    ) = 1
)"""


def upsert_latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reviews from the call log into the stored reviews, keeping the latest per product."""
    root = _create_lake_with_current_reviews(spark, data_dir)
    incoming = enrichment.latest_logged_reviews(
        inputs.read_model_replies(spark, data_dir)
    )
    return review_jobs.upsert_current_reviews(incoming, root)


CURRENT_REVIEWS_SQL = f"""
WITH incoming AS ({LATEST_MODEL_REVIEWS_SQL}), kept AS {_STORED_REVIEWS},
newer AS (
    SELECT i.* FROM incoming i LEFT JOIN kept k USING (producto, categoria)
    WHERE k.fecha_review IS NULL OR i.fecha_review > k.fecha_review
)
FROM newer UNION ALL FROM kept ANTI JOIN newer USING (producto, categoria)
"""


def fill_missing_reviews(
    spark: SparkSession, data_dir: str, as_of: str = _RUN_TIME
) -> DataFrame:
    """Backfill reviews for sold products that have none, replaying responses from the call log."""
    root = _create_lake_with_current_reviews(spark, data_dir)
    model = enrichment.make_replay_model(inputs.read_model_replies(spark, data_dir))
    sales = inputs.sales(spark, data_dir)
    return review_jobs.fill_missing_reviews(sales, root, model, as_of)


FILLED_REVIEWS_SQL = f"""
WITH kept AS {_STORED_REVIEWS}
FROM kept UNION ALL
SELECT * REPLACE ('{_RUN_TIME}' AS fecha_review)
FROM (SELECT {_REVIEW_COLUMNS} FROM {_CALLS} QUALIFY {_LATEST_CALL})
SEMI JOIN bronze_ventas USING (producto, categoria) ANTI JOIN kept USING (producto, categoria)
WHERE review_cliente IS NOT NULL
"""


def pending_review_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that still need a successful model call when a review run resumes."""
    sales = inputs.sales(spark, data_dir)
    replies = inputs.read_model_replies(spark, data_dir)
    return enrichment.pending_review_calls(sales, replies)


PENDING_CALLS_SQL = f"""
SELECT producto, categoria, lineas,
       count(llamada_id) AS intentos, max(respondido_en) AS ultimo_intento
FROM (SELECT producto, categoria, count(*) AS lineas FROM bronze_ventas GROUP BY ALL)
LEFT JOIN {_CALLS} USING (producto, categoria)
WHERE producto IS NOT NULL AND categoria IS NOT NULL
GROUP BY producto, categoria, lineas HAVING count(completion) = 0
"""


def model_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failures and token usage for the hosted and local models."""
    return enrichment.model_call_report(inputs.read_model_replies(spark, data_dir))


def _tokens_sql(usage_field: str) -> str:
    path = f"'$.usage.{usage_field}'"
    return f"""coalesce(sum(TRY_CAST(reply ->> {path} AS BIGINT)) FILTER (
           completion IS NOT NULL AND json_type(reply, {path}) IN ('BIGINT', 'UBIGINT')
       ), 0)::BIGINT"""


MODEL_CALLS_SQL = f"""
SELECT respondido_en::DATE AS fecha, motor, count(*) AS llamadas, count(completion) AS exitos,
       count(*) FILTER (estado_http IS DISTINCT FROM 200) AS fallos_http,
       llamadas - exitos - fallos_http AS sin_texto,
       {_tokens_sql("prompt_tokens")} AS tokens_entrada,
       {_tokens_sql("completion_tokens")} AS tokens_salida
FROM {_CALLS} GROUP BY fecha, motor
"""


def latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest reviews for the dashboard feed."""
    return reviews.latest_reviews(inputs.read_reviews(spark, data_dir))


LATEST_REVIEWS_SQL = f"""
SELECT resena_id, fecha_review, producto,
       {sql.strip_whitespace("r.review_cliente")} AS review_cliente, es_positivo
FROM {sql.with_parsed_dates(sql.DISTINCT_REVIEWS, "fecha_review")} r
WHERE {sql.strip_whitespace("r.review_cliente")} <> '' ORDER BY moment DESC, resena_id DESC LIMIT 10
"""


def review_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many reviews per source exceed the prompt's 15-word limit."""
    return reviews.review_length_audit(inputs.read_reviews(spark, data_dir))


REVIEW_LENGTHS_SQL = f"""
SELECT fuente, count(*) AS resenas, count(*) FILTER (words = 0) AS vacias,
       count(*) FILTER (words > 15) AS largas,
       max(words) AS palabras_max, avg(words) AS palabras_media
FROM (
    SELECT fuente,
           coalesce(len(regexp_extract_all(review_cliente, '[^{sql.WHITESPACE}]+')), 0) AS words
    FROM {sql.DISTINCT_REVIEWS}
)
GROUP BY fuente
"""


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that best distinguish negative from positive reviews in each category."""
    return reviews.complaint_terms(inputs.read_reviews(spark, data_dir))


COMPLAINT_TERMS_SQL = rf"""
WITH mentions AS (
    SELECT DISTINCT resena_id, categoria, es_positivo,
           unnest(regexp_extract_all(lower(nfc_normalize(review_cliente)), '\pL+')) AS termino
    FROM bronze_resenas WHERE categoria IS NOT NULL
),
terms AS (
    SELECT categoria, termino, count(*) FILTER (NOT es_positivo) AS negativas,
           count(*) FILTER (es_positivo) AS positivas, (negativas + 1) / (positivas + 1) AS razon
    FROM mentions GROUP BY categoria, termino HAVING negativas >= 3
)
SELECT categoria,
       row_number() OVER (
           PARTITION BY categoria ORDER BY razon DESC, negativas DESC, termino
       )::INT AS puesto,
       termino, negativas, positivas, razon
FROM terms QUALIFY puesto <= 10
"""


def product_sales_and_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the per-product report of sales and review metrics, and read it back."""
    sales = inputs.sales(spark, data_dir)
    raw_reviews = inputs.read_reviews(spark, data_dir)
    return reports.publish_product_report(sales, raw_reviews, new_scratch_path(spark))


PRODUCT_REPORT_SQL = f"""
SELECT coalesce(s.producto, r.producto) AS producto,
       coalesce(s.categoria, r.categoria) AS categoria,
       coalesce(lineas, 0) AS lineas, coalesce(amount, 0)::DOUBLE AS ingresos,
       coalesce(resenas, 0) AS resenas, coalesce(resenas_ia, 0) AS resenas_ia, cuota_positiva
FROM (
    SELECT producto, categoria, count(*) AS lineas, {sql.REVENUE} AS amount
    FROM bronze_ventas GROUP BY ALL
) s FULL JOIN (
    SELECT producto, categoria, count(*) AS resenas,
           count(*) FILTER (fuente = 'AI_Generated') AS resenas_ia,
           avg(es_positivo::INT) AS cuota_positiva
    FROM {sql.DISTINCT_REVIEWS} GROUP BY ALL
) r ON s.producto IS NOT DISTINCT FROM r.producto AND s.categoria IS NOT DISTINCT FROM r.categoria
"""


def sales_around_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a product's units sold in the week before and the week after each of its reviews."""
    sales = inputs.sales(spark, data_dir)
    raw_reviews = inputs.read_reviews(spark, data_dir)
    return reviews.sales_around_reviews(sales, raw_reviews)


SALES_AROUND_REVIEWS_SQL = f"""
SELECT resena_id, r.producto, es_positivo,
       coalesce(sum(cantidad) FILTER (s.moment < r.moment), 0)::BIGINT AS unidades_antes,
       coalesce(sum(cantidad) FILTER (s.moment >= r.moment), 0)::BIGINT AS unidades_despues
FROM {sql.with_parsed_dates(sql.DISTINCT_REVIEWS, "fecha_review")} r LEFT JOIN {sql.DATED_SALES} s
  ON r.producto = s.producto
 AND s.moment >= r.moment - INTERVAL 7 DAYS AND s.moment < r.moment + INTERVAL 7 DAYS
WHERE r.producto IS NOT NULL GROUP BY resena_id, r.producto, es_positivo
"""
