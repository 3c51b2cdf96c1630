"""Run the streaming jobs by replaying the raw tables in chunks, restarting between chunks."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.operators.batches import batch_totals
from tillworks.plans import sql
from tillworks.schemas import SALES
from tillworks.scratch import new_scratch_path
from tillworks.sources import inputs
from tillworks.sources.bronze import scan_bronze
from tillworks.sources.layers import GOLD_REPORT
from tillworks.sources.tables import Table
from tillworks.streaming import layers, reports, sessions, tickets
from tillworks.streaming.replay import Feed, replay, create_table_feed

SalesJob = Callable[[DataFrame, str], StreamingQuery]


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest historical sales, restart, ingest incoming sales, and total Bronze per batch."""
    root = new_scratch_path(spark)
    feed = Feed(inputs.sales(spark, data_dir), instalments=2)
    replay(lambda: layers.land_in_bronze(feed.stream, root), feed)
    inputs.incoming_sales(spark, data_dir).write.parquet(f"{feed.inbox}/incoming")
    layers.land_in_bronze(feed.stream, root).awaitTermination()
    return batch_totals(scan_bronze(spark, root))


def stream_gold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold report from the sales stream, with exact ticket counts."""
    return _replay_sales(spark, data_dir, layers.maintain_gold, GOLD_REPORT)


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming revenue per store and event-time hour, including late data."""
    return _replay_sales(
        spark, data_dir, reports.maintain_hourly_sales, reports.HOURLY_SALES
    )


HOURLY_SALES_SQL = f"""
SELECT tienda_id, strftime(moment, '%Y-%m-%d %H:00:00') AS hora, count(*) AS lineas,
       {sql.REVENUE}::DOUBLE AS ingresos
FROM {sql.DATED_SALES} GROUP BY tienda_id, hora
"""


def stream_ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals per receipt, allowing for lines that arrive days apart."""
    root = _replay_into_new_lake(spark, data_dir, tickets.maintain_ticket_totals)
    return tickets.read_ticket_totals(spark, root)


TICKET_TOTALS_SQL = f"""
SELECT tienda_id, ticket_id, timestamp, count(*) AS lineas, {sql.REVENUE}::DOUBLE AS importe,
       min(lote_id) AS primer_lote, max(lote_id) AS ultimo_lote
FROM bronze_ventas WHERE {sql.HAS_TICKET_KEY} GROUP BY tienda_id, ticket_id, timestamp
"""


def stream_store_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each store's sales to identify opening hours and POS outages."""
    return _replay_sales(
        spark, data_dir, sessions.maintain_store_sessions, sessions.STORE_SESSIONS
    )


STORE_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, epoch(moment) - epoch(lag(moment) OVER in_order) > 3600 AS opens
    FROM {sql.DATED_SALES} WHERE tienda_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY tienda_id ORDER BY moment)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tienda_id ORDER BY moment) AS spell
    FROM paused
)
SELECT tienda_id, min(timestamp) AS inicio, max(timestamp) AS fin, count(*) AS lineas,
       {sql.REVENUE}::DOUBLE AS ingresos
FROM numbered GROUP BY tienda_id, spell
"""


def stream_daily_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five best-selling products per day from the sales stream."""
    job = reports.maintain_daily_best_sellers
    return _replay_sales(spark, data_dir, job, reports.DAILY_BEST_SELLERS)


DAILY_BEST_SELLERS_SQL = f"""
SELECT fecha,
       row_number() OVER (
           PARTITION BY fecha ORDER BY count(*) DESC, producto NULLS LAST, categoria NULLS LAST
       )::INT AS puesto,
       producto, categoria, count(*) AS total
FROM {sql.DATED_SALES} GROUP BY fecha, producto, categoria QUALIFY puesto <= 5
"""


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear streaming alerts for batches with too many invalid lines."""
    catalog_df = inputs.catalog(spark, data_dir)

    def start_query(sales_stream: DataFrame, root: str) -> StreamingQuery:
        return reports.maintain_quality_alerts(sales_stream, catalog_df, root)

    return _replay_sales(spark, data_dir, start_query, reports.QUALITY_ALERTS)


QUALITY_ALERTS_SQL = f"""
SELECT lote_id, count(*) AS lineas, count(*) FILTER {sql.IS_INVALID} AS errores,
       count(*) FILTER (c.producto IS NULL) AS desconocidas,
       count(*) FILTER ({sql.IS_INVALID} OR c.producto IS NULL) AS defectuosas
FROM bronze_ventas v LEFT JOIN catalogo c ON v.producto = c.producto
GROUP BY lote_id HAVING defectuosas * 25 > lineas
"""


def stream_sales_and_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the sales and review streams into daily metrics per product."""
    root = new_scratch_path(spark)
    sales_feed = create_table_feed(spark, inputs.sales_path(data_dir), SALES)
    reviews_feed = Feed(inputs.read_reviews(spark, data_dir))
    job = partial(reports.maintain_product_days, root=root)
    replay(
        lambda: job(sales_feed.stream, reviews_feed.stream), sales_feed, reviews_feed
    )
    return reports.PRODUCT_DAYS.read(spark, root).drop("semana")


PRODUCT_DAYS_SQL = f"""
SELECT producto, fecha, coalesce(lineas, 0) AS lineas, coalesce(unidades, 0)::BIGINT AS unidades,
       coalesce(resenas, 0) AS resenas, coalesce(negativas, 0) AS negativas
FROM (
    SELECT producto, fecha, count(*) AS lineas, sum(cantidad) AS unidades
    FROM {sql.DATED_SALES} GROUP BY ALL
) FULL JOIN (
    SELECT producto, fecha, count(*) AS resenas, count(*) FILTER (NOT es_positivo) AS negativas
    FROM {sql.with_parsed_dates(sql.DISTINCT_REVIEWS, "fecha_review")} GROUP BY ALL
) USING (producto, fecha)
WHERE producto IS NOT NULL
"""


def _replay_into_new_lake(spark: SparkSession, data_dir: str, job: SalesJob) -> str:
    """Replay the ingested sales through `job` into a new lake and return its root path."""
    root = new_scratch_path(spark)
    feed = create_table_feed(spark, inputs.sales_path(data_dir), SALES)
    replay(lambda: job(feed.stream, root), feed)
    return root


def _replay_sales(
    spark: SparkSession, data_dir: str, job: SalesJob, table: Table
) -> DataFrame:
    """Replay the ingested sales through `job` and return `table` without its partition column."""
    df = table.read(spark, _replay_into_new_lake(spark, data_dir, job))
    return df.drop(table.partition_by) if table.partition_by else df
