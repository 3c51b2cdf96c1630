"""Streaming reports, stored as additive aggregates that each micro-batch is merged into.

Most tables are partitioned by sale week. Receipts arrive days late, so a micro-batch rewrites
the last two or three weeks, and older weeks only if it contains late data for them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    pmod,
    substring_index,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.clock import with_parsed_timestamp, week_start
from tillworks.functions.columns import sum_or_zero, integer_divide
from tillworks.functions.money import line_cents, to_cents, to_euros
from tillworks.operators.joins import with_join_hint, union_by_name
from tillworks.operators.products import best_sellers
from tillworks.operators.quality import is_invalid
from tillworks.schemas import (
    CATALOG,
    DATE,
    DOUBLE,
    INT,
    LONG,
    PRODUCT_KEY,
    STRING,
    schema,
)
from tillworks.sources.tables import Table
from tillworks.streaming.increments import MicroBatch, for_each_micro_batch
from tillworks.streaming.state import deduplicate_stream

HOURLY_SALES = Table(
    "live/hourly_store_sales",
    schema(tienda_id=STRING, hora=STRING, lineas=LONG, ingresos=DOUBLE, semana=DATE),
    "semana",
)
DAILY_PRODUCT_LINES = Table(
    "live/daily_product_lines",
    schema(CATALOG, fecha=DATE, total=LONG, semana=DATE),
    "semana",
)
DAILY_BEST_SELLERS = Table(
    "live/daily_best_sellers",
    schema(schema(fecha=DATE, puesto=INT), CATALOG, total=LONG, semana=DATE),
    "semana",
)
PRODUCT_DAYS = Table(
    "live/product_days",
    schema(
        producto=STRING,
        fecha=DATE,
        lineas=LONG,
        unidades=LONG,
        resenas=LONG,
        negativas=LONG,
        semana=DATE,
    ),
    "semana",
)
_BATCH_QUALITY_SCHEMA = schema(
    lote_id=LONG,
    lineas=LONG,
    errores=LONG,
    desconocidas=LONG,
    defectuosas=LONG,
    tramo=LONG,
)
BATCH_QUALITY = Table("live/batch_faults", _BATCH_QUALITY_SCHEMA, "tramo")
QUALITY_ALERTS = Table("live/quality_alerts", _BATCH_QUALITY_SCHEMA, "tramo")

# Consecutive batch IDs share a partition, and the partition count stays bounded for sparse IDs.
_BATCHES_PER_RANGE = 4096
_BATCH_PARTITIONS = 256


def maintain_hourly_sales(
    sales: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain line counts and revenue per store and hour, updating past hours with late data."""
    hour = concat(substring_index("timestamp", ":", 1), lit(":00:00"))
    stream = with_parsed_timestamp(sales).select(
        "tienda_id",
        hour.alias("hora"),
        _row_indicator("lineas"),
        _line_amount("ingresos"),
        _week_column(),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy("semana", "tienda_id", "hora").agg(
            *_sum_columns("lineas"), _sum_money("ingresos")
        )

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        micro_batch.fold_into(HOURLY_SALES, batch_df, aggregate)

    return for_each_micro_batch(
        stream, root, "hourly_store_sales", process_batch, every
    )


def maintain_daily_best_sellers(
    sales: DataFrame, root: str, every: str | None = None, k: int = 5
) -> StreamingQuery:
    """Maintain the top `k` products per day, and the counts of all products for re-ranking."""
    stream = with_parsed_timestamp(sales).select(
        "fecha", *PRODUCT_KEY, _row_indicator("total")
    )

    def aggregate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("fecha", *PRODUCT_KEY)
            .agg(*_sum_columns("total"))
            .select("*", _week_column())
        )

    def rank_products(line_counts: DataFrame) -> DataFrame:
        return best_sellers(line_counts, "fecha", k).select("*", _week_column())

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        weeks = micro_batch.fold_into(DAILY_PRODUCT_LINES, batch_df, aggregate)
        micro_batch.derive(
            DAILY_BEST_SELLERS, DAILY_PRODUCT_LINES, weeks, rank_products
        )

    return for_each_micro_batch(
        stream, root, "daily_best_sellers", process_batch, every
    )


def maintain_product_days(
    sales: DataFrame, reviews: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Maintain sales and review totals per product and day, deduplicating redelivered reviews."""
    sales_metrics = with_parsed_timestamp(sales.filter(isnotnull("producto"))).select(
        "producto", "fecha", _row_indicator("lineas"), col("cantidad").alias("unidades")
    )
    parsed_reviews = with_parsed_timestamp(
        reviews.filter(isnotnull("producto")), "fecha_review"
    )
    review_metrics = deduplicate_stream(
        parsed_reviews.select("resena_id", "producto", "fecha", "es_positivo")
    )
    review_metrics = review_metrics.select(
        "producto",
        "fecha",
        _row_indicator("resenas"),
        _conditional_indicator(~col("es_positivo"), "negativas"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        totals = _sum_columns("lineas", "unidades", "resenas", "negativas")
        return df.groupBy("producto", "fecha").agg(*totals).select("*", _week_column())

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        micro_batch.fold_into(PRODUCT_DAYS, batch_df, aggregate)

    return for_each_micro_batch(
        union_by_name(sales_metrics, review_metrics),
        root,
        "product_days",
        process_batch,
        every,
        "update",
    )


def maintain_quality_alerts(
    sales: DataFrame,
    catalog: DataFrame,
    root: str,
    every: str | None = None,
    max_faulty_percent: int = 4,
) -> StreamingQuery:
    """Maintain an alert for each source batch whose faulty line rate exceeds the threshold.

    `errores` counts lines with a non-positive price or quantity, `desconocidas` those missing from
    the catalogue, and `defectuosas` those failing either check. A source batch (`lote_id`) can span
    micro-batches, so later lines may clear its alert.
    """
    catalog_lookup = with_join_hint(
        catalog.select("producto", lit(True).alias("listed"))
    )
    is_unknown_product = isnull("listed")
    stream = sales.join(catalog_lookup, "producto", "left").select(
        "lote_id",
        _row_indicator("lineas"),
        _conditional_indicator(is_invalid(), "errores"),
        _conditional_indicator(is_unknown_product, "desconocidas"),
        _conditional_indicator(is_invalid() | is_unknown_product, "defectuosas"),
    )

    def aggregate(df: DataFrame) -> DataFrame:
        totals = _sum_columns("lineas", "errores", "desconocidas", "defectuosas")
        range_index = integer_divide("lote_id", _BATCHES_PER_RANGE)
        batches = df.groupBy("lote_id").agg(*totals)
        return batches.withColumn("tramo", pmod(range_index, lit(_BATCH_PARTITIONS)))

    def filter_faulty_batches(batches: DataFrame) -> DataFrame:
        return batches.filter(
            col("defectuosas") * 100 > col("lineas") * max_faulty_percent
        )

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        partitions = micro_batch.fold_into(BATCH_QUALITY, batch_df, aggregate)
        micro_batch.derive(
            QUALITY_ALERTS, BATCH_QUALITY, partitions, filter_faulty_batches
        )

    return for_each_micro_batch(stream, root, "quality_alerts", process_batch, every)


def _row_indicator(name: str) -> Column:
    return lit(1).alias(name)


def _conditional_indicator(condition: Column, name: str) -> Column:
    return when(condition, 1).alias(name)


def _line_amount(name: str) -> Column:
    return to_euros(line_cents()).alias(name)


def _week_column() -> Column:
    return week_start("fecha").alias("semana")


def _sum_columns(*names: str) -> list[Column]:
    return [sum_or_zero(name).alias(name) for name in names]


def _sum_money(name: str) -> Column:
    return to_euros(sum_or_zero(to_cents(name))).alias(name)
