"""Product review reports, including comparisons with sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    when,
)

from tillworks.functions.clock import (
    SECONDS_PER_DAY,
    with_parsed_timestamp,
    to_epoch_seconds,
)
from tillworks.functions.columns import ColumnOrName, sum_or_zero
from tillworks.functions.money import line_cents, to_euros
from tillworks.functions.text import (
    has_words,
    extract_letter_sequences,
    lower_composed,
    strip_space,
    word_count,
)
from tillworks.operators.enrichment import MODEL_SOURCE, WORD_LIMIT
from tillworks.operators.joins import with_join_hint, union_by_name
from tillworks.operators.ordering import first_per_group, top_per_group
from tillworks.schemas import PRODUCT_KEY, REVIEWS
from tillworks.scratch import materialize

# Set above the typical number of deliveries per review. Affects performance only, not results.
_OVERFETCH_FACTOR = 10


def deduplicate_reviews(reviews: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `resena_id` and `columns`, then deduplicate. Redeliveries are exact duplicates."""
    return reviews.select("resena_id", *columns).distinct()


def latest_reviews(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` latest non-empty reviews.

    Overfetches the latest rows to avoid a shuffle. Falls back to deduplicating the full input only
    if those rows contain fewer than `k` distinct reviews.
    """
    non_empty = with_parsed_timestamp(
        reviews.filter(has_words("review_cliente")), "fecha_review"
    ).select("resena_id", "fecha_review", "producto", "review_cliente", "es_positivo")
    newest_first = [desc("fecha_review"), desc("resena_id")]
    candidates = materialize(
        non_empty.orderBy(*newest_first).limit(k * _OVERFETCH_FACTOR).distinct()
    )
    if candidates.count() < k:
        candidates = non_empty.distinct()
    latest = candidates.orderBy(*newest_first).limit(k)
    return latest.withColumn("review_cliente", strip_space("review_cliente"))


def current_reviews(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a valid timestamp for each product and category.

    Ties are broken by the highest review id.
    """
    valid = with_parsed_timestamp(reviews.dropna(subset=PRODUCT_KEY), "fecha_review")
    latest = first_per_group(valid, PRODUCT_KEY, [desc("moment"), desc("resena_id")])
    return latest.select(*REVIEWS.names)


def review_length_audit(reviews: DataFrame, word_limit: int = WORD_LIMIT) -> DataFrame:
    """Count the reviews per source that are empty or exceed the prompt's word limit."""
    num_words = col("words")
    return (
        deduplicate_reviews(
            reviews, "fuente", word_count("review_cliente").alias("words")
        )
        .groupBy("fuente")
        .agg(
            count("*").alias("resenas"),
            count_if(num_words == 0).alias("vacias"),
            count_if(num_words > word_limit).alias("largas"),
            F.max(num_words).alias("palabras_max"),
            avg(num_words).alias("palabras_media"),
        )
    )


def complaint_terms(
    reviews: DataFrame, k: int = 10, min_complaints: int = 3
) -> DataFrame:
    """Return the `k` terms most associated with negative reviews in each category.

    `negativas` and `positivas` count the labelled reviews containing a term, ignoring case. Terms
    are ranked by `razon`, the ratio of those counts with add-one smoothing so that rare terms do
    not dominate.
    """
    columns = ["categoria", "es_positivo", "review_cliente"]
    term_counts = (
        deduplicate_reviews(reviews.dropna(subset=columns), *columns)
        .withColumn("text", lower_composed("review_cliente"))
        .withColumn(
            "termino", explode(array_distinct(extract_letter_sequences("text")))
        )
        .groupBy("categoria", "termino")
        .agg(
            count_if(~col("es_positivo")).alias("negativas"),
            count_if("es_positivo").alias("positivas"),
        )
        .filter(col("negativas") >= min_complaints)
        .withColumn("razon", (col("negativas") + 1) / (col("positivas") + 1))
    )
    sort_order = [desc("razon"), desc("negativas"), "termino"]
    return top_per_group(term_counts, ["categoria"], sort_order, k).select(
        "categoria", "puesto", "termino", "negativas", "positivas", "razon"
    )


def product_sales_and_reviews(sales: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return line count, revenue, review count and positive share per product and category.

    A key present in only one input gets zeros for the other. `resenas_ia` counts model-generated
    reviews. `cuota_positiva` is the positive share of labelled reviews, or null if there are none.
    """
    sales_lines = sales.select(
        *PRODUCT_KEY, lit(True).alias("sold"), line_cents().alias("cents")
    )
    unique_reviews = deduplicate_reviews(reviews, *PRODUCT_KEY, "fuente", "es_positivo")
    return (
        union_by_name(sales_lines, unique_reviews)
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("sold").alias("lineas"),
            to_euros(sum_or_zero("cents")).alias("ingresos"),
            count("resena_id").alias("resenas"),
            count_if(col("fuente") == MODEL_SOURCE).alias("resenas_ia"),
            avg(col("es_positivo").cast("int")).alias("cuota_positiva"),
        )
    )


def sales_around_reviews(
    sales: DataFrame, reviews: DataFrame, days: int = 7
) -> DataFrame:
    """Sum a product's units sold in the `days` before each review and the `days` starting at it.

    A range join of reviews to sales lines would explode the row count for best sellers. Instead,
    time is split into window-sized buckets, each with a running total. A window is the suffix of
    one bucket plus the prefix of the next, so three boundary lookups per review give both sums.
    """
    bucket_seconds = days * SECONDS_PER_DAY
    epoch_seconds = to_epoch_seconds("moment").alias("second")
    valid_reviews = with_parsed_timestamp(
        reviews.filter(isnotnull("producto")), "fecha_review"
    )
    unique_reviews = materialize(
        deduplicate_reviews(valid_reviews, "producto", "es_positivo", epoch_seconds)
    )
    valid_sales = with_parsed_timestamp(sales.dropna(subset=["producto", "cantidad"]))

    step = col("step")
    boundaries = unique_reviews.withColumn("step", explode(lit([-1, 0, 1]))).select(
        "producto", (col("second") + step * bucket_seconds).alias("second"), step
    )
    # This aggregation caps each bucket at four rows per second, regardless of sales volume.
    timeline = (
        union_by_name(
            valid_sales.select("producto", epoch_seconds, "cantidad"), boundaries
        )
        .groupBy("producto", "second", "step")
        .agg(sum_or_zero("cantidad").alias("units"))
        .withColumn("span", col("second") - pmod("second", lit(bucket_seconds)))
    )
    bucket_window = Window.partitionBy("producto", "span").orderBy(
        "second", asc_nulls_last("step")
    )
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_totals = timeline.withColumns(
        {
            "start": F.sum("units").over(running_window),
            "whole": F.sum("units").over(full_window),
        }
    ).filter(step.isNotNull())

    prefix_sum = col("start")
    suffix_sum = col("whole") - col("start")
    window_totals = boundary_totals.groupBy(
        "producto", (col("second") - step * bucket_seconds).alias("second")
    ).agg(
        F.sum(when(step == -1, suffix_sum).when(step == 0, prefix_sum)).alias(
            "unidades_antes"
        ),
        F.sum(when(step == 0, suffix_sum).when(step == 1, prefix_sum)).alias(
            "unidades_despues"
        ),
    )
    return unique_reviews.join(
        with_join_hint(materialize(window_totals)), ["producto", "second"]
    ).select(
        "resena_id", "producto", "es_positivo", "unidades_antes", "unidades_despues"
    )
