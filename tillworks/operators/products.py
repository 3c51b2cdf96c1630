"""Best sellers, ABC classification and stockout detection per store."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    desc,
    isnull,
    lead,
    struct,
    when,
)

from tillworks.functions.clock import with_parsed_timestamp
from tillworks.functions.money import revenue_cents, to_euros, widen_integer
from tillworks.operators.joins import with_join_hint
from tillworks.operators.ordering import ranking_order, running_totals, top_per_group
from tillworks.operators.stores import daily_store_totals
from tillworks.schemas import PRODUCT_KEY
from tillworks.scratch import materialize


def best_sellers(line_counts: DataFrame, group_column: str, k: int = 5) -> DataFrame:
    """Return the `k` products with the highest `total` for each value of `group_column`."""
    ranked = top_per_group(
        line_counts, [group_column], ranking_order("total", *PRODUCT_KEY), k
    )
    return ranked.select(group_column, "puesto", *PRODUCT_KEY, "total")


def best_sellers_by_store(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return each store's top `k` products by line count."""
    line_counts = sales.groupBy("tienda_id", *PRODUCT_KEY).agg(
        count("*").alias("total")
    )
    return best_sellers(line_counts, "tienda_id", k)


def product_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify each store's products with positive revenue by cumulative revenue share.

    A product is 'A' if higher-ranked products make up less than `a_percent` of the store's revenue,
    'B' if less than `b_percent`, otherwise 'C'. `cuota_acumulada` includes the product itself.
    """
    revenue = (
        sales.dropna(subset=["tienda_id", "producto"])
        .groupBy("tienda_id", "producto")
        .agg(revenue_cents().alias("cents"))
        .filter(col("cents") > 0)
    )
    prior = widen_integer("preceding") * 100
    total = widen_integer("group_total")
    abc_class = (
        when(prior < total * a_percent, "A")
        .when(prior < total * b_percent, "B")
        .otherwise("C")
    )
    return running_totals(
        revenue, ["tienda_id"], [desc("cents"), "producto"], "cents"
    ).select(
        "tienda_id",
        "producto",
        to_euros("cents").alias("ingresos"),
        ((col("preceding") + col("cents")) / col("group_total")).alias(
            "cuota_acumulada"
        ),
        abc_class.alias("clase"),
    )


def suspected_stockouts(sales: DataFrame, min_expected: int = 10) -> DataFrame:
    """Find gaps in which a store was trading but had no sales of a previously sold product.

    `lineas_esperadas` is the product's share of the store's lines times the store's line count in
    the gap, so closed days contribute nothing. A gap is reported once this reaches `min_expected`,
    and is flagged `abierto` if the product has not sold there since.
    """
    store_window = Window.partitionBy("tienda_id")
    cumulative_lines = F.sum("lineas").over(store_window.orderBy("fecha"))
    store_traffic = daily_store_totals(sales).select(
        "tienda_id",
        "fecha",
        cumulative_lines.alias("so_far"),
        (cumulative_lines - col("lineas")).alias("before"),
        F.sum("lineas").over(store_window).alias("in_all"),
        F.max("fecha").over(store_window).alias("last_day"),
    )
    product_window = Window.partitionBy("tienda_id", "producto")
    next_sale = lead(struct("fecha", "before")).over(product_window.orderBy("fecha"))
    lines_in_gap = coalesce("resumes.before", "in_all") - col("so_far")
    return (
        with_parsed_timestamp(sales.dropna(subset=["tienda_id", "producto"]))
        .groupBy("tienda_id", "producto", "fecha")
        .count()
        .join(with_join_hint(materialize(store_traffic)), ["tienda_id", "fecha"])
        .withColumns(
            {
                "resumes": next_sale,
                "own": F.sum("count").over(product_window).cast("double"),
            }
        )
        .select(
            "tienda_id",
            "producto",
            date_add("fecha", 1).alias("desde"),
            coalesce(date_sub("resumes.fecha", 1), "last_day").alias("hasta"),
            (col("own") * lines_in_gap / col("in_all")).alias("lineas_esperadas"),
            isnull("resumes").alias("abierto"),
        )
        .filter(col("lineas_esperadas") >= min_expected)
    )
