"""Receipt-level aggregations, keyed by store, ticket id and raw timestamp string."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    hour,
    max_by,
    sort_array,
    struct,
    weekday,
)

from tillworks.functions.clock import with_parsed_timestamp
from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import revenue_cents, divide_half_up, to_euros
from tillworks.operators.ordering import histogram_medians
from tillworks.schemas import TICKET_KEY
from tillworks.scratch import materialize


def filter_ticket_lines(sales: DataFrame) -> DataFrame:
    """Drop lines with a null in any ticket key column."""
    return sales.dropna(subset=TICKET_KEY)


def group_by_ticket(lines: DataFrame) -> GroupedData:
    """Group lines by receipt."""
    # Key order matters: a spilling aggregation sorts on the first 8 bytes of its key, and all
    # store ids share that prefix.
    return lines.groupBy("ticket_id", "timestamp", "tienda_id")


def ticket_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate `lineas`, `unidades`, `cents` and any `extra_aggs` per receipt."""
    return group_by_ticket(filter_ticket_lines(sales)).agg(
        count("*").alias("lineas"),
        sum_or_zero("cantidad").alias("unidades"),
        revenue_cents().alias("cents"),
        *extra_aggs,
    )


def ticket_baskets(sales: DataFrame) -> DataFrame:
    """Return one row per receipt with its totals and distinct products in code point order.

    Products are deduplicated before the shuffle, so row size scales with the number of distinct
    products rather than lines.
    """
    products = sort_array(collect_set("producto")).alias("productos")
    return ticket_totals(sales, products).select(
        *TICKET_KEY,
        "lineas",
        "unidades",
        to_euros("cents").alias("importe"),
        "productos",
    )


def ticket_id_collisions(sales: DataFrame) -> DataFrame:
    """Find ticket ids shared by multiple receipts, which cause distinct counts to undercount.

    `tickets`, `tiendas` and `lineas` are the receipt, store and line counts for each id.
    """
    return (
        ticket_totals(sales)
        .groupBy("ticket_id")
        .agg(
            count("*").alias("tickets"),
            count_distinct("tienda_id").alias("tiendas"),
            F.sum("lineas").alias("lineas"),
        )
        .filter(col("tickets") > 1)
    )


def store_ticket_metrics(sales: DataFrame) -> DataFrame:
    """Compute each store's mean and exact median receipt amount, and mean units per receipt."""
    histogram = materialize(
        ticket_totals(sales)
        .groupBy("tienda_id", "cents")
        .agg(count("*").alias("count"), F.sum("unidades").alias("units"))
    )
    totals = histogram.groupBy("tienda_id").agg(
        F.sum("count").alias("tickets"),
        F.sum(col("cents") * col("count")).alias("cents"),
        F.sum("units").alias("units"),
    )
    return totals.join(
        histogram_medians(histogram, ["tienda_id"], "cents"), "tienda_id"
    ).select(
        "tienda_id",
        "tickets",
        to_euros(divide_half_up("cents", "tickets")).alias("importe_medio"),
        to_euros(col("twice_median") / 2).alias("importe_mediano"),
        (divide_half_up(col("units") * 100, "tickets") / 100).alias(
            "unidades_por_ticket"
        ),
    )


def store_peak_hours(sales: DataFrame) -> DataFrame:
    """Return the hour with the most receipts per store and weekday (1 is Monday).

    Ties are broken by the earliest hour.
    """
    hourly_counts = (
        with_parsed_timestamp(filter_ticket_lines(sales).select(*TICKET_KEY).distinct())
        .groupBy(
            "tienda_id",
            (weekday("fecha") + 1).alias("dia_semana"),
            hour("moment").alias("hour"),
        )
        .count()
    )
    return hourly_counts.groupBy("tienda_id", "dia_semana").agg(
        max_by("hour", struct("count", -col("hour"))).alias("hora_punta"),
        F.max("count").alias("tickets_punta"),
        F.sum("count").alias("tickets"),
    )
