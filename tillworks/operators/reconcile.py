"""Reconciliation of the Gold report against the lines in Bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when, zeroifnull

from tillworks.functions.money import line_cents, revenue_cents, to_cents, to_euros
from tillworks.operators.joins import union_by_name
from tillworks.operators.ordering import ranking_order
from tillworks.schemas import GOLD_KEY


def reconcile_layers(
    sales: DataFrame, gold: DataFrame, tolerance: float = 0.0
) -> DataFrame:
    """Compare Bronze and Gold revenue per store and category, within `tolerance`.

    `estado` is 'ok', 'mismatch', 'missing_in_gold' or 'missing_in_bronze'. Anything but 'ok' means
    that Gold is stale. `diferencia` is Bronze minus Gold; both it and `tolerance` are in euros.
    """
    bronze_totals = sales.groupBy(*GOLD_KEY).agg(revenue_cents().alias("bronze"))
    gold_totals = gold.select(
        *GOLD_KEY, zeroifnull(to_cents("ingresos_totales")).alias("gold")
    )
    totals = (
        union_by_name(bronze_totals, gold_totals)
        .groupBy(*GOLD_KEY)
        .agg(F.sum("bronze").alias("bronze"), F.sum("gold").alias("gold"))
    )
    status = (
        when(isnull("guardado_en_gold"), "missing_in_gold")
        .when(isnull("calculado_desde_bronze"), "missing_in_bronze")
        .when(F.abs("diferencia") <= tolerance, "ok")
        .otherwise("mismatch")
    )
    comparison = totals.select(
        *GOLD_KEY, *_comparison_columns(col("bronze"), col("gold"))
    )
    return comparison.withColumn("estado", status)


def reconcile_by_store(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare each store's total Bronze revenue with each of its distinct Gold amounts.

    This reproduces a join on store alone, including the fan-out that multiplies revenue when
    categories have equal amounts, but aggregates the lines before joining. The grains differ, so
    even correct data shows differences; use `reconcile_layers` for alerting.
    """
    bronze_totals = sales.groupBy("tienda_id").agg(F.sum(line_cents()).alias("bronze"))
    gold_amounts = gold.groupBy(
        "tienda_id", to_cents("ingresos_totales").alias("gold")
    ).count()
    return (
        bronze_totals.join(gold_amounts, "tienda_id")
        .select(
            "tienda_id", *_comparison_columns(col("bronze") * col("count"), col("gold"))
        )
        .orderBy(*ranking_order("diferencia", "tienda_id", "guardado_en_gold"))
    )


def _comparison_columns(bronze_cents: Column, gold_cents: Column) -> list[Column]:
    return [
        to_euros(bronze_cents).alias("calculado_desde_bronze"),
        to_euros(gold_cents).alias("guardado_en_gold"),
        to_euros(bronze_cents - gold_cents).alias("diferencia"),
    ]
