"""Week-over-week revenue decomposition and like-for-like growth."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    lag,
    lit,
    struct,
    weekday,
    when,
)

from tillworks.functions.clock import with_parsed_timestamp, week_start
from tillworks.functions.money import to_euros
from tillworks.operators.stores import daily_store_totals
from tillworks.operators.tickets import ticket_totals


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each store's week-over-week revenue change into three additive effects.

    The effects are applied in order: receipt count, units per receipt, then revenue per unit, which
    covers both price and product mix. Both weeks must have a positive unit total.
    """
    weekly_totals = (
        with_parsed_timestamp(ticket_totals(sales))
        .groupBy("tienda_id", week_start("fecha").alias("semana"))
        .agg(
            count("*").alias("tickets"),
            F.sum("unidades").alias("units"),
            F.sum("cents").alias("cents"),
        )
        .filter(col("units") > 0)
    )
    previous_cents = col("before.cents")
    current_cents = col("cents")
    ticket_adjusted_cents = previous_cents * (col("tickets") / col("before.tickets"))
    unit_adjusted_cents = previous_cents * (col("units") / col("before.units"))
    return (
        _with_previous_week(weekly_totals)
        .filter(isnotnull("before"))
        .select(
            "tienda_id",
            "semana",
            to_euros(current_cents).alias("ingresos"),
            to_euros(current_cents - previous_cents).alias("cambio"),
            to_euros(ticket_adjusted_cents - previous_cents).alias("por_tickets"),
            to_euros(unit_adjusted_cents - ticket_adjusted_cents).alias("por_cesta"),
            to_euros(current_cents - unit_adjusted_cents).alias("por_precio"),
        )
    )


def like_for_like_growth(sales: DataFrame) -> DataFrame:
    """Compute chain-wide weekly growth over stores that traded on the same weekdays in both weeks.

    Store openings, closures and missing uploads change total revenue without reflecting demand.
    """
    weekday_bit = F.pow(lit(2), weekday("fecha")).cast("int")
    weekly_totals = (
        daily_store_totals(sales)
        .groupBy("tienda_id", week_start("fecha").alias("semana"))
        .agg(F.sum("cents").alias("cents"), bit_or(weekday_bit).alias("weekdays"))
    )
    is_comparable = col("weekdays") == col("before.weekdays")

    def sum_comparable(col_name: str) -> Column:
        return F.sum(when(is_comparable, col(col_name)))

    previous_cents = sum_comparable("before.cents")
    current_cents = sum_comparable("cents")
    return (
        _with_previous_week(weekly_totals)
        .groupBy("semana")
        .agg(
            count("*").alias("tiendas"),
            to_euros(F.sum("cents")).alias("ingresos"),
            count_if(is_comparable).alias("tiendas_comparables"),
            to_euros(current_cents).alias("ingresos_comparables"),
            when(previous_cents > 0, current_cents / previous_cents - 1).alias(
                "crecimiento"
            ),
        )
    )


def _with_previous_week(weekly_totals: DataFrame) -> DataFrame:
    """Add a `before` struct with the store's row for the previous calendar week, null if absent."""
    previous_row = lag(struct("*")).over(
        Window.partitionBy("tienda_id").orderBy("semana")
    )
    is_consecutive = datediff("semana", "before.semana") == 7
    with_previous = weekly_totals.withColumn("before", previous_row)
    return with_previous.withColumn("before", when(is_consecutive, col("before")))
