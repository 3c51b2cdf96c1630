"""Dashboard metrics and views, computed from the Gold report alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    count,
    format_number,
    struct,
)

from tillworks.functions.columns import count_distinct_with_null, sum_or_zero
from tillworks.functions.money import (
    euro_text,
    divide_half_up,
    to_cents,
    to_euros,
    widen_integer,
)
from tillworks.operators.joins import with_join_hint
from tillworks.operators.ordering import ranking_order, rank_descending
from tillworks.schemas import GOLD_KEY
from tillworks.scratch import materialize


def dashboard_kpis(gold: DataFrame) -> DataFrame:
    """Return one row with total revenue, ticket and store counts, and formatted display strings.

    `tickets_procesados` sums the Gold rows, so a ticket is counted once per category it contains.
    """
    total_cents = sum_or_zero(to_cents("ingresos_totales"))
    total_tickets = sum_or_zero("total_tickets")
    return gold.agg(
        to_euros(total_cents).alias("ingresos_totales"),
        total_tickets.alias("tickets_procesados"),
        count_distinct_with_null("tienda_id").alias("tiendas_activas"),
        euro_text(total_cents).alias("ingresos_texto"),
        format_number(total_tickets, 0).alias("tickets_texto"),
    )


def store_totals(gold: DataFrame) -> DataFrame:
    """Sum revenue per store across all categories."""
    revenue = to_euros(sum_or_zero(to_cents("ingresos_totales")))
    return gold.groupBy("tienda_id").agg(revenue.alias("ingresos_totales"))


def store_ranking(gold: DataFrame) -> DataFrame:
    """Return all stores sorted by descending revenue."""
    return store_totals(gold).orderBy(*ranking_order("ingresos_totales", "tienda_id"))


def store_list(gold: DataFrame) -> DataFrame:
    """Return the distinct store IDs for the store selector, in code point order."""
    return gold.select("tienda_id").distinct().orderBy(asc_nulls_first("tienda_id"))


def store_detail(gold: DataFrame, store_id: str) -> DataFrame:
    """Return the Gold rows for one store."""
    return gold.filter(col("tienda_id") == store_id)


def below_average(report: DataFrame) -> DataFrame:
    """Return the rows whose revenue is strictly below the report's mean, lowest first.

    Pass Gold to compare (store, category) rows, or the output of `store_totals` to compare stores.
    """
    revenues = materialize(report.select("tienda_id", "ingresos_totales"))
    cents = to_cents("ingresos_totales")
    totals = revenues.agg(
        struct(F.sum(cents).alias("cents"), count(cents).alias("rows"))
    )
    row_count = col("overall.rows")
    # Scale the deviation from the mean by the row count to keep it in exact integer cents.
    scaled_deviation = widen_integer(cents) * row_count - col("overall.cents")
    return (
        revenues.withColumn("overall", totals.scalar())
        .filter(scaled_deviation < 0)
        .withColumn(
            "diferencia_vs_media", to_euros(divide_half_up(scaled_deviation, row_count))
        )
        .drop("overall")
        .orderBy("ingresos_totales", asc_nulls_last("tienda_id"))
    )


def category_mix_by_store(gold: DataFrame) -> DataFrame:
    """Compute each category's share of store revenue, indexed against its chain-wide share.

    Also ranks stores by revenue within each category. Only Gold rows with non-null keys and
    positive revenue are included.
    """
    revenues = gold.dropna(subset=GOLD_KEY).filter(col("ingresos_totales") > 0)
    revenues = materialize(
        revenues.select(*GOLD_KEY, to_cents("ingresos_totales").alias("cents"))
    )
    store_revenue = revenues.groupBy("tienda_id").agg(
        F.sum("cents").alias("store_cents")
    )
    category_revenue = revenues.groupBy("categoria").agg(
        F.sum("cents").alias("category_cents")
    )
    store_share = col("cents") / col("store_cents")
    chain_share = col("category_cents") / revenues.agg(F.sum("cents")).scalar()
    return (
        rank_descending(revenues, ["categoria"], "cents")
        .join(store_revenue, "tienda_id")
        .join(with_join_hint(materialize(category_revenue)), "categoria")
        .select(
            *GOLD_KEY,
            to_euros("cents").alias("ingresos_totales"),
            store_share.alias("cuota"),
            (store_share / chain_share).alias("indice"),
            "puesto",
        )
    )
