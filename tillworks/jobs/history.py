"""End-of-day history of the Gold report (SCD Type 2), reconstructed from batch arrival dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    isnotnull,
    isnull,
    lead,
)

from tillworks.functions.money import revenue_cents, to_euros
from tillworks.operators.joins import join_lookup
from tillworks.schemas import (
    DATE,
    DOUBLE,
    GOLD,
    GOLD_KEY,
    LONG,
    STRING,
    TICKET_KEY,
    schema,
)
from tillworks.sources.tables import Table

GOLD_HISTORY = Table(
    "gold/store_report_history",
    schema(
        tienda_id=STRING,
        categoria=STRING,
        valido_desde=DATE,
        valido_hasta=DATE,
        ingresos_totales=DOUBLE,
        total_tickets=LONG,
    ),
)


def build_gold_history(sales: DataFrame, uploads: DataFrame) -> DataFrame:
    """Build one row per store, category and validity period of its cumulative totals.

    A line takes effect on its batch's arrival date. Batches missing from `uploads` use the latest
    logged date, and an empty log yields no rows. Window partitions hold at most one row per date.
    """
    arrivals = uploads.select(
        "lote_id", col("recibido_en").cast("date").alias("arrived")
    )
    effective_date = coalesce("arrived", arrivals.agg(F.max("arrived")).scalar())
    tickets = (
        join_lookup(sales, arrivals, ["lote_id"], TICKET_KEY, "left")
        .withColumn("valido_desde", effective_date)
        .filter(isnotnull("valido_desde"))
        .groupBy("ticket_id", *GOLD_KEY, "valido_desde")
        .agg(revenue_cents().alias("cents"))
    )
    first_seen = F.min("valido_desde").over(Window.partitionBy("ticket_id", *GOLD_KEY))
    daily_deltas = (
        tickets.withColumn("is_new", col("valido_desde") == first_seen)
        .groupBy(*GOLD_KEY, "valido_desde")
        .agg(F.sum("cents").alias("cents"), count_if("is_new").alias("tickets"))
        .filter((col("cents") != 0) | (col("tickets") > 0))
    )
    date_window = Window.partitionBy(*GOLD_KEY).orderBy("valido_desde")
    return daily_deltas.select(
        *GOLD_KEY,
        "valido_desde",
        date_sub(lead("valido_desde").over(date_window), 1).alias("valido_hasta"),
        to_euros(F.sum("cents").over(date_window)).alias("ingresos_totales"),
        F.sum("tickets").over(date_window).alias("total_tickets"),
    )


def publish_gold_history(sales: DataFrame, uploads: DataFrame, root: str) -> DataFrame:
    """Overwrite the Gold history and return the published table."""
    return GOLD_HISTORY.replace(build_gold_history(sales, uploads), root)


def gold_as_of(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    """Return the Gold report as of the end of a given day, reading only the history table."""
    not_expired = isnull("valido_hasta") | (col("valido_hasta") >= as_of)
    history = GOLD_HISTORY.read(spark, root)
    return history.filter((col("valido_desde") <= as_of) & not_expired).select(
        *GOLD.names
    )
