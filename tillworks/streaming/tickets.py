"""Running totals of receipts whose lines can arrive days apart."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.clock import parse_date
from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import line_cents, to_cents, to_euros
from tillworks.operators.tickets import group_by_ticket, filter_ticket_lines
from tillworks.schemas import DATE, DOUBLE, LONG, STRING, TICKET_KEY, schema
from tillworks.sources.tables import Table
from tillworks.streaming.increments import MicroBatch, for_each_micro_batch

_TOTALS_SCHEMA = schema(
    tienda_id=STRING,
    ticket_id=LONG,
    timestamp=STRING,
    lineas=LONG,
    importe=DOUBLE,
    primer_lote=LONG,
    ultimo_lote=LONG,
)
# A micro-batch rewrites only its sale date partitions; `fecha` is null for unparseable timestamps.
TICKET_TOTALS = Table("live/ticket_totals", schema(_TOTALS_SCHEMA, fecha=DATE), "fecha")


def maintain_ticket_totals(
    sales: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch's receipts into the table that `read_ticket_totals` reads."""
    lines = filter_ticket_lines(sales).select(
        *TICKET_KEY,
        lit(1).alias("lineas"),
        to_euros(line_cents()).alias("importe"),
        col("lote_id").alias("primer_lote"),
        col("lote_id").alias("ultimo_lote"),
    )

    def process_batch(parts: DataFrame, micro_batch: MicroBatch) -> None:
        # Skip pre-aggregation: it would produce one row per receipt, too many to shuffle twice.
        micro_batch.merge_into(
            TICKET_TOTALS, _collect_sale_dates(parts), parts, _merge_partial_totals
        )

    return for_each_micro_batch(lines, root, "ticket_totals", process_batch, every)


def read_ticket_totals(spark: SparkSession, root: str) -> DataFrame:
    """Return one row per receipt, with totals over all lines received so far."""
    return TICKET_TOTALS.read(spark, root).drop("fecha")


def _collect_sale_dates(parts: DataFrame) -> list[date | None]:
    # The count stops the optimiser from collapsing both aggregations and parsing every line's time.
    timestamps = parts.select("timestamp").distinct()
    return [
        day for day, _ in timestamps.groupBy(parse_date("timestamp")).count().collect()
    ]


def _merge_partial_totals(parts: DataFrame) -> DataFrame:
    totals = group_by_ticket(parts).agg(
        F.sum("lineas").alias("lineas"),
        to_euros(sum_or_zero(to_cents("importe"))).alias("importe"),
        F.min("primer_lote").alias("primer_lote"),
        F.max("ultimo_lote").alias("ultimo_lote"),
    )
    totals_with_date = totals.select(
        *_TOTALS_SCHEMA.names, parse_date("timestamp").alias("fecha")
    )
    return totals_with_date.hint("rebalance", "fecha")
