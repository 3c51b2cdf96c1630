"""Streaming jobs that update the Bronze and Gold layers from ticket lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import line_cents, to_euros
from tillworks.operators.joins import union_by_name
from tillworks.schemas import GOLD_KEY
from tillworks.sources.bronze import append_bronze
from tillworks.sources.layers import GOLD_REPORT
from tillworks.streaming.increments import MicroBatch, for_each_micro_batch


def land_in_bronze(
    sales: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Append incoming lines to Bronze, with one delivery ID per micro-batch for idempotency."""

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        append_bronze(
            batch_df, root, f"stream-{micro_batch.stream_id}-{micro_batch.number}"
        )

    return for_each_micro_batch(sales, root, "bronze", process_batch, every)


def maintain_gold(
    sales: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the Gold report, with exact ticket counts.

    The state store tracks revenue and tickets per store and category, so each micro-batch costs
    one scan of its lines and a rewrite of the small report, regardless of history size.
    """

    def process_batch(changes: DataFrame, micro_batch: MicroBatch) -> None:
        snapshot = GOLD_REPORT.open(micro_batch.spark, root)
        if micro_batch.is_in(snapshot):
            # Force evaluation: the state store only advances if the micro-batch is computed.
            changes.write.format("noop").mode("append").save()
        else:
            snapshot.replace(
                _apply_gold_changes(snapshot.read(), changes), notes=micro_batch.notes
            )

    return for_each_micro_batch(
        _compute_gold_changes(sales), root, "gold", process_batch, every, "update"
    )


def _compute_gold_changes(sales: DataFrame) -> DataFrame:
    """Compute cumulative `revenue` and `new_ticket` flags for the Gold keys in each micro-batch.

    Each line is exploded into a ticket-level row and a Gold-key row, so one aggregation does both.
    """
    per_ticket = col("per_ticket")
    is_new_ticket = per_ticket & (col("first_seen") == current_timestamp())
    return (
        sales.select(*GOLD_KEY, "ticket_id", line_cents().alias("cents"))
        .withColumn("per_ticket", explode(lit([True, False])))
        .withColumn("increment_time", current_timestamp())
        .groupBy(
            *GOLD_KEY, per_ticket, when(per_ticket, col("ticket_id")).alias("ticket")
        )
        .agg(
            to_euros(F.sum(when(~per_ticket, col("cents")))).alias("revenue"),
            F.min("increment_time").alias("first_seen"),
        )
        .select(*GOLD_KEY, "revenue", is_new_ticket.alias("new_ticket"))
    )


def _apply_gold_changes(gold: DataFrame, changes: DataFrame) -> DataFrame:
    revenue = coalesce(F.max("revenue"), F.max("ingresos_totales"), lit(0.0))
    ticket_count = sum_or_zero("total_tickets") + count_if("new_ticket")
    measures = revenue.alias("ingresos_totales"), ticket_count.alias("total_tickets")
    return union_by_name(gold, changes).groupBy(*GOLD_KEY).agg(*measures)
