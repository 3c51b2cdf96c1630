"""Streaming sessionisation of each store's sales, based on an inactivity gap.

Spark's session windows need a watermark to emit results, and a watermark drops late data. Here a
late line is merged into adjacent stored sessions, regardless of age, and may bridge two of them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    isnotnull,
    sequence,
    year,
)
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.clock import (
    SECONDS_PER_DAY,
    with_parsed_timestamp,
    to_epoch_seconds,
    week_start,
)
from tillworks.functions.money import revenue_cents, to_cents, to_euros
from tillworks.schemas import DATE, DOUBLE, LONG, STRING, schema
from tillworks.scratch import materialize
from tillworks.sources.tables import Table
from tillworks.streaming.increments import MicroBatch, for_each_micro_batch

# Partition by the session's end week (`semana`), so extending a long session rewrites no old weeks.
STORE_SESSIONS = Table(
    "live/store_sessions",
    schema(
        tienda_id=STRING,
        inicio=STRING,
        fin=STRING,
        lineas=LONG,
        ingresos=DOUBLE,
        semana=DATE,
    ),
    "semana",
)


def maintain_store_sessions(
    sales: DataFrame, root: str, every: str | None = None, gap_minutes: int = 60
) -> StreamingQuery:
    """Maintain one row per store session, splitting on gaps longer than `gap_minutes`."""
    gap_seconds = gap_minutes * 60

    def process_batch(batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        snapshot = STORE_SESSIONS.open(micro_batch.spark, root)
        if micro_batch.is_in(snapshot):
            return
        max_duration = snapshot.notes.get("longest_seconds", 0)
        partial_sessions = materialize(_build_partial_sessions(batch_df, gap_seconds))
        existing_sessions = snapshot.read(
            _get_affected_weeks(
                partial_sessions,
                before=gap_seconds,
                after=max_duration + 2 * gap_seconds,
            )
        )
        sessions = materialize(
            merge_sessions(existing_sessions.unionByName(partial_sessions), gap_seconds)
        )
        (max_merged_duration,) = sessions.agg(
            F.max(_parse_epoch_seconds("fin") - _parse_epoch_seconds("inicio"))
        ).first()
        notes = micro_batch.notes | {
            "longest_seconds": max(max_duration, max_merged_duration or 0)
        }
        # Unchanged sessions appear twice in the union, so a count of 1 marks a change.
        session_counts = (
            sessions.unionByName(existing_sessions).groupBy(*sessions.columns).count()
        )
        changed_weeks = STORE_SESSIONS.partitions_of(
            session_counts.filter(col("count") == 1)
        )
        in_changed_week = (
            col("semana").cast("string").isin([str(week) for week in changed_weeks])
        )
        snapshot.replace(sessions.filter(in_changed_week), changed_weeks, notes)

    lines = with_parsed_timestamp(sales.filter(isnotnull("tienda_id"))).select(
        "tienda_id", "moment", "precio_unitario", "cantidad"
    )
    return for_each_micro_batch(lines, root, "store_sessions", process_batch, every)


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each store's sessions that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("tienda_id").orderBy("inicio", "fin")
    max_previous_end = F.max(_parse_epoch_seconds("fin")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", _parse_epoch_seconds("inicio") - max_previous_end > gap_seconds
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy("tienda_id", "session")
        .agg(
            F.min("inicio").alias("inicio"),
            F.max("fin").alias("fin"),
            F.sum("lineas").alias("lineas"),
            to_euros(F.sum(to_cents("ingresos"))).alias("ingresos"),
        )
        .select(*_session_columns())
    )


def _build_partial_sessions(lines: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate lines into one session per store and tumbling window of `gap_seconds`.

    No gap within such a window can split a session. This bounds the rows sorted per store in
    `merge_sessions` by the time range covered rather than by the line count.
    """
    return (
        lines.groupBy("tienda_id", floor(to_epoch_seconds("moment") / gap_seconds))
        .agg(
            F.min("moment").cast("string").alias("inicio"),
            F.max("moment").cast("string").alias("fin"),
            count("*").alias("lineas"),
            to_euros(revenue_cents()).alias("ingresos"),
        )
        .select(*_session_columns())
    )


def _get_affected_weeks(sessions: DataFrame, before: int, after: int) -> list[date]:
    """Return the weeks overlapping `[start - before, start + after]` (seconds) for any session."""

    def epoch_day(offset_seconds: int) -> Column:
        return floor(
            (_parse_epoch_seconds("inicio") + offset_seconds) / SECONDS_PER_DAY
        ).cast("int")

    day_ranges = sessions.select(
        epoch_day(-before).alias("first"), epoch_day(after).alias("last")
    ).distinct()
    days = day_ranges.select(explode(sequence("first", "last")).alias("day"))
    weeks = days.select(week_start(date_from_unix_date("day")).alias("semana"))
    return STORE_SESSIONS.partitions_of(weeks.filter(year("semana").between(1, 9999)))


def _parse_epoch_seconds(column_name: str) -> Column:
    return to_epoch_seconds(col(column_name).cast("timestamp_ntz"))


def _session_columns() -> list[Column | str]:
    week = week_start(col("fin").cast("date")).alias("semana")
    return ["tienda_id", "inicio", "fin", "lineas", "ingresos", week]
