"""Totals, upserts and audits for uploaded batches of ticket lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.clock import with_parsed_timestamp, readable_time
from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import line_cents, revenue_cents, to_euros
from tillworks.operators.joins import with_join_hint, union_by_name
from tillworks.schemas import SALES
from tillworks.scratch import materialize

_LINE_CONTENT_COLUMNS = [name for name in SALES.names if name != "lote_id"]
_CHECKSUM_ATTEMPTS = 5


def batch_totals(sales: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the line count, revenue and any extra aggregates per batch."""
    return sales.groupBy("lote_id").agg(
        count("*").alias("lineas"),
        to_euros(revenue_cents()).alias("ingresos"),
        *extra_aggs,
    )


def batch_ids(sales: DataFrame) -> DataFrame:
    """Return the distinct batch IDs as a materialized lookup table with a join hint."""
    return with_join_hint(materialize(sales.select("lote_id").distinct()))


def upsert_batches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `stored` by batch ID, replacing each resent batch in full."""
    return incoming.unionByName(
        stored.join(batch_ids(incoming), "lote_id", "left_anti")
    )


def resent_batch_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute unchanged, removed and added line counts and the revenue change per resent batch.

    Lines have no primary key, so a corrected line counts as one removal and one addition.
    """
    previous_lines = stored.join(batch_ids(incoming), "lote_id", "left_semi")
    line_counts = (
        union_by_name(
            previous_lines.withColumn("old", lit(True)),
            incoming.withColumn("new", lit(True)),
        )
        .groupBy(*SALES.names)
        .agg(count("old").alias("old"), count("new").alias("new"))
    )
    unchanged_count = least("old", "new")
    old_count = col("old")
    new_count = col("new")
    return (
        line_counts.groupBy("lote_id")
        .agg(
            F.sum(unchanged_count).alias("iguales"),
            F.sum(old_count - unchanged_count).alias("quitadas"),
            F.sum(new_count - unchanged_count).alias("nuevas"),
            to_euros(sum_or_zero(line_cents() * (new_count - old_count))).alias(
                "cambio"
            ),
        )
        .filter(col("iguales") + col("quitadas") > 0)
    )


def checksum(columns: Sequence[str], seed: int = 0) -> Column:
    """Return an order-independent aggregate checksum of a group's rows, including duplicates."""
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    row_hash = xxhash64(lit(seed), *columns, *map(isnull, columns))
    return F.sum(row_hash.cast("decimal(28,0)"))


def batch_arrival_audit(
    sales: DataFrame, uploads: DataFrame, late_hours: int = 24
) -> DataFrame:
    """Report each logged or ingested batch's status and its unparseable, late and future lines.

    `estado` is 'sin_registro' for a batch missing from the upload log, 'no_parquet' for a
    non-Parquet object, 'vacio' for an upload with no lines, and 'ok' otherwise. `clave_repetida`
    flags uploads that share an object key and may have overwritten each other. Lines are `tardias`
    if sold more than `late_hours` before their upload, and `futuras` if sold after it, which
    indicates clock skew.
    """
    duplicate_keys = uploads.groupBy("clave").count().filter(col("count") > 1)
    upload_log = uploads.join(
        with_join_hint(materialize(duplicate_keys)), "clave", "left"
    )
    status = (
        when(isnull("clave"), "sin_registro")
        .when(~col("clave").endswith(".parquet"), "no_parquet")
        .when(isnull("lineas"), "vacio")
        .otherwise("ok")
    )
    count_cols = ("lineas", "ilegibles", "tardias", "futuras")
    return (
        _aggregate_timeliness(sales, uploads, late_hours)
        .join(upload_log, "lote_id", "full")
        .select(
            "lote_id",
            status.alias("estado"),
            isnotnull("count").alias("clave_repetida"),
            *(zeroifnull(name).alias(name) for name in count_cols),
        )
    )


def _aggregate_timeliness(
    sales: DataFrame, uploads: DataFrame, late_hours: int
) -> DataFrame:
    sold_at = col("moment")
    received_at = col("recibido_en")
    grace_period = make_dt_interval(hours=lit(late_hours))
    return (
        sales.groupBy("lote_id", "timestamp")
        .count()
        .select("lote_id", readable_time("timestamp").alias("moment"), "count")
        .join(
            with_join_hint(uploads.select("lote_id", "recibido_en")), "lote_id", "left"
        )
        .groupBy("lote_id")
        .agg(
            F.sum("count").alias("lineas"),
            _count_lines_if(sold_at.isNull()).alias("ilegibles"),
            _count_lines_if(sold_at < received_at - grace_period).alias("tardias"),
            _count_lines_if(sold_at > received_at).alias("futuras"),
        )
    )


def _count_lines_if(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("count")))


def arrival_completeness(
    sales: DataFrame, uploads: DataFrame, lag_days: Sequence[int] = (0, 1, 3, 7)
) -> DataFrame:
    """Compute the share of each sale date's lines received within each of `lag_days` of its end.

    This shows how long late-arriving data keeps changing a daily metric. A share is null until the
    upload log extends past its lag, and a date is `abierto` until the log extends past the longest
    lag. Shares are relative to the lines received so far, excluding batches missing from the log.
    """
    elapsed_days = datediff(col("log_end").cast("date"), "fecha")
    masked_shares = {
        f"tras_{days}d": when(elapsed_days > days, col(f"tras_{days}d"))
        for days in lag_days
    }
    delay = datediff(col("recibido_en").cast("date"), "fecha")
    line_count = F.sum("count")
    shares = [
        (_count_lines_if(delay <= days) / line_count).alias(f"tras_{days}d")
        for days in lag_days
    ]
    return (
        with_parsed_timestamp(sales)
        .groupBy("lote_id", "fecha")
        .count()
        .join(uploads, "lote_id")
        .groupBy("fecha")
        .agg(line_count.alias("lineas"), *shares, F.max(delay).alias("demora_max"))
        .withColumn("log_end", uploads.agg(F.max("recibido_en")).scalar())
        .withColumns(masked_shares | {"abierto": elapsed_days <= max(lag_days)})
        .drop("log_end")
    )


def duplicate_batches(sales: DataFrame) -> DataFrame:
    """Find batches that exactly duplicate an earlier batch, with their double-counted revenue.

    Candidates are grouped by checksum to avoid pairwise comparisons, then verified line by line.
    On a checksum collision, the search is retried with a different seed.
    """
    sales = sales.filter(isnotnull("lote_id"))
    for seed in range(_CHECKSUM_ATTEMPTS):
        batches = materialize(
            batch_totals(sales, checksum(_LINE_CONTENT_COLUMNS, seed).alias("checksum"))
        )
        groups = batches.groupBy("lineas", "checksum").agg(
            F.min("lote_id").alias("lote_original"), count("*").alias("members")
        )
        groups = with_join_hint(materialize(groups.filter(col("members") > 1)))
        candidates = materialize(batches.join(groups, ["lineas", "checksum"]))
        if _batches_are_identical(sales, candidates):
            duplicates = candidates.filter(col("lote_id") > col("lote_original"))
            return duplicates.select("lote_id", "lote_original", "lineas", "ingresos")
    raise RuntimeError("different batches kept getting equal checksums")


def _batches_are_identical(sales: DataFrame, candidates: DataFrame) -> bool:
    """Return whether each line occurs the same number of times in every batch of its group."""
    batch_groups = with_join_hint(
        candidates.select("lote_id", "lote_original", "members")
    )
    line_counts = (
        sales.join(batch_groups, "lote_id")
        .groupBy("lote_original", "members", "lote_id", *_LINE_CONTENT_COLUMNS)
        .agg(count("*").alias("repeats"))
    )
    batch_counts = line_counts.groupBy(
        "lote_original", "members", "repeats", *_LINE_CONTENT_COLUMNS
    ).count()
    return batch_counts.filter(col("count") != col("members")).isEmpty()
