"""Incremental merges of new deliveries into Gold, without rescanning historical sales.

Revenue is additive, but distinct ticket counts are not. Each merge therefore also indexes its
tickets by store and category, sorted so that later merges read only the relevant key ranges. Gold,
the index and a manifest of the merged files and deliveries are published together in one atomic
commit.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import revenue_cents, to_cents, to_euros
from tillworks.operators.joins import (
    build_range_predicate,
    join_null_safe,
    prefilter_by_keys,
)
from tillworks.schemas import BOOLEAN, GOLD, GOLD_KEY, LONG, STRING, schema
from tillworks.scratch import materialize
from tillworks.sources import bronze
from tillworks.sources.layers import GOLD_REPORT
from tillworks.sources.tables import COMPANIONS, Snapshot, create_empty_df

_TICKET_KEY_SCHEMA = schema(ticket_id=LONG, tienda_id=STRING, categoria=STRING)
_INDEX_SCHEMA = schema(_TICKET_KEY_SCHEMA, cents=LONG, is_new=BOOLEAN)
# A row with a null `file` marks an entire delivery as merged.
_MANIFEST_SCHEMA = schema(delivery=STRING, file=STRING)
_INDEX_SORT_KEYS = ("tienda_id", "ticket_id")
# Compact the index into a single folder once it reaches this many folders.
_COMPACT_AT_FOLDERS = 16


def seed_gold(
    sales: DataFrame,
    root: str,
    files: Sequence[str] = (),
    corrections: int | None = None,
) -> DataFrame:
    """Rebuild Gold from `sales` and write the ticket index needed for incremental merges.

    `files` and `corrections` identify the Bronze state that `sales` was read from, if known.
    """
    gold = GOLD_REPORT.open(sales.sparkSession, root)
    report, index_folder = _compute_and_index_delta(sales, gold, [])
    manifest_folder = _write_companion(gold, _build_manifest_entries(gold.spark, files))
    metadata = {COMPANIONS: [manifest_folder, index_folder], "corrections": corrections}
    return gold.replace(report, notes=metadata).read()


def merge_into_gold(sales: DataFrame, root: str, delivery: str) -> DataFrame:
    """Idempotently merge a delivery into a seeded Gold table and return Gold with `accion`.

    `accion` is 'inserted', 'updated' or 'unchanged'. If the delivery also lands in Bronze, use the
    same name there so that `catch_up_gold` does not merge it again.
    """
    gold = GOLD_REPORT.open(sales.sparkSession, root)
    if COMPANIONS not in gold.notes:
        raise ValueError(
            "Gold has no ticket index; call seed_gold with all earlier sales first"
        )
    if not _read_manifest(gold).filter(col("delivery") == delivery).isEmpty():
        return _mark_unchanged(gold)
    manifest_entry = gold.spark.range(1).select(lit(delivery), lit(None).cast("string"))
    return _merge_into_gold(sales, gold, manifest_entry)


def catch_up_gold(spark: SparkSession, root: str) -> DataFrame:
    """Merge all unprocessed Bronze files and return Gold with `accion`.

    Fall back to a full rebuild if Gold does not track its source files, or if batches have been
    corrected since it was built: an incremental merge can add lines but cannot retract them.
    """
    gold = GOLD_REPORT.open(spark, root)
    corrections = bronze.finish_pending_correction(spark, root).version
    sales = bronze.scan_bronze(spark, root)
    files = bronze.list_input_files(sales)
    if not files:
        return _mark_unchanged(gold)
    if gold.notes.get("corrections") != corrections:
        return seed_gold(sales, root, files, corrections).withColumn(
            "accion", lit("inserted")
        )

    manifest = _read_manifest(gold)
    unmerged = _build_manifest_entries(spark, files).join(manifest, "file", "left_anti")
    unmerged = unmerged.join(manifest.filter(isnull("file")), "delivery", "left_anti")
    pending_files = [row.file for row in unmerged.collect()]
    if not pending_files:
        return _mark_unchanged(gold)
    return _merge_into_gold(
        bronze.scan_files(spark, root, pending_files),
        gold,
        _build_manifest_entries(spark, pending_files),
    )


def read_pruned_ticket_index(
    tickets: DataFrame, gold: Snapshot, index_folders: Sequence[str]
) -> DataFrame:
    """Read the ticket index, skipping data outside the key ranges of `tickets`."""
    candidates = _read_index(gold, index_folders).filter(
        build_range_predicate(tickets, _INDEX_SORT_KEYS)
    )
    return candidates.filter("is_new").select(*_TICKET_KEY_SCHEMA.names)


def combine_gold_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Sum partial Gold aggregates, which must count disjoint sets of tickets."""
    return partial_aggregates.groupBy(*GOLD_KEY).agg(
        to_euros(sum_or_zero(to_cents("ingresos_totales"))).alias("ingresos_totales"),
        sum_or_zero("total_tickets").alias("total_tickets"),
    )


def _mark_unchanged(gold: Snapshot) -> DataFrame:
    return gold.read().withColumn("accion", lit("unchanged"))


def _merge_into_gold(
    sales: DataFrame, gold: Snapshot, manifest_entries: DataFrame
) -> DataFrame:
    _, *index_folders = gold.notes[COMPANIONS]
    if len(index_folders) >= _COMPACT_AT_FOLDERS:
        index_folders = [
            _write_index(gold, _read_index(gold, index_folders).filter("is_new"))
        ]
    delta, new_index_folder = _compute_and_index_delta(sales, gold, index_folders)
    manifest_folder = _write_companion(
        gold, _read_manifest(gold).union(manifest_entries).hint("rebalance")
    )
    metadata = gold.notes | {
        COMPANIONS: [manifest_folder, *index_folders, new_index_folder]
    }
    existing = materialize(gold.read())
    merged = gold.replace(
        combine_gold_aggregates(existing.unionByName(delta)), notes=metadata
    )
    return _with_merge_actions(merged.read(), existing, delta)


def _read_manifest(gold: Snapshot) -> DataFrame:
    return gold.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{gold.path}/{gold.notes[COMPANIONS][0]}"
    )


def _build_manifest_entries(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    if not files:
        return create_empty_df(spark, _MANIFEST_SCHEMA)
    files_df = spark.createDataFrame(pa.table({"file": files}))
    return files_df.select(
        bronze.extract_delivery_name(col("file")).alias("delivery"), "file"
    )


def _write_companion(gold: Snapshot, rows: DataFrame) -> str:
    folder = gold.new_folder()
    rows.write.parquet(f"{gold.path}/{folder}")
    return folder


def _write_index(gold: Snapshot, tickets: DataFrame) -> str:
    range_partitioned = tickets.select(*_INDEX_SCHEMA.names).repartitionByRange(
        *_INDEX_SORT_KEYS
    )
    return _write_companion(
        gold, range_partitioned.sortWithinPartitions(*_INDEX_SORT_KEYS)
    )


def _compute_and_index_delta(
    sales: DataFrame, gold: Snapshot, index_folders: list[str]
) -> tuple[DataFrame, str]:
    """Index the tickets in `sales` and return the Gold delta and the new index folder."""
    key_cols = _TICKET_KEY_SCHEMA.names
    tickets = sales.groupBy(*key_cols).agg(
        revenue_cents().alias("cents"), lit(True).alias("is_new")
    )
    if index_folders:
        tickets = materialize(tickets)
        indexed = read_pruned_ticket_index(tickets, gold, index_folders).withColumn(
            "seen", lit(True)
        )
        seen = prefilter_by_keys(indexed, tickets, key_cols)
        tickets = join_null_safe(tickets, seen, key_cols, "left").withColumn(
            "is_new", isnull("seen")
        )
    new_index_folder = _write_index(gold, tickets)

    delta = (
        _read_index(gold, [new_index_folder])
        .groupBy(*GOLD_KEY)
        .agg(
            to_euros(F.sum("cents")).alias("ingresos_totales"),
            count_if("is_new").alias("total_tickets"),
        )
    )
    return delta, new_index_folder


def _read_index(gold: Snapshot, folders: Sequence[str]) -> DataFrame:
    paths = [f"{gold.path}/{folder}" for folder in folders]
    return gold.spark.read.schema(_INDEX_SCHEMA).parquet(*paths)


def _with_merge_actions(
    merged: DataFrame, existing: DataFrame, delta: DataFrame
) -> DataFrame:
    for flag, df in {"existed": existing, "touched": delta}.items():
        flagged = df.select(*GOLD_KEY, lit(True).alias(flag))
        merged = join_null_safe(merged, flagged, GOLD_KEY, "left")
    action = (
        when(isnull("touched"), "unchanged")
        .when(isnull("existed"), "inserted")
        .otherwise("updated")
    )
    return merged.select(*GOLD.names, action.alias("accion"))
