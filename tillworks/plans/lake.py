"""Ingestion, refresh and maintenance queries for the data lake layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, pmod, when

from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import revenue_cents, to_cents, to_euros
from tillworks.jobs import curation, gold_merge, refresh, reports
from tillworks.operators.batches import batch_totals
from tillworks.operators.enrichment import make_replay_model
from tillworks.operators.joins import with_join_hint, union_by_name
from tillworks.operators.sales import gold_store_report, union_batches
from tillworks.plans import sql
from tillworks.schemas import SALES
from tillworks.scratch import new_scratch_path
from tillworks.sources import bronze, inputs, layers
from tillworks.sources.storage import Storage

_RESENT_UPLOADS_PREFIX = "bronze/reenvios/"


def create_lake_with_history(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch lake with historical sales in Bronze and return its root path."""
    root = new_scratch_path(spark)
    bronze.append_bronze(inputs.sales(spark, data_dir), root, "history")
    return root


def _create_lake_with_subfolder(spark: SparkSession, data_dir: str) -> str:
    """Seed Bronze as external tools might: some sales in a subfolder, plus a non-Parquet file."""
    root = new_scratch_path(spark)
    sales = inputs.sales(spark, data_dir)
    in_subfolder = pmod("lote_id", lit(2)).eqNullSafe(1)
    bronze.append_bronze(sales.filter(~in_subfolder), root, "history")
    sales.filter(in_subfolder).write.parquet(f"{bronze.bronze_folder(root)}/reenvios")
    Storage(spark).create_json(
        f"{bronze.bronze_folder(root)}/origen.json", {"from": data_dir}
    )
    return root


def scan_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all sales lines from the Bronze files using the declared schema."""
    return bronze.scan_bronze(spark, create_lake_with_history(spark, data_dir))


BRONZE_LINES_SQL = "SELECT * FROM bronze_ventas"


def land_sales_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming sales to Bronze, preserving existing rows, and return the full table."""
    root = create_lake_with_history(spark, data_dir)
    bronze.append_bronze(inputs.incoming_sales(spark, data_dir), root)
    return bronze.scan_bronze(spark, root)


def append_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming sales to Bronze as a named delivery and return totals per batch."""
    root = create_lake_with_history(spark, data_dir)
    bronze.append_bronze(inputs.incoming_sales(spark, data_dir), root, "incoming")
    return batch_totals(bronze.scan_bronze(spark, root))


BATCH_TOTALS_SQL = f"""
SELECT lote_id, count(*) AS lineas, {sql.REVENUE}::DOUBLE AS ingresos
FROM {sql.ALL_SALES} GROUP BY lote_id
"""


def scan_glob(
    spark: SparkSession, data_dir: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Return line counts and units per batch for the sales files matching a glob pattern.

    The files mirror the upload layout: resent batches are in the `reenvios` subfolder, which the
    default pattern does not match.
    """
    folder = new_scratch_path(spark)
    sales = inputs.sales(spark, data_dir)
    uploads = inputs.uploads(spark, data_dir)
    resent_ids = with_join_hint(
        uploads.filter(col("clave").startswith(_RESENT_UPLOADS_PREFIX)).select(
            "lote_id"
        )
    )
    for target, how in [(folder, "left_anti"), (f"{folder}/reenvios", "left_semi")]:
        sales.join(resent_ids, "lote_id", how).select(*SALES.names).write.parquet(
            target
        )
    return (
        bronze.scan_glob(spark, f"{folder}/{pattern}")
        .groupBy("lote_id")
        .agg(count("*").alias("lineas"), F.sum("cantidad").alias("unidades"))
    )


FIRST_UPLOADS_SQL = f"""
SELECT lote_id, count(*) AS lineas, sum(cantidad)::BIGINT AS unidades FROM bronze_ventas
WHERE lote_id NOT IN (SELECT lote_id FROM lotes WHERE starts_with(clave, '{_RESENT_UPLOADS_PREFIX}'))
GROUP BY lote_id
"""


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Gold from all Bronze files and read it back."""
    root = _create_lake_with_subfolder(spark, data_dir)
    refresh.refresh_gold(spark, root)
    return layers.gold_or_empty(spark, root)


def overwrite_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an existing Gold report with one that includes incoming sales, and read it back."""
    root = new_scratch_path(spark)
    history = inputs.sales(spark, data_dir)
    for sales in (
        history,
        union_batches(history, inputs.incoming_sales(spark, data_dir)),
    ):
        layers.overwrite_gold(gold_store_report(sales), root)
    return layers.gold_or_empty(spark, root)


def ingest_and_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming sales, refresh reviews from the call log, then rebuild and return Gold."""
    root = create_lake_with_history(spark, data_dir)
    model = make_replay_model(inputs.read_model_replies(spark, data_dir))
    refresh.ingest_and_refresh(
        inputs.incoming_sales(spark, data_dir), root, "incoming", model
    )
    return layers.gold_or_empty(spark, root)


UPDATED_GOLD_SQL = f"""
SELECT * REPLACE (ingresos_totales::DOUBLE AS ingresos_totales) FROM {sql.aggregate_gold(sql.ALL_SALES)}
"""


def resume_interrupted_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh after ingestion, rerun it and return Bronze and Gold totals per store."""
    root = create_lake_with_history(spark, data_dir)
    refresh.refresh_gold(spark, root)
    incoming = inputs.incoming_sales(spark, data_dir)

    interrupted_run = refresh.run_refresh_stages(incoming, root, "incoming", model=None)
    next(interrupted_run)
    interrupted_run.close()
    refresh.ingest_and_refresh(incoming, root, "incoming", model=None)

    bronze_lines = bronze.scan_bronze(spark, root).select(
        "tienda_id", lit(True).alias("line")
    )
    return (
        union_by_name(bronze_lines, layers.gold_or_empty(spark, root))
        .groupBy("tienda_id")
        .agg(
            count("line").alias("lineas_bronze"),
            count("ingresos_totales").alias("filas_gold"),
            to_euros(sum_or_zero(to_cents("ingresos_totales"))).alias("ingresos_gold"),
        )
    )


LAYERS_BY_STORE_SQL = f"""
SELECT tienda_id, count(*) AS lineas_bronze, count(DISTINCT [categoria]) AS filas_gold,
       {sql.REVENUE}::DOUBLE AS ingresos_gold
FROM {sql.ALL_SALES} GROUP BY tienda_id
"""


def layer_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, store count and revenue of each SQL view over the lake layers."""
    root = create_lake_with_history(spark, data_dir)
    refresh.refresh_gold(spark, root)
    layers.register_layer_views(spark, root)
    line_cents = "bigint(rint(precio_unitario * 100)) * cantidad"
    cents_by_view = {
        "v_bronze_ventas": line_cents,
        "ventas_raw": line_cents,
        "v_gold_reporte": "bigint(rint(ingresos_totales * 100))",
    }
    return spark.sql(
        " UNION ALL ".join(
            f"""SELECT '{view}' AS vista, count(*) AS filas, count(DISTINCT tienda_id) AS tiendas,
                       coalesce(sum({cents}), 0) / 100 AS ingresos FROM {view}"""
            for view, cents in cents_by_view.items()
        )
    )


VIEW_TOTALS_SQL = f"""
SELECT unnest(['v_bronze_ventas', 'ventas_raw', 'v_gold_reporte']) AS vista,
       unnest([count(*), count(*), count(DISTINCT [tienda_id, categoria])]) AS filas,
       count(DISTINCT tienda_id) AS tiendas, {sql.REVENUE}::DOUBLE AS ingresos
FROM bronze_ventas
"""


def incremental_gold_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming sales into the existing Gold report without double-counting tickets."""
    root = new_scratch_path(spark)
    gold_merge.seed_gold(inputs.sales(spark, data_dir), root)
    return gold_merge.merge_into_gold(
        inputs.incoming_sales(spark, data_dir), root, "incoming"
    )


MERGED_GOLD_SQL = f"""
SELECT tienda_id, categoria,
       {sql.REVENUE}::DOUBLE AS ingresos_totales, {sql.TICKETS} AS total_tickets,
       CASE WHEN bool_and(arrived) THEN 'inserted' WHEN bool_or(arrived) THEN 'updated'
            ELSE 'unchanged' END AS accion
FROM (SELECT *, false AS arrived FROM bronze_ventas UNION ALL SELECT *, true FROM ventas_entrantes)
GROUP BY tienda_id, categoria
"""


def replace_resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming batches into Bronze so that resent batches replace the originals."""
    root = create_lake_with_history(spark, data_dir)
    incoming = inputs.incoming_sales(spark, data_dir)
    bronze.replace_batches(incoming, root)

    batches = batch_totals(bronze.scan_bronze(spark, root))
    for flag, lines in {
        "stored": inputs.sales(spark, data_dir),
        "delivered": incoming,
    }.items():
        batch_flags = lines.select("lote_id").distinct().withColumn(flag, lit(True))
        batches = batches.join(batch_flags, "lote_id", "left")
    action = (
        when(isnull("delivered"), "kept")
        .when(isnull("stored"), "added")
        .otherwise("replaced")
    )
    return batches.select("lote_id", "lineas", "ingresos", action.alias("accion"))


UPSERTED_BATCHES_SQL = f"""
SELECT lote_id, count(*) AS lineas, {sql.REVENUE}::DOUBLE AS ingresos,
       CASE WHEN lote_id NOT IN (SELECT lote_id FROM ventas_entrantes) THEN 'kept'
            WHEN lote_id IN (SELECT lote_id FROM bronze_ventas) THEN 'replaced'
            ELSE 'added' END AS accion
FROM {sql.CORRECTED_SALES} GROUP BY lote_id
"""


def validate_and_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales into valid and quarantine tables; return their union with rejection reasons."""
    root = new_scratch_path(spark)
    sales = inputs.sales(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    curation.validate_and_quarantine(sales, catalog, root)
    return union_by_name(
        curation.read_valid_lines(spark, root), curation.quarantined_lines(spark, root)
    )


LINE_VIOLATIONS_SQL = f"""
SELECT v.*,
       CASE WHEN ticket_id IS NULL THEN 'ticket'
            WHEN regexp_full_match(tienda_id, 'TIENDA_[0-9][0-9]+') IS NOT TRUE THEN 'tienda'
            WHEN {sql.parse_timestamp("timestamp")} IS NULL THEN 'fecha'
            WHEN c.producto IS NULL THEN 'articulo'
            WHEN (precio_unitario > 0) IS NOT TRUE THEN 'precio'
            WHEN (cantidad > 0) IS NOT TRUE THEN 'cantidad' END AS motivo
FROM bronze_ventas v LEFT JOIN catalogo c ON v.producto = c.producto AND v.categoria = c.categoria
"""


def repair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sales with deduplicated batches and corrected spellings, categories and timestamps."""
    sales = inputs.sales(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return curation.publish_repaired_sales(sales, catalog, new_scratch_path(spark))


def compact_bronze_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact Bronze into one partition per sale date and return daily totals from the output."""
    root = _create_lake_with_subfolder(spark, data_dir)
    compacted = curation.compact_by_day(bronze.scan_bronze(spark, root), root)
    return compacted.groupBy("fecha").agg(
        count("*").alias("lineas"),
        count_distinct("lote_id").alias("num_lotes"),
        to_euros(revenue_cents()).alias("ingresos"),
    )


DAY_TOTALS_SQL = f"""
SELECT {sql.parse_timestamp("timestamp")}::DATE AS fecha, count(*) AS lineas,
       count(DISTINCT lote_id) AS num_lotes, {sql.REVENUE}::DOUBLE AS ingresos
FROM bronze_ventas GROUP BY ALL
"""


def backfill_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily report, overwriting only the dates affected by incoming sales."""
    root = new_scratch_path(spark)
    history = inputs.sales(spark, data_dir)
    incoming = inputs.incoming_sales(spark, data_dir)
    reports.build_daily_report(history, root)
    rewritten_dates = reports.backfill_daily_report(
        union_batches(history, incoming), incoming, root
    )
    report = reports.DAILY_REPORT.read(spark, root)
    return report.withColumn(
        "reescrito", col("fecha").cast("string").isin(*map(str, rewritten_dates))
    )


DAILY_REPORT_SQL = f"""
SELECT fecha, tienda_id, categoria,
       {sql.REVENUE}::DOUBLE AS ingresos_totales, {sql.TICKETS} AS total_tickets,
       fecha IN (SELECT fecha FROM {sql.with_parsed_dates("ventas_entrantes")}) AS reescrito
FROM {sql.with_parsed_dates(sql.ALL_SALES)} GROUP BY fecha, tienda_id, categoria
"""
