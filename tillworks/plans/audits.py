"""Data quality checks, upload audits and Bronze-to-Gold reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import batches, quality, reconcile, tickets
from tillworks.operators.sales import gold_store_report
from tillworks.plans import sql
from tillworks.schemas import SALES, STRING
from tillworks.sources import inputs


def bronze_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticket lines in Bronze."""
    return quality.bronze_row_count(inputs.sales(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS total_filas_bronze FROM bronze_ventas"


def invalid_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines with a non-positive price or quantity."""
    return quality.invalid_line_count(inputs.sales(spark, data_dir))


INVALID_LINE_COUNT_SQL = (
    f"SELECT count(*) FILTER {sql.IS_INVALID} AS errores FROM bronze_ventas"
)


def invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines with a non-positive price or quantity so they can be corrected."""
    return quality.invalid_lines(inputs.sales(spark, data_dir))


INVALID_LINES_SQL = f"SELECT * FROM bronze_ventas WHERE {sql.IS_INVALID}"


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, distinct count and range of each sales column."""
    return quality.column_profile(inputs.sales(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{field.name}' AS columna, count(*) AS filas, count(*) - count(value) AS nulos,
       count(DISTINCT value) AS distintos, min(size)::DOUBLE AS minimo, max(size)::DOUBLE AS maximo
FROM (
    SELECT {field.name} AS value, {"length(value)" if field.dataType == STRING else "value"} AS size
    FROM bronze_ventas
)""" for field in SALES)


def catalog_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unknown products, category mismatches and catalog products with no sales."""
    sales = inputs.sales(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return quality.catalog_conformance(sales, catalog)


CATALOG_CONFORMANCE_SQL = """
WITH sold AS (SELECT producto, categoria, count(*) AS lineas FROM bronze_ventas GROUP BY ALL),
pairs AS (FROM sold UNION ALL SELECT *, 0 FROM catalogo ANTI JOIN sold USING (producto, categoria))
SELECT p.producto, p.categoria, c.categoria AS categoria_catalogo, lineas,
       CASE WHEN c.producto IS NULL THEN 'desconocido'
            WHEN p.categoria IS DISTINCT FROM c.categoria THEN 'otra_categoria'
            WHEN lineas = 0 THEN 'sin_ventas' ELSE 'ok' END AS estado
FROM pairs p LEFT JOIN catalogo c ON p.producto = c.producto
"""


def price_outlier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose price is positive but far from the product's median price."""
    return quality.price_outlier_lines(inputs.sales(spark, data_dir))


PRICE_OUTLIERS_SQL = """
SELECT * EXCLUDE (cents, usual), usual / 100 AS precio_mediano
FROM (
    SELECT *, round(precio_unitario * 100) AS cents,
           median(cents) OVER (PARTITION BY producto) AS usual
    FROM bronze_ventas WHERE producto IS NOT NULL AND precio_unitario > 0
)
WHERE cents > 3 * usual OR 3 * cents < usual
"""


def ticket_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticket ids shared by multiple receipts."""
    return tickets.ticket_id_collisions(inputs.sales(spark, data_dir))


TICKET_ID_COLLISIONS_SQL = f"""
SELECT ticket_id, count(DISTINCT [tienda_id, timestamp]) AS tickets,
       count(DISTINCT tienda_id) AS tiendas, count(*) AS lineas
FROM bronze_ventas WHERE {sql.HAS_TICKET_KEY} GROUP BY ticket_id HAVING tickets > 1
"""


def batch_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the upload log with ingested lines.

    Flags unlogged batches, empty or non-Parquet objects, duplicate object keys and late data.
    """
    sales = inputs.sales(spark, data_dir)
    uploads = inputs.uploads(spark, data_dir)
    return batches.batch_arrival_audit(sales, uploads)


BATCH_ARRIVALS_SQL = f"""
SELECT lote_id,
       CASE WHEN clave IS NULL THEN 'sin_registro'
            WHEN NOT ends_with(clave, '.parquet') THEN 'no_parquet'
            WHEN count(line) = 0 THEN 'vacio' ELSE 'ok' END AS estado,
       coalesce(namesakes > 1, false) AS clave_repetida,
       count(line) AS lineas, count(line) - count(moment) AS ilegibles,
       count(*) FILTER (moment < recibido_en - INTERVAL 24 HOURS) AS tardias,
       count(*) FILTER (moment > recibido_en) AS futuras
FROM (SELECT lote_id, 1 AS line, {sql.parse_timestamp("timestamp")} AS moment FROM bronze_ventas)
FULL JOIN (SELECT *, count(*) OVER (PARTITION BY clave) AS namesakes FROM lotes) USING (lote_id)
GROUP BY lote_id, clave, namesakes
"""


def arrival_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each day's lines received by end of day and 1, 3 and 7 days later."""
    sales = inputs.sales(spark, data_dir)
    uploads = inputs.uploads(spark, data_dir)
    return batches.arrival_completeness(sales, uploads)


ARRIVAL_COMPLETENESS_SQL = f"""
SELECT fecha, count(*) AS lineas,
       if(log_end >= fecha + 1, avg((recibido_en < fecha + 1)::INT), NULL) AS tras_0d,
       if(log_end >= fecha + 2, avg((recibido_en < fecha + 2)::INT), NULL) AS tras_1d,
       if(log_end >= fecha + 4, avg((recibido_en < fecha + 4)::INT), NULL) AS tras_3d,
       if(log_end >= fecha + 8, avg((recibido_en < fecha + 8)::INT), NULL) AS tras_7d,
       (max(recibido_en)::DATE - fecha)::INT AS demora_max, log_end < fecha + 8 AS abierto
FROM {sql.DATED_SALES}
JOIN (SELECT *, max(recibido_en) OVER () AS log_end FROM lotes) USING (lote_id)
GROUP BY fecha, log_end
"""


def duplicate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches re-uploaded under a different id, with their double-counted revenue."""
    return batches.duplicate_batches(inputs.sales(spark, data_dir))


DUPLICATE_BATCHES_SQL = f"""
SELECT lote_id, min(lote_id) OVER (PARTITION BY content) AS lote_original, lineas, ingresos
FROM (
    SELECT lote_id, count(*) AS lineas, {sql.REVENUE}::DOUBLE AS ingresos,
           list_sort(list(json_array(
               ticket_id, timestamp, tienda_id, categoria, producto,
               precio_unitario::DECIMAL(18, 2), cantidad
           )::VARCHAR)) AS content
    FROM bronze_ventas GROUP BY lote_id
)
QUALIFY lote_original < lote_id
"""


def resent_batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each pending redelivery against its stored batch, for review before the upsert."""
    stored = inputs.sales(spark, data_dir)
    incoming = inputs.incoming_sales(spark, data_dir)
    return batches.resent_batch_changes(stored, incoming)


BATCH_CHANGES_SQL = f"""
SELECT lote_id, count(*) FILTER (side = 0) AS iguales, count(*) FILTER (side < 0) AS quitadas,
       count(*) FILTER (side > 0) AS nuevas, coalesce(sum({sql.AMOUNT} * side), 0)::DOUBLE AS cambio
FROM (
    SELECT *, 0 AS side FROM (FROM bronze_ventas INTERSECT ALL FROM ventas_entrantes)
    UNION ALL SELECT *, -1 FROM (FROM bronze_ventas EXCEPT ALL FROM ventas_entrantes)
    UNION ALL SELECT *, 1 FROM (FROM ventas_entrantes EXCEPT ALL FROM bronze_ventas)
)
SEMI JOIN bronze_ventas USING (lote_id) SEMI JOIN ventas_entrantes USING (lote_id) GROUP BY lote_id
"""


def reconcile_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's Bronze revenue with each of its Gold amounts."""
    sales = inputs.sales(spark, data_dir)
    return reconcile.reconcile_by_store(sales, gold_store_report(sales))


RECONCILE_BY_STORE_SQL = f"""
SELECT tienda_id, sum(amount)::DOUBLE AS calculado_desde_bronze,
       ingresos_totales::DOUBLE AS guardado_en_gold,
       (sum(amount) - ingresos_totales)::DOUBLE AS diferencia
FROM (SELECT tienda_id, {sql.AMOUNT} AS amount FROM bronze_ventas) JOIN {sql.GOLD} USING (tienda_id)
GROUP BY tienda_id, ingresos_totales
ORDER BY diferencia DESC NULLS LAST, tienda_id, guardado_en_gold
"""


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Gold, built from existing lines, with Bronze after upserting incoming batches."""
    existing = inputs.sales(spark, data_dir)
    upserted = batches.upsert_batches(existing, inputs.incoming_sales(spark, data_dir))
    return reconcile.reconcile_layers(upserted, gold_store_report(existing))


RECONCILE_LAYERS_SQL = f"""
SELECT coalesce(b.tienda_id, g.tienda_id) AS tienda_id,
       coalesce(b.categoria, g.categoria) AS categoria,
       b.ingresos_totales::DOUBLE AS calculado_desde_bronze,
       g.ingresos_totales::DOUBLE AS guardado_en_gold,
       (b.ingresos_totales - g.ingresos_totales)::DOUBLE AS diferencia,
       CASE WHEN g.ingresos_totales IS NULL THEN 'missing_in_gold'
            WHEN b.ingresos_totales IS NULL THEN 'missing_in_bronze'
            WHEN diferencia = 0 THEN 'ok' ELSE 'mismatch' END AS estado
FROM {sql.aggregate_gold(sql.CORRECTED_SALES)} b FULL JOIN {sql.GOLD} g
  ON b.tienda_id IS NOT DISTINCT FROM g.tienda_id AND b.categoria IS NOT DISTINCT FROM g.categoria
"""
