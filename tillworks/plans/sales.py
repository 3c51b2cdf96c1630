"""Sales reporting queries that run directly on the raw sales lines."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import sales
from tillworks.plans import sql
from tillworks.sources import inputs


def gold_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and distinct ticket counts per store and category."""
    return sales.gold_store_report(inputs.sales(spark, data_dir))


GOLD_REPORT_SQL = (
    f"SELECT * REPLACE (ingresos_totales::DOUBLE AS ingresos_totales) FROM {sql.GOLD}"
)


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold report with store, category and grand totals, counting distinct tickets."""
    return sales.revenue_subtotals(inputs.sales(spark, data_dir))


REVENUE_SUBTOTALS_SQL = f"""
SELECT CASE grouping(tienda_id, categoria)
         WHEN 0 THEN 'tienda_categoria' WHEN 1 THEN 'tienda' WHEN 2 THEN 'categoria' ELSE 'total'
       END AS nivel,
       tienda_id, categoria,
       {sql.REVENUE}::DOUBLE AS ingresos_totales, {sql.TICKETS} AS total_tickets
FROM bronze_ventas GROUP BY CUBE (tienda_id, categoria)
"""


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sales line with its line total."""
    return sales.with_line_totals(inputs.sales(spark, data_dir))


LINE_TOTALS_SQL = (
    "SELECT *, precio_unitario * cantidad AS venta_total FROM bronze_ventas"
)


def category_lines(
    spark: SparkSession, data_dir: str, category: str = sales.FRESH_FOOD
) -> DataFrame:
    """Return the sales lines in `category` with their line totals."""
    return sales.with_line_totals(
        sales.filter_by_category(inputs.sales(spark, data_dir), category)
    )


CATEGORY_LINES_SQL = f"{LINE_TOTALS_SQL} WHERE categoria = '{sales.FRESH_FOOD}'"


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical and incoming sales, keeping duplicates."""
    history = inputs.sales(spark, data_dir)
    incoming = inputs.incoming_sales(spark, data_dir)
    return sales.union_batches(history, incoming)


ALL_LINES_SQL = f"SELECT * FROM {sql.ALL_SALES}"


def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stores by revenue, with their ticket counts."""
    return sales.top_stores(inputs.sales(spark, data_dir))


TOP_STORES_SQL = f"""
SELECT tienda_id, sum({sql.AMOUNT})::DOUBLE AS total_ventas,
       count(DISTINCT ticket_id) AS tickets_emitidos
FROM bronze_ventas GROUP BY tienda_id
ORDER BY total_ventas DESC NULLS LAST, tienda_id NULLS LAST LIMIT 10
"""


def top_stores_in_category(
    spark: SparkSession, data_dir: str, category: str = sales.FRESH_FOOD
) -> DataFrame:
    """Return the top ten stores by revenue in `category`."""
    return sales.top_stores_in_category(inputs.sales(spark, data_dir), category)


TOP_STORES_IN_CATEGORY_SQL = f"""
SELECT tienda_id, sum({sql.AMOUNT})::DOUBLE AS ventas_fresco
FROM bronze_ventas WHERE categoria = '{sales.FRESH_FOOD}' GROUP BY tienda_id
ORDER BY ventas_fresco DESC NULLS LAST, tienda_id NULLS LAST LIMIT 10
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by number of sales lines."""
    return sales.top_products(inputs.sales(spark, data_dir))


TOP_PRODUCTS_SQL = """
SELECT producto, categoria, count(*) AS total FROM bronze_ventas GROUP BY producto, categoria
ORDER BY total DESC, producto NULLS LAST, categoria NULLS LAST LIMIT 5
"""


def avg_line_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average line total per category."""
    return sales.avg_line_by_category(inputs.sales(spark, data_dir))


AVG_LINE_BY_CATEGORY_SQL = f"""
SELECT categoria, {sql.rounded_quotient("sum(amount)", "count(amount)")} AS ticket_medio
FROM (SELECT categoria, {sql.AMOUNT} AS amount FROM bronze_ventas) GROUP BY categoria
ORDER BY ticket_medio DESC NULLS LAST, categoria NULLS LAST
"""


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, ticket count and average quantity per category."""
    return sales.category_summary(inputs.sales(spark, data_dir))


CATEGORY_SUMMARY_SQL = f"""
SELECT categoria, sum({sql.AMOUNT})::DOUBLE AS total_ventas,
       count(DISTINCT ticket_id) AS num_tickets,
       {sql.rounded_quotient("sum(cantidad)", "count(cantidad)")} AS items_por_ticket
FROM bronze_ventas GROUP BY categoria
ORDER BY total_ventas DESC NULLS LAST, categoria NULLS LAST
"""


def sales_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by hour of day across all dates and stores."""
    return sales.sales_by_hour(inputs.sales(spark, data_dir))


SALES_BY_HOUR_SQL = f"""
SELECT hour({sql.parse_timestamp("timestamp")}) AS hora_dia, sum({sql.AMOUNT})::DOUBLE AS ventas_totales
FROM bronze_ventas GROUP BY ALL ORDER BY hora_dia NULLS LAST
"""
