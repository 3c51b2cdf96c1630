"""Dashboard queries over a persisted Gold report."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import dashboard
from tillworks.operators.sales import gold_store_report
from tillworks.plans import sql
from tillworks.scratch import new_scratch_path
from tillworks.sources import inputs, layers

_FIRST_STORE = "TIENDA_01"


def scan_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold report and read it back with its declared schema."""
    lake_root = new_scratch_path(spark)
    layers.overwrite_gold(gold_store_report(inputs.sales(spark, data_dir)), lake_root)
    return layers.gold_or_empty(spark, lake_root)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: revenue, tickets processed and active stores."""
    return dashboard.dashboard_kpis(scan_gold(spark, data_dir))


DASHBOARD_KPIS_SQL = f"""
SELECT revenue AS ingresos_totales, tickets AS tickets_procesados, stores AS tiendas_activas,
       printf('%,.2f €', revenue) AS ingresos_texto, printf('%,d', tickets) AS tickets_texto
FROM (
    SELECT coalesce(sum(ingresos_totales), 0)::DOUBLE AS revenue,
           coalesce(sum(total_tickets), 0)::BIGINT AS tickets,
           count(DISTINCT [tienda_id]) AS stores
    FROM {sql.GOLD}
)
"""


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stores by revenue."""
    return dashboard.store_ranking(scan_gold(spark, data_dir))


STORE_RANKING_SQL = f"""
SELECT tienda_id, {sql.REVENUE}::DOUBLE AS ingresos_totales FROM bronze_ventas GROUP BY tienda_id
ORDER BY ingresos_totales DESC, tienda_id NULLS LAST
"""


def store_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct stores for the dashboard's store selector."""
    return dashboard.store_list(scan_gold(spark, data_dir))


STORE_LIST_SQL = (
    "SELECT DISTINCT tienda_id FROM bronze_ventas ORDER BY tienda_id NULLS FIRST"
)


def store_detail(
    spark: SparkSession, data_dir: str, store: str = _FIRST_STORE
) -> DataFrame:
    """Return revenue and ticket count per category for one store."""
    return dashboard.store_detail(scan_gold(spark, data_dir), store)


STORE_DETAIL_SQL = f"""
SELECT * REPLACE (ingresos_totales::DOUBLE AS ingresos_totales) FROM {sql.GOLD}
WHERE tienda_id = '{_FIRST_STORE}'
"""


def below_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold rows with below-average revenue and their difference from the mean."""
    return dashboard.below_average(gold_store_report(inputs.sales(spark, data_dir)))


def stores_below_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores whose total revenue is below the mean across stores."""
    gold = gold_store_report(inputs.sales(spark, data_dir))
    return dashboard.below_average(dashboard.store_totals(gold))


def _below_average_sql(grain: str) -> str:
    return f"""
SELECT tienda_id, amount::DOUBLE AS ingresos_totales,
       {sql.rounded_quotient("amount * n - total", "n")} AS diferencia_vs_media
FROM (
    SELECT *, count(*) OVER () AS n, sum(amount) OVER () AS total
    FROM (SELECT tienda_id, {sql.REVENUE} AS amount FROM bronze_ventas GROUP BY {grain})
)
WHERE amount * n < total ORDER BY amount, tienda_id NULLS LAST
"""


BELOW_AVERAGE_SQL = _below_average_sql("tienda_id, categoria")
STORES_BELOW_AVERAGE_SQL = _below_average_sql("tienda_id")


def category_mix_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's revenue mix with the chain's and rank stores within each category."""
    return dashboard.category_mix_by_store(
        gold_store_report(inputs.sales(spark, data_dir))
    )


CATEGORY_MIX_SQL = f"""
SELECT tienda_id, categoria, amount::DOUBLE AS ingresos_totales,
       amount / sum(amount) OVER (PARTITION BY tienda_id) AS cuota,
       cuota / (sum(amount) OVER (PARTITION BY categoria) / sum(amount) OVER ()) AS indice,
       rank() OVER (PARTITION BY categoria ORDER BY amount DESC) AS puesto
FROM (SELECT tienda_id, categoria, ingresos_totales AS amount FROM {sql.GOLD})
WHERE tienda_id IS NOT NULL AND categoria IS NOT NULL AND amount > 0
"""
