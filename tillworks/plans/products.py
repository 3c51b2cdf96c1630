"""Product performance, name matching and market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import affinity, matching, products
from tillworks.plans import sql
from tillworks.sources import inputs

_BASKETS_CTE = f"""
members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY tienda_id, ticket_id, timestamp) AS basket, producto
    FROM bronze_ventas WHERE {sql.HAS_TICKET_KEY} AND producto IS NOT NULL
),
supported AS (SELECT *, count(*) OVER (PARTITION BY producto) AS support FROM members),
pairs AS (
    SELECT a.producto AS a, b.producto AS b, a.support AS support_a, b.support AS support_b,
           count(*) AS tickets
    FROM supported a JOIN supported b ON a.basket = b.basket AND a.producto <> b.producto
    GROUP BY ALL
)"""


def best_sellers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per store."""
    return products.best_sellers_by_store(inputs.sales(spark, data_dir))


STORE_BEST_SELLERS_SQL = """
SELECT tienda_id,
       row_number() OVER (
           PARTITION BY tienda_id ORDER BY count(*) DESC, producto NULLS LAST, categoria NULLS LAST
       )::INT AS puesto,
       producto, categoria, count(*) AS total
FROM bronze_ventas GROUP BY tienda_id, producto, categoria QUALIFY puesto <= 5
"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each store's products as A, B or C by cumulative share of store revenue."""
    return products.product_abc_classes(inputs.sales(spark, data_dir))


ABC_CLASSES_SQL = f"""
SELECT tienda_id, producto, amount::DOUBLE AS ingresos, running / total AS cuota_acumulada,
       CASE WHEN (running - amount) * 100 < total * 80 THEN 'A'
            WHEN (running - amount) * 100 < total * 95 THEN 'B' ELSE 'C' END AS clase
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY tienda_id ORDER BY amount DESC, producto) AS running,
           sum(amount) OVER (PARTITION BY tienda_id) AS total
    FROM (SELECT tienda_id, producto, {sql.REVENUE} AS amount FROM bronze_ventas GROUP BY ALL)
    WHERE tienda_id IS NOT NULL AND producto IS NOT NULL AND amount > 0
)
"""


def suspected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales gaps per store and product that are long enough to suggest a stockout."""
    return products.suspected_stockouts(inputs.sales(spark, data_dir))


STOCKOUTS_SQL = f"""
WITH sold AS (SELECT tienda_id, producto, fecha, count(*) AS n FROM {sql.DATED_SALES} GROUP BY ALL),
days AS (
    SELECT tienda_id, fecha, sum(n) AS lines, sum(sum(n)) OVER store AS total,
           max(fecha) OVER store AS last_day
    FROM sold GROUP BY tienda_id, fecha WINDOW store AS (PARTITION BY tienda_id)
),
gaps AS (
    SELECT tienda_id, producto, fecha AS seen, sum(n) OVER shelf AS own,
           lead(fecha) OVER (shelf ORDER BY fecha) AS back
    FROM sold WHERE producto IS NOT NULL WINDOW shelf AS (PARTITION BY tienda_id, producto)
)
SELECT tienda_id, producto, seen + 1 AS desde, coalesce(back - 1, last_day) AS hasta,
       own * sum(lines) / total AS lineas_esperadas, back IS NULL AS abierto
FROM gaps JOIN days USING (tienda_id) WHERE fecha > seen AND (fecha < back OR back IS NULL)
GROUP BY tienda_id, producto, seen, back, own, total, last_day HAVING lineas_esperadas >= 10
"""


def match_misspelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled product names to catalog entries."""
    sales = inputs.sales(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return matching.match_unknown_products(sales, catalog)


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with their confidence and lift."""
    return affinity.product_pair_affinity(inputs.sales(spark, data_dir))


PAIR_AFFINITY_SQL = f"""
WITH {_BASKETS_CTE}
SELECT a AS producto_a, b AS producto_b, tickets,
       tickets / support_a AS confianza_a, tickets / support_b AS confianza_b,
       tickets * (SELECT max(basket) FROM members) / (support_a * support_b) AS lift
FROM pairs WHERE a < b AND tickets >= 5
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets from baskets as candidates for product bundles."""
    return affinity.frequent_product_sets(inputs.sales(spark, data_dir))


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for recommending a product at checkout based on basket contents."""
    return affinity.association_rules(inputs.sales(spark, data_dir))


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    return affinity.product_centrality(inputs.sales(spark, data_dir))


CENTRALITY_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
links AS MATERIALIZED (
    SELECT a, b, tickets / sum(tickets) OVER (PARTITION BY a) AS share FROM pairs WHERE tickets >= 5
),
scores(step, producto, vecinos, centralidad, n) AS (
    SELECT 0, a, count(*), 1 / count(*) OVER (), count(*) OVER () FROM links GROUP BY a
    UNION ALL
    SELECT step + 1, b, count(*), 0.15 / n + 0.85 * sum(centralidad * share), n
    FROM scores JOIN links ON producto = a WHERE step < 20 GROUP BY step, b, n
)
SELECT producto, vecinos, centralidad FROM scores WHERE step = 20
"""


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of high-affinity product pairs, for shelf placement."""
    return affinity.product_affinity_groups(inputs.sales(spark, data_dir))


AFFINITY_GROUPS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
links AS MATERIALIZED (
    SELECT a, b FROM pairs WHERE tickets >= 3 AND tickets * 20 >= support_a + support_b - tickets
),
reaches(producto, other) AS (
    SELECT a, a FROM links UNION SELECT producto, b FROM reaches JOIN links ON other = a
)
SELECT producto, min(other) AS grupo, count(DISTINCT other) AS tamano FROM reaches GROUP BY producto
"""
