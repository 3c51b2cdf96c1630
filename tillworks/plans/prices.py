"""Price history, price elasticity and promotion uplift queries."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import prices
from tillworks.plans import sql
from tillworks.sources import inputs

_MODAL_PRICES_SUBQUERY = f"""(
    SELECT producto, fecha, round(precio_unitario * 100) AS cents,
           sum(sum(cantidad)) OVER (PARTITION BY producto, fecha) AS units
    FROM {sql.DATED_SALES} WHERE producto IS NOT NULL AND precio_unitario > 0 AND cantidad > 0
    GROUP BY producto, fecha, cents
    QUALIFY row_number() OVER (PARTITION BY producto, fecha ORDER BY count(*) DESC, cents) = 1
)"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges over which each product's modal daily price was unchanged."""
    return prices.product_price_history(inputs.sales(spark, data_dir))


PRICE_HISTORY_SQL = f"""
WITH days AS (
    SELECT producto, fecha, precio_unitario AS precio FROM {sql.DATED_SALES}
    WHERE producto IS NOT NULL AND precio_unitario > 0 GROUP BY producto, fecha, precio
    QUALIFY row_number() OVER (PARTITION BY producto, fecha ORDER BY count(*) DESC, precio) = 1
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY producto ORDER BY fecha)
              - row_number() OVER (PARTITION BY producto, precio ORDER BY fecha) AS run
    FROM days
)
SELECT producto, min(fecha) AS desde, max(fecha) AS hasta, count(*) AS dias, precio,
       lag(precio) OVER (PARTITION BY producto ORDER BY min(fecha)) AS precio_anterior
FROM numbered GROUP BY producto, precio, run
"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's share of daily units sold."""
    return prices.price_elasticity(inputs.sales(spark, data_dir))


PRICE_ELASTICITY_SQL = f"""
WITH days AS (
    SELECT producto, (sum({sql.AMOUNT}) * 100)::HUGEINT AS cents, sum(cantidad) AS units,
           cents / units / 100 AS price,
           units / sum(sum(cantidad)) OVER (PARTITION BY fecha) AS share
    FROM {sql.DATED_SALES} WHERE producto IS NOT NULL AND precio_unitario > 0 AND cantidad > 0
    GROUP BY producto, fecha
)
SELECT producto, count(*) AS dias, regr_slope(ln(share), ln(price)) AS elasticidad,
       regr_intercept(ln(share), ln(price)) AS intercepto
FROM days GROUP BY producto
HAVING dias >= 14 AND 100 * arg_max(cents, (price, units)) * arg_min(units, (price, units))
                   >= 105 * arg_min(cents, (price, units)) * arg_max(units, (price, units))
"""


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's uplift in units sold on promotion versus at its regular price."""
    return prices.promotion_uplift(inputs.sales(spark, data_dir))


PROMOTION_UPLIFT_SQL = f"""
WITH days AS (SELECT *, sum(units) OVER (PARTITION BY fecha) AS chain FROM {_MODAL_PRICES_SUBQUERY}),
compared AS (
    SELECT d.*, median(e.cents) AS regular, d.cents * 100 <= regular * 95 AS promoted
    FROM days d JOIN days e ON d.producto = e.producto AND d.fecha - e.fecha BETWEEN 1 AND 28
    GROUP BY d.producto, d.fecha, d.cents, d.units, d.chain
)
SELECT producto, count(*) FILTER (NOT promoted) AS dias_normales,
       count(*) FILTER (promoted) AS dias_promocion,
       avg(1 - cents / regular) FILTER (promoted) AS descuento,
       (sum(units) FILTER (promoted))::BIGINT AS unidades,
       sum(units) FILTER (NOT promoted) * sum(chain) FILTER (promoted)
           / sum(chain) FILTER (NOT promoted) AS unidades_esperadas,
       unidades / unidades_esperadas - 1 AS incremento
FROM compared GROUP BY producto HAVING dias_normales >= 5 AND dias_promocion >= 5
"""


def calendar_promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unit uplift per product from the promotion calendar, including zero-sales days."""
    sales = inputs.sales(spark, data_dir)
    promotions = inputs.read_promotions(spark, data_dir)
    return prices.calendar_promotion_uplift(sales, promotions)


CALENDAR_UPLIFT_SQL = f"""
WITH days AS {_MODAL_PRICES_SUBQUERY},
chain AS (SELECT fecha, sum(units) AS day_units FROM days GROUP BY fecha),
offers AS (
    SELECT producto, fecha, day_units, max(descuento) AS off
    FROM promociones JOIN chain ON fecha BETWEEN desde AND hasta
    WHERE producto IS NOT NULL AND descuento > 0 GROUP BY producto, fecha, day_units
),
products AS (SELECT producto, sum(units) AS all_units FROM days GROUP BY producto)
SELECT producto, count(*) AS dias_promocion, count(*) - count(units) AS dias_sin_venta,
       avg(off) / 100 AS descuento, coalesce(sum(units), 0)::BIGINT AS unidades,
       (coalesce(any_value(all_units), 0) - unidades) * sum(day_units)
           / nullif(any_value(chain_units) - sum(day_units), 0) AS unidades_esperadas,
       unidades / nullif(unidades_esperadas, 0) - 1 AS incremento
FROM offers LEFT JOIN days USING (producto, fecha) LEFT JOIN products USING (producto),
     (SELECT sum(day_units) AS chain_units FROM chain)
GROUP BY producto
"""


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly price index per category, adjusted for changes in product mix."""
    sales = inputs.sales(spark, data_dir)
    catalog = inputs.catalog(spark, data_dir)
    return prices.category_price_index(sales, catalog)


PRICE_INDEX_SQL = f"""
WITH days AS {_MODAL_PRICES_SUBQUERY},
bases AS (SELECT producto, sum(cents * units) / sum(units) AS base FROM days GROUP BY producto)
SELECT categoria, date_trunc('week', fecha)::DATE AS semana, count(DISTINCT producto) AS productos,
       sum(units)::BIGINT AS unidades, sum(cents * units) / sum(base * units) AS indice
FROM days JOIN bases USING (producto) JOIN catalogo USING (producto) GROUP BY categoria, semana
"""
