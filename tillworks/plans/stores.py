"""Receipt metrics and store performance over time."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs.reports import publish_receipts
from tillworks.operators import growth, stores, tickets
from tillworks.plans import sql
from tillworks.scratch import new_scratch_path
from tillworks.sources import inputs

_STORE_DAYS = f"""(
    SELECT tienda_id, fecha, {sql.REVENUE} AS amount FROM {sql.DATED_SALES}
    WHERE tienda_id IS NOT NULL GROUP BY tienda_id, fecha
)"""


def ticket_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per receipt, with its totals and products, and read the table back."""
    return publish_receipts(inputs.sales(spark, data_dir), new_scratch_path(spark))


RECEIPTS_SQL = f"""
SELECT tienda_id, ticket_id, timestamp, count(*) AS lineas,
       coalesce(sum(cantidad), 0)::BIGINT AS unidades, {sql.REVENUE}::DOUBLE AS importe,
       list_sort(list_distinct(list(producto))) AS productos
FROM bronze_ventas WHERE {sql.HAS_TICKET_KEY} GROUP BY tienda_id, ticket_id, timestamp
"""


def store_ticket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's mean and median receipt value and average units per receipt."""
    return tickets.store_ticket_metrics(inputs.sales(spark, data_dir))


STORE_TICKET_METRICS_SQL = f"""
SELECT tienda_id, count(*) AS tickets,
       {sql.rounded_quotient("sum(amount)", "count(*)")} AS importe_medio,
       median((amount * 100)::DOUBLE) / 100 AS importe_mediano,
       {sql.rounded_quotient("sum(units)", "count(*)")} AS unidades_por_ticket
FROM (
    SELECT tienda_id, {sql.REVENUE} AS amount, coalesce(sum(cantidad), 0) AS units
    FROM bronze_ventas WHERE {sql.HAS_TICKET_KEY} GROUP BY tienda_id, ticket_id, timestamp
)
GROUP BY tienda_id
"""


def store_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's peak hour per weekday, for staff planning."""
    return tickets.store_peak_hours(inputs.sales(spark, data_dir))


PEAK_HOURS_SQL = f"""
SELECT tienda_id, dia_semana, first(hora ORDER BY n DESC, hora) AS hora_punta,
       max(n) AS tickets_punta, sum(n)::BIGINT AS tickets
FROM (
    SELECT tienda_id, isodow(moment)::INT AS dia_semana, hour(moment)::INT AS hora,
           count(DISTINCT (ticket_id, timestamp)) AS n
    FROM {sql.DATED_SALES} WHERE {sql.HAS_TICKET_KEY} GROUP BY ALL
)
GROUP BY tienda_id, dia_semana
"""


def daily_store_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per store with its 7-day rolling sum, running total and 7-day lag."""
    return stores.daily_store_trend(inputs.sales(spark, data_dir))


DAILY_TREND_SQL = f"""
WITH days AS {_STORE_DAYS}
SELECT d.tienda_id, d.fecha, d.amount::DOUBLE AS ingresos,
       (sum(e.amount) FILTER (d.fecha - e.fecha < 7))::DOUBLE AS ingresos_7d,
       sum(e.amount)::DOUBLE AS acumulado,
       (sum(e.amount) FILTER (d.fecha - e.fecha = 7))::DOUBLE AS ingresos_semana_anterior
FROM days d JOIN days e ON d.tienda_id = e.tienda_id AND e.fecha <= d.fecha
GROUP BY d.tienda_id, d.fecha, d.amount
"""


def weekly_store_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by weekly revenue and compute the week-over-week change in rank."""
    return stores.weekly_store_rank_moves(inputs.sales(spark, data_dir))


WEEKLY_RANK_MOVES_SQL = f"""
WITH weeks AS (
    SELECT date_trunc('week', fecha)::DATE AS semana, tienda_id, sum(amount) AS amount
    FROM {_STORE_DAYS} GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY semana ORDER BY amount DESC) AS puesto FROM weeks)
SELECT r.semana, r.tienda_id, r.amount::DOUBLE AS ingresos, r.puesto, e.puesto - r.puesto AS subida
FROM ranked r LEFT JOIN ranked e ON r.tienda_id = e.tienda_id AND e.semana = r.semana - 7
"""


def store_silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive trading days with no sales from a store (missing uploads or a closure)."""
    return stores.store_silent_periods(inputs.sales(spark, data_dir))


SALES_GAPS_SQL = f"""
WITH days AS {_STORE_DAYS},
gaps AS (
    SELECT tienda_id, fecha AS seen,
           lead(fecha, 1, DATE 'infinity') OVER (PARTITION BY tienda_id ORDER BY fecha) AS back
    FROM days
)
SELECT tienda_id, min(fecha) AS desde, max(fecha) AS hasta, count(*) AS dias,
       max(fecha) = (SELECT max(fecha) FROM days) AS abierto
FROM gaps JOIN (SELECT DISTINCT fecha FROM days) ON fecha > seen AND fecha < back
GROUP BY tienda_id, seen HAVING count(*) >= 3
"""


def store_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a store's revenue is an outlier for that store and weekday."""
    return stores.store_day_anomalies(inputs.sales(spark, data_dir))


DAY_ANOMALIES_SQL = f"""
SELECT tienda_id, fecha, cents / 100 AS ingresos,
       median(cents) OVER alike / 100 AS mediana, mad(cents) OVER alike / 100 AS desviacion
FROM (SELECT *, (amount * 100)::DOUBLE AS cents FROM {_STORE_DAYS})
WINDOW alike AS (PARTITION BY tienda_id, isodow(fecha))
QUALIFY count(*) OVER alike >= 6 AND mad(cents) OVER alike > 0
    AND abs(cents - median(cents) OVER alike) > 5 * mad(cents) OVER alike
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's weekly revenue change into traffic, basket size and price effects."""
    return growth.revenue_bridge(inputs.sales(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
WITH weeks AS (
    SELECT tienda_id, date_trunc('week', fecha)::DATE AS semana, {sql.REVENUE} AS amount,
           count(DISTINCT (ticket_id, timestamp)) AS tickets,
           sum(cantidad) / tickets AS basket, amount / sum(cantidad) AS price
    FROM {sql.DATED_SALES} WHERE {sql.HAS_TICKET_KEY} GROUP BY tienda_id, semana HAVING sum(cantidad) > 0
)
SELECT w.tienda_id, w.semana, w.amount::DOUBLE AS ingresos, (w.amount - e.amount)::DOUBLE AS cambio,
       (w.tickets - e.tickets) * e.basket * e.price AS por_tickets,
       w.tickets * (w.basket - e.basket) * e.price AS por_cesta,
       w.tickets * w.basket * (w.price - e.price) AS por_precio
FROM weeks w JOIN weeks e ON w.tienda_id = e.tienda_id AND e.semana = w.semana - 7
"""


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chain-wide weekly growth, excluding the effect of openings, closures and data gaps."""
    return growth.like_for_like_growth(inputs.sales(spark, data_dir))


LIKE_FOR_LIKE_SQL = f"""
WITH weeks AS (
    SELECT tienda_id, date_trunc('week', fecha)::DATE AS semana, sum(amount) AS amount,
           list(isodow(fecha) ORDER BY fecha) AS weekdays
    FROM {_STORE_DAYS} GROUP BY ALL
)
SELECT w.semana, count(*) AS tiendas, sum(w.amount)::DOUBLE AS ingresos,
       count(e.amount) AS tiendas_comparables,
       (sum(w.amount) FILTER (e.amount IS NOT NULL))::DOUBLE AS ingresos_comparables,
       CASE WHEN sum(e.amount) > 0 THEN ingresos_comparables / sum(e.amount) - 1 END AS crecimiento
FROM weeks w LEFT JOIN weeks e
  ON w.tienda_id = e.tienda_id AND e.semana = w.semana - 7 AND w.weekdays = e.weekdays
GROUP BY w.semana
"""
