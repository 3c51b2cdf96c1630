-- The standard audit and business questions, in Spark SQL over the views of a lake.
-- Money is summed as exact decimals.

-- The whole number nearest to total / n, halves away from zero; null if n is 0.
CREATE OR REPLACE TEMPORARY FUNCTION nearest_quotient(total DECIMAL(38, 0), n BIGINT)
RETURNS BIGINT
RETURN (2 * total + if(total < 0, -n, n)) DIV (2 * if(n = 0, NULL, n));

-- name: question_totals
-- materialize: question_totals
-- All that adds up over stores and categories, from one scan. Distinct tickets do not add up.
CREATE OR REPLACE TEMPORARY VIEW question_totals AS
SELECT tienda_id, categoria, count(*) AS lines,
       count_if(precio_unitario <= 0 OR cantidad <= 0) AS invalid,
       sum(precio_unitario::DECIMAL(14, 2) * cantidad) AS revenue,
       count(precio_unitario * cantidad) AS priced,
       sum(cantidad) AS units, count(cantidad) AS counted
FROM v_bronze_ventas GROUP BY ALL;

-- name: bronze_row_count
SELECT coalesce(sum(lines), 0) AS total_filas_bronze FROM question_totals;

-- name: invalid_line_count
SELECT coalesce(sum(invalid), 0) AS errores FROM question_totals;

-- name: top_stores
-- The stores are chosen first, so that only their tickets are counted.
WITH best AS (
    SELECT tienda_id, sum(revenue) AS total_ventas FROM question_totals GROUP BY ALL
    ORDER BY total_ventas DESC NULLS LAST, tienda_id NULLS LAST LIMIT 10
)
SELECT /*+ BROADCAST(best) */ best.tienda_id, total_ventas,
       count(DISTINCT ticket_id) AS tickets_emitidos
FROM v_bronze_ventas sold JOIN best ON sold.tienda_id <=> best.tienda_id GROUP BY ALL
ORDER BY total_ventas DESC NULLS LAST, tienda_id NULLS LAST LIMIT 10;

-- name: avg_line_by_category
WITH totals AS (
    SELECT categoria, sum(revenue) * 100 AS cents, sum(priced) AS priced
    FROM question_totals GROUP BY ALL
)
SELECT categoria, nearest_quotient(cents::DECIMAL(38, 0), priced) / 100 AS ticket_medio
FROM totals ORDER BY ticket_medio DESC NULLS LAST, categoria NULLS LAST;

-- name: below_average
WITH amounts AS (
    SELECT tienda_id, ingresos_totales, rint(ingresos_totales * 100)::DECIMAL(18, 0) AS cents
    FROM v_gold_reporte
), gaps AS (
    SELECT *, (SELECT count(*) FROM amounts) AS n, (SELECT sum(cents) FROM amounts) AS all_cents
    FROM amounts
)
SELECT tienda_id, ingresos_totales,
       nearest_quotient(cents * n - all_cents, n) / 100 AS diferencia_vs_media
FROM gaps WHERE cents * n < all_cents ORDER BY ingresos_totales, tienda_id NULLS LAST;

-- name: sales_by_hour
WITH timed AS (
    SELECT *, hour(strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS hora_dia FROM v_bronze_ventas
)
SELECT hora_dia, sum(precio_unitario::DECIMAL(14, 2) * cantidad) AS ventas_totales
FROM timed GROUP BY ALL ORDER BY hora_dia NULLS LAST;

-- name: top_stores_in_category
SELECT tienda_id, sum(revenue) AS ventas_fresco
FROM question_totals WHERE categoria = 'Alimentación Fresca' GROUP BY ALL
ORDER BY ventas_fresco DESC NULLS LAST, tienda_id NULLS LAST LIMIT 10;

-- name: category_summary
WITH parts AS (
    SELECT categoria, revenue, units, counted, 0 AS tickets FROM question_totals
    UNION ALL
    SELECT categoria, NULL, NULL, 0, count(DISTINCT ticket_id) FROM ventas_raw GROUP BY categoria
), totals AS (
    SELECT categoria, sum(revenue) AS total_ventas, sum(tickets) AS num_tickets,
           sum(units) * 100 AS hundredths, sum(counted) AS counted
    FROM parts GROUP BY ALL
)
SELECT categoria, total_ventas, num_tickets,
       nearest_quotient(hundredths, counted) / 100 AS items_por_ticket
FROM totals ORDER BY total_ventas DESC NULLS LAST, categoria NULLS LAST;

-- name: reconcile_by_store
-- The lines are summed before the join, so that it does not multiply them.
WITH sold AS (
    SELECT tienda_id, sum(revenue) AS revenue FROM question_totals GROUP BY ALL
), published AS (
    SELECT tienda_id, ingresos_totales::DECIMAL(20, 2) AS amount, count(*) AS copies
    FROM v_gold_reporte GROUP BY ALL
)
SELECT tienda_id, revenue * copies AS calculado_desde_bronze, amount AS guardado_en_gold,
       revenue * copies - amount AS diferencia
FROM sold JOIN published USING (tienda_id)
ORDER BY diferencia DESC NULLS LAST, tienda_id, guardado_en_gold;

DROP VIEW question_totals;
