"""Fragments that the DuckDB statements beside the queries share."""

AMOUNT = "CAST(precio_unitario AS DECIMAL(18, 2)) * cantidad"
REVENUE = f"coalesce(sum({AMOUNT}), 0)"
TICKETS = "count(DISTINCT [ticket_id])"
HAS_TICKET_KEY = (
    "tienda_id IS NOT NULL AND ticket_id IS NOT NULL AND timestamp IS NOT NULL"
)
IS_INVALID = "(precio_unitario <= 0 OR cantidad <= 0)"
WHITESPACE = r"\t-\r\x{85}\p{Z}"

ALL_SALES = "(FROM bronze_ventas UNION ALL FROM ventas_entrantes)"
CORRECTED_SALES = """(
    FROM ventas_entrantes
    UNION ALL FROM bronze_ventas WHERE lote_id NOT IN (SELECT lote_id FROM ventas_entrantes)
)"""
DISTINCT_REVIEWS = "(SELECT DISTINCT * FROM bronze_resenas)"


def parse_timestamp(text: str) -> str:
    """The readable time in a text column, else null."""
    layout = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
    return f"""(CASE WHEN regexp_full_match({text}, '{layout}') AND {text} >= '0001'
        THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END)"""


def with_parsed_dates(table: str, text: str = "timestamp") -> str:
    """The rows of a table that have a readable time, with `moment` and `fecha`."""
    return f"""(
    SELECT *, moment::DATE AS fecha FROM (SELECT *, {parse_timestamp(text)} AS moment FROM {table})
    WHERE moment IS NOT NULL
)"""


def strip_whitespace(text: str) -> str:
    """A text without outer Unicode white space."""
    return f"regexp_replace({text}, '^[{WHITESPACE}]+|[{WHITESPACE}]+$', '', 'g')"


def rounded_quotient(total: str, count: str) -> str:
    """The exact quotient to two decimals, halves away from zero."""
    hundredths = f"CAST(({total}) * 100 AS HUGEINT)"
    return f"sign({hundredths}) * ((2 * abs({hundredths}) + {count}) // (2 * {count})) / 100"


def aggregate_gold(sales: str) -> str:
    """The Gold report of some lines, with its revenue as an exact decimal."""
    return f"""(
    SELECT tienda_id, categoria, {REVENUE} AS ingresos_totales, {TICKETS} AS total_tickets
    FROM {sales} GROUP BY tienda_id, categoria
)"""


GOLD = aggregate_gold("bronze_ventas")
DATED_SALES = with_parsed_dates("bronze_ventas")
