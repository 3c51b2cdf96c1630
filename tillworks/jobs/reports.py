"""Jobs that publish Gold tables other than the main store report."""

import operator
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import ArrayType

from tillworks.functions.clock import with_parsed_timestamp
from tillworks.operators.estimates import ticket_sketches
from tillworks.operators.reviews import product_sales_and_reviews
from tillworks.operators.sales import daily_store_report
from tillworks.operators.tickets import ticket_baskets
from tillworks.schemas import BINARY, CATALOG, DATE, DOUBLE, GOLD, LONG, STRING, schema
from tillworks.sources.tables import Table

DAILY_REPORT = Table("gold/daily_report", schema(schema(fecha=DATE), GOLD), "fecha")
RECEIPTS = Table(
    "gold/receipts",
    schema(
        tienda_id=STRING,
        ticket_id=LONG,
        timestamp=STRING,
        lineas=LONG,
        unidades=LONG,
        importe=DOUBLE,
        productos=ArrayType(STRING),
    ),
)
PRODUCT_REPORT = Table(
    "gold/product_report",
    schema(
        CATALOG,
        lineas=LONG,
        ingresos=DOUBLE,
        resenas=LONG,
        resenas_ia=LONG,
        cuota_positiva=DOUBLE,
    ),
)
TICKET_SKETCHES = Table(
    "gold/ticket_sketches", schema(tienda_id=STRING, semana=DATE, sketch=BINARY)
)

# Maximum number of date ranges a backfill pushes down for Parquet row group skipping.
_MAX_PUSHDOWN_RANGES = 4


def build_daily_report(sales: DataFrame, root: str) -> DataFrame:
    """Overwrite the entire daily report and return the published table."""
    return DAILY_REPORT.replace(_rebalance_by_date(daily_store_report(sales)), root)


def backfill_daily_report(
    all_sales: DataFrame, new_sales: DataFrame, root: str
) -> list[date]:
    """Recompute the date partitions affected by `new_sales` and return their dates.

    If the report does not exist, build all dates. `all_sales` must include `new_sales`. Other
    partitions are neither read nor written, and recomputing whole partitions makes this idempotent.
    """
    snapshot = DAILY_REPORT.open(all_sales.sparkSession, root)
    if not snapshot.exists:
        return DAILY_REPORT.partitions_of(build_daily_report(all_sales, root))
    dates = DAILY_REPORT.partitions_of(with_parsed_timestamp(new_sales))
    if dates:
        snapshot.replace(
            _rebalance_by_date(
                daily_store_report(all_sales.filter(_sale_date_filter(dates)))
            ),
            dates,
        )
    return dates


def publish_receipts(sales: DataFrame, root: str) -> DataFrame:
    """Overwrite the receipt-level summaries and return the published table."""
    return RECEIPTS.replace(ticket_baskets(sales), root)


def publish_product_report(
    sales: DataFrame, reviews: DataFrame, root: str
) -> DataFrame:
    """Overwrite the product sales and reviews report and return the published table."""
    return PRODUCT_REPORT.replace(product_sales_and_reviews(sales, reviews), root)


def publish_ticket_sketches(sales: DataFrame, root: str) -> DataFrame:
    """Overwrite the ticket sketches per store and week and return the published table."""
    return TICKET_SKETCHES.replace(ticket_sketches(sales), root)


def _sale_date_filter(dates: list[date]) -> Column:
    """Build a predicate for timestamp strings on `dates`, without validating their format."""
    gaps = sorted(
        pairwise(sorted(dates)), key=lambda gap: gap[1] - gap[0], reverse=True
    )
    largest_gaps = sorted(gaps[: _MAX_PUSHDOWN_RANGES - 1])
    range_starts = [min(dates), *(gap_end for _, gap_end in largest_gaps)]
    range_ends = [*(gap_start for gap_start, _ in largest_gaps), max(dates)]
    range_predicates = (
        col("timestamp").between(f"{start} 00:00:00", f"{end} 23:59:59")
        for start, end in zip(range_starts, range_ends, strict=True)
    )
    date_str = substring_index("timestamp", " ", 1)
    return reduce(operator.or_, range_predicates) & date_str.isin(
        [str(day) for day in dates]
    )


def _rebalance_by_date(report: DataFrame) -> DataFrame:
    return report.hint("rebalance", "fecha")
