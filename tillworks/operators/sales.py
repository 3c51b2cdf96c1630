"""The Gold report and business queries computed directly from ticket lines.

No data cleaning is applied: strings are compared exactly, nulls form their own group, and
duplicate, zero and negative lines are all included.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    getbit,
    grouping_id,
    hour,
    lit,
    monotonically_increasing_id,
    sequence,
)

from tillworks.functions.clock import with_parsed_timestamp, readable_time
from tillworks.functions.columns import (
    count_distinct_with_null,
    sum_or_zero,
    integer_divide,
)
from tillworks.functions.money import (
    line_cents,
    revenue_cents,
    divide_half_up,
    to_euros,
)
from tillworks.operators.joins import with_join_hint, join_null_safe, union_by_name
from tillworks.operators.ordering import ranking_order
from tillworks.schemas import GOLD_KEY, PRODUCT_KEY
from tillworks.scratch import materialize

FRESH_FOOD = "Alimentación Fresca"

_WORD_BITS = 64


def with_line_totals(sales: DataFrame) -> DataFrame:
    """Add `venta_total`, the unit price multiplied by the quantity."""
    return sales.withColumn("venta_total", col("precio_unitario") * col("cantidad"))


def filter_by_category(sales: DataFrame, category: str) -> DataFrame:
    """Filter lines to one category; case, accents and Unicode normalization form must match."""
    return sales.filter(col("categoria") == category)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def gold_measures() -> list[Column]:
    """Return aggregates for revenue (0 if all null) and distinct ticket ids (null is one id)."""
    return [
        to_euros(revenue_cents()).alias("ingresos_totales"),
        count_distinct_with_null("ticket_id").alias("total_tickets"),
    ]


def gold_store_report(sales: DataFrame) -> DataFrame:
    """Build the Gold report: revenue and ticket count per store and category.

    The distinct count shuffles on store, category and ticket, which avoids skew from a hot store.
    """
    return sales.groupBy(*GOLD_KEY).agg(*gold_measures())


def daily_store_report(sales: DataFrame) -> DataFrame:
    """Build the Gold report per sale date from lines with a valid timestamp."""
    return (
        with_parsed_timestamp(sales).groupBy("fecha", *GOLD_KEY).agg(*gold_measures())
    )


def revenue_subtotals(sales: DataFrame) -> DataFrame:
    """Build the Gold report with store and category subtotals and a grand total.

    Distinct tickets are counted at each level, since summing Gold rows would count a ticket once
    per category. `nivel` identifies the grouping set, distinguishing a subtotal from a null key.
    """
    levels = lit(["tienda_categoria", "tienda", "categoria", "total"])
    base_revenue = materialize(
        sales.groupBy(*GOLD_KEY).agg(revenue_cents().alias("cents"))
    )
    revenue_cube = base_revenue.cube(*GOLD_KEY).agg(
        levels[grouping_id()].alias("nivel"),
        to_euros(F.sum("cents")).alias("ingresos_totales"),
    )
    measures = [
        sum_or_zero(name).alias(name) for name in ("ingresos_totales", "total_tickets")
    ]
    ticket_counts = _ticket_subtotals(
        sales, base_revenue.select("categoria").distinct()
    )
    return (
        union_by_name(revenue_cube, ticket_counts)
        .groupBy("nivel", *GOLD_KEY)
        .agg(*measures)
    )


def _ticket_subtotals(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute exact `total_tickets` per group at every `nivel`, always including a grand total.

    A cube would expand each ticket to four rows per category. Instead, categories are encoded as
    a bitmap of 64-bit words, so each ticket needs only one row per word.
    """
    code = col("code")
    category_codes = categories.withColumn("code", monotonically_increasing_id())
    position_cols = {
        "word": integer_divide(code, _WORD_BITS),
        "bit": (code % _WORD_BITS).cast("int"),
    }
    lookup = with_join_hint(
        materialize(category_codes.withColumns(position_cols).drop("code"))
    )
    mask = call_function("shiftleft", lit(1).cast("long"), col("bit"))
    store_bitmaps = materialize(
        join_null_safe(
            sales.select("ticket_id", *GOLD_KEY), lookup, ["categoria"], "inner"
        )
        .groupBy("ticket_id", "tienda_id", "word")
        .agg(bit_or(mask).alias("bits"))
    )
    chain_bitmaps = store_bitmaps.groupBy("ticket_id", "word").agg(
        bit_or("bits").alias("bits")
    )
    ticket_count = count("*").alias("total_tickets")

    def count_by_category(bitmaps: DataFrame, *keys: str) -> DataFrame:
        bits = bitmaps.withColumn("bit", explode(sequence(lit(0), lit(_WORD_BITS - 1))))
        set_bits = bits.filter(getbit("bits", "bit") == 1)
        return (
            set_bits.groupBy(*keys, *position_cols)
            .agg(ticket_count)
            .join(lookup, list(position_cols))
            .drop(*position_cols)
        )

    def count_distinct_tickets(*keys: str) -> DataFrame:
        return (
            store_bitmaps.select("ticket_id", *keys)
            .distinct()
            .groupBy(*keys)
            .agg(ticket_count)
        )

    counts = {
        "tienda_categoria": count_by_category(store_bitmaps, "tienda_id"),
        "tienda": count_distinct_tickets("tienda_id"),
        "categoria": count_by_category(chain_bitmaps),
        "total": count_distinct_tickets(),
    }
    return union_by_name(
        *(df.withColumn("nivel", lit(level)) for level, df in counts.items())
    )


def top_stores(sales: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` stores by revenue, with their counts of distinct non-null ticket ids."""
    return (
        sales.groupBy("tienda_id")
        .agg(
            _revenue_or_null().alias("total_ventas"),
            count_distinct("ticket_id").alias("tickets_emitidos"),
        )
        .orderBy(*ranking_order("total_ventas", "tienda_id"))
        .limit(k)
    )


def top_stores_in_category(
    sales: DataFrame, category: str = FRESH_FOOD, k: int = 10
) -> DataFrame:
    """Return the top `k` stores by revenue in one category."""
    return (
        filter_by_category(sales, category)
        .groupBy("tienda_id")
        .agg(_revenue_or_null().alias("ventas_fresco"))
        .orderBy(*ranking_order("ventas_fresco", "tienda_id"))
        .limit(k)
    )


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` products by line count, not by units or revenue."""
    return (
        sales.groupBy(*PRODUCT_KEY)
        .agg(count("*").alias("total"))
        .orderBy(*ranking_order("total", *PRODUCT_KEY))
        .limit(k)
    )


def avg_line_by_category(sales: DataFrame) -> DataFrame:
    """Compute `ticket_medio` per category. Despite its name, it is the mean line amount."""
    mean_cents = divide_half_up(F.sum(line_cents()), count(line_cents()))
    return (
        sales.groupBy("categoria")
        .agg(to_euros(mean_cents).alias("ticket_medio"))
        .orderBy(*ranking_order("ticket_medio", "categoria"))
    )


def category_summary(sales: DataFrame) -> DataFrame:
    """Return revenue, ticket count and mean line quantity (`items_por_ticket`) per category."""
    mean_hundredths = divide_half_up(F.sum("cantidad") * 100, count("cantidad"))
    return (
        sales.groupBy("categoria")
        .agg(
            _revenue_or_null().alias("total_ventas"),
            count_distinct("ticket_id").alias("num_tickets"),
            (mean_hundredths / 100).alias("items_por_ticket"),
        )
        .orderBy(*ranking_order("total_ventas", "categoria"))
    )


def sales_by_hour(sales: DataFrame) -> DataFrame:
    """Sum revenue by hour of day across all dates; unparseable timestamps get a null hour."""
    return (
        sales.groupBy(hour(readable_time("timestamp")).cast("long").alias("hora_dia"))
        .agg(_revenue_or_null().alias("ventas_totales"))
        .orderBy(asc_nulls_last("hora_dia"))
    )


def _revenue_or_null() -> Column:
    return to_euros(F.sum(line_cents()))
