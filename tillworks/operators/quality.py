"""Data quality checks for ticket lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructField

from tillworks.functions.clock import readable_time
from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import to_cents, to_euros
from tillworks.operators.joins import with_join_hint, prefilter_by_keys, union_by_name
from tillworks.operators.ordering import histogram_medians
from tillworks.schemas import PRODUCT_KEY, STRING
from tillworks.scratch import materialize

_STORE_ID_PATTERN = r"\ATIENDA_[0-9]{2,}\z"
_PRICE_KEY = ["producto", "cents"]


def is_invalid() -> Column:
    """Check whether a line's price or quantity is zero or negative. A null alone is not flagged."""
    return (col("precio_unitario") <= 0) | (col("cantidad") <= 0)


def is_store_id(column: Column) -> Column:
    """Check whether a string is exactly `TIENDA_` followed by two or more digits."""
    return column.rlike(_STORE_ID_PATTERN)


def bronze_row_count(sales: DataFrame) -> DataFrame:
    """Count the lines across the full history."""
    return sales.agg(count("*").alias("total_filas_bronze"))


def invalid_lines(sales: DataFrame) -> DataFrame:
    """Return the lines with a non-positive price or quantity."""
    return sales.filter(is_invalid())


def invalid_line_count(sales: DataFrame) -> DataFrame:
    """Count the lines with a non-positive price or quantity."""
    return invalid_lines(sales).agg(count("*").alias("errores"))


def with_catalog_category(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `categoria_catalogo`, the product's category in the catalogue, or null."""
    categories = catalog.select(
        "producto", col("categoria").alias("categoria_catalogo")
    )
    joined = rows.join(with_join_hint(categories), "producto", "left")
    return joined.select(*rows.columns, "categoria_catalogo")


def with_first_violation(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `motivo`, the first validation rule a line fails, or null. Null values fail a rule."""
    rules = {
        "ticket": isnotnull("ticket_id"),
        "tienda": is_store_id(col("tienda_id")),
        "fecha": readable_time("timestamp").isNotNull(),
        "articulo": col("categoria") == col("categoria_catalogo"),
        "precio": col("precio_unitario") > 0,
        "cantidad": col("cantidad") > 0,
    }
    violation = coalesce(
        *(when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    )
    return with_catalog_category(sales, catalog).select(
        *sales.columns, violation.alias("motivo")
    )


def catalog_conformance(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report the match status of every product-category pair in the sales or the catalogue.

    `estado` is 'desconocido' for a product not in the catalogue, 'otra_categoria' for a category
    mismatch, 'sin_ventas' for a catalogue pair with no sales, otherwise 'ok'.
    """
    sold = sales.select(*PRODUCT_KEY, lit(True).alias("sold"))
    pairs = (
        union_by_name(sold, catalog)
        .groupBy(*PRODUCT_KEY)
        .agg(count("sold").alias("lineas"))
    )
    status = (
        when(isnull("categoria_catalogo"), "desconocido")
        .when(~equal_null("categoria", "categoria_catalogo"), "otra_categoria")
        .when(col("lineas") == 0, "sin_ventas")
        .otherwise("ok")
    )
    return with_catalog_category(pairs, catalog).select(
        *PRODUCT_KEY, "categoria_catalogo", "lineas", status.alias("estado")
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and min/max (length for strings).

    Each profile scans only its own column, so the table is read once in total.
    """
    return union_by_name(*(_profile_column(rows, field) for field in rows.schema))


def _profile_column(rows: DataFrame, field: StructField) -> DataFrame:
    value_counts = rows.groupBy(col(field.name).alias("value")).count()
    measure = length("value") if field.dataType == STRING else col("value")
    return value_counts.agg(
        lit(field.name).alias("columna"),
        sum_or_zero("count").alias("filas"),
        sum_or_zero(when(isnull("value"), col("count"))).alias("nulos"),
        count("value").alias("distintos"),
        F.min(measure).cast("double").alias("minimo"),
        F.max(measure).cast("double").alias("maximo"),
    )


def median_prices(sales: DataFrame) -> DataFrame:
    """Build a lookup of `twice_median`, in cents, over each product's positive prices."""
    return _compute_median_prices(_with_cents(sales).groupBy(*_PRICE_KEY).count())


def price_outlier_lines(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Return lines with a positive price over `factor` times above or below the product's median.

    Outliers are detected in a price histogram first, so only candidate lines are shuffled.
    """
    lines = _with_cents(sales)
    histogram = materialize(lines.groupBy(*_PRICE_KEY).count())
    twice_price = col("cents") * 2
    twice_median = col("twice_median")
    is_outlier = (twice_price > twice_median * factor) | (
        twice_price * factor < twice_median
    )
    medians = with_join_hint(_compute_median_prices(histogram))
    outlier_prices = materialize(histogram.join(medians, "producto").filter(is_outlier))
    return (
        prefilter_by_keys(lines, outlier_prices, _PRICE_KEY)
        .join(outlier_prices, _PRICE_KEY)
        .select(*sales.columns, to_euros(twice_median / 2).alias("precio_mediano"))
    )


def _with_cents(sales: DataFrame) -> DataFrame:
    priced_lines = sales.filter(isnotnull("producto") & (col("precio_unitario") > 0))
    return priced_lines.withColumn("cents", to_cents("precio_unitario"))


def _compute_median_prices(histogram: DataFrame) -> DataFrame:
    return materialize(histogram_medians(histogram, ["producto"], "cents"))
