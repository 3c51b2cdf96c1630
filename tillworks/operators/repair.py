"""Data cleansing for ticket line errors that have an unambiguous correction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    equal_null,
    length,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from tillworks.functions.clock import readable_time, time_text
from tillworks.operators.batches import duplicate_batches
from tillworks.operators.joins import with_join_hint, join_lookup
from tillworks.operators.matching import match_unknown_products
from tillworks.operators.quality import is_store_id
from tillworks.schemas import TICKET_KEY
from tillworks.scratch import materialize

# Minimum name length per allowed edit, since a short name can be one edit from another product.
_CHARACTERS_PER_EDIT = 8

# Alternative timestamp formats sent by tills, mapped to replacements in the standard format.
_TIMESTAMP_REWRITES = {
    r"\A(\d{4}-\d\d-\d\d)T(\d\d:\d\d:\d\d)\z": "$1 $2",
    r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z": "$3-$2-$1 $4:00",
}


def deduplicate_batches(sales: DataFrame) -> DataFrame:
    """Drop batches whose lines exactly duplicate an earlier batch."""
    duplicate_ids = with_join_hint(duplicate_batches(sales).select("lote_id"))
    return sales.join(duplicate_ids, "lote_id", "left_anti").select(*sales.columns)


def repair_lines(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Correct each line's timestamp, store, product and category where the fix is unambiguous.

    `arreglos` is a comma-separated list of the changed columns. Prices, quantities and ambiguous
    values are never modified.
    """
    store_id = upper(trim("tienda_id"))
    corrections = {
        "timestamp": _normalize_timestamp("timestamp"),
        "tienda_id": when(is_store_id(store_id), store_id),
        "categoria": col("listed.categoria"),
        "producto": col("listed.producto"),
    }
    joined = join_lookup(
        sales, _build_spelling_lookup(sales, catalog), ["producto"], TICKET_KEY, "left"
    )
    with_corrections = joined.withColumns(
        {f"new_{name}": coalesce(value, name) for name, value in corrections.items()}
    )
    changed_columns = [
        when(~equal_null(name, f"new_{name}"), name) for name in corrections
    ]
    return (
        with_corrections.withColumn("arreglos", concat_ws(",", *changed_columns))
        .withColumns({name: col(f"new_{name}") for name in corrections})
        .select(*sales.columns, "arreglos")
    )


def _normalize_timestamp(column: str) -> Column:
    """Convert a valid timestamp in an alternative format to the standard one, else return null."""
    normalized = col(column)
    for pattern, replacement in _TIMESTAMP_REWRITES.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return when(
        col(column).rlike("|".join(_TIMESTAMP_REWRITES)),
        time_text(readable_time(normalized)),
    )


def _build_spelling_lookup(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map each correct or unambiguously misspelt `producto` to its catalogue row, `listed`."""
    is_close_match = col("distancia") * _CHARACTERS_PER_EDIT <= length(
        "producto_catalogo"
    )
    misspellings = match_unknown_products(sales, catalog, break_ties=False).filter(
        is_close_match
    )
    entries = catalog.select(
        "producto", struct("producto", "categoria").alias("listed")
    )
    catalog_lookup = with_join_hint(
        entries.withColumnRenamed("producto", "producto_catalogo")
    )
    variants = misspellings.join(catalog_lookup, "producto_catalogo").select(
        *entries.columns
    )
    return materialize(entries.union(variants))
