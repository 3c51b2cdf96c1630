"""Fuzzy matching of misspelt product names to the catalogue by edit distance.

If a catalogue name is split into d + 1 segments, d edits leave at least one intact and near its
original position. An equi-join on segments therefore finds every name within distance d without a
cross join (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).

A segment shared by many names, such as a brand, would pair them all. Two matching names are still
within distance d without it, so oversized blocks are split by segmenting the remaining text again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    levenshtein,
    lit,
    overlay,
    struct,
    substring,
    xxhash64,
)

from tillworks.functions.columns import integer_divide
from tillworks.functions.text import fold
from tillworks.operators.joins import with_join_hint, union_by_name
from tillworks.scratch import materialize


def unknown_products(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return sold product names missing from the catalogue, with their line count as `lineas`."""
    line_counts = sales.filter(isnotnull("producto")).groupBy("producto").count()
    return line_counts.join(catalog, "producto", "left_anti").withColumnRenamed(
        "count", "lineas"
    )


def match_unknown_products(
    sales: DataFrame,
    catalog: DataFrame,
    max_distance: int = 2,
    block_size: int = 500,
    break_ties: bool = True,
) -> DataFrame:
    """Match each unknown product name to the nearest catalogue name within `max_distance`.

    Case, accents and leading or trailing spaces are ignored. Ties resolve to the first name by
    code point, or stay unmatched if `break_ties` is false. Blocks with more than `block_size`
    catalogue names are split, which affects performance only.
    """
    unknown = materialize(
        unknown_products(sales, catalog).withColumn("sold", fold("producto"))
    )
    catalog_names = (
        catalog.withColumn("listed", fold("producto"))
        .groupBy("listed")
        .agg(
            F.min("producto").alias("producto_catalogo"),
            F.max("producto").alias("last"),
        )
    )
    best_matches = (
        generate_candidate_pairs(
            unknown.select("sold").distinct(), catalog_names, max_distance, block_size
        )
        .withColumn("distancia", levenshtein("sold", "listed", max_distance))
        .filter(col("distancia") >= 0)
        .groupBy("sold")
        .agg(
            F.min(struct("distancia", "producto_catalogo")).alias("nearest"),
            F.max(struct(-col("distancia"), "last")).alias("rival"),
        )
    )
    if not break_ties:
        best_matches = best_matches.filter(
            col("nearest.producto_catalogo") == col("rival.last")
        )
    return unknown.join(best_matches, "sold", "left").select(
        "producto", "lineas", "nearest.producto_catalogo", "nearest.distancia"
    )


def generate_candidate_pairs(
    probe_df: DataFrame, index_df: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Generate candidate (`sold`, `listed`) name pairs, including all within `max_distance`."""
    probe_df = probe_df.withColumns({"block": lit(0), "rest": col("sold")})
    index_df = index_df.withColumns({"block": lit(0), "rest": col("listed")})
    candidates = []
    while True:
        probe_df = _explode_probe_segments(probe_df, max_distance)
        index_df = materialize(_explode_index_segments(index_df, max_distance))
        # Don't count remainders of up to `max_distance` characters: they all match each other.
        block_counts = (
            index_df.filter(F.length("rest") > max_distance).groupBy("block").count()
        )
        oversized = materialize(
            block_counts.filter(col("count") > block_size).select("block")
        )
        small_blocks = index_df.join(oversized, "block", "left_anti").drop("rest")
        candidates.append(probe_df.join(with_join_hint(small_blocks), "block"))
        if oversized.isEmpty():
            return union_by_name(*candidates)
        oversized = with_join_hint(oversized)
        index_df = index_df.join(oversized, "block")
        probe_df = materialize(probe_df.join(oversized, "block").distinct())


def _explode_index_segments(index_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each catalogue name into one row per segment of `rest`."""
    segments = index_df.withColumn("piece", explode(lit(list(range(max_distance + 1)))))
    block_columns = _extract_blocking_key(
        F.length("rest"), col("piece"), lit(0), max_distance
    )
    return segments.withColumns(block_columns).drop("piece")


def _explode_probe_segments(probe_df: DataFrame, max_distance: int) -> DataFrame:
    """Explode each sold name into one row per substring of `rest` that could match a segment."""
    offsets = range(-max_distance, max_distance + 1)
    # At least one intact segment has no more edits before it than segments before it, and likewise
    # after it. This bounds its shift relative to both ends of the name.
    alignments = [
        [length_diff, segment, shift]
        for length_diff in offsets
        for segment in range(max_distance + 1)
        for shift in offsets
        if abs(shift) <= segment and abs(length_diff - shift) <= max_distance - segment
    ]
    length_diff, segment, shift = (col("placement")[index] for index in range(3))
    exploded = probe_df.withColumn("placement", explode(lit(alignments)))
    block_columns = _extract_blocking_key(
        F.length("rest") - length_diff, segment, shift, max_distance
    )
    return exploded.withColumns(block_columns).drop("placement")


def _extract_blocking_key(
    length: Column, segment: Column, shift: Column, max_distance: int
) -> dict[str, Column]:
    """Return expressions that hash a segment into `block` and remove it from `rest`.

    The segment's bounds are computed for a string of `length` characters, then offset by `shift`.
    """
    start = integer_divide(length * segment, max_distance + 1).cast("int")
    size = integer_divide(length * (segment + 1), max_distance + 1).cast("int") - start
    position = greatest(start + shift, lit(0)) + 1
    return {
        "block": xxhash64("block", length, segment, substring("rest", position, size)),
        "rest": overlay("rest", lit(""), position, size),
    }
