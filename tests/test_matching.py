"""Tests for fuzzy name matching against a brute-force reference. The misspellings are synthetic."""

import random
import unicodedata

import pytest

from tests.support import (
    make_arrow_table,
    row_multiset,
    connect_duckdb,
    make_df,
    make_line,
)
from tillworks.operators.matching import (
    generate_candidate_pairs,
    match_unknown_products,
)
from tillworks.plans import products
from tillworks.schemas import CATALOG, STRING, schema


def normalize_name(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name)
    return (
        "".join(c for c in decomposed if unicodedata.category(c)[0] != "M")
        .lower()
        .strip(" ")
    )


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        current_row = [i]
        for j, b in enumerate(right):
            current_row.append(
                min(
                    previous_row[j] + (a != b),
                    previous_row[j + 1] + 1,
                    current_row[-1] + 1,
                )
            )
        previous_row = current_row
    return previous_row[-1]


def brute_force_matches(
    sales_names: set[str], catalog_names: set[str], max_distance: int
) -> list[tuple]:
    matches = []
    for name in sales_names - catalog_names:
        distance, best_match = min(
            (edit_distance(normalize_name(name), normalize_name(x)), x)
            for x in catalog_names
        )
        matches.append(
            (name, 1, best_match, distance)
            if distance <= max_distance
            else (name, 1, None, None)
        )
    return matches


def run_product_matching(
    spark, sales_names: set[str], catalog_names: set[str], **options
):
    sales_df = make_df(
        spark, [make_line(producto=name) for name in [*sales_names, None]]
    )
    catalog_df = make_df(spark, [(name, "Bebidas") for name in catalog_names], CATALOG)
    return match_unknown_products(sales_df, catalog_df, **options)


@pytest.mark.parametrize(
    ("limit", "block_size"), [(1, 500), (2, 500), (3, 500), (2, 0)]
)
def test_matches_brute_force_on_small_alphabet(spark, limit, block_size):
    rng = random.Random(limit)

    def generate_names(count: int) -> set[str]:
        return {
            "".join(rng.choices("abÁ 🍷", k=rng.randrange(11))) for _ in range(count)
        }

    sales_names = generate_names(500)
    catalog_names = generate_names(80)
    actual_df = run_product_matching(
        spark, sales_names, catalog_names, max_distance=limit, block_size=block_size
    )
    assert row_multiset(actual_df) == row_multiset(
        brute_force_matches(sales_names, catalog_names, limit)
    )


def test_blocking_limits_candidate_pairs_for_shared_brand_prefix(spark):
    rng = random.Random(0)
    names = [f"marca {''.join(rng.choices('abcdefghij', k=12))}" for _ in range(1000)]
    sales_df = make_df(spark, [(name[:-1],) for name in names], schema(sold=STRING))
    catalog_df = make_df(spark, [(name,) for name in names], schema(listed=STRING))
    pairs = row_multiset(
        generate_candidate_pairs(sales_df, catalog_df, max_distance=2, block_size=100),
        "sold",
        "listed",
    )
    assert pairs.keys() >= {(name[:-1], name) for name in names}
    assert pairs.total() < 10 * len(names)


def test_long_names_are_compared_without_truncation(spark):
    prefix = "Vino de la casa " * 80
    actual_df = run_product_matching(
        spark, {f"{prefix}tnto", f"{prefix}rosado"}, {f"{prefix}tinto"}
    )
    assert row_multiset(actual_df) == row_multiset(
        [(f"{prefix}tnto", 1, f"{prefix}tinto", 1), (f"{prefix}rosado", 1, None, None)]
    )


def test_handles_ties_transpositions_and_accents(spark):
    actual_df = run_product_matching(
        spark, {" PLÁTANO", "Vnio", "Pal"}, {"Plátano", "Vino", "Sal", "Pan", "pan"}
    )
    assert row_multiset(actual_df) == row_multiset(
        [(" PLÁTANO", 1, "Plátano", 0), ("Vnio", 1, "Vino", 2), ("Pal", 1, "Pan", 1)]
    )


def test_matches_duckdb_on_sample_tables(spark, any_tables):
    connection = connect_duckdb(any_tables)
    names = connection.sql(
        "SELECT producto FROM bronze_ventas UNION SELECT producto FROM catalogo"
    )
    normalized_names = {
        name: normalize_name(name) for (name,) in names.fetchall() if name is not None
    }
    # DuckDB computes edit distance on bytes, so map each character to a single-byte code.
    char_codes = {
        ord(char): code
        for code, char in enumerate(set("".join(normalized_names.values())), 1)
    }
    assert len(char_codes) < 128
    encoded_names = [
        (name, normalized.translate(char_codes))
        for name, normalized in normalized_names.items()
    ]
    connection.register(
        "coded", make_arrow_table(encoded_names, schema(producto=STRING, code=STRING))
    )
    expected = connection.sql(
        """SELECT producto, lineas, (nearest).name, (nearest).distance FROM (
            SELECT producto, lineas, (
                SELECT min({distance: levenshtein(sold.code, c.code), name: c.producto})
                FROM coded c SEMI JOIN catalogo USING (producto)
                WHERE abs(length(sold.code) - length(c.code)) <= 2
                  AND levenshtein(sold.code, c.code) <= 2
            ) AS nearest
            FROM (SELECT producto, count(*) AS lineas FROM bronze_ventas GROUP BY producto)
            JOIN coded sold USING (producto) ANTI JOIN catalogo USING (producto)
        )"""
    )
    assert row_multiset(
        products.match_misspelled_products(spark, any_tables)
    ) == row_multiset(expected.fetchall())
