"""Tests that repairs correct only unambiguous data errors. The errors are synthetic."""

from pyspark.sql.functions import col

from tests.support import row_multiset, connect_duckdb, make_df, make_line, rows
from tillworks.operators.repair import repair_lines
from tillworks.plans.audits import DUPLICATE_BATCHES_SQL
from tillworks.plans.lake import repair_sales
from tillworks.schemas import CATALOG
from tillworks.sources import inputs

OIL = "Aceite de oliva suave"
CATALOG_ROWS = [("Vino", "Bebidas"), ("Lejía", "Limpieza"), (OIL, "Despensa")]
CATALOG_ROWS += [("Hojaldre pack 2", "Horno"), ("Hojaldre pack 4", "Horno")]
# Pairs of (raw point-of-sale values, expected corrections).
CASES = [
    ({}, {}),
    ({"timestamp": "2024-03-31T02:30:00"}, {"timestamp": "2024-03-31 02:30:00"}),
    ({"timestamp": "01/02/2024 19:26"}, {"timestamp": "2024-02-01 19:26:00"}),
    ({"timestamp": "30/02/2024 19:26"}, {}),
    ({"timestamp": "2024-03-04"}, {}),
    ({"tienda_id": "tienda_01 "}, {"tienda_id": "TIENDA_01"}),
    ({"tienda_id": "tienda_pruebas"}, {}),
    ({"categoria": None}, {"categoria": "Bebidas"}),
    ({"producto": " LEJIA"}, {"categoria": "Limpieza", "producto": "Lejía"}),
    ({"producto": "Aceite de olvia suave", "categoria": "Despensa"}, {"producto": OIL}),
    ({"producto": "Hojaldre pack 3"}, {}),
    (
        {"producto": "Hojaldr pack 4", "categoria": "Horno"},
        {"producto": "Hojaldre pack 4"},
    ),
    ({"producto": "Fino", "categoria": "Bodega"}, {}),
    (
        {
            "timestamp": None,
            "tienda_id": None,
            "producto": None,
            "precio_unitario": -1.0,
        },
        {},
    ),
]


def test_repairs_only_unambiguous_errors(spark):
    raw_lines = [
        make_line(ticket_id=i, **overrides) for i, (overrides, _) in enumerate(CASES)
    ]
    repaired = repair_lines(
        make_df(spark, raw_lines), make_df(spark, CATALOG_ROWS, CATALOG)
    )
    assert rows(repaired.orderBy("ticket_id")) == [
        (*(row | corrections).values(), ",".join(corrections))
        for row, (_, corrections) in zip(raw_lines, CASES)
    ]


def test_repair_preserves_rows_of_non_duplicate_batches_and_is_idempotent(
    spark, any_tables
):
    repaired = repair_sales(spark, any_tables)
    unchanged_columns = ["lote_id", "ticket_id", "precio_unitario", "cantidad"]
    deduplicated_sales = connect_duckdb(any_tables).sql(
        f"FROM bronze_ventas ANTI JOIN ({DUPLICATE_BATCHES_SQL}) USING (lote_id)"
    )
    assert row_multiset(repaired, *unchanged_columns) == row_multiset(
        deduplicated_sales.select(*unchanged_columns).fetchall()
    )
    repaired_twice = repair_lines(
        repaired.drop("arreglos"), inputs.catalog(spark, any_tables)
    )
    assert repaired_twice.filter(col("arreglos") != "").isEmpty()
