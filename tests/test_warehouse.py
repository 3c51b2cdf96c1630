"""Tests for external access to the lake: fixed paths, SQL scripts, history and the star schema."""

from datetime import date, datetime

import duckdb
import pytest

from tests.awkward import EDGE_CASE_TIMESTAMPS
from tests.support import (
    row_multiset,
    measure_spark_metrics,
    connect_duckdb,
    with_failing_column,
    make_df,
    make_line,
    physical_plan,
    rows,
    write_raw_tables,
)
from tillworks.jobs import history, mart
from tillworks.jobs.refresh import refresh_gold
from tillworks.jobs.scripts import StatementFailed, run_script, standard_queries_script
from tillworks.operators.sales import FRESH_FOOD
from tillworks.plans.warehouse import (
    MEMBER_TOTALS_SQL,
    load_sales_mart,
    publish_layers_by_path,
)
from tillworks.schemas import CATALOG, GOLD, UPLOADS
from tillworks.sources.bronze import append_bronze, replace_batches, scan_bronze
from tillworks.sources.layers import register_layer_views, overwrite_gold, scan_gold
from tillworks.sources.storage import Storage


def read_rows_with_duckdb(folder: str):
    return row_multiset(duckdb.read_parquet(f"{folder}/*.parquet").fetchall())


def run_standard_queries(spark, root: str) -> dict[str, list[tuple]]:
    return {
        name: rows(result)
        for name, result in run_script(spark, root, standard_queries_script())
    }


def test_fixed_paths_contain_only_current_rows(spark, root):
    append_bronze(make_df(spark, [make_line(), make_line(lote_id=2)]).coalesce(1), root)
    refresh_gold(spark, root)
    replace_batches(make_df(spark, [make_line(cantidad=5)]), root)
    refresh_gold(spark, root)
    with pytest.raises(Exception, match="injected failure"):
        overwrite_gold(
            with_failing_column(scan_gold(spark, root), "total_tickets"), root
        )
    assert read_rows_with_duckdb(f"{root}/bronze/ventas") == row_multiset(
        [make_line(cantidad=5), make_line(lote_id=2)]
    )
    assert read_rows_with_duckdb(f"{root}/gold/store_report") == row_multiset(
        [("TIENDA_01", "Bebidas", 6.0, 1)]
    )


def test_noop_step_scans_bronze_only_for_client_read(spark, tmp_path):
    lines = [make_line()] * 1000
    incoming_lines = [make_line(lote_id=2)]
    tables = write_raw_tables(
        tmp_path, bronze_ventas=lines, ventas_entrantes=incoming_lines
    )
    # Six scans: one ingestion, two report builds and three reads by path.
    assert (
        measure_spark_metrics(spark, lambda: publish_layers_by_path(spark, tables))[
            "read"
        ]
        // 1000
        == 6
    )


def test_next_job_completes_interrupted_file_swap(spark, root, monkeypatch):
    append_bronze(make_df(spark, [make_line()]), root)
    refresh_gold(spark, root)
    original_move = Storage.move
    gold_rows = [("TIENDA_01", "Bebidas", 5.0, 1)]

    def fail_move_into_table(storage, source, target):
        if target.startswith((f"{root}/bronze/ventas", f"{root}/gold")):
            raise OSError("connection lost")
        original_move(storage, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(Storage, "move", fail_move_into_table)
        with pytest.raises(OSError):
            replace_batches(make_df(spark, [make_line(cantidad=5)]), root)
        with pytest.raises(OSError):
            overwrite_gold(make_df(spark, gold_rows, GOLD), root)
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(
        [make_line(cantidad=5)]
    )
    assert (
        row_multiset(scan_gold(spark, root))
        == read_rows_with_duckdb(f"{root}/gold/store_report")
        == row_multiset(gold_rows)
    )


def test_script_splits_outside_quotes_and_comments_and_reports_failed_statement(
    spark, root
):
    script = """/* it's; a note */ SELECT 'a;--b' AS `c;d`; -- don't; stop
        ;
        -- name: broken
        SELECT raise_error('no');"""
    results = run_script(spark, root, script)
    name, result = next(results)
    assert (name, result.columns, rows(result)) == (
        "statement_1",
        ["c;d"],
        [("a;--b",)],
    )
    with pytest.raises(StatementFailed, match=r"statement 2 \(broken\)"):
        next(results)


def test_view_materialization_error_is_attributed_to_create_statement(spark, root):
    script = """-- materialize: broken
        CREATE TEMPORARY VIEW broken AS SELECT raise_error('no') AS error;
        SELECT * FROM broken"""
    with pytest.raises(StatementFailed, match="statement 1 "):
        next(run_script(spark.newSession(), root, script))


def test_standard_queries_scan_bronze_four_times(spark, root):
    append_bronze(make_df(spark, [make_line(categoria=FRESH_FOOD)] * 1000), root)
    refresh_gold(spark, root)
    assert (
        measure_spark_metrics(spark, lambda: run_standard_queries(spark, root))["read"]
        // 1000
        == 4
    )


def test_shared_aggregates_keep_nulls_and_duplicates_and_are_recomputed_each_run(
    spark, root
):
    _, count_result = next(run_script(spark, root, standard_queries_script()))
    assert rows(count_result) == [(0,)]

    null_store_lines = [
        make_line(tienda_id=None),
        make_line(tienda_id=None, categoria=None),
    ] * 2
    null_values_line = make_line(
        categoria=FRESH_FOOD, ticket_id=None, precio_unitario=None, cantidad=None
    )
    append_bronze(
        make_df(
            spark,
            [*null_store_lines, null_values_line, make_line(tienda_id="", cantidad=-2)],
        ),
        root,
    )
    refresh_gold(spark, root)
    assert run_standard_queries(spark, root) == {
        "bronze_row_count": [(6,)],
        "invalid_line_count": [(1,)],
        "top_stores": [(None, 4, 1), ("", -2, 1), ("TIENDA_01", None, 0)],
        "avg_line_by_category": [(None, 1), ("Bebidas", 0), (FRESH_FOOD, None)],
        "below_average": [("", -2, -2.5), ("TIENDA_01", 0, -0.5)],
        "sales_by_hour": [(10, 2)],
        "top_stores_in_category": [("TIENDA_01", None)],
        "category_summary": [
            (None, 2, 1, 1),
            ("Bebidas", 0, 1, 0),
            (FRESH_FOOD, None, 0, None),
        ],
        "reconcile_by_store": [("", -2, -2, 0), ("TIENDA_01", None, 0, None)],
    }


def test_strptime_casts_pos_timestamps_and_matches_pattern_parsing(spark, root):
    # The malformed timestamps are synthetic test data.
    timestamps = [
        *EDGE_CASE_TIMESTAMPS,
        "+02024-03-04 10:00:00",
        "2024-13-04 10:00:00",
        "2016-12-31 23:59:60",
    ]
    append_bronze(
        make_df(spark, [make_line(timestamp=timestamp) for timestamp in timestamps]),
        root,
    )
    register_layer_views(spark, root)

    def parse_timestamps(fmt: str):
        parse_expr = f"strptime(timestamp, '{fmt}')::STRING"
        return spark.table("ventas_raw").selectExpr("timestamp", parse_expr)

    pos_format_result = parse_timestamps("%Y-%m-%d %H:%M:%S")
    assert "try_cast" in physical_plan(pos_format_result)
    assert row_multiset(pos_format_result) == row_multiset(
        parse_timestamps("yyyy-MM-dd HH:mm:ss")
    )
    assert ("2024-13-04 10:00:00", "2024-04-13 10:00:00") in row_multiset(
        parse_timestamps("%Y-%d-%m %H:%M:%S")
    )


def test_gold_as_of_includes_only_data_uploaded_by_that_date(spark, root):
    uploads = make_df(
        spark, [(n, "x.parquet", datetime(2024, 3, n, 23)) for n in (1, 3, 5)], UPLOADS
    )
    lines = [
        make_line(),
        make_line(lote_id=3, cantidad=0),
        make_line(lote_id=99, ticket_id=None),
    ]
    versions = history.publish_gold_history(make_df(spark, lines), uploads, root)
    assert row_multiset(versions.drop("tienda_id", "categoria")) == row_multiset(
        [(date(2024, 3, 1), date(2024, 3, 4), 1.0, 1), (date(2024, 3, 5), None, 2.0, 2)]
    )
    days = date(2024, 2, 29), date(2024, 3, 4), date(2024, 3, 5)
    ticket_counts = [
        rows(history.gold_as_of(spark, root, day), "total_tickets") for day in days
    ]
    assert ticket_counts == [[], [(1,)], [(2,)]]


def test_mart_matches_reference_sql(spark, any_tables):
    members = rows(load_sales_mart(spark, any_tables))
    assert len({(row[0], row[2]) for row in members}) == len(members)
    expected = connect_duckdb(any_tables).sql(MEMBER_TOTALS_SQL).fetchall()
    assert row_multiset([row[:2] + row[3:] for row in members]) == row_multiset(
        expected
    )


def test_failed_or_repeated_load_adds_no_fact_rows(spark, root):
    sales = make_df(spark, [make_line()])
    catalog = make_df(spark, [("Vino", "Bodega")], CATALOG)
    with pytest.raises(Exception, match="injected failure"):
        mart.load_mart(with_failing_column(sales, "cantidad"), catalog, root, 1)
    assert [mart.load_mart(sales, catalog, root, 1) for _ in range(2)] == [True, False]
    [(product_key,)] = rows(mart.FACTS.read(spark, root), "clave_producto")
    assert (product_key, "Vino", 1, "Bodega") in rows(
        mart.DIMENSIONS["producto"].read(spark, root)
    )
