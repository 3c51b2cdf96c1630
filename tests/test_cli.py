"""End-to-end CLI tests, from an empty data lake to reports."""

from datetime import datetime

import pytest

from tests.support import (
    row_multiset,
    make_line,
    make_review,
    rows,
    write_parquet,
    write_raw_tables,
)
from tillworks import cli
from tillworks.jobs.curation import SALES_BY_DAY
from tillworks.lake_reports import lake_reports
from tillworks.schemas import CUSTOMER_REVIEWS, SALES, UPLOADS
from tillworks.session import object_store_settings
from tillworks.sources.bronze import scan_bronze

LINES = [
    make_line(timestamp="2024-03-31 02:30:00"),
    make_line(ticket_id=2, timestamp="ayer", cantidad=2),
]


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command, check its exit status and return its stdout."""

    def run_command(*args, status: int = 0) -> str:
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def raw(tmp_path) -> str:
    return write_raw_tables(
        tmp_path / "raw", bronze_ventas=LINES, catalogo=[("Vino", "Bebidas")]
    )


@pytest.fixture
def delivery(raw) -> str:
    return f"{raw}/bronze_ventas.parquet"


def test_refresh_populates_dashboard_from_sample_sales(spark, run, root, data_dir):
    assert "No data yet" in run("dashboard", root)
    assert "gold: done" in run(
        "refresh", root, f"{data_dir}/bronze_ventas.parquet", "--no-reviews"
    )
    output = run("dashboard", root, "--store", "TIENDA_01")
    assert all(text in output for text in ("€", "TIENDA_07", "Alimentación Fresca"))
    assert run("report", root, "top_stores").count("TIENDA_") == 10
    gold_df = spark.read.parquet(*run("folders", root, "gold/store_report").split())
    assert row_multiset(gold_df) == row_multiset(spark.table("v_gold_reporte"))


def test_reconcile_fails_until_gold_is_up_to_date(spark, run, root, delivery):
    assert run("land", root, delivery, "--delivery", "monday") == "landed\n"
    assert "missing_in_gold" in run("reconcile", root, status=1)
    assert "has landed before" in run("merge", root, delivery, "--delivery", "monday")
    run("land", root, delivery)
    assert "updated" in run("catch-up", root)
    assert "-3.0" in run("correct", root, delivery, "--preview")
    run("reconcile", root)
    run("correct", root, delivery)
    assert "mismatch" in run("reconcile", root, status=1)
    assert "2 lines read" in run("refresh-gold", root)
    run("reconcile", root)
    # Each of the two merges left three unused folders: a report, a ledger and a ticket index segment.
    assert len(run("folders", root, "gold/store_report", "--unused").split()) == 6


def test_batch_option_adds_missing_batch_id_column(spark, run, root, tmp_path):
    write_parquet(tmp_path / "till.parquet", [make_line()], SALES[:-1])
    run("land", root, tmp_path / "till.parquet", "--batch", 9)
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(
        [make_line(lote_id=9)]
    )


def test_ad_hoc_sql_can_parse_sale_timestamps(spark, run, root, delivery, tmp_path):
    run("land", root, delivery)
    statement = """SELECT hour(strptime(timestamp, '%Y-%m-%d %H:%M:%S')) AS hora, cantidad
                   FROM ventas_raw"""
    run("sql", root, statement, "--output", tmp_path / "hours")
    assert dict(rows(spark.read.parquet(str(tmp_path / "hours")))) == {2: 1, None: 2}


def test_warehouse_commands(run, root, raw, delivery, tmp_path):
    run("refresh", root, delivery, "--no-reviews")
    assert "reconcile_by_store" in run("script", root)
    assert run("load-mart", root, delivery, f"{raw}/catalogo.parquet", 1) == "loaded\n"
    write_parquet(
        tmp_path / "log.parquet", [(1, "a.parquet", datetime(2024, 4, 1))], UPLOADS
    )
    run("build-history", root, tmp_path / "log.parquet")
    assert "TIENDA_01" in run("gold-as-of", root, "2024-04-01")


def test_curation_commands(spark, run, root, raw, delivery):
    assert "skipped" in run("refresh-reviews", root)
    assert run("fill-reviews", root) == "0 products have a review\n"
    run("land", root, delivery)
    assert "fecha" in run("validate", root, f"{raw}/catalogo.parquet")
    run("backfill", root)
    assert run("backfill", root, "--arrivals", delivery) == "1 dates rewritten\n"
    run("compact", root)
    assert SALES_BY_DAY.read(spark, root).count() == 2


def test_stream_commands(run, root, raw, tmp_path):
    sales_dir = tmp_path / "sales"
    reviews_dir = tmp_path / "reviews"
    write_parquet(sales_dir / "1.parquet", [make_line(cantidad=-4321, lote_id=8765)])
    write_parquet(reviews_dir / "1.parquet", [make_review(1)], CUSTOMER_REVIEWS)
    run("stream", root, sales_dir, "hourly-sales")
    assert "2024-03-04 10:00:00" in run("report", root, "hourly_sales")
    run("stream-alerts", root, sales_dir, f"{raw}/catalogo.parquet")
    assert "8765" in run("report", root, "quality_alerts")
    run("stream-reviews", root, sales_dir, reviews_dir)
    assert "-4321" in run("report", root, "product_days")


def test_predefined_queries_run_by_name(run, raw):
    assert "Vino" in run("query", "top_products", raw)


@pytest.mark.parametrize("name", lake_reports())
def test_every_report_handles_uninitialized_lake(spark, root, name):
    assert lake_reports()[name](spark, root).count() <= len(SALES)


def test_object_store_tls_is_inferred_from_url_scheme():
    config_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_settings("http://store.invalid:9000")[config_key] == "false"
    assert object_store_settings("https://store.invalid")[config_key] == "true"
