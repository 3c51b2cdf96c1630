"""Check the standard reports against hand-calculated results, including row order.

The seven input lines include a duplicate, tickets that span categories, the same hour on two days,
and a store with equal revenue in two categories.
"""

import pytest

from tests.support import row_multiset, make_df, make_line, rows
from tillworks.operators import dashboard, reconcile
from tillworks.operators import sales as reports
from tillworks.schemas import GOLD

FRESH = "Alimentación Fresca"
ONE = "TIENDA_01"
TWO = "TIENDA_02"
THREE = "TIENDA_03"
LINES = [
    (10000001, "2024-01-01 09:15:00", ONE, FRESH, "Leche", 1.5, 2, 1),
    (10000001, "2024-01-01 09:15:00", ONE, FRESH, "Leche", 1.5, 2, 1),
    (10000001, "2024-01-01 09:15:00", ONE, "Bebidas", "Vino", 10.0, 1, 1),
    (10000002, "2024-01-01 18:40:00", ONE, FRESH, "Pan", 0.5, 6, 1),
    (10000003, "2024-01-02 09:05:00", TWO, "Bebidas", "Vino", 2.5, 2, 2),
    (10000003, "2024-01-02 09:05:00", TWO, "Despensa", "Arroz", 1.25, 4, 2),
    (10000004, "2024-01-02 00:00:00", THREE, FRESH, "Leche", 25.0, 1, 2),
]
GOLD_ROWS = [
    (ONE, FRESH, 9.0, 2),
    (ONE, "Bebidas", 10.0, 1),
    (TWO, "Bebidas", 5.0, 1),
    (TWO, "Despensa", 5.0, 1),
    (THREE, FRESH, 25.0, 1),
]
EXPECTED_SALES_REPORTS = {
    reports.avg_line_by_category: [(FRESH, 8.5), ("Bebidas", 7.5), ("Despensa", 5.0)],
    reports.sales_by_hour: [(0, 25.0), (9, 26.0), (18, 3.0)],
    reports.category_summary: [
        (FRESH, 34.0, 3, 2.75),
        ("Bebidas", 15.0, 2, 1.5),
        ("Despensa", 5.0, 1, 4.0),
    ],
    reports.top_stores: [(THREE, 25.0, 1), (ONE, 19.0, 2), (TWO, 10.0, 1)],
    reports.top_stores_in_category: [(THREE, 25.0), (ONE, 9.0)],
    reports.top_products: [
        ("Leche", FRESH, 3),
        ("Vino", "Bebidas", 2),
        ("Arroz", "Despensa", 1),
        ("Pan", FRESH, 1),
    ],
}
EXPECTED_GOLD_REPORTS = {
    dashboard.dashboard_kpis: [(54.0, 6, 3, "54.00 €", "6")],
    dashboard.store_list: [(ONE,), (TWO,), (THREE,)],
    dashboard.store_ranking: [(THREE, 25.0), (ONE, 19.0), (TWO, 10.0)],
    dashboard.below_average: [
        (TWO, 5.0, -5.8),
        (TWO, 5.0, -5.8),
        (ONE, 9.0, -1.8),
        (ONE, 10.0, -0.8),
    ],
}


def test_gold_report(spark):
    assert row_multiset(
        reports.gold_store_report(make_df(spark, LINES))
    ) == row_multiset(GOLD_ROWS)


@pytest.mark.parametrize("report", EXPECTED_SALES_REPORTS)
def test_report_from_sales_matches_expected(spark, report):
    assert rows(report(make_df(spark, LINES))) == EXPECTED_SALES_REPORTS[report]


@pytest.mark.parametrize("report", EXPECTED_GOLD_REPORTS)
def test_report_from_gold_matches_expected(spark, report):
    assert (
        rows(report(make_df(spark, GOLD_ROWS, GOLD))) == EXPECTED_GOLD_REPORTS[report]
    )


def test_reconcile_by_store_double_counts_store_with_two_equal_amounts(spark):
    result = reconcile.reconcile_by_store(
        make_df(spark, LINES), make_df(spark, GOLD_ROWS, GOLD)
    )
    assert rows(result) == [
        (TWO, 20.0, 5.0, 15.0),
        (ONE, 19.0, 9.0, 10.0),
        (ONE, 19.0, 10.0, 9.0),
        (THREE, 25.0, 25.0, 0.0),
    ]


def test_reconcile_layers_respects_tolerance(spark):
    sales = make_df(spark, [*LINES, make_line(tienda_id=TWO, precio_unitario=0.01)])
    gold = make_df(spark, GOLD_ROWS, GOLD)
    assert row_multiset(reconcile.reconcile_layers(sales, gold), "estado") == {
        ("ok",): 4,
        ("mismatch",): 1,
    }
    assert row_multiset(
        reconcile.reconcile_layers(sales, gold, tolerance=0.01), "estado"
    ) == {("ok",): 5}


def test_gold_counts_null_ticket_id_but_top_stores_does_not(spark):
    sales = make_df(
        spark,
        [
            make_line(ticket_id=ticket_id, precio_unitario=None)
            for ticket_id in (1, None, None)
        ],
    )
    assert rows(reports.gold_store_report(sales)) == [(ONE, "Bebidas", 0.0, 2)]
    assert rows(reports.top_stores(sales)) == [(ONE, None, 1)]
