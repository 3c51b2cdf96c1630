"""Tests for revenue subtotals: exact distinct ticket counts and shuffle volume."""

import random
from collections import defaultdict

from tests.support import row_multiset, measure_spark_metrics, make_df, make_line
from tillworks.operators.sales import revenue_subtotals


def test_tickets_are_not_shuffled_once_per_category_and_grouping_level(spark):
    lines = [
        make_line(ticket_id=ticket, categoria=str(n))
        for ticket in range(1000)
        for n in range(10)
    ]
    sales = make_df(spark, lines)
    assert (
        0
        < measure_spark_metrics(spark, lambda: revenue_subtotals(sales).collect())[
            "moved"
        ]
        < 5 * 1000
    )


def test_subtotals_handle_shared_and_null_ids_across_many_categories(spark):
    rng = random.Random(1)
    choices = {
        "ticket_id": [None, *range(30)],
        "tienda_id": [None, "", "TIENDA_01"],
        "categoria": [None, "", *map(str, range(200))],
    }
    lines = [
        make_line(**{column: rng.choice(values) for column, values in choices.items()})
        for _ in range(4000)
    ]
    groups = defaultdict(list)
    for row in lines:
        ticket, store, category = map(row.get, choices)
        groups["tienda_categoria", store, category].append(ticket)
        groups["tienda", store, None].append(ticket)
        groups["categoria", None, category].append(ticket)
        groups["total", None, None].append(ticket)
    expected = [
        (*key, len(tickets), len(set(tickets))) for key, tickets in groups.items()
    ]
    assert row_multiset(revenue_subtotals(make_df(spark, lines))) == row_multiset(
        expected
    )
