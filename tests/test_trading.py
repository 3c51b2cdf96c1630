"""Tests for price, growth, stockout and review feed reports on small, hand-checkable datasets."""

from datetime import date, timedelta

import pytest

from tests.support import make_df, make_line, make_review, rows
from tillworks.operators import growth, prices, products
from tillworks.operators.reviews import latest_reviews
from tillworks.schemas import CATALOG, CUSTOMER_REVIEWS, PROMOTIONS

MONDAY = date(2024, 3, 4)
NEXT_MONDAY = MONDAY + timedelta(7)


def make_line_on_day(offset: int, **overrides) -> dict:
    return make_line(timestamp=f"{MONDAY + timedelta(offset)} 10:00:00", **overrides)


def test_promotion_uplift_controls_for_overall_sales_volume(spark):
    lines = []
    for day in range(19):
        price, wine_units, other_units = (10.0, 1, 9) if day < 14 else (8.0, 3, 17)
        lines.append(make_line_on_day(day, precio_unitario=price, cantidad=wine_units))
        lines.append(make_line_on_day(day, producto="Zumo", cantidad=other_units))
    [(product, *measures)] = rows(prices.promotion_uplift(make_df(spark, lines)))
    assert (product, measures) == ("Vino", pytest.approx([13, 5, 0.2, 15, 10, 0.5]))


def test_promotion_days_count_once_even_without_sales(spark):
    lines = [
        make_line_on_day(day, cantidad=units) for day, units in [(0, 1), (1, 1), (2, 6)]
    ]
    lines += [
        make_line_on_day(day, producto="Zumo", cantidad=n)
        for day, n in enumerate([9, 9, 4, 10])
    ]
    wednesday = MONDAY + timedelta(2)
    thursday = MONDAY + timedelta(3)
    promotions = [
        (1, "Vino", wednesday, date(2099, 12, 31), 10),
        (2, "Vino", thursday, thursday, 30),
        (3, "Vino", MONDAY, thursday, 0),
        (4, "Zumo", thursday, MONDAY, 20),
        (5, "Zumo", None, thursday, 20),
    ]
    tables = make_df(spark, lines), make_df(spark, promotions, PROMOTIONS)
    [(product, *measures)] = rows(prices.calendar_promotion_uplift(*tables))
    assert (product, measures) == ("Vino", pytest.approx([2, 1, 0.2, 6, 2, 2]))


def test_price_index_ignores_product_mix_shift(spark):
    lines = [
        make_line_on_day(day, precio_unitario=10.0, cantidad=units)
        for day, units in [(0, 1), (7, 6)]
    ]
    lines += [make_line_on_day(day, producto="Zumo") for day in (0, 0, 7, 7)]
    lines.append(make_line_on_day(7, producto="Zumo", precio_unitario=100.0))
    catalog = make_df(spark, [("Vino", "Bebidas"), ("Zumo", "Bebidas")], CATALOG)
    price_index = prices.category_price_index(make_df(spark, lines), catalog)
    assert dict(rows(price_index, "semana", "indice")) == {
        MONDAY: 1.0,
        NEXT_MONDAY: 1.0,
    }


def test_revenue_bridge_separates_traffic_basket_and_price_effects(spark):
    next_week_lines = [
        make_line_on_day(7, ticket_id=ticket_id, cantidad=3, precio_unitario=1.5)
        for ticket_id in (1, 2)
    ]
    assert rows(
        growth.revenue_bridge(
            make_df(
                spark, [make_line_on_day(0), *next_week_lines, make_line_on_day(21)]
            )
        )
    ) == [("TIENDA_01", NEXT_MONDAY, 9.0, 8.0, 1.0, 4.0, 3.0)]


def test_like_for_like_growth_excludes_new_stores_and_stores_with_missing_days(spark):
    comparable_lines = [
        make_line_on_day(0, cantidad=4),
        make_line_on_day(7, cantidad=5),
    ]
    incomplete_lines = [
        make_line_on_day(day, tienda_id="TIENDA_02") for day in (0, 1, 7)
    ]
    new_store_lines = [make_line_on_day(7, tienda_id="TIENDA_03", cantidad=100)]
    weekly_growth = growth.like_for_like_growth(
        make_df(spark, comparable_lines + incomplete_lines + new_store_lines)
    )
    assert rows(weekly_growth.orderBy("semana")) == [
        (MONDAY, 2, 6.0, 0, None, None),
        (NEXT_MONDAY, 3, 106.0, 1, 5.0, 0.25),
    ]


def test_flags_stockouts_but_not_store_closures(spark):
    open_days = [*range(10), *range(20, 30)]
    juice_lines = [make_line_on_day(day, producto="Zumo") for day in open_days] * 20
    wine_lines = [
        make_line_on_day(day) for day in open_days if day not in (3, 4, 5, 27, 28, 29)
    ] * 10
    stockouts = products.suspected_stockouts(
        make_df(spark, juice_lines + wine_lines)
    ).orderBy("desde")
    assert rows(stockouts, "producto", "desde", "hasta", "abierto") == [
        ("Vino", MONDAY + timedelta(3), MONDAY + timedelta(5), False),
        ("Vino", MONDAY + timedelta(27), MONDAY + timedelta(29), True),
    ]


def test_latest_reviews_deduplicates_before_taking_top_k(spark):
    reviews = make_df(
        spark,
        [make_review(9)] * 500 + [make_review(1), make_review(2), make_review(3)],
        CUSTOMER_REVIEWS,
    )
    assert rows(latest_reviews(reviews, k=3), "resena_id") == [(9,), (3,), (2,)]
