"""Boundary condition tests for reports, using small inputs with hand-computed results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    row_multiset,
    make_model_call,
    make_line,
    make_response_body,
    make_review,
    write_raw_tables,
)
from tillworks.plans import audits, dashboard, prices, products, reviews, sales, stores

MONDAY = date(2024, 3, 4)


def date_at_offset(offset: int) -> date:
    return MONDAY + timedelta(offset)


def make_sale(
    offset: int, price: float = 1.0, time: str = "10:00:00", **overrides
) -> dict:
    return make_line(
        timestamp=f"{date_at_offset(offset)} {time}", precio_unitario=price, **overrides
    )


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given sales lines and raw tables, and return the selected columns."""

    def run_query(query, columns: str, lines=(), **tables) -> set[tuple]:
        input_dir = write_raw_tables(tmp_path, bronze_ventas=lines, **tables)
        row_counts = row_multiset(query(spark, input_dir), *columns.split())
        assert set(row_counts.values()) <= {1}
        return set(row_counts)

    return run_query


def test_completeness_is_null_until_window_has_elapsed(answer):
    uploads = [
        (1, "a", datetime(2024, 3, 4, 23, 59, 59)),
        (2, "b", datetime(2024, 3, 12)),
    ]
    lines = [make_sale(0), *(make_sale(offset, lote_id=2) for offset in (0, 1, 8))]
    columns = "fecha tras_0d tras_3d tras_7d abierto"
    assert answer(audits.arrival_completeness, columns, lines, lotes=uploads) == {
        (date_at_offset(0), 0.5, 0.5, 0.5, False),
        (date_at_offset(1), 0.0, 0.0, None, True),
        (date_at_offset(8), None, None, None, True),
    }


def test_subtotals_count_distinct_tickets_and_distinguish_nulls_from_totals(answer):
    columns = "nivel categoria ingresos_totales total_tickets"
    assert answer(
        sales.revenue_subtotals, columns, [make_line(), make_line(categoria=None)]
    ) == {
        ("tienda_categoria", "Bebidas", 1.0, 1),
        ("tienda_categoria", None, 1.0, 1),
        ("categoria", "Bebidas", 1.0, 1),
        ("categoria", None, 1.0, 1),
        ("tienda", None, 2.0, 1),
        ("total", None, 2.0, 1),
    }


def test_stores_with_equal_category_revenue_have_same_rank(answer):
    lines = [
        make_line(tienda_id="A"),
        make_line(tienda_id="B"),
        make_sale(0, 2.0, tienda_id="B", categoria="Pan"),
    ]
    lines.append(make_sale(0, 0.0, tienda_id="C"))
    assert answer(
        dashboard.category_mix_by_store, "tienda_id categoria cuota puesto", lines
    ) == {
        ("A", "Bebidas", 1.0, 1),
        ("B", "Bebidas", 1 / 3, 1),
        ("B", "Pan", 2 / 3, 1),
    }


def test_conformance_uses_first_matching_status(answer):
    lines = [make_line(), make_line(categoria=None), make_line(producto="vino")]
    catalog_rows = [("Vino", "Bebidas"), ("Pan", "Horno")]
    assert answer(
        audits.catalog_conformance,
        "producto lineas estado",
        lines,
        catalogo=catalog_rows,
    ) == {
        ("Vino", 1, "ok"),
        ("Vino", 1, "otra_categoria"),
        ("vino", 1, "desconocido"),
        ("Pan", 0, "sin_ventas"),
    }


def test_exactly_triple_or_one_third_of_median_price_is_not_outlier(answer):
    lines = [make_sale(0, price) for price in (-5.0, 0.09, 0.1, 0.3, 0.9, 0.91)]
    actual = answer(audits.price_outlier_lines, "precio_unitario precio_mediano", lines)
    assert actual == {(0.09, 0.3), (0.91, 0.3)}


def test_same_ticket_in_two_batches_is_not_collision(answer):
    lines = [make_line(), make_line(lote_id=2), make_line(timestamp=None)]
    lines += [
        make_line(ticket_id=0),
        make_line(ticket_id=0),
        make_line(ticket_id=0, timestamp="ayer"),
    ]
    assert answer(audits.ticket_id_collisions, "", lines) == {(0, 2, 1, 3)}


def test_sale_exactly_one_day_before_upload_is_not_late(answer):
    uploads = [(batch_id, "a.parquet", datetime(2024, 3, 5, 10)) for batch_id in (1, 2)]
    lines = [
        make_sale(0),
        make_sale(0, time="09:59:59"),
        make_sale(1),
        make_sale(1, time="10:00:01"),
    ]
    lines += [make_line(timestamp=None), make_line(lote_id=3)]
    assert answer(audits.batch_arrival_audit, "", lines, lotes=uploads) == {
        (1, "ok", True, 5, 1, 1, 1),
        (2, "vacio", True, 0, 0, 0, 0),
        (3, "sin_registro", False, 1, 0, 0, 0),
    }


def test_half_cent_is_rounded_in_mean_and_preserved_in_median(answer):
    lines = [make_sale(0, 0.5), make_sale(0, 0.5), make_sale(0, 1.01, ticket_id=2)]
    assert answer(stores.store_ticket_metrics, "", lines) == {
        ("TIENDA_01", 2, 1.01, 1.005, 1.5)
    }


def test_peak_hour_counts_tickets_and_breaks_ties_by_earliest_hour(answer):
    lines = [make_sale(0, time="18:00:00")] * 3 + [
        make_sale(7, time="09:59:59"),
        make_sale(6),
    ]
    columns = "dia_semana hora_punta tickets_punta tickets"
    assert answer(stores.store_peak_hours, columns, lines) == {
        (1, 9, 1, 2),
        (7, 10, 1, 1),
    }


def test_rolling_seven_day_revenue_excludes_same_day_of_previous_week(answer):
    columns = "ingresos ingresos_7d acumulado ingresos_semana_anterior"
    assert answer(
        stores.daily_store_trend,
        columns,
        [make_sale(0), make_sale(6, 2.0), make_sale(7, 4.0)],
    ) == {
        (1.0, 1.0, 1.0, None),
        (2.0, 3.0, 3.0, None),
        (4.0, 6.0, 7.0, 1.0),
    }


def test_rank_change_requires_consecutive_weeks(answer):
    store_sales = [
        (0, "A", 1.0),
        (6, "B", 1.0),
        (7, "A", 1.0),
        (7, "B", 2.0),
        (21, "A", 1.0),
    ]
    lines = [
        make_sale(offset, price, tienda_id=store)
        for offset, store, price in store_sales
    ]
    assert answer(
        stores.weekly_store_rank_moves, "semana tienda_id puesto subida", lines
    ) == {
        (date_at_offset(0), "A", 1, None),
        (date_at_offset(0), "B", 1, None),
        (date_at_offset(7), "A", 2, -1),
        (date_at_offset(7), "B", 1, 0),
        (date_at_offset(21), "A", 1, None),
    }


def test_inactive_period_requires_three_trading_days(answer):
    lines = [make_sale(offset, tienda_id="A") for offset in (0, 1, 2, 3, 4, 5, 9)]
    lines += [make_sale(offset, tienda_id="B") for offset in (0, 3)]
    assert answer(stores.store_silent_periods, "", lines) == {
        ("B", date_at_offset(4), date_at_offset(9), 3, True)
    }


def test_exactly_five_deviations_is_not_anomaly(answer):
    revenues = (5.0, 9.0, 10.0, 10.0, 10.0, 11.0, 15.01)
    lines = [make_sale(7 * week, revenue) for week, revenue in enumerate(revenues)]
    actual = answer(stores.store_day_anomalies, "ingresos mediana desviacion", lines)
    assert actual == {(15.01, 10.0, 1.0)}


def test_abc_class_upper_bounds_are_inclusive(answer):
    lines = [
        make_sale(0, price, producto=name)
        for name, price in zip("abcd", (80.0, 15.0, 5.0, 0.0))
    ]
    actual = answer(
        products.product_abc_classes, "producto cuota_acumulada clase", lines
    )
    assert actual == {("a", 0.8, "A"), ("b", 0.95, "B"), ("c", 1.0, "C")}


def test_price_period_spans_sales_gaps_and_ties(answer):
    lines = [make_sale(0), make_sale(5), make_sale(5, 2.0), make_sale(6, 2.0)]
    assert answer(prices.product_price_history, "", lines) == {
        ("Vino", date_at_offset(0), date_at_offset(5), 2, 1.0, None),
        ("Vino", date_at_offset(6), date_at_offset(6), 1, 2.0, 1.0),
    }


def test_elasticity_accepts_minimum_of_fourteen_days_and_five_percent_price_range(
    answer,
):
    lines = []
    for offset, (price, units) in enumerate([(1.0, 2), (1.05, 1)] * 7):
        lines.append(make_sale(offset, price, cantidad=units))
        lines.append(
            make_sale(offset, min(price, 1.04), cantidad=4 - units, producto="Zumo")
        )
    [(product, *fit)] = answer(prices.price_elasticity, "", lines)
    slope = math.log(0.5) / math.log(1.05)
    assert (product, fit) == ("Vino", pytest.approx([14, slope, math.log(0.5)]))


def test_product_with_successful_call_is_not_pending_after_later_failure(answer):
    calls = [
        make_model_call(1),
        make_model_call(2, estado_http=500),
        make_model_call(3, producto="Zumo", cuerpo=make_response_body(None)),
    ]
    lines = [make_line(producto=name) for name in ("Vino", "Zumo", "Pan")]
    columns = "producto intentos"
    actual = answer(
        reviews.pending_review_calls, columns, lines, respuestas_modelo=calls
    )
    assert actual == {("Zumo", 1), ("Pan", 0)}


def test_responses_with_empty_text_or_duplicate_json_key_are_successful(answer):
    calls = [
        make_model_call(
            1,
            cuerpo=make_response_body(
                "", usage={"prompt_tokens": 3, "completion_tokens": "4"}
            ),
        ),
        make_model_call(
            2, cuerpo='{"id": 1, "id": 2, ' + make_response_body("Muy rico")[1:]
        ),
        make_model_call(3, estado_http=None),
        make_model_call(4, cuerpo=make_response_body("Muy rico")[:-1]),
    ]
    actual = answer(reviews.model_call_report, "", respuestas_modelo=calls)
    assert actual == {(MONDAY, "nube", 4, 2, 1, 1, 3, 0)}


def test_fifteen_word_review_is_within_length_limit(answer):
    texts = ["sí " * 15, "sí " * 16, " \t", None]
    review_rows = [
        make_review(review_id, review_cliente=text)
        for review_id, text in enumerate(texts)
    ]
    actual = answer(reviews.review_length_audit, "", bronze_resenas=review_rows * 2)
    assert actual == {("Encuesta", 4, 2, 1, 16, 7.75)}


def test_complaint_term_requires_three_reviews(answer):
    texts = ["ÁCIDO caro caro", "ácido, caro", "ácido acido", "ácido"]
    review_rows = [
        make_review(n, review_cliente=text, es_positivo=n == 3)
        for n, text in enumerate(texts)
    ]
    actual = answer(reviews.complaint_terms, "", bronze_resenas=review_rows * 2)
    assert actual == {("Bebidas", 1, "ácido", 3, 1, 2.0)}


def test_review_join_does_not_duplicate_sales(answer):
    review_rows = [
        make_review(1),
        make_review(1),
        make_review(2, es_positivo=False, fuente="AI_Generated"),
    ]
    review_rows += [
        make_review(3, es_positivo=None),
        make_review(4, producto=None, es_positivo=None),
    ]
    assert answer(
        reviews.product_sales_and_reviews,
        "",
        [make_line()] * 2,
        bronze_resenas=review_rows,
    ) == {
        ("Vino", "Bebidas", 2, 2.0, 3, 1, 0.5),
        (None, "Bebidas", 0, 0.0, 1, 0, None),
    }


def test_sales_windows_around_review_include_start_and_exclude_end(answer):
    sale_times = [
        (offset, time) for offset in (-7, 0, 7) for time in ("09:59:59", "10:00:00")
    ]
    lines = [
        make_sale(offset, time=time, cantidad=2**n)
        for n, (offset, time) in enumerate(sale_times)
    ]
    columns = "unidades_antes unidades_despues"
    actual = answer(
        reviews.sales_around_reviews, columns, lines, bronze_resenas=[make_review(1)]
    )
    assert actual == {(2 + 4, 8 + 16)}
