"""Small raw tables of edge cases: ties, nulls, boundary values and near-identical spellings.

All data is synthetic, including the malformed texts and model responses.
"""

import random
import unicodedata
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import (
    make_model_call,
    make_line,
    make_response_body,
    make_review,
    write_raw_tables,
)

FRESH = "Alimentación Fresca"
CATALOG = [
    ("Leche", FRESH),
    ("Pan", FRESH),
    ("Plátanos", FRESH),
    ("Vino", "Bebidas"),
    ("Zumo", "Bebidas"),
    ("Arroz", "Despensa"),
    ("Sal", "Despensa"),
    ("Lejía", "Limpieza"),
]
# U+FF5E sorts before an emoji by code point, but after it in UTF-16.
EDGE_CASE_PRODUCTS = [
    None,
    "",
    "leche",
    "Pan ",
    "100% 'zumo' {x} %s",
    "～",
    "🍷",
    "x" * 1200,
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    unicodedata.normalize("NFD", FRESH),
    "bebidas",
    "Despensa",
]
STORES = ["TIENDA_01", "TIENDA_01", "TIENDA_02", "TIENDA_11", "TIENDA_100"]
EDGE_CASE_STORES = [
    None,
    "",
    "tienda_01",
    "TIENDA_01 ",
    "TIENDA_01\n",
    "TIENDA_1",
    "TIENDA_٠١",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-03-04T10:00:00",
    "2024-03-04",
    "2024-3-4 10:00:00",
    "2024-03-04 24:00:00",
    "2024-03-04 10:00:60",
    "2024-03-04 10:00:00\n",
    " 2024-03-04 10:00:00",
    "2024-03-04 10:00:00.5",
    "0000-01-01 00:00:00",
    "2024-03-31 02:30:00",
    "2024-03-31 01:30:00",
    "2024-02-29 23:59:59",
    "2000-01-01 00:00:00",
    "1969-12-31 23:59:59",
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "9999-12-31 23:59:59",
]
REVIEW_TEXTS = [
    None,
    "",
    " \t\u00a0\n",
    "\u2003Malo, MALO\u00a0y caro\r\n",
    "pésimo envase",
    "pe\u0301simo sabor 👎",
    "pesimo",
    "Muy rico",
    "uno " * 15,
    "dos\t" * 16,
]
RESPONSE_BODIES = [
    None,
    "",
    "<html>error</html>",
    "null",
    '{"choices": []}',
    '{"choices": [{"message": {"content": "cortad',
    '{"choices": [{"message": {"content": "primera"}}, 7]}',
    '{"choices": {"message": {"content": "sin lista"}}}',
    "{'choices': [{'message': {'content': 'comillas'}}]}",
    make_response_body("con cola") + " x",
    make_response_body("dos") + "," + make_response_body("valores"),
    make_response_body("cierre") + ',"x"]',
    " " + make_response_body("con margen") + "\n",
    make_response_body(None),
    make_response_body(12),
    make_response_body({"text": "anidado"}),
    make_response_body("", usage={"prompt_tokens": 3}),
    make_response_body(
        '\u00a0 "Muy  rico" 👍\n', usage={"prompt_tokens": 50, "completion_tokens": 7}
    ),
    make_response_body("12", usage={"prompt_tokens": "9", "completion_tokens": 2.0}),
    make_response_body("null", usage=None),
]
START = datetime(2024, 2, 5)


def write_awkward_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    history = _generate_sales_lines(rng, tickets=700, batches=range(1, 9))
    first_batch = [row for row in history if row["lote_id"] == 1][:12]
    for batch_id, extra_rows in [
        (20, []),
        (21, []),
        (22, first_batch[:1]),
        (-5, []),
        (2**40, []),
    ]:
        history += [row | {"lote_id": batch_id} for row in first_batch + extra_rows]
    history += [
        make_line(
            tienda_id="TIENDA_90",
            precio_unitario=None,
            cantidad=None,
            categoria="Sin precio",
        ),
        make_line(tienda_id="TIENDA_91", categoria="Bebidas", precio_unitario=5.0),
        make_line(tienda_id="TIENDA_91", categoria="Despensa", precio_unitario=5.0),
        make_line(lote_id=30, producto=None, categoria="a"),
        make_line(lote_id=31, producto="a", categoria=None),
        make_line(lote_id=32, producto="", categoria="a"),
    ]
    # Shuffle so that the lines of one receipt land in different streaming micro-batches.
    rng.shuffle(history)
    incoming = _generate_sales_lines(rng, tickets=40, batches=[8, 9, 10]) + history[:5]
    incoming.append(make_line(tienda_id="TIENDA_92", lote_id=30))
    return write_raw_tables(
        folder,
        bronze_ventas=history,
        ventas_entrantes=incoming,
        catalogo=[*CATALOG, ("Nunca vendido", "Bazar")],
        promociones=_generate_promotions(random.Random(seed)),
        lotes=_generate_uploads(rng),
        bronze_resenas=_generate_reviews(rng),
        respuestas_modelo=_generate_model_calls(rng),
    )


def _maybe_edge_case(rng: random.Random, default, edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from a coarse grid, so many are exactly an hour, day or week apart."""
    days = rng.randrange(63)
    hours = rng.randrange(9, 13)
    seconds = rng.randrange(2)
    return START + timedelta(days=days, hours=hours, seconds=seconds)


def _random_product(rng: random.Random) -> dict:
    product, category = rng.choice(CATALOG)
    return {
        "producto": _maybe_edge_case(rng, product, EDGE_CASE_PRODUCTS),
        "categoria": _maybe_edge_case(rng, category, EDGE_CASE_CATEGORIES),
    }


def _generate_sales_lines(rng: random.Random, tickets: int, batches) -> list[dict]:
    lines = []
    for _ in range(tickets):
        receipt = {
            "ticket_id": _maybe_edge_case(rng, rng.randrange(1, 400), [None, 0, -1]),
            "timestamp": _maybe_edge_case(
                rng, str(_random_timestamp(rng)), EDGE_CASE_TIMESTAMPS
            ),
            "tienda_id": _maybe_edge_case(rng, rng.choice(STORES), EDGE_CASE_STORES),
        }
        for _ in range(rng.randint(1, 5)):
            price = rng.choice([1.0, 1.01, 1.05, 0.29])
            row = make_line(
                **receipt,
                **_random_product(rng),
                precio_unitario=_maybe_edge_case(
                    rng, price, [None, 0.0, -2.5, 3.03, 0.33, 99999.99]
                ),
                cantidad=_maybe_edge_case(
                    rng, rng.randint(1, 3), [None, 0, -2, 100_000]
                ),
                lote_id=rng.choice(batches),
            )
            lines += [row] * _maybe_edge_case(rng, 1, [2, 3])
    return lines


def _generate_uploads(rng: random.Random) -> list[tuple]:
    paths_by_batch = {
        1: "bronze/a.parquet",
        2: "bronze/a.parquet",
        3: "bronze/reenvios/b.parquet",
        4: "bronze/Reenvios/c.parquet",
        5: "bronze/d.PARQUET",
        6: "bronze/e.parquet",
        40: "bronze/f.parquet",
        41: "bronze/notas.txt",
    }
    return [
        (batch_id, path, _random_timestamp(rng))
        for batch_id, path in paths_by_batch.items()
    ]


def _generate_promotions(rng: random.Random) -> list[tuple]:
    promotions = [("Nunca vendido", date(1999, 1, 1), date(2099, 12, 31), 10)]
    for _ in range(60):
        start_date = _random_timestamp(rng).date()
        end_date = _maybe_edge_case(
            rng, start_date + timedelta(rng.randrange(-1, 7)), [None]
        )
        discount = _maybe_edge_case(rng, rng.choice([10, 20, 30]), [0, None])
        product = _random_product(rng)["producto"]
        promotions.append(
            (product, _maybe_edge_case(rng, start_date, [None]), end_date, discount)
        )
    return [
        (promotion_id, *row)
        for promotion_id, row in enumerate(promotions + promotions[:9])
    ]


def _generate_reviews(rng: random.Random) -> list[dict]:
    reviews = [
        make_review(
            review_id,
            **_random_product(rng),
            fecha_review=_maybe_edge_case(
                rng, str(_random_timestamp(rng)), EDGE_CASE_TIMESTAMPS
            ),
            review_cliente=rng.choice(REVIEW_TEXTS),
            fuente=rng.choice(["AI_Generated", "ai_generated", "Encuesta", None]),
            es_positivo=rng.choice([True, False, None]),
        )
        for review_id in range(400)
    ]
    return reviews + rng.choices(reviews, k=200)


def _generate_model_calls(rng: random.Random) -> list[dict]:
    edge_case_times = [
        datetime(2024, 3, 31, 2, 30, 0, 999_999),
        datetime(2024, 4, 7, 12),
    ]
    return [
        make_model_call(
            call_id,
            **_random_product(rng),
            respondido_en=_maybe_edge_case(
                rng, _random_timestamp(rng), edge_case_times
            ),
            motor=rng.choice(["nube", "local"]),
            estado_http=_maybe_edge_case(rng, 200, [None, 201, 500]),
            cuerpo=RESPONSE_BODIES[call_id % len(RESPONSE_BODIES)],
        )
        for call_id in range(200)
    ]
