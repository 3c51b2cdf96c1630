"""Tests for language model calls. All API keys, prompts and responses are synthetic."""

import json
import time
import urllib.error
import uuid
from functools import partial

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    row_multiset,
    make_df,
    make_line,
    make_response_body,
    rows,
    write_raw_tables,
)
from tillworks.jobs.reviews import (
    STORE_REVIEWS,
    fill_missing_reviews,
    review_store_best_sellers,
)
from tillworks.operators.enrichment import complete_prompts
from tillworks.plans.reviews import generate_live_model_reviews
from tillworks.schemas import STRING, schema
from tillworks.sources import chat

API_KEY = "not-a-real-key"
URL = "https://model.invalid/v1"
PROMPTS_SCHEMA = schema(prompt=STRING)


def test_api_key_selects_hosted_model():
    hosted = chat.client_from_environment({chat.API_KEY_VARIABLE: API_KEY})
    local = chat.client_from_environment({chat.API_KEY_VARIABLE: ""})
    custom = chat.client_from_environment(
        {chat.URL_VARIABLE: URL, chat.MODEL_VARIABLE: "small"}
    )
    assert (hosted.base_url, hosted.model) == chat.HOSTED_MODEL
    assert (local.base_url, local.model) == chat.LOCAL_MODEL
    assert (custom.base_url, custom.model) == (URL, "small")
    assert API_KEY not in repr(hosted)


def test_hosted_api_key_is_not_used_for_custom_endpoint():
    env = {chat.API_KEY_VARIABLE: API_KEY, chat.URL_VARIABLE: URL}
    assert chat.client_from_environment(env).api_key is None
    assert (
        chat.client_from_environment(env | {chat.URL_KEY_VARIABLE: "own"}).api_key
        == "own"
    )


def test_cluster_requires_explicit_endpoint():
    with pytest.raises(RuntimeError, match=chat.URL_VARIABLE):
        chat.client_from_environment({}, on_cluster=True)


def test_cluster_without_endpoint_reports_error_per_row(
    spark, tmp_path, caplog, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
    for env_var in (chat.URL_VARIABLE, chat.API_KEY_VARIABLE):
        monkeypatch.setitem(spark.sparkContext.environment, env_var, "")
    input_dir = write_raw_tables(
        tmp_path, bronze_ventas=[make_line(), make_line(producto="Zumo")]
    )
    expected_error = (
        "no model is configured: set REVIEW_MODEL_URL or GROQ_API_KEY on the executors"
    )
    assert row_multiset(
        generate_live_model_reviews(spark, input_dir),
        "producto",
        "review_cliente",
        "error",
    ) == row_multiset([("Vino", None, expected_error), ("Zumo", None, expected_error)])
    assert expected_error in caplog.text


def test_prompt_is_sent_as_single_user_message():
    sent_requests = []

    def send(request, timeout):
        sent_requests.append((request, timeout))
        return make_response_body(" Muy rico ").encode()

    assert (
        chat.HttpChatClient(URL, "small", API_KEY, send).complete("¿Qué tal?", 5)
        == " Muy rico "
    )
    [(request, timeout)] = sent_requests
    assert (request.full_url, timeout) == (f"{URL}/chat/completions", 5)
    assert request.get_header("Authorization") == f"Bearer {API_KEY}"
    assert json.loads(request.data) == {
        "model": "small",
        "messages": [{"role": "user", "content": "¿Qué tal?"}],
    }


@pytest.mark.parametrize(
    ("outcome", "message"),
    [
        (
            urllib.error.HTTPError(URL, 401, f"bad key {API_KEY}", None, None),
            "HTTP status 401",
        ),
        (
            urllib.error.URLError(ConnectionRefusedError()),
            "no reply (ConnectionRefusedError)",
        ),
        (TimeoutError(API_KEY), "no reply (TimeoutError)"),
        (f"<html>{API_KEY}</html>", "the reply holds no text"),
        ('{"choices": []}', "the reply holds no text"),
        (make_response_body(None), "the reply holds no text"),
    ],
)
def test_error_messages_do_not_leak_api_key(outcome, message):
    def send(request, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome.encode()

    with pytest.raises(chat.ModelError) as exc_info:
        chat.HttpChatClient(URL, "small", API_KEY, send).complete("hola", 5)
    assert str(exc_info.value) == message


def test_each_prompt_is_sent_once_with_bounded_concurrency(spark, tmp_path):
    class RecordingClient:
        def complete(self, prompt, timeout):
            start_time = time.time()
            time.sleep(0.02)
            record = {
                "prompt": prompt,
                "timeout": timeout,
                "from": start_time,
                "to": time.time(),
            }
            (tmp_path / uuid.uuid4().hex).write_text(json.dumps(record))
            return prompt.upper()

    texts = [f"prompt {i:02d}" for i in range(24)]
    prompts = make_df(spark, [(text,) for text in texts], PROMPTS_SCHEMA).repartition(8)
    completions = complete_prompts(prompts, RecordingClient, parallelism=2, timeout=7)
    for _ in range(2):
        assert row_multiset(completions) == row_multiset(
            [(text, text.upper(), None) for text in texts]
        )

    calls = [json.loads(path.read_text()) for path in tmp_path.iterdir()]
    assert sorted(call["prompt"] for call in calls) == texts
    assert {call["timeout"] for call in calls} == {7}
    for call in calls:
        assert sum(other["from"] <= call["from"] < other["to"] for other in calls) <= 2


def test_calls_per_task_are_bounded(spark):
    class InstanceIdClient:
        def __init__(self):
            self.name = uuid.uuid4().hex

        def complete(self, prompt, timeout):
            return self.name

    prompts = make_df(spark, [("the same prompt",)] * 120, PROMPTS_SCHEMA)
    calls_by_client = row_multiset(
        complete_prompts(prompts, InstanceIdClient, parallelism=2, calls_per_task=20),
        "completion",
    )
    assert calls_by_client.total() == 120 and max(calls_by_client.values()) <= 30


@pytest.mark.parametrize("text", ["Muy rico", None])
def test_live_query_uses_injected_client_and_logs_when_all_calls_fail(
    spark, tmp_path, caplog, text
):
    body = make_response_body(text).encode()
    client_factory = partial(
        chat.HttpChatClient, URL, "small", send=lambda request, timeout: body
    )
    input_dir = write_raw_tables(tmp_path, bronze_ventas=[make_line()])
    assert rows(
        generate_live_model_reviews(spark, input_dir, client_factory), "review_cliente"
    ) == [(text,)]
    assert ("Every model call failed" in caplog.text) == (text is None)


def test_failures_are_isolated_per_row(spark):
    class FaultyClient:
        def complete(self, prompt, timeout):
            if prompt == "crash":
                raise ValueError(f"invalid header Bearer {API_KEY}")
            return {"fine": "vale", "half a pair": "rico \ud83d"}[prompt]

    prompts = make_df(spark, [("fine",), ("crash",), ("half a pair",)], PROMPTS_SCHEMA)
    assert row_multiset(
        complete_prompts(prompts, FaultyClient, parallelism=1)
    ) == row_multiset(
        [
            ("fine", "vale", None),
            ("crash", None, "ValueError"),
            ("half a pair", "rico ?", None),
        ]
    )


def test_stores_share_one_call_per_best_seller(spark, root):
    def send(request, timeout):
        if b"Zumo" in request.data:
            raise TimeoutError
        return json.dumps(
            {"choices": [{"message": {"content": f" {uuid.uuid4()} "}}]}
        ).encode()

    client_factory = partial(chat.HttpChatClient, URL, "small", send=send)
    model = partial(complete_prompts, client_factory=client_factory, parallelism=2)
    lines = [
        make_line(),
        make_line(tienda_id="TIENDA_02"),
        make_line(tienda_id="TIENDA_02", producto="Zumo"),
    ]
    outcomes = review_store_best_sellers(make_df(spark, lines), root, model)

    assert row_multiset(outcomes, "producto", "error") == {
        ("Vino", None): 2,
        ("Zumo", "no reply (TimeoutError)"): 1,
    }
    reviews_by_store = dict(
        rows(STORE_REVIEWS.read(spark, root), "tienda_id", "review_cliente")
    )
    assert (
        reviews_by_store["TIENDA_01"]
        == reviews_by_store["TIENDA_02"]
        == reviews_by_store["TIENDA_02"].strip()
    )


def test_restarted_review_run_skips_persisted_calls(spark, root):
    products = [f"producto {i:02d}" for i in range(30)]
    sales = make_df(spark, [make_line(producto=product) for product in products])
    requested_products = []

    def model(prompts, call_budget=float("inf")):
        if len(requested_products) >= call_budget:
            raise RuntimeError("out of credit")
        requested_products.extend(product for (product,) in rows(prompts, "producto"))
        return prompts.withColumns({"completion": lit("Muy rico"), "error": lit(None)})

    with pytest.raises(RuntimeError, match="out of credit"):
        fill_missing_reviews(
            sales, root, partial(model, call_budget=1), calls_per_save=10
        )
    assert 0 < len(requested_products) < len(products)
    assert fill_missing_reviews(sales, root, model, calls_per_save=10).count() == len(
        products
    )
    assert sorted(requested_products) == products
