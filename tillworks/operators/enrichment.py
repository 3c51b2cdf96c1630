"""LLM-generated reviews: prompts, model calls, review records and usage reports."""

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    when,
)

from tillworks.functions.clock import time_text
from tillworks.functions.columns import sum_or_zero
from tillworks.functions.replies import first_choice_text, parse_body, token_count
from tillworks.functions.text import strip_space
from tillworks.operators.joins import with_join_hint, join_null_safe, union_by_name
from tillworks.operators.ordering import first_per_group
from tillworks.schemas import PRODUCT_KEY, STRING, schema
from tillworks.scratch import split_into_chunks, materialize, new_scratch_path
from tillworks.sources.chat import (
    ChatClient,
    ModelError,
    NoEndpointError,
    client_from_environment,
)
from tillworks.workers import enable_pickle_by_value

# The review prompt template (with product and category placeholders), the word limit it requests,
# and the `fuente` value for generated reviews.
REVIEW_PROMPT = (
    "Actúa como un cliente de supermercado. El producto '%s' de la categoría '%s' es muy popular. "
    "Escribe una reseña breve (máximo 15 palabras) sobre por qué te gusta."
)
WORD_LIMIT = 15
MODEL_SOURCE = "AI_Generated"

# Adds `completion` and `error` to rows with a `prompt`; exactly one of the two is null.
ReviewModel = Callable[[DataFrame], DataFrame]
_CallResult = tuple[str | None, str | None]

_HTTP_OK = 200


def review_prompts(products: DataFrame, template: str = REVIEW_PROMPT) -> DataFrame:
    """Add a `prompt` column requesting a positive review of each product."""
    return products.withColumn("prompt", format_string(template, *PRODUCT_KEY))


def products_sold(sales: DataFrame) -> DataFrame:
    """Return the distinct (product, category) pairs where both values are non-null."""
    return sales.select(*PRODUCT_KEY).dropna().distinct()


def complete_prompts(
    prompts: DataFrame,
    client_factory: Callable[[], ChatClient] = client_from_environment,
    parallelism: int = 8,
    timeout: float = 30.0,
    calls_per_task: int = 1000,
) -> DataFrame:
    """Call the model once per row, setting `completion` on success or `error` on failure.

    Each of the `parallelism` tasks makes its calls sequentially, which limits concurrent requests.
    A task writes its results after about `calls_per_task` calls, so an executor failure repeats
    only those calls, and rereading the output triggers none. If no model is configured, every
    `error` describes the missing configuration.
    """
    spark = prompts.sparkSession
    if client_factory is client_from_environment:
        on_cluster = not spark.sparkContext.master.startswith("local")
        client_factory = partial(client_from_environment, on_cluster=on_cluster)

    def complete_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        call_model = _make_model_caller(client_factory, timeout)
        for batch in batches:
            results = [call_model(prompt) for prompt in batch["prompt"].to_pylist()]
            completions = pa.array([text for text, _ in results], pa.string())
            errors = pa.array([error for _, error in results], pa.string())
            yield batch.append_column("completion", completions).append_column(
                "error", errors
            )

    enable_pickle_by_value()
    output_schema = schema(prompts.schema, completion=STRING, error=STRING)
    output_path = new_scratch_path(spark)
    for chunk in split_into_chunks(prompts, parallelism * calls_per_task):
        chunk.repartition(parallelism).mapInArrow(
            complete_partition, output_schema
        ).write.parquet(output_path, "append")
    return spark.read.schema(output_schema).parquet(output_path)


def _make_model_caller(
    client_factory: Callable[[], ChatClient], timeout: float
) -> Callable[[str], _CallResult]:
    try:
        return partial(_call_model, client_factory(), timeout=timeout)
    except NoEndpointError as error:
        error_message = f"no model is configured: {error}"
        return lambda prompt: (None, error_message)


def _call_model(client: ChatClient, prompt: str, timeout: float) -> _CallResult:
    try:
        # JSON can contain unpaired surrogates, which cannot be stored as UTF-8.
        return client.complete(prompt, timeout).encode(errors="replace").decode(), None
    except ModelError as error:
        return None, str(error) or "the call failed"
    except Exception as error:
        # Omit the message: an unexpected exception may quote a request header and leak the API key.
        return None, type(error).__name__


def make_replay_model(call_log: DataFrame) -> ReviewModel:
    """Create a model that replays the latest logged response for each product."""

    def replay(prompts: DataFrame) -> DataFrame:
        prompts = materialize(prompts)
        matching_calls = join_null_safe(
            call_log, with_join_hint(prompts), PRODUCT_KEY, "left_semi"
        )
        latest = parse_call_log(_latest_calls(matching_calls)).select(
            *PRODUCT_KEY, "completion"
        )
        completions = join_null_safe(prompts, latest, PRODUCT_KEY, "left")
        error = when(isnull("completion"), "no usable reply on record")
        return materialize(completions.withColumn("error", error))

    return replay


def to_review_records(
    completions: DataFrame, written_at: Column, *leading_cols: str
) -> DataFrame:
    """Convert successful completions to the review schema, preceded by any `leading_cols`."""
    return completions.filter(isnotnull("completion")).select(
        *leading_cols,
        written_at.alias("fecha_review"),
        *PRODUCT_KEY,
        strip_space("completion").alias("review_cliente"),
        lit(MODEL_SOURCE).alias("fuente"),
    )


def parse_call_log(call_log: DataFrame) -> DataFrame:
    """Add the parsed `reply` and its `completion` (null if the call failed) to a call log.

    If the JSON has duplicate keys, the last value is used. Spark only accepts duplicates with
    `spark.sql.variant.allowDuplicateKeys`, which this function enables for the session.
    """
    call_log.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    reply = when(col("estado_http") == _HTTP_OK, parse_body("cuerpo"))
    # The explode blocks predicate pushdown, so downstream filters do not parse the body again.
    parsed = call_log.withColumn("reply", explode(array(reply)))
    return parsed.withColumn("completion", first_choice_text("reply"))


def logged_reviews(call_log: DataFrame) -> DataFrame:
    """Return one review record per successful call in the log."""
    return to_review_records(
        parse_call_log(call_log), time_text("respondido_en"), "llamada_id"
    )


def latest_logged_reviews(call_log: DataFrame) -> DataFrame:
    """Return the review record from the latest successful call for each product and category."""
    successful_calls = parse_call_log(call_log).dropna(
        subset=[*PRODUCT_KEY, "completion"]
    )
    return to_review_records(
        _latest_calls(successful_calls), time_text("respondido_en")
    )


def pending_review_calls(sales: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return sold products that have no successful call, with their failed attempt counts.

    Any past success excludes a product, so a restarted run never pays for a completion twice. Use
    `lineas` to prioritize the remaining products and `intentos` to spot repeated failures.
    """
    sales_lines = sales.select(*PRODUCT_KEY, lit(True).alias("sold"))
    calls = parse_call_log(call_log).select(*PRODUCT_KEY, "respondido_en", "completion")
    return (
        union_by_name(sales_lines, calls)
        .dropna(subset=PRODUCT_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("sold").alias("lineas"),
            count("respondido_en").alias("intentos"),
            F.max("respondido_en").alias("ultimo_intento"),
            count("completion").alias("successes"),
        )
        .filter((col("lineas") > 0) & (col("successes") == 0))
        .drop("successes")
    )


def model_call_report(call_log: DataFrame) -> DataFrame:
    """Report call counts, failures and the token usage of successful calls, per day and engine.

    Each call counts towards exactly one of `exitos`, `fallos_http` (a timeout or an error status)
    or `sin_texto` (status 200 with no completion in the body).
    """
    is_http_ok = col("estado_http").eqNullSafe(_HTTP_OK)
    has_completion = isnotnull("completion")

    def sum_tokens(usage_field: str) -> Column:
        return sum_or_zero(when(has_completion, token_count("reply", usage_field)))

    return (
        parse_call_log(call_log)
        .groupBy(col("respondido_en").cast("date").alias("fecha"), "motor")
        .agg(
            count("*").alias("llamadas"),
            count_if(has_completion).alias("exitos"),
            count_if(~is_http_ok).alias("fallos_http"),
            count_if(is_http_ok & ~has_completion).alias("sin_texto"),
            sum_tokens("prompt_tokens").alias("tokens_entrada"),
            sum_tokens("completion_tokens").alias("tokens_salida"),
        )
    )


def _latest_calls(calls: DataFrame) -> DataFrame:
    return first_per_group(
        calls, PRODUCT_KEY, [desc("respondido_en"), desc("llamada_id")]
    )
