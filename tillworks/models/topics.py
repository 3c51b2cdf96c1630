"""Topic modelling of customer reviews with probabilistic latent semantic analysis (PLSA).

Each expectation-maximisation (EM) iteration scans all reviews. Words are hashed into a fixed number
of buckets, which bounds the model size without truncating the vocabulary.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    count,
    explode,
    grouping,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillworks.functions.text import fold, extract_letter_sequences
from tillworks.operators.reviews import deduplicate_reviews
from tillworks.schemas import DOUBLE, INT, LONG, PRODUCT_KEY, STRING, schema
from tillworks.scratch import materialize
from tillworks.sources.tables import create_empty_df
from tillworks.workers import enable_pickle_by_value

TOPIC_WEIGHTS = schema(
    nivel=STRING,
    producto=STRING,
    categoria=STRING,
    tema=INT,
    terminos=STRING,
    resenas=LONG,
    peso=DOUBLE,
)

# Spanish linking verbs, which carry no topic information but are not in Spark's stop word list.
_LINKING_VERBS = (
    "parece parecen pareció parecido queda quedan quedó quedado resulta resultan resultó "
    "sale salen salió salido sido siendo sigue siguen"
).split()

_NUM_HASH_BUCKETS = 2**20
_INFERENCE_STEPS = 10
# Pseudocounts, in words, that smooth the document-topic and topic-word distributions.
_TOPIC_PRIOR = 1.0
_WORD_PRIOR = 0.1


@dataclass(frozen=True)
class TopicModel:
    """Sorted hash buckets in use (`slots`) and a bucket-by-topic probability matrix (`chances`)."""

    slots: np.ndarray
    chances: np.ndarray

    def infer(self, reviews: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return topic weights per review, and the row index and responsibilities of each word."""
        lengths = np.diff(reviews.offsets.to_numpy())
        rows = np.searchsorted(self.slots, reviews.flatten().to_numpy())
        word_probs = self.chances[rows]
        weights = np.ones((len(lengths), word_probs.shape[1]))
        for _ in range(_INFERENCE_STEPS):
            responsibilities = word_probs * np.repeat(weights, lengths, axis=0)
            responsibilities /= responsibilities.sum(axis=1, keepdims=True)
            weights = (
                np.add.reduceat(responsibilities, np.cumsum(lengths) - lengths)
                + _TOPIC_PRIOR
            )
        return weights / weights.sum(axis=1, keepdims=True), rows, responsibilities


def review_topics(
    reviews: DataFrame,
    topics: int = 8,
    terms: int = 6,
    iterations: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return each topic's mean weight (`peso`) per product and per category, labelled by `nivel`.

    `terminos` lists a topic's most distinctive words, without accents. Reviews with only stop words
    are excluded.
    """
    documents = materialize(tokenize_reviews(reviews))
    if documents.isEmpty():
        return create_empty_df(reviews.sparkSession, TOPIC_WEIGHTS)
    model = fit_topic_model(documents, topics, iterations, seed)

    @arrow_udf("array<double>")
    def infer_topic_weights(buckets: pa.Array) -> pa.Array:
        return pa.array(list(model.infer(buckets)[0]))

    labels = _label_topics(model, documents, terms)
    document_weights = documents.select(
        *PRODUCT_KEY, infer_topic_weights("slots").alias("weights")
    )
    group_weights = document_weights.groupingSets(
        [PRODUCT_KEY, ["categoria"]], *PRODUCT_KEY
    ).agg(
        when(grouping("producto") == 0, "producto")
        .otherwise("categoria")
        .alias("nivel"),
        count("*").alias("resenas"),
        array(*(avg(col("weights")[topic]) for topic in range(topics))).alias(
            "weights"
        ),
    )
    return (
        group_weights.select("*", posexplode("weights").alias("tema", "peso"))
        .withColumn("terminos", lit(labels)[col("tema")])
        .select(*TOPIC_WEIGHTS.names)
    )


def fit_topic_model(
    documents: DataFrame, topics: int, iterations: int, seed: int = 0
) -> TopicModel:
    """Fit a topic model on the full, materialised output of `tokenize_reviews`."""
    enable_pickle_by_value()
    distinct_buckets = (
        documents.select(explode("slots").alias("slot")).distinct().toArrow()
    )
    buckets = np.sort(distinct_buckets["slot"].to_numpy())
    counts = np.random.default_rng(seed).exponential(size=(len(buckets), topics))
    for _ in range(iterations):
        counts = _expected_counts(
            documents, TopicModel(buckets, counts / counts.sum(axis=0))
        )
    return TopicModel(buckets, counts / counts.sum(axis=0))


def _expected_counts(documents: DataFrame, model: TopicModel) -> np.ndarray:
    """Compute expected bucket-topic counts (the E-step), collecting at most one row per bucket."""
    topic_cols = [f"theme_{topic}" for topic in range(model.chances.shape[1])]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, rows, responsibilities = model.infer(batch["slots"])
            unique_rows, inverse = np.unique(rows, return_inverse=True)
            sums = [np.bincount(inverse, weights) for weights in responsibilities.T]
            yield pa.record_batch([unique_rows, *sums], ["row", *topic_cols])

    counts_schema = schema(row=LONG, **dict.fromkeys(topic_cols, DOUBLE))
    partial_counts = documents.select("slots").mapInArrow(
        compute_partial_counts, counts_schema
    )
    rows, *sums = map(
        np.asarray, partial_counts.groupBy("row").sum(*topic_cols).toArrow().columns
    )
    return np.column_stack(sums)[np.argsort(rows)] + _WORD_PRIOR


def _label_topics(model: TopicModel, documents: DataFrame, terms: int) -> list[str]:
    """Label each topic with the most frequent word in each of its most distinctive buckets."""
    word_probs = model.chances
    term_scores = word_probs * np.log(
        word_probs / word_probs.mean(axis=1, keepdims=True)
    )
    top_buckets = model.slots[np.argsort(-term_scores, axis=0)[:terms].T]
    words = documents.select(explode("words").alias("word")).withColumn(
        "slot", _hash_bucket("word")
    )
    is_top_bucket = col("slot").isin(top_buckets.ravel().tolist())
    counts = words.filter(is_top_bucket).groupBy("slot", "word").count()
    word_by_bucket = dict(
        counts.groupBy("slot").agg(max_by("word", struct("count", "word"))).collect()
    )
    return [
        ", ".join(word_by_bucket[bucket] for bucket in buckets)
        for buckets in top_buckets.tolist()
    ]


def _hash_bucket(word: Column | str) -> Column:
    return pmod(xxhash64(word), lit(_NUM_HASH_BUCKETS))


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """Return each distinct review's `words`, without stop words, and their hash buckets (`slots`).

    Words are deduplicated per review so that a few very long reviews cannot dominate the topics.
    """
    stop_words = [
        unicodedata.normalize("NFD", word).encode("ascii", "ignore").decode()
        for word in StopWordsRemover.loadDefaultStopWords("spanish") + _LINKING_VERBS
    ]
    remover = StopWordsRemover(
        inputCol="all_words",
        outputCol="words",
        stopWords=stop_words,
        caseSensitive=True,
    )
    tokenized = (
        deduplicate_reviews(
            reviews.dropna(subset="review_cliente"), *PRODUCT_KEY, "review_cliente"
        )
        .withColumn("text", fold("review_cliente"))
        .withColumn("all_words", extract_letter_sequences("text"))
    )
    return (
        remover.transform(tokenized)
        .filter(size("words") > 0)
        .select(*PRODUCT_KEY, array_distinct("words").alias("words"))
        .withColumn("slots", transform("words", _hash_bucket))
    )
