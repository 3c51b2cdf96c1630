"""Ready-made queries over a folder with `documents.parquet` and `pages.parquet`.

The SQL constants state, for DuckDB, the columns of a query that do not depend on a model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    size,
    sort_array,
)

from tillworks.llm import extraction, language, licences, mixing, quality
from tillworks.llm.corpus import read_documents, read_pages
from tillworks.llm.jaccard_join import JoinSettings, similarity_join
from tillworks.llm.pieces import load_vocabulary
from tillworks.llm.segmentation import sample_segmentations
from tillworks.llm.token_counts import count_tokens
from tillworks.scratch import materialize_as_parquet

CONTEXT_TOKENS = 4096
TRAINING_PAGES = 400

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) WHERE a <> b GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 90 * (x.n_shingles + y.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXT_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), phrases AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (
        SELECT * FROM phrases WHERE phrase IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    ), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

LICENCE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), found AS (
    SELECT doc_id, place,
        concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS three,
        CASE WHEN three = 'cc by nc' THEN 'cc-by-nc'
            WHEN three = 'under the mit' AND lead(word, 3) OVER own = 'license' THEN 'mit'
            WHEN three = 'apache license version' AND lead(word, 3) OVER own = '2' THEN 'apache-2'
        END AS label
    FROM placed WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of near-duplicates (three-word shingle Jaccard similarity >= 0.9)."""
    return similarity_join(
        read_documents(spark, data_dir), JoinSettings(width=3, threshold=0.9)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, with a fifth of them held out of training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter("NOT held_out"), load_vocabulary())
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of all tokens, smoothing the source, language and topic distributions."""
    enriched = mixing.add_token_counts_and_topics(read_documents(spark, data_dir))
    docs = materialize_as_parquet(
        enriched.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return mixing.sample_mixture(docs, mixing.fit_mixture(docs))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by weak supervision and flag whether to keep it."""
    return quality.score_quality(read_documents(spark, data_dir))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document in two different ways, and check that both round-trip."""
    return sample_segmentations(read_documents(spark, data_dir), load_vocabulary())


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in every document, and flag documents that exceed the context window."""
    counts = count_tokens(read_documents(spark, data_dir), load_vocabulary())
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text with a model trained on a sample labelled from its markup."""
    pages = read_pages(spark, data_dir)
    labelled = extraction.label_by_markup(
        extraction.sample_pages(pages, TRAINING_PAGES)
    )
    return extraction.extract_main_text(pages, extraction.fit_content_model(labelled))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences it names or quotes, along with the matching spans."""

    def concat_labels(spans: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(spans["label"])))

    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["kind"] == licences.BASE)
    return licences.scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans["start"]).alias("first_word"),
        array_max(base_spans["start"]).alias("last_word"),
        concat_labels(base_spans).alias("base_labels"),
        concat_labels(spans).alias("labels"),
        coalesce(array_max(spans["coverage"]), lit(0.0)).alias("score"),
        spans,
    )
