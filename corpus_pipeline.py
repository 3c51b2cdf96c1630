"""Pipeline that turns raw documents into token IDs for language model training.

Each stage takes the previous stage's output and fits any model it needs on that data. All stages
but the last return the `documents` schema and drop extra columns. Empty input produces empty
output. Each stage's result is materialized as Parquet under `spark.checkpoint.dir`.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import language, mixing, quality
from tillworks.llm.corpus import DOCUMENT_COLUMNS, read_documents
from tillworks.llm.jaccard_join import drop_near_duplicates
from tillworks.llm.pieces import load_vocabulary
from tillworks.llm.segmentation import sample_segmentations
from tillworks.scratch import materialize_as_parquet


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the `lang` labels, then keep and relabel confidently classified documents.

    Drops documents whose text is null or has no letters. A null `lang` gets the predicted language.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs, load_vocabulary())
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are likely high quality, dropping null, short and repetitive texts."""
    return quality.filter_by_quality(docs.select(*DOCUMENT_COLUMNS))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest ID per near-duplicate cluster.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, rebalancing across sources, languages and topics.

    Null counts as its own source, language or topic.
    """
    enriched_df = mixing.add_token_counts_and_topics(docs.select(*DOCUMENT_COLUMNS))
    sampled_df = mixing.sample_mixture(enriched_df, mixing.fit_mixture(enriched_df))
    return sampled_df.filter("selected").select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two tokenizations per document and return one row for each.

    Null and empty texts produce a single row with no token IDs.
    """
    return sample_segmentations(docs, load_vocabulary())


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
