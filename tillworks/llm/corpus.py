"""Corpus readers, word tokenization and sampling for model training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract_all

from tillworks.functions.columns import ColumnOrName
from tillworks.functions.draws import uniform_fraction

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plain-text documents with their declared language and source."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.read.schema(schema).parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages."""
    schema = "page_id long, url string, html string"
    return spark.read.schema(schema).parquet(f"{data_dir}/pages.parquet")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def in_sample(key: ColumnOrName, sample_size: int, total_rows: Column | int) -> Column:
    """Build a predicate that deterministically samples about `sample_size` rows by key."""
    return uniform_fraction(lit("training sample"), key) * total_rows < sample_size
