"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterator

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tests.support import make_df, write_parquet

DOCUMENTS_SCHEMA = StructType(
    [StructField("doc_id", LongType())]
    + [StructField(name, StringType()) for name in ("text", "lang", "source")]
    + [StructField("n_chars", LongType())]
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "two words",
    "TWO\nwords ",
    "123 456 !!!",
    "  leading and   trailing  ",
    "no break spaces\x1cstay",
    "Ünï çödé ÜNÏ 漢字 🙂🙂 𝔘 é \x00",
    "a literal ▁ mark ▁▁ and <s> </s> <unk> <0x0A>",
    "line;\r\nline;\r\n\n\nline;\r\n",
]


def generate_text(
    n_words: int, seed: int = 0, syllables: str = "ka lo mi ren tu sa vel or the ni"
) -> str:
    """Generate sentences of pseudowords and English stop words, with occasional line breaks."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    stop_words = "the of and to in is".split()

    def generate_word() -> str:
        pseudoword = "".join(rng.choices(syllable_pool, k=rng.randint(2, 3)))
        return rng.choice(stop_words) if rng.random() < 0.2 else pseudoword

    separators = rng.choices([" ", ". ", ".\n"], [60, 4, 1], k=n_words)
    return "".join(generate_word() + separator for separator in separators).strip()


def document_rows(texts) -> list[tuple]:
    """Build rows from plain texts, with sequential IDs, or from `(doc_id, text, ...)` tuples."""
    partial_rows = [
        text if isinstance(text, tuple) else (n, text) for n, text in enumerate(texts)
    ]
    return [
        (*row, *("en", "web", len(row[1] or ""))[len(row) - 2 :])
        for row in partial_rows
    ]


def documents(spark, texts, *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame, with dummy `extra_columns` to test column name collisions."""
    df = make_df(spark, document_rows(texts), DOCUMENTS_SCHEMA)
    return df.withColumns({name: lit("clash") for name in extra_columns})


def write_documents(folder, texts) -> str:
    write_parquet(folder / "documents.parquet", document_rows(texts), DOCUMENTS_SCHEMA)
    return str(folder)


def read_arrow_table(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def sample_texts(data_dir: str) -> list[str]:
    return read_arrow_table(data_dir, "documents")["text"].to_pylist()


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `result_df` matches the DuckDB query on its columns, ignoring row order."""
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(query)
    actual = result_df.select(*expected.columns).collect()
    assert sorted(map(tuple, actual)) == sorted(expected.fetchall())


def all_segmentations(text: str, vocabulary) -> Iterator[tuple[int, ...]]:
    """Enumerate every segmentation of `text` into token IDs by trying each prefix."""
    processor = vocabulary.processor()

    def segment(remaining: str) -> Iterator[tuple[int, ...]]:
        if not remaining:
            yield ()
        for length in range(1, len(remaining) + 1):
            piece_id = processor.piece_to_id(remaining[:length].replace(" ", "▁"))
            if vocabulary.is_text[piece_id]:
                head = (piece_id,)
            elif length == 1:
                head = tuple(vocabulary.byte_ids[list(remaining[0].encode())].tolist())
            else:
                continue
            yield from (head + tail for tail in segment(remaining[length:]))

    return segment(text)
