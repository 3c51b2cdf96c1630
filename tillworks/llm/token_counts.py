"""Exact token counts for texts of any length, from overlapping chunks encoded in parallel.

Near its edges, a chunk's encoding can differ from that of the full text. However, if no vocabulary
piece can span two adjacent characters, every encoding has a token boundary there and the two sides
are encoded independently. Adjacent chunks are merged at the first such safe boundary that both
have in their overlap.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    explode,
    get,
    inline,
    lag,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillworks.llm.corpus import null_to_empty
from tillworks.llm.pieces import Vocabulary
from tillworks.llm.tasks import Batches, columns_of, map_slices
from tillworks.operators.joins import with_join_hint, join_null_safe
from tillworks.scratch import materialize_as_parquet

# The digest distinguishes different texts that have a duplicate or null id.
_TEXT_KEY = ("doc_id", "digest", "n_bytes")
_OVERLAP_GROWTH_FACTOR = 8
_CHUNK_TO_OVERLAP_RATIO = 4


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap_chars: int = 64,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_chunks` for each row, including duplicates.

    The count matches the model's own encoder on the full `text`, without special tokens; null is
    treated as empty. A text of up to `chunk_chars` is encoded as one chunk without a shuffle.
    Chunks of longer texts are repartitioned across the cluster. If an overlap has no safe boundary,
    as in a long run of one character, the text is re-chunked with wider overlaps until all align.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    text = null_to_empty("text")
    texts_df = docs.select(
        "doc_id",
        xxhash64(text).alias("digest"),
        octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    is_long = length("text") > chunk_chars
    short_df = texts_df.filter(~is_long).withColumns(
        {"offset": lit(0), "overlap": lit("")}
    )
    counts = [
        _encode_chunks(short_df, vocabulary, overlap_chars).withColumn(
            "n_chunks", lit(1)
        )
    ]

    pending_df = texts_df.filter(is_long)
    while True:
        chunks_df = _split_into_chunks(
            pending_df, chunk_chars, overlap_chars
        ).repartition(*_TEXT_KEY, "offset")
        merged_df = materialize_as_parquet(
            _merge_chunk_counts(_encode_chunks(chunks_df, vocabulary, overlap_chars))
        )
        copies = explode(sequence(lit(1), "copies"))
        counts.append(merged_df.filter("aligned").select("*", copies))
        misaligned_df = merged_df.filter("NOT aligned").select(*_TEXT_KEY)
        if misaligned_df.isEmpty():
            break
        pending_df = join_null_safe(
            texts_df.filter(is_long), with_join_hint(misaligned_df), _TEXT_KEY, "semi"
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, overlap_chars * _CHUNK_TO_OVERLAP_RATIO)

    columns = ["doc_id", "n_bytes", "n_tokens", "n_chunks"]
    return reduce(DataFrame.union, (df.select(*columns) for df in counts))


def _split_into_chunks(
    texts_df: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return each chunk's `offset`, `text` and `overlap` (a prefix of the next chunk)."""
    # Split in a single pass; substring would rescan the text from the start for every chunk.
    parts = regexp_extract_all("text", lit(f"(?s).{{1,{chunk_chars}}}+"), 0)

    def build_chunk(part, index):
        return struct(
            (index.cast("long") * chunk_chars).alias("offset"),
            part.alias("text"),
            substring(null_to_empty(get("parts", index + 1)), 1, overlap_chars).alias(
                "overlap"
            ),
        )

    parts_df = texts_df.select(*_TEXT_KEY, parts.alias("parts"))
    return parts_df.select(*_TEXT_KEY, inline(transform("parts", build_chunk)))


def _encode_chunks(
    chunks_df: DataFrame, vocabulary: Vocabulary, overlap_chars: int
) -> DataFrame:
    """Compute each chunk's `n_tokens` between the safe boundaries at `start` and `end`."""

    def encode(slices: Batches) -> Iterator[list]:
        encoder = None
        for batch in slices:
            encoder = encoder or _ChunkEncoder(vocabulary, overlap_chars)
            inputs = (batch[name].to_pylist() for name in ("offset", "text", "overlap"))
            spans = columns_of(list(map(encoder.stable_span, *inputs)))
            yield [*(batch[name] for name in _TEXT_KEY), batch["offset"], *spans]

    schema = ", ".join(
        f"{n} long" for n in (*_TEXT_KEY, "offset", "start", "end", "n_tokens")
    )
    return map_slices(chunks_df, encode, schema)


def _merge_chunk_counts(spans_df: DataFrame) -> DataFrame:
    """Sum span counts per text, which is `aligned` if each span starts at the previous end."""
    distinct_df = spans_df.groupBy(*spans_df.columns).agg(count("*").alias("copies"))
    previous_end = lag("end", default=0).over(
        Window.partitionBy(*_TEXT_KEY).orderBy("offset")
    )
    is_contiguous = coalesce(col("start") == previous_end, lit(False))
    return (
        distinct_df.withColumn("meets", is_contiguous)
        .groupBy(*_TEXT_KEY)
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            count("*").alias("n_chunks"),
            every("meets").alias("aligned"),
            F.max("copies").alias("copies"),
        )
    )


class _ChunkEncoder:
    """Wraps the model's encoder to compute token offsets and detect safe boundaries."""

    def __init__(self, vocabulary: Vocabulary, overlap_chars: int):
        self._vocabulary = vocabulary
        self._overlap_chars = overlap_chars
        self._processor = vocabulary.processor()
        surfaces = [surface or b"\0" for surface in vocabulary.surfaces.to_pylist()]
        offsets = np.cumsum([0, *map(len, surfaces)])
        data = np.frombuffer(b"".join(surfaces), np.uint8)
        self._first_byte = data[offsets[:-1]]
        self._last_byte = data[offsets[1:] - 1]
        self._characters = np.add.reduceat(
            (data & 0xC0 != 0x80).astype(np.int64), offsets[:-1]
        )

    def stable_span(
        self, offset: int, text: str, overlap: str
    ) -> tuple[int | None, ...]:
        """Return the first safe boundary in each overlap and the token count between them.

        All three values are None if either boundary is missing.
        """
        encoded = self._processor.encode(text + overlap)
        if not offset and not overlap:
            return 0, len(text), len(encoded)

        ids = np.array(encoded)
        # The encoder prepends a space that is not part of the text.
        ends = np.cumsum(self._characters[ids]) - 1
        separable = self._vocabulary.separable(
            self._last_byte[ids[:-1]], self._first_byte[ids[1:]]
        )
        is_safe = np.append(separable, len(overlap) < self._overlap_chars)

        def find_boundary_after(pos: int) -> tuple[int, int] | None:
            matches = np.flatnonzero(
                is_safe & (ends > pos) & (ends < pos + self._overlap_chars)
            )
            return (
                (int(ends[matches[0]]), int(matches[0]) + 1) if len(matches) else None
            )

        start = find_boundary_after(0) if offset else (0, 0)
        end = find_boundary_after(len(text)) if overlap else (len(text), len(ids))
        if start is None or end is None:
            return None, None, None
        return offset + start[0], offset + end[0], end[1] - start[1]
