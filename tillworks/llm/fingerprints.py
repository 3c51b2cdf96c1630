"""Homomorphic multiset hashing of documents, using only built-in Spark functions.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo 2^32
(see Bellare and Micciancio, "A New Paradigm for Collision-free Hashing", 1997). A fingerprint
depends on how often each paragraph occurs but not on their order, and can be updated incrementally
from just the inserted and deleted paragraphs.

The components of a paragraph vector are zero-centred and much smaller than the modulus, so the
cosine similarity of two fingerprints also estimates the paragraph overlap between the texts. The
hash protects against accidental collisions, but not against deliberate forgery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    coalesce,
    col,
    concat_ws,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from tillworks.functions.columns import ColumnOrName, bind_once
from tillworks.llm.corpus import null_to_empty

LANES = 128
_MODULUS_BITS = 32
_ENTRY_BITS = 16
_HEX_DIGITS = _MODULUS_BITS // 4


def split_paragraphs(text: ColumnOrName) -> Column:
    """Split text into non-empty lines, without trimming. Null gives an empty array."""
    return array_remove(split(null_to_empty(text), "\n"), "")


def multiset_hash(paragraphs: Column) -> Column:
    """Hash an array of paragraphs to a fingerprint of `LANES` integers, all 0 for empty input."""

    def compute_lanes(digests: Column) -> Column:
        def sum_lane(lane: Column) -> Column:
            def add_digest(total: Column, digest: Column) -> Column:
                return total + shiftright(xxhash64(lane, digest), 64 - _ENTRY_BITS)

            return _centered_mod(aggregate(digests, lit(0).cast("long"), add_digest))

        return transform(sequence(lit(1), lit(LANES)), sum_lane)

    non_null = array_compact(coalesce(paragraphs, array().cast("array<string>")))
    return bind_once(
        transform(non_null, lambda text: unhex(sha2(text, 256))), compute_lanes
    )


def insert_paragraphs(fingerprint: ColumnOrName, paragraphs: Column) -> Column:
    """Return the fingerprint after inserting `paragraphs` anywhere in the text."""
    return zip_with(
        fingerprint,
        multiset_hash(paragraphs),
        lambda a, b: _centered_mod(a.cast("long") + b),
    )


def delete_paragraphs(fingerprint: ColumnOrName, paragraphs: Column) -> Column:
    """Return the fingerprint after deleting `paragraphs`, which must be present in the text."""
    return zip_with(
        fingerprint,
        multiset_hash(paragraphs),
        lambda a, b: _centered_mod(a.cast("long") - b),
    )


def update_fingerprint(
    fingerprint: ColumnOrName, old_text: ColumnOrName, new_text: ColumnOrName
) -> Column:
    """Update a fingerprint from `old_text` to `new_text`, hashing only the positions that differ."""

    def apply_changes(changes: Column) -> Column:
        return insert_paragraphs(
            delete_paragraphs(fingerprint, changes["old"]), changes["new"]
        )

    pairs = zip_with(
        split_paragraphs(old_text),
        split_paragraphs(new_text),
        lambda old, new: struct(old.alias("old"), new.alias("new")),
    )
    return bind_once(
        F.filter(pairs, lambda pair: ~pair["old"].eqNullSafe(pair["new"])),
        apply_changes,
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts, clipped to [0, 1].

    The error is about 0.09. Equal fingerprints score exactly 1, and an empty text scores 0 against
    any non-empty text.
    """

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda a, b: a.cast("double") * b)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    cosine = try_divide(
        dot(first, second), sqrt(dot(first, first) * dot(second, second))
    )
    clipped = least(greatest(cosine, lit(0.0)), lit(1.0))
    return when(first == second, 1.0).otherwise(clipped)


def to_hex(fingerprint: ColumnOrName) -> Column:
    """Encode a fingerprint as a fixed-length lowercase hex string."""

    def encode_lane(lane: Column) -> Column:
        return lpad(F.hex(pmod(lane, lit(2**_MODULUS_BITS))), _HEX_DIGITS, "0")

    return lower(concat_ws("", transform(fingerprint, encode_lane)))


def from_hex(hex_string: ColumnOrName) -> Column:
    """Decode a fingerprint encoded by `to_hex`."""
    lanes = regexp_extract_all(hex_string, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(
        lanes, lambda digits: _centered_mod(conv(digits, 16, 10).cast("long"))
    )


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Add or replace `fingerprint`, computed from each row's full `text`. Null counts as empty."""
    return docs_df.withColumn("fingerprint", multiset_hash(split_paragraphs("text")))


def compare_revisions(revisions_df: DataFrame) -> DataFrame:
    """Compare the fingerprint of `text` with those of `edited_text` and `other_text`.

    Adds or replaces `fingerprint`, `edited_fingerprint` (updated incrementally from the changed
    paragraphs), `other_fingerprint`, and the similarity scores `near_edited` and `near_other`.
    Rows are processed independently, and null counts as empty.
    """
    base_fingerprint = col("fingerprint")
    comparison_cols = {
        "edited_fingerprint": update_fingerprint(
            base_fingerprint, "text", "edited_text"
        ),
        "other_fingerprint": multiset_hash(split_paragraphs("other_text")),
    }
    return (
        fingerprint_documents(revisions_df)
        .withColumns(comparison_cols)
        .withColumn(
            "near_edited",
            fingerprint_similarity(base_fingerprint, col("edited_fingerprint")),
        )
        .withColumn(
            "near_other",
            fingerprint_similarity(base_fingerprint, col("other_fingerprint")),
        )
    )


def combine_fingerprints(fingerprints_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate fingerprints into one `fingerprint` per group, such as a source or shard.

    Uses map-side partial aggregation, so groups can be arbitrarily large.
    """
    lanes = (col("fingerprint")[lane].cast("decimal(20)") for lane in range(LANES))
    sums = (
        coalesce(F.sum(lane) % 2**_MODULUS_BITS, lit(0)).cast("long") for lane in lanes
    )
    return fingerprints_df.groupBy(*keys).agg(
        array(*map(_centered_mod, sums)).alias("fingerprint")
    )


def _centered_mod(total: Column) -> Column:
    """Reduce a long modulo 2^32 to a signed 32-bit integer."""
    shift_bits = 64 - _MODULUS_BITS
    return shiftright(shiftleft(total, shift_bits), shift_bits).cast("int")
