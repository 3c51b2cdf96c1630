"""Join utilities that handle data skew."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tillworks.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.tillworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
# Maximum number of 64-bit words in a Bloom filter. Each word is stored as a row of two longs.
_MAX_FILTER_WORDS = 2**21


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` fits the broadcast limit. It should be stored or materialised."""
    row_bytes = sum(map(_field_bytes, df.schema), lit(_ROW_OVERHEAD_BYTES).cast("long"))
    (total_bytes,) = df.agg(F.sum(row_bytes)).first()
    return (total_bytes or 0) <= broadcast_limit(df.sparkSession)


def _field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        content = col(field.name)
    elif isinstance(field.dataType, AtomicType):
        return lit(_FIELD_BYTES)
    else:
        content = col(field.name).cast("string")
    return coalesce(octet_length(content), lit(0)) + _FIELD_BYTES


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a size-based hint to the smaller side of a join, which should be stored or materialised.

    If it fits the broadcast limit it is broadcast, so the large side is never shuffled and its hot
    keys stay distributed. Otherwise it is sort-merge joined, and AQE splits skewed partitions.
    """
    return df.hint(choose_join_strategy(df))


def choose_join_strategy(df: DataFrame) -> str:
    """Return the join hint that `with_join_hint` applies to a DataFrame of this size."""
    return "broadcast" if fits_broadcast(df) else "merge"


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a skew-aware inner or left-sided join with a stored or materialised `lookup`.

    The lookup is broadcast if it fits the limit. Otherwise the keys of `df` are counted, and any
    key with more rows than an average partition is salted: its rows get a salt from the hash of
    `salt_columns`, and its lookup rows are replicated for every salt value.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = materialize(df.groupBy(*keys).agg(count("*").alias("_rows")))
    (total_rows,) = key_counts.agg(F.sum("_rows")).first()
    salt_buckets = ceil(col("_rows") * num_partitions / (total_rows or 1)).alias(
        "_shares"
    )
    # Safe to broadcast: fewer than `num_partitions` keys can exceed the average partition size.
    hot_keys = broadcast(
        key_counts.select(*keys, salt_buckets).filter(col("_shares") > 1)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    num_salts = coalesce("_shares", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(*salt_columns), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left-sided equi-join using null-safe equality."""
    aliases = {key: f"right_{key}" for key in keys}
    conditions = (col(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def prefilter_by_keys(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter `df`, without shuffling it, to keys that may occur in the materialised `build_side`.

    This reduces the large side before a join. The keys of `build_side` go into a single-hash Bloom
    filter of bounded size. False positives increase as it fills, but there are no false negatives.
    """
    num_words = min(build_side.count() + 1, _MAX_FILTER_WORDS)
    key_hash = xxhash64(*keys)
    bit_index = shiftrightunsigned(key_hash, 58).cast("int")
    position = {
        "word": pmod(key_hash, lit(num_words)),
        "bit": call_function("shiftleft", lit(1).cast("long"), bit_index),
    }
    bitmap = (
        build_side.withColumns(position)
        .groupBy("word")
        .agg(bit_or("bit").alias("bits"))
    )
    probed = df.withColumns(position).join(broadcast(bitmap), "word")
    return probed.filter(col("bits").bitwiseAND(col("bit")) != 0).select(*df.columns)


def build_range_predicate(
    df: DataFrame, keys: Sequence[str], num_buckets: int = 32
) -> Column:
    """Build a range predicate covering all values of `keys` in `df`, for Parquet data skipping.

    Rows are hashed by their first key into at most `num_buckets` buckets, each giving one min/max
    range per key. The predicate is tight for few values, and less selective but valid for many.
    """
    key_stats = (struct(F.min(key), F.max(key), bool_or(isnull(key))) for key in keys)
    buckets = (
        df.groupBy(pmod(xxhash64(keys[0]), lit(num_buckets))).agg(*key_stats).collect()
    )

    def is_in_range(key: str, stats: tuple) -> Column:
        low, high, has_null = stats
        in_bounds = lit(False) if low is None else col(key).between(low, high)
        return in_bounds | isnull(key) if has_null else in_bounds

    predicates = (
        reduce(operator.and_, map(is_in_range, keys, bucket[1:])) for bucket in buckets
    )
    return reduce(operator.or_, predicates, lit(False))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result acts as a null-safe full outer join, with partial aggregation before a
    single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
