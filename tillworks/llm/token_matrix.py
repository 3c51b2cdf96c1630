"""A sparse shingle-by-group matrix, used to find candidate group pairs by prefix filtering.

Only each set's rarest shingles (its probes) are indexed, enough that two sets meeting the
similarity threshold must share several. In the smaller set, these also fall within its prefix of
leading probes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This
prunes nearly all group pairs, including those sharing only a template, without shuffling full sets.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from tillworks.functions.columns import integer_divide
from tillworks.operators.joins import join_lookup
from tillworks.scratch import materialize_as_parquet

# Matching sets share this many probes, plus one per _MISSES_PER_SHARED_PROBE allowed mismatches.
_SHARED_PROBES = 3
_MISSES_PER_SHARED_PROBE = 6
_GROUPS_PER_SALT = 256


def probe_count(size: int, threshold: Fraction) -> int:
    """Return how many of the rarest shingles to index for a set of this size."""
    max_misses = (
        size * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    return max_misses + _SHARED_PROBES + max_misses // _MISSES_PER_SHARED_PROBE


def encode_probes(shingles: np.ndarray, is_common: np.ndarray) -> np.ndarray:
    """Return signed hashes whose lowest bit flags a potentially high document frequency."""
    return shingles.view(np.int64) & ~1 | is_common


def build_token_group_matrix(profiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per `group` and probe `shingle`, marked `leading` if in any set's prefix.

    `profiles` has each set's `group`, `family`, `n_shingles` and `probes`. A shingle can only
    produce a candidate pair if it occurs in multiple groups and in at least one prefix, so other
    rare shingles are dropped. Common shingles are all kept, which avoids shuffling all their
    groups to a single task.
    """
    size = col("n_shingles")
    # Minimum overlap with a matching set of equal or greater size.
    min_overlap = _ceil_fraction(size, 2 * threshold / (1 + threshold))
    n_leading = (
        (size - min_overlap + _min_shared_probes(size, threshold))
        .cast("int")
        .alias("n_leading")
    )
    groups_df = profiles.groupBy("group", "family").agg(
        collect_set(struct("probes", n_leading)).alias("sets"),
        F.min(size).alias("smallest"),
        F.max(size).alias("largest"),
    )
    prefixes = transform(
        "sets", lambda entry: F.slice(entry["probes"], 1, entry["n_leading"])
    )
    probes = array_union("heads", flatten("sets.probes"))
    group_columns = ("group", "family", "smallest", "largest")
    is_common = col("shingle").bitwiseAND(1) == 1
    window = Window.partitionBy("shingle", when(is_common, col("group")))
    return (
        groups_df.withColumn("heads", array_distinct(flatten(prefixes)))
        .select(
            *group_columns, F.size("heads").alias("n_heads"), probes.alias("probes")
        )
        .select(
            *group_columns, "n_heads", posexplode("probes").alias("place", "shingle")
        )
        .select(
            *group_columns, "shingle", (col("place") < col("n_heads")).alias("leading")
        )
        .withColumn(
            "useful", (count("*").over(window) > 1) & F.max("leading").over(window)
        )
        .filter(is_common | col("useful"))
        .drop("useful")
    )


def find_candidate_group_pairs(matrix: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the group pairs (`queries`, `group`) that pass the size and shared-probe filters.

    Groups with the same `family` in the stored matrix are not paired; null means no family.
    """
    larger_df, smaller_df = _salt_join_sides(matrix)
    join_condition = expr(
        f"""a.shingle = b.shingle AND a.salt = b.salt
        AND a.group != b.group AND (a.family = b.family) IS NOT TRUE
        AND a.largest >= b.smallest
        AND b.largest * {threshold.denominator} >= a.smallest * {threshold.numerator}"""
    )
    required_probes = F.min(_min_shared_probes(col("b.smallest"), threshold))
    return (
        larger_df.alias("a")
        .join(smaller_df.alias("b").hint("merge"), join_condition)
        .groupBy(col("a.group").alias("one"), col("b.group").alias("other"))
        .agg((count("*") >= required_probes).alias("qualifies"))
        .filter("qualifies")
        .select(
            least("one", "other").alias("queries"),
            greatest("one", "other").alias("group"),
        )
        .distinct()
    )


def _salt_join_sides(matrix: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all entries and the leading entries, with a `salt` on which each pair joins once.

    The groups of a skewed shingle are spread over non-negative salts, and leading entries are
    replicated to all of them. Leading entries of its largest family only need to join groups
    outside that family, so those groups are also spread over negative salts. This avoids joining
    the groups of a large family with each other.
    """
    family_size = when(col("family").isNotNull(), struct("count", "family"))
    hot_keys_df = materialize_as_parquet(
        matrix.groupBy("shingle", "family")
        .count()
        .groupBy("shingle")
        .agg(F.sum("count").alias("holders"), F.max(family_size).alias("main"))
        .filter(col("holders") > _GROUPS_PER_SALT)
    )
    entries_df = join_lookup(matrix, hot_keys_df, ["shingle"], ["group"], "left")
    in_main_family = coalesce(col("family") == col("main.family"), lit(False))
    n_salts = ceil(coalesce("holders", lit(1)) / _GROUPS_PER_SALT)
    n_negative_salts = ceil((col("holders") - col("main.count") + 1) / _GROUPS_PER_SALT)

    assigned_salts = array(
        pmod("group", n_salts),
        when(~in_main_family, -1 - pmod("group", n_negative_salts)),
    )
    salt_range = when(in_main_family, sequence(-n_negative_salts, lit(-1))).otherwise(
        sequence(lit(0), n_salts - 1)
    )
    return (
        entries_df.select(
            *matrix.columns, explode(array_compact(assigned_salts)).alias("salt")
        ),
        entries_df.filter(col("leading")).select(
            *matrix.columns, explode(salt_range).alias("salt")
        ),
    )


def _ceil_fraction(size: Column, ratio: Fraction) -> Column:
    """Return `size * ratio`, rounded up."""
    return integer_divide(
        size * ratio.numerator + ratio.denominator - 1, ratio.denominator
    )


def _min_shared_probes(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of probes shared by two matching sets of at least this size."""
    min_overlap = _ceil_fraction(size, threshold)
    return least(
        min_overlap,
        integer_divide(size - min_overlap, _MISSES_PER_SHARED_PROBE) + _SHARED_PROBES,
    )
