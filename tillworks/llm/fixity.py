"""Audit replicas of a WARC collection with Merkle trees.

One tree is built per replica of each file. The leaves are SHA-256 digests of the stored records.
The next level hashes, in order, the records that start in each byte range, and higher levels merge
adjacent ranges. Archives are read once; all later steps use only the digests. The audit compares
roots first and descends only into nodes that differ between replicas.
"""

import hashlib
import io
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    get,
    inline,
    isnull,
    lit,
    map_from_entries,
    map_values,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tillworks.functions.columns import integer_divide
from tillworks.llm.corpus import null_to_empty
from tillworks.llm.tasks import flat_map_rows
from tillworks.llm.warc import open_archive, read_range, iter_record_ranges
from tillworks.operators.joins import with_join_hint
from tillworks.scratch import materialize_as_parquet

_REPLICA_FILE_KEYS = ("replica", "file")
_LEAF_SCHEMA = "replica string, file string, node long, digest string, length long, well_formed boolean"


def build_merkle_trees(
    archives_df: DataFrame,
    range_bytes: int = 64 * 1024,
    fanout: int = 16,
    open_path: Callable[[str], BinaryIO] = open_archive,
) -> list[DataFrame]:
    """Build a Merkle tree per (`replica`, `file`) and return the materialized levels, leaves first.

    File bytes come from the `content` column. If that column is absent, executors stream each
    `path` through `open_path`; an unreadable file fails the job.

    Each level has `replica`, `file`, `node`, `digest` and, except for the roots, `parent`. A leaf's
    `node` is its byte offset. Root digests are independent of other files, so they can be saved for
    later audits. Null names, contents and paths count as empty, and duplicate rows count once.
    """
    if range_bytes < 1 or fanout < 2:
        raise ValueError(
            "a range needs at least one byte, and a node at least two children"
        )

    def hash_records(
        replica: str, file: str, source: str | bytes | None
    ) -> Iterator[tuple]:
        with (
            open_path(source) if isinstance(source, str) else io.BytesIO(source or b"")
        ) as archive:
            for offset, length, well_formed in iter_record_ranges(archive):
                hasher = hashlib.sha256()
                for chunk in read_range(archive, offset, offset + length):
                    hasher.update(chunk)
                yield replica, file, offset, hasher.hexdigest(), length, well_formed

    source_col = "content" if "content" in archives_df.columns else "path"
    replica_files_df = archives_df.select(
        *(null_to_empty(key).alias(key) for key in _REPLICA_FILE_KEYS), source_col
    )
    level_df = materialize_as_parquet(
        flat_map_rows(replica_files_df, hash_records, _LEAF_SCHEMA)
    )
    (max_node,) = level_df.agg(F.max("node")).first()

    levels, bucket_size = [], range_bytes
    while max_node or not levels:
        levels.append(
            level_df.withColumn("parent", integer_divide("node", bucket_size))
        )
        level_df = materialize_as_parquet(_build_parent_level(levels[-1], len(levels)))
        max_node = (max_node or 0) // bucket_size
        bucket_size = fanout
    return [*levels, level_df]


def audit_replicas(levels: Sequence[DataFrame], replicas: Sequence[str]) -> DataFrame:
    """Locate mismatches between the given replicas, using the output of `build_merkle_trees`.

    Returns at least one row per file and replica, with its `root` digest. File-level rows have one
    of these `finding` values:

    - `intact`: every record matches the majority.
    - `unverified`: no other replica has the file.
    - `missing_file`: the file is missing from this replica.

    Record-level rows give the record's `offset`, `length`, `digest` and `well_formed` flag, plus
    `expected_digest`, the majority digest at that offset. Their `finding` is one of:

    - `altered`, `missing` or `unexpected`: the record differs from the majority's, is absent from
      this replica, or is absent from the majority, respectively.
    - `moved`: the record is intact, but at a different offset than in the majority.
    - `undecided`: the replicas differ and there is no majority.
    """
    replica_names = sorted(set(replicas))
    leaves_df, *inner_levels, roots_df = (
        level_df.filter(col("replica").isin(replica_names)) for level_df in levels
    )
    files_df = materialize_as_parquet(
        roots_df.groupBy("file").agg(
            map_from_entries(collect_list(struct("replica", "digest"))).alias("roots")
        )
    )
    mismatched_files_df = files_df.filter(size(array_distinct(map_values("roots"))) > 1)
    mismatches_df = mismatched_files_df.selectExpr(
        "file", "0 AS node", "map_keys(roots) AS holders"
    )
    for level_df in reversed(inner_levels):
        mismatches_df = materialize_as_parquet(
            _find_mismatched_children(level_df, mismatches_df).drop("versions")
        )
    findings_df = _vote_on_mismatches(
        _find_mismatched_children(leaves_df, mismatches_df, "length", "well_formed")
    )

    replica_files_df = files_df.select(
        "*", explode(lit(replica_names).cast("array<string>")).alias("replica")
    )
    root = try_element_at("roots", "replica")
    file_finding = (
        when(root.isNull(), "missing_file")
        .when(size("roots") == 1, "unverified")
        .otherwise("intact")
    )
    return replica_files_df.join(findings_df, list(_REPLICA_FILE_KEYS), "left").select(
        "file",
        "replica",
        root.alias("root"),
        coalesce("finding", file_finding).alias("finding"),
        *("offset", "length", "well_formed", "digest", "expected_digest"),
    )


def _build_parent_level(level_df: DataFrame, height: int) -> DataFrame:
    children = col("children")
    child_entries = transform(
        children, lambda child: concat_ws("=", child["node"], child["digest"])
    )
    # If node 0 is an only child, reuse its digest so that roots do not depend on tree height.
    only_first_child = (size(children) == 1) & (children[0]["node"] == 0)
    digest = when(only_first_child, children[0]["digest"]).otherwise(
        sha2(concat_ws(",", lit(f"level {height}"), child_entries), 256)
    )
    return (
        level_df.groupBy(*_REPLICA_FILE_KEYS, "parent")
        .agg(sort_array(collect_set(struct("node", "digest"))).alias("children"))
        .select(
            *_REPLICA_FILE_KEYS, col("parent").alias("node"), digest.alias("digest")
        )
    )


def _find_mismatched_children(
    level_df: DataFrame, mismatches_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the children of mismatched nodes that differ between replicas, with all versions."""
    parents_df = with_join_hint(mismatches_df.withColumnRenamed("node", "parent"))
    digests_differ = size(array_distinct("versions.digest")) > 1
    return (
        level_df.join(parents_df, ["file", "parent"])
        .groupBy("file", "node", "holders")
        .agg(
            sort_array(collect_set(struct("replica", "digest", *extra_cols))).alias(
                "versions"
            )
        )
        .filter(digests_differ | (size("versions") < size("holders")))
    )


def _vote_on_mismatches(mismatches_df: DataFrame) -> DataFrame:
    """Classify mismatches by majority vote per offset. An absent record also counts as a vote."""

    def get_version(replica: Column) -> Column:
        return get(
            F.filter("versions", lambda version: version["replica"] == replica), 0
        )

    def is_majority(vote: Column) -> Column:
        return size(array_remove("votes", vote)) * 2 < size("votes")

    votes = transform(
        "holders", lambda replica: null_to_empty(get_version(replica)["digest"])
    )
    non_majority_df = (
        mismatches_df.withColumn("votes", votes)
        .withColumn("majority", get(F.filter("votes", is_majority), 0))
        .withColumn("replica", explode("holders"))
        .withColumn("own", get_version(col("replica")))
        .filter(~null_to_empty("own.digest").eqNullSafe(col("majority")))
        .withColumn("expected_digest", nullif("majority", lit("")))
    )
    # A record has moved if a replica has it at one offset but is expected to have it at another.
    actual_and_expected = array(
        struct(col("own.digest").alias("record"), lit(True).alias("held")),
        struct(col("expected_digest").alias("record"), lit(False).alias("held")),
    )
    record_window = Window.partitionBy(*_REPLICA_FILE_KEYS, "record")
    is_moved = F.min("held").over(record_window) != F.max("held").over(record_window)
    move_flags_df = (
        non_majority_df.select("*", inline(actual_and_expected))
        .withColumn("elsewhere", col("record").isNotNull() & is_moved)
        .groupBy(*_REPLICA_FILE_KEYS, "node", "own", "majority", "expected_digest")
        .agg(
            bool_or(col("elsewhere") & col("held")).alias("moved_here"),
            bool_or(col("elsewhere") & ~col("held")).alias("moved_away"),
        )
    )
    is_unexpected = col("own").isNotNull() & ~col("moved_here")
    is_missing = col("expected_digest").isNotNull() & ~col("moved_away")
    mismatch_type = (
        when(isnull("majority"), "undecided")
        .when(is_unexpected & is_missing, "altered")
        .when(is_unexpected, "unexpected")
        .when(is_missing, "missing")
    )
    findings = array_compact(array(mismatch_type, when(col("moved_here"), "moved")))
    return move_flags_df.select(
        *_REPLICA_FILE_KEYS,
        explode(findings).alias("finding"),
        col("node").alias("offset"),
        *("own.length", "own.well_formed", "own.digest", "expected_digest"),
    )
