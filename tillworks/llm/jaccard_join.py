"""Exact similarity self-join of documents using the Jaccard similarity of word shingles.

Based on the token-group matrix of Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity
Search" (2021), with hash-based instead of learned grouping:

1. Deduplicate identical shingle sets and assign similar sets to groups of bounded size.
2. Build a sparse matrix mapping rare shingles to the groups that contain them. This prunes nearly
   all group pairs.
3. Store the remaining groups with the union of their shingles. A query's overlap with that union is
   an upper bound, and the group's members are compared only if the bound meets the threshold.

Grouping and frequency estimates affect only performance, not the result. Document pairs are never
materialized as rows: each group comparison emits link counts and a spanning forest.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillworks.llm.tasks import (
    Batches,
    columns_of,
    flat_map_rows,
    map_slices,
    iter_row_tuples,
)
from tillworks.llm.token_groups import (
    Group,
    find_links_between,
    find_links_within,
    pack_integers,
    hash_shingles,
    min_reachable_ids,
    unpack_integers,
)
from tillworks.llm.token_matrix import (
    encode_probes,
    probe_count,
    find_candidate_group_pairs,
    build_token_group_matrix,
)
from tillworks.operators.graph import connected_components
from tillworks.operators.joins import with_join_hint, join_lookup, prefilter_by_keys
from tillworks.scratch import materialize, materialize_as_parquet

_GROUP_SHINGLES = 2**18
_COUNTER_BLOCKS = 64
_GROUPS_PER_BATCH = 16
_LINKS_PER_BATCH = 4096
# Per-set output of a group comparison: the smallest connected set id found, and a link count.
_LINKS_SCHEMA = "doc_id long, root long, n_links long"


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and tuning parameters for the join.

    Attributes:
        width: Number of words per shingle.
        threshold: Minimum Jaccard similarity of linked documents, treated as an exact decimal.
        group_size: Target number of sets per group. Larger clusters of similar sets are split.
        counter_bits: Log2 of the number of broadcast hash counters used to estimate shingle
            frequency. More counters keep rare shingles distinguishable in a larger corpus.
        common_count: A shingle is common if its counter exceeds the minimum by more than this.
            Sets containing a common shingle are never collected into a single task.
        crowd_groups: Skew threshold. If similar sets fill more groups than this,
            `similarity_components` connects them through a hub group before finding other links.
    """

    width: int = 5
    threshold: float = 0.8
    group_size: int = 512
    counter_bits: int = 22
    common_count: int = 2**16
    crowd_groups: int = 16

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


class _Corpus(NamedTuple):
    """The input texts and the materialized tables derived from them.

    `profiles` has one row per input row, `documents` one per id, and `sets` one per distinct
    shingle set, keyed by its smallest id. Sets with the same `family` are known to be connected.
    """

    texts: DataFrame
    profiles: DataFrame
    documents: DataFrame
    sets: DataFrame
    anchors: DataFrame


def similarity_join(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    `n_links` counts the other documents whose full `text` meets the similarity threshold, including
    exact duplicates. `component_id` is the smallest id in the connected component. A text that is
    null or has no words has no links. Shingles are compared by their 64-bit hashes.

    Rows are deduplicated by id, keeping the text with the most shingles. Rows with a null id are
    dropped. Exact duplicates add no comparisons, but counting links in a cluster of near duplicates
    is quadratic in the number of groups it fills, with the work spread over as many tasks.
    `similarity_components` avoids that cost.
    """
    corpus = _build_corpus(docs, settings)
    return _build_document_results(corpus, _find_links(corpus, settings))


def similarity_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return `similarity_join` rows without `n_links`, at linear cost for near-duplicate clusters.

    A link between already connected texts does not change any component. Each large cluster is
    therefore first compared with just one of its groups. The resulting partial components
    (families) are then searched only for external links.
    """
    corpus = _build_corpus(docs, settings)
    skewed_anchors = corpus.anchors.filter(col("parts") > max(settings.crowd_groups, 1))
    if skewed_anchors.isEmpty():
        return _build_document_results(corpus, _find_links(corpus, settings)).drop(
            "n_links"
        )

    families = materialize_as_parquet(
        _find_families(corpus._replace(anchors=skewed_anchors), settings)
    )
    family_links = families.select("doc_id", "family", lit(1))
    remaining_links = _find_links(
        _regroup_by_family(corpus, families, settings), settings
    )
    return _build_document_results(corpus, remaining_links.union(family_links)).drop(
        "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row per component, the one with the smallest id. Rows with a null id are all kept."""
    duplicates = (
        similarity_components(docs, settings)
        .filter("component_id != doc_id")
        .select("doc_id")
    )
    deduped = docs.join(
        with_join_hint(materialize_as_parquet(duplicates)), "doc_id", "left_anti"
    )

    id_counts = docs.filter("doc_id IS NOT NULL").groupBy("doc_id").count()
    repeated_ids = materialize_as_parquet(
        id_counts.filter("count > 1").select("doc_id")
    )
    if not repeated_ids.isEmpty():
        one_per_id = (
            deduped.join(repeated_ids, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(max_by(struct("*"), struct("text")).alias("row"))
        )
        deduped = deduped.join(repeated_ids, "doc_id", "left_anti").union(
            one_per_id.select("row.*")
        )
    return deduped.select(*docs.columns)


def _build_corpus(docs: DataFrame, settings: JoinSettings) -> _Corpus:
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    texts = texts.filter("doc_id IS NOT NULL")
    profiles = materialize_as_parquet(
        _build_profiles(texts, _broadcast_shingle_counts(texts, settings), settings)
    )
    largest_set = F.max(struct("n_shingles", "digest", "anchor")).alias("own")
    documents = materialize_as_parquet(
        profiles.groupBy("doc_id").agg(largest_set).select("doc_id", "own.*")
    )
    sets = materialize_as_parquet(
        documents.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "anchor")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    null_family = lit(None).cast("long")
    return _Corpus(
        texts,
        profiles.filter("n_shingles > 0").withColumn("family", null_family),
        documents,
        sets.withColumn("family", null_family),
        materialize_as_parquet(_shared_anchors(sets, settings.group_size)),
    )


def _find_links(corpus: _Corpus, settings: JoinSettings) -> DataFrame:
    """Find similarity links for all sets. Links within a family may be omitted."""
    pairs = _candidate_pairs(_with_group(corpus.profiles, corpus.anchors), settings)
    return _compare_groups(corpus, materialize_as_parquet(pairs), settings)


def _candidate_pairs(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    matrix = materialize_as_parquet(
        build_token_group_matrix(profiles, settings.fraction)
    )
    return find_candidate_group_pairs(matrix, settings.fraction)


def _compare_groups(
    corpus: _Corpus, pairs: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Materialize the links within shared-anchor groups and between candidate group `pairs`."""
    members = materialize_as_parquet(
        _candidate_members(corpus.sets, corpus.anchors, pairs)
    )
    groups = materialize(_build_groups(corpus.texts, members, settings))
    return materialize_as_parquet(
        groups.select(inline("links")).union(_open(pairs, groups, settings))
    )


def _find_families(skewed_corpus: _Corpus, settings: JoinSettings) -> DataFrame:
    """Return `doc_id`, `digest` and `family` for sets in hub components larger than `group_size`.

    A hub is an anchor's first group, and thus a uniform sample of its sets. It is compared with the
    anchor's other groups, and with other hubs because edits spread a family over several anchors.
    """
    hub_id = _group_id(lit(0))
    hub_spoke_pairs = (
        _expand_anchor_groups(skewed_corpus.anchors)
        .filter(col("group") != hub_id)
        .select(hub_id, "group")
    )
    hub_profiles = _with_group(skewed_corpus.profiles, skewed_corpus.anchors).filter(
        col("parts").isNotNull() & (col("group") == hub_id)
    )
    pairs = materialize_as_parquet(
        _candidate_pairs(hub_profiles, settings).union(hub_spoke_pairs)
    )
    links = _compare_groups(skewed_corpus, pairs, settings)
    components = materialize_as_parquet(
        _components(links).withColumnRenamed("component", "family")
    )
    family_sizes = components.groupBy("family").count()
    large_families = materialize_as_parquet(
        family_sizes.filter(col("count") > settings.group_size).select("family")
    )
    members = join_lookup(components, large_families, ["family"], ["doc_id"])
    return members.join(skewed_corpus.sets.select("doc_id", "digest"), "doc_id")


def _regroup_by_family(
    corpus: _Corpus, families: DataFrame, settings: JoinSettings
) -> _Corpus:
    """Regroup the corpus, using the family id as the anchor for sets that have one."""

    def with_family_anchor(df: DataFrame) -> DataFrame:
        family_lookup = families.select("digest", "family")
        joined = join_lookup(
            df.drop("family"), family_lookup, ["digest"], ["doc_id"], "left"
        )
        return joined.withColumn("anchor", coalesce("family", "anchor"))

    sets = materialize_as_parquet(with_family_anchor(corpus.sets))
    anchors = materialize_as_parquet(_shared_anchors(sets, settings.group_size))
    return corpus._replace(
        profiles=with_family_anchor(corpus.profiles), sets=sets, anchors=anchors
    )


def _broadcast_shingle_counts(texts: DataFrame, settings: JoinSettings) -> Broadcast:
    """Broadcast the corpus-wide document frequency of each hash bucket, minus the minimum."""
    bits = settings.counter_bits
    schema = "block int, counts binary"
    block_size = 2**bits // _COUNTER_BLOCKS

    def count_shingles(batches: Batches) -> Iterator[list]:
        counts = np.zeros(2**bits, np.uint32)
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts[hash_shingles(text, settings.width) >> (64 - bits)] += 1
        if counts.any():
            yield columns_of(
                list(enumerate(map(pack_integers, np.split(counts, _COUNTER_BLOCKS))))
            )

    def merge_counts(batches: Batches) -> Iterator[list]:
        totals: dict[int, np.ndarray] = defaultdict(np.int64)
        for batch in batches:
            for block, counts in iter_row_tuples(batch):
                totals[block] += unpack_integers(counts, block_size)
        for block, total in totals.items():
            yield [
                [block],
                [pack_integers(np.minimum(total, 2**32 - 1).astype(np.uint32))],
            ]

    partial_counts = map_slices(texts.select("text"), count_shingles, schema)
    counters = np.zeros((_COUNTER_BLOCKS, block_size), np.uint32)
    for block, counts in map_slices(
        partial_counts.repartition("block"), merge_counts, schema
    ).collect():
        counters[block] = unpack_integers(bytes(counts), block_size)
    return texts.sparkSession.sparkContext.broadcast(counters.ravel() - counters.min())


def _build_profiles(
    texts: DataFrame, counters: Broadcast, settings: JoinSettings
) -> DataFrame:
    """Compute each set's size, `digest`, `probes` and `anchor`, a key similar sets tend to share."""
    threshold = settings.fraction

    def build_profile(doc_id: int, text: bytes | None) -> Iterator[tuple]:
        shingles = hash_shingles(text, settings.width)
        size = len(shingles)
        if not size:
            yield doc_id, 0, b"", 0, []
            return
        frequency = counters.value[shingles >> (64 - settings.counter_bits)].astype(
            np.int64
        )
        # Break ties by hash so that all sets use the same global shingle order.
        rarest_first = np.sort(frequency << 31 | np.arange(size)) & (2**31 - 1)
        prefix = rarest_first[: probe_count(size, threshold)]
        probes = encode_probes(
            shingles[prefix], frequency[prefix] > settings.common_count
        )

        # Use the smallest hash of near-median frequency to avoid one-off edits and boilerplate.
        median_frequency = frequency[rarest_first[size // 2]]
        anchor_index = np.argmax(
            (frequency <= 2 * median_frequency) & (2 * frequency >= median_frequency)
        )
        yield doc_id, size, xxh3_128_digest(shingles), int(
            shingles.view(np.int64)[anchor_index]
        ), probes

    schema = (
        "doc_id long, n_shingles long, digest binary, anchor long, probes array<long>"
    )
    return flat_map_rows(texts, build_profile, schema)


def _shared_anchors(sets: DataFrame, group_size: int) -> DataFrame:
    """Return anchors shared by multiple sets, with the number of `parts` to limit group size."""
    load = greatest(count("*") / group_size, F.sum("n_shingles") / _GROUP_SHINGLES)
    anchors = sets.groupBy("anchor").agg(
        count("*").alias("sets"), ceil(load).alias("parts")
    )
    return anchors.filter("sets > 1").drop("sets")


def _with_group(sets: DataFrame, anchors: DataFrame) -> DataFrame:
    with_parts = join_lookup(
        sets, anchors.filter("parts > 1"), ["anchor"], ["doc_id"], "left"
    )
    salt = pmod(xxhash64("digest"), coalesce("parts", lit(1)))
    return with_parts.withColumn("group", _group_id(salt))


def _expand_anchor_groups(anchors: DataFrame) -> DataFrame:
    parts = anchors.withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    return parts.select("anchor", _group_id(col("part")).alias("group"))


def _group_id(salt: Column) -> Column:
    return xxhash64("anchor", salt.cast("long"))


def _candidate_members(
    sets: DataFrame, anchors: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Select sets that may gain a link: in a `paired` group, or sharing an anchor with no family."""
    paired_groups = pairs.select(
        explode(array("queries", "group")).alias("group")
    ).distinct()
    shared_groups = _expand_anchor_groups(anchors).select("group", lit(False))
    groups = paired_groups.withColumn("paired", lit(True)).union(shared_groups)
    return (
        _with_group(sets, anchors)
        .join(groups.groupBy("group").agg(bool_or("paired").alias("paired")), "group")
        .filter("paired OR family IS NULL")
        .select("group", "doc_id", "digest", "copies", "paired")
    )


def _build_groups(
    texts: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Build each `group` with its internal `links` and, if paired, its serialized `contents`."""
    threshold = settings.fraction

    def build_group(group_id: int, is_paired: bool, rows: Iterator[tuple]) -> tuple:
        sets = {}
        for *_, doc_id, digest, copies, text in rows:
            shingles = hash_shingles(text, settings.width)
            if xxh3_128_digest(shingles) == digest:
                sets[doc_id] = doc_id, copies, shingles
        group = Group.of(*zip(*sets.values()))
        adjacency = find_links_within(group, threshold)
        roots, _ = min_reachable_ids(
            adjacency | np.eye(len(sets), dtype=bool), group.ids, group.ids
        )
        links = _link_rows(group, roots, adjacency @ group.copies)
        return group_id, links, group.to_bytes() if is_paired else None

    def build_partition_groups(batches: Batches) -> Iterator[list]:
        rows = (row for batch in batches for row in iter_row_tuples(batch))
        groups = (
            build_group(*key, group_rows)
            for key, group_rows in groupby(rows, itemgetter(0, 1))
        )
        return map(columns_of, batched(groups, _GROUPS_PER_BATCH))

    member_texts = (
        prefilter_by_keys(texts, members, ["doc_id"])
        .join(with_join_hint(members), "doc_id")
        .select("group", "paired", "doc_id", "digest", "copies", "text")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    schema = f"group long, links array<struct<{_LINKS_SCHEMA}>>, contents binary"
    return map_slices(member_texts, build_partition_groups, schema)


def _open(pairs: DataFrame, groups: DataFrame, settings: JoinSettings) -> DataFrame:
    """Co-locate the two groups of each candidate pair and return the links between them.

    A group may be empty, for example if its only text was dropped when deduplicating by id.
    """
    threshold = settings.fraction

    def compare_pair(pair_rows: Iterable[tuple]) -> list[tuple]:
        contents = [serialized for _, serialized in pair_rows]
        if len(contents) < 2:
            return []
        queries, group = map(Group.from_bytes, contents)
        adjacency = find_links_between(queries, group, threshold)
        query_roots, group_roots = min_reachable_ids(adjacency, queries.ids, group.ids)
        return [
            *_link_rows(queries, query_roots, adjacency @ group.copies),
            *_link_rows(group, group_roots, queries.copies @ adjacency),
        ]

    def compare_partition_pairs(batches: Batches) -> Iterator[list]:
        rows = (row for batch in batches for row in iter_row_tuples(batch))
        links = (
            link
            for _, pair_rows in groupby(rows, itemgetter(0))
            for link in compare_pair(pair_rows)
        )
        return map(columns_of, batched(links, _LINKS_PER_BATCH))

    pair = array("queries", "group")
    pair_groups = pairs.select(pair.alias("pair"), explode(pair).alias("group"))
    pair_contents = groups.filter("contents IS NOT NULL").join(
        with_join_hint(pair_groups), "group"
    )
    colocated = pair_contents.repartition("pair").sortWithinPartitions("pair", "group")
    return map_slices(
        colocated.select("pair", "contents"), compare_partition_pairs, _LINKS_SCHEMA
    )


def _link_rows(group: Group, roots: np.ndarray, n_links: np.ndarray) -> list[tuple]:
    rows = np.stack([group.ids, roots, n_links], axis=1)[n_links > 0]
    return list(map(tuple, rows.tolist()))


def _components(links: DataFrame) -> DataFrame:
    edges = (
        links.filter("doc_id != root")
        .select("doc_id", "root")
        .distinct()
        .toDF("a", "b")
    )
    return connected_components(edges).withColumnRenamed("node", "doc_id")


def _build_document_results(corpus: _Corpus, links: DataFrame) -> DataFrame:
    """Assign each document its set's component id and link count, including exact duplicates."""
    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("to_others"))
    set_components = materialize_as_parquet(
        corpus.sets.join(
            link_counts.join(_components(links), "doc_id"), "doc_id", "left"
        )
        .select(
            "digest",
            coalesce("component", "doc_id").alias("component_id"),
            (coalesce("to_others", lit(0)) + col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    return join_lookup(
        corpus.documents, set_components, ["digest"], ["doc_id"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )
