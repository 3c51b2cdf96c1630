"""Exact co-occurrence counts for market basket analysis.

A basket is the set of products on one receipt. Products are encoded as integer `item` IDs, and
those with too few lines to reach minimum support are pruned up front. Regular baskets are small,
so their pairs are generated within each partition, with fan-out bounded by `max_lines`. Oversized
baskets, such as those from a stuck till, are never collected into a single row: they are counted
exactly using joins, but only for the pairs and itemsets that can reach minimum support.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    flatten,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from tillworks.functions.columns import sum_or_zero
from tillworks.operators.joins import (
    with_join_hint,
    broadcast_limit,
    fits_broadcast,
    join_lookup,
    union_by_name,
)
from tillworks.operators.tickets import group_by_ticket, filter_ticket_lines
from tillworks.schemas import TICKET_KEY
from tillworks.scratch import materialize
from tillworks.workers import enable_pickle_by_value

MAX_REGULAR_BASKET_LINES = 512

# Estimated broadcast size of one product row, allowing for a long name.
_PRODUCT_BYTES = 256
# Lines aggregated per task: few enough to sort in memory even if pre-aggregation merges none.
_LINES_PER_TASK = 2_000_000
# Baskets counted per task: enough for partial aggregation to combine most pairs before the shuffle.
_BASKETS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Baskets:
    """Sales baskets encoded for support counting."""

    count: int
    """The number of non-empty baskets."""
    min_shared: int
    """Minimum support: the number of baskets that must contain an itemset for it to be reported."""
    max_lines: int
    products: DataFrame
    """Lookup from `item` to `producto`; less frequent products have lower IDs."""
    ordinary: DataFrame
    """One row per regular basket, with its sorted `items`."""
    oversized: DataFrame | None
    """One row per `basket` and `item` for oversized baskets, or None if there are none."""


def encode_baskets(
    sales: DataFrame,
    min_support: int,
    support_denominator: int | None = None,
    max_lines: int = MAX_REGULAR_BASKET_LINES,
) -> Baskets:
    """Encode sales as baskets of item IDs for frequent itemset mining.

    The support threshold is `min_support` baskets. If `support_denominator` is given, the
    threshold is also at least 1 / `support_denominator` of all baskets, rounded up.
    """
    # Rescanning the lines is far cheaper than shuffling or persisting them, so each step below
    # aggregates them map-side to one row per receipt or product.
    lines = (
        filter_ticket_lines(sales)
        .select(*TICKET_KEY, "producto")
        .filter(isnotnull("producto"))
    )

    # Count receipts and find the keys of the long ones in a single pass by nulling all other keys.
    is_long = col("count") > max_lines
    receipt_sizes = group_by_ticket(lines).count()
    receipt_stats = materialize(
        receipt_sizes.groupBy(
            *(when(is_long, col(key)).alias(key) for key in TICKET_KEY)
        )
        .agg(F.count("*").alias("receipts"), F.sum("count").alias("lines"))
        .withColumn("basket", monotonically_increasing_id())
    )
    totals = receipt_stats.agg(
        sum_or_zero("receipts"), sum_or_zero("lines"), F.count("ticket_id")
    )
    basket_count, line_count, long_receipt_count = totals.first()
    if support_denominator is not None:
        min_support = max(min_support, -(-basket_count // support_denominator))

    # A product's line count is an upper bound on its support.
    candidate_products = (
        lines.groupBy("producto").count().filter(col("count") >= min_support)
    )
    products = materialize(
        candidate_products.orderBy("count", "producto").select(
            monotonically_increasing_id().alias("item"), "producto"
        )
    )
    encoded_lines = _with_item_ids(lines, products)
    items = sort_array(collect_set("item")).alias("items")

    oversized, deduplicated_baskets = None, []
    if long_receipt_count:
        long_receipts = with_join_hint(receipt_stats.dropna())
        basket_items = encoded_lines.join(long_receipts, list(TICKET_KEY)).select(
            "basket", "item"
        )
        regular_items, oversized = _split_by_size(
            materialize(basket_items.distinct()), max_lines
        )
        deduplicated_baskets = [regular_items.groupBy("basket").agg(items)]
        encoded_lines = encoded_lines.join(long_receipts, list(TICKET_KEY), "left_anti")
    regular = materialize(
        union_by_name(
            _collect_basket_items(encoded_lines, line_count), *deduplicated_baskets
        ).select("items")
    )
    # Each task shuffles a partial count for every pair it sees, so fewer tasks shuffle less data.
    regular = regular.coalesce(
        _compute_partition_count(regular, basket_count, _BASKETS_PER_TASK)
    )
    return Baskets(basket_count, min_support, max_lines, products, regular, oversized)


def _collect_basket_items(encoded_lines: DataFrame, line_count: int) -> DataFrame:
    """Return one row per receipt with its sorted `items`, even if its lines span partitions.

    `collect_set` would sort and spill all lines of a scan task before the shuffle. Instead, each
    Arrow batch is pre-aggregated into partial baskets, which are shuffled unsorted. The partition
    count scales with the line count, so the per-task sort after the shuffle also stays bounded.
    """
    enable_pickle_by_value()
    schema = encoded_lines.select(*TICKET_KEY, array("item").alias("items")).schema
    partials = encoded_lines.select(*TICKET_KEY, "item").mapInArrow(
        _preaggregate_receipts, schema
    )
    partials = partials.repartition(
        _compute_partition_count(partials, line_count, _LINES_PER_TASK), *TICKET_KEY
    )
    items = sort_array(array_distinct(flatten(collect_list("items"))))
    return group_by_ticket(partials).agg(items.alias("items"))


def _preaggregate_receipts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        receipts = pa.Table.from_batches([batch]).group_by(
            list(TICKET_KEY), use_threads=False
        )
        partials = receipts.aggregate([("item", "distinct")]).select(
            [*TICKET_KEY, "item_distinct"]
        )
        yield from partials.rename_columns([*TICKET_KEY, "items"]).to_batches()


def _compute_partition_count(rows: DataFrame, total: int, per_task: int) -> int:
    """Return `total` / `per_task`, rounded up, with a minimum of one partition per core."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // per_task))


def _with_item_ids(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Inner join `products` to add `item`, shuffling at most the lines of the rarer products."""
    if fits_broadcast(products):
        return lines.join(broadcast(products), "producto")
    max_broadcast_rows = broadcast_limit(lines.sparkSession) // _PRODUCT_BYTES
    encoded_parts = []
    if max_broadcast_rows > 0:
        top_products = materialize(
            products.orderBy(desc("item")).limit(max_broadcast_rows)
        )
        if fits_broadcast(top_products):
            encoded_parts = [lines.join(broadcast(top_products), "producto")]
            lines = lines.join(broadcast(top_products), "producto", "left_anti")
    return union_by_name(
        *encoded_parts, join_lookup(lines, products, ["producto"], TICKET_KEY)
    )


def _split_by_size(
    basket_items: DataFrame, max_items: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into baskets of at most `max_items` items and oversized ones (None if absent)."""
    oversized_ids = materialize(
        basket_items.groupBy("basket").count().filter(col("count") > max_items)
    )
    if oversized_ids.isEmpty():
        return basket_items, None
    oversized_ids = with_join_hint(oversized_ids)
    oversized = materialize(basket_items.join(oversized_ids, "basket", "left_semi"))
    return basket_items.join(oversized_ids, "basket", "left_anti"), oversized


def item_support(baskets: Baskets) -> DataFrame:
    """Return `item`, `producto` and `support`, the number of baskets containing the item."""
    items = baskets.ordinary.select(explode("items").alias("item"))
    if baskets.oversized is not None:
        items = items.union(baskets.oversized.select("item"))
    return (
        items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .join(baskets.products, "item")
    )


def frequent_pairs(baskets: Baskets) -> DataFrame:
    """Return the item pairs `a` < `b` that meet minimum support, with their support as `tickets`."""
    exploded = baskets.ordinary.select(
        "items", posexplode("items").alias("position", "a")
    )
    pairs = (
        exploded.select("a", explode(_slice_after_position("items")).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("tickets"))
    )
    if baskets.oversized is not None:
        oversized_support = materialize(baskets.oversized.groupBy("item").count())
        pairs = materialize(
            _prune_by_support_bound(pairs, oversized_support, baskets.min_shared)
        )
        occurrences = _oversized_pair_occurrences(
            baskets, pairs, oversized_support
        ).withColumn("tickets", lit(1))
        pairs = (
            union_by_name(pairs, occurrences)
            .groupBy("a", "b")
            .agg(F.sum("tickets").alias("tickets"))
        )
    return pairs.filter(col("tickets") >= baskets.min_shared)


def _prune_by_support_bound(
    pairs: DataFrame, oversized_support: DataFrame, min_support: int
) -> DataFrame:
    """Keep the pairs whose upper bound on support reaches `min_support`.

    The bound assumes that every oversized basket containing the rarer item contains both items.
    """
    lookup = with_join_hint(oversized_support)
    for item_col in ("a", "b"):
        pairs = pairs.join(
            lookup.toDF(item_col, f"spread_{item_col}"), item_col, "left"
        )
    upper_bound = col("tickets") + least(zeroifnull("spread_a"), zeroifnull("spread_b"))
    return pairs.filter(upper_bound >= min_support).select("a", "b", "tickets")


def _oversized_pair_occurrences(
    baskets: Baskets, regular_pairs: DataFrame, oversized_support: DataFrame
) -> DataFrame:
    """Return one row (`a`, `b`) per occurrence of a candidate pair in an oversized basket.

    If an item is below minimum support in the oversized baskets, its pairs can only be frequent
    if they also occur in a regular basket, so only those in `regular_pairs` are looked up. Pairs
    are fully enumerated only among items that are frequent in the oversized baskets alone.
    """
    basket_items = baskets.oversized
    frequent_items = with_join_hint(
        materialize(oversized_support.filter(col("count") >= baskets.min_shared))
    )
    infrequent_items = basket_items.join(frequent_items, "item", "left_anti")

    # Join on an infrequent item of the pair, which keeps fan-out below the support threshold.
    keyed_by_a = regular_pairs.select(
        "a", "b", col("a").alias("item"), col("b").alias("partner")
    )
    keyed_by_b = keyed_by_a.join(frequent_items, "item", "left_semi").select(
        "a", "b", col("b").alias("item"), col("a").alias("partner")
    )
    matched_pairs = (
        union_by_name(keyed_by_a, keyed_by_b)
        .join(infrequent_items, "item")
        .join(
            basket_items.withColumnRenamed("item", "partner"),
            ["basket", "partner"],
            "left_semi",
        )
    )
    enumerated_pairs = _tiled_pairs(
        basket_items.join(frequent_items, "item", "left_semi"), baskets.max_lines
    )
    return matched_pairs.select("a", "b").union(enumerated_pairs)


def _tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Generate the pairs `a` < `b` of each basket in tiles of about `tile_size` items per side."""
    strip_counts = basket_items.groupBy("basket").agg(
        ceil(F.count("*") / tile_size).alias("strips")
    )
    strips = (
        basket_items.join(with_join_hint(materialize(strip_counts)), "basket")
        .groupBy("basket", "strips", pmod(xxhash64("item"), "strips").alias("strip"))
        .agg(collect_list("item").alias("items"))
    )
    replicated_strips = strips.select(
        "basket",
        col("items").alias("others"),
        explode(sequence(lit(0), col("strips") - 1)).alias("strip"),
    )
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        replicated_strips.repartition(num_partitions, "basket", "strip")
        .join(strips.hint("merge"), ["basket", "strip"])
        .select(explode("items").alias("a"), "others")
        .select("a", explode("others").alias("b"))
        .filter(col("a") < col("b"))
    )


def frequent_itemsets(baskets: Baskets) -> DataFrame:
    """Return every frequent itemset of two or more `items`, with its support as `tickets`.

    Itemsets grow by one item per iteration. Each basket is projected onto the frequent `prefix`
    values it contains, keeping the `tail` of later items that extend the prefix to a frequent
    itemset. Baskets with the same prefix and tail are merged into one weighted row, so neither
    popular products nor repeated baskets cause skew.
    """
    pairs = frequent_pairs(baskets).select(
        array("a").alias("prefix"), col("b").alias("item"), "tickets"
    )
    levels = [materialize(pairs)]
    projections = baskets.ordinary.select(
        array().cast("array<long>").alias("prefix"),
        col("items").alias("tail"),
        lit(1).alias("tickets"),
    )
    total_tickets = F.sum("tickets").alias("tickets")
    if baskets.oversized is not None:
        singletons = baskets.oversized.select("basket", array("item").alias("prefix"))
        supporting_baskets = _find_supporting_baskets(levels[0], singletons, baskets)
    while True:
        extensions = (
            levels[-1].groupBy("prefix").agg(collect_list("item").alias("extensions"))
        )
        extensions = materialize(extensions.filter(size("extensions") > 1))
        if extensions.isEmpty():
            break
        projections = materialize(
            _extend_prefixes(projections)
            .join(with_join_hint(extensions), "prefix")
            .withColumn("tail", array_intersect("tail", "extensions"))
            .filter(size("tail") > 1)
            .groupBy("prefix", "tail")
            .agg(total_tickets)
        )
        candidates = _extend_prefixes(projections).withColumn("item", explode("tail"))
        counts = candidates.groupBy("prefix", "item").agg(total_tickets)
        if baskets.oversized is not None:
            supporting_baskets = materialize(
                _extend_supporting_baskets(
                    supporting_baskets, levels[-1], counts, baskets
                )
            )
            occurrences = supporting_baskets.withColumn("tickets", lit(1))
            counts = (
                union_by_name(counts, occurrences)
                .groupBy("prefix", "item")
                .agg(total_tickets)
            )
        levels.append(materialize(counts.filter(col("tickets") >= baskets.min_shared)))
    return union_by_name(*levels).select(
        array_append("prefix", col("item")).alias("items"), "tickets"
    )


def _find_supporting_baskets(
    sets: DataFrame, prefix_baskets: DataFrame, baskets: Baskets
) -> DataFrame:
    """Return one row per itemset (`prefix`, `item`) and oversized `basket` containing it."""
    prefix_matches = sets.select("prefix", "item").join(prefix_baskets, "prefix")
    return prefix_matches.join(baskets.oversized, ["basket", "item"], "left_semi")


def _extend_supporting_baskets(
    supporting_baskets: DataFrame,
    frequent_sets: DataFrame,
    candidate_counts: DataFrame,
    baskets: Baskets,
) -> DataFrame:
    """Find the oversized baskets containing each next-level itemset that could be frequent.

    An itemset is a candidate if its support in regular baskets plus its prefix's support in
    oversized baskets reaches the threshold, or if it is the union of two itemsets that share a
    prefix and are frequent in the oversized baskets alone.
    """
    next_prefix = array_append("prefix", col("item")).alias("prefix")
    supporting_baskets = materialize(
        supporting_baskets.join(frequent_sets, ["prefix", "item"], "left_semi")
    )
    oversized_support = materialize(
        supporting_baskets.groupBy("prefix", "item").count()
    )
    regular_candidates = candidate_counts.join(
        oversized_support.select(next_prefix, "count"), "prefix"
    ).filter(col("tickets") + col("count") >= baskets.min_shared)
    frequent_in_oversized = oversized_support.filter(
        col("count") >= baskets.min_shared
    ).drop("count")
    oversized_candidates = frequent_in_oversized.join(
        frequent_in_oversized.toDF("prefix", "later"), "prefix"
    ).filter("item < later")
    candidates = regular_candidates.select("prefix", "item").union(
        oversized_candidates.select(next_prefix, "later")
    )
    return _find_supporting_baskets(
        candidates.distinct(), supporting_baskets.select("basket", next_prefix), baskets
    )


def _extend_prefixes(rows: DataFrame) -> DataFrame:
    """Append each tail item except the last to the prefix, emitting one row per extension."""
    return (
        rows.select("*", posexplode("tail").alias("position", "item"))
        .filter(col("position") < size("tail") - 1)
        .select(
            array_append("prefix", col("item")).alias("prefix"),
            _slice_after_position("tail").alias("tail"),
            "tickets",
        )
    )


def _slice_after_position(array_col: str) -> Column:
    return F.slice(array_col, col("position") + 2, size(array_col))
