"""Market basket analysis: frequent itemsets, association rules, centrality and affinity groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    size,
    sort_array,
    struct,
)

from tillworks.operators.baskets import (
    Baskets,
    encode_baskets,
    frequent_itemsets,
    frequent_pairs,
    item_support,
)
from tillworks.operators.graph import connected_components, weighted_pagerank
from tillworks.operators.joins import with_join_hint
from tillworks.scratch import materialize


def product_pair_affinity(sales: DataFrame, min_shared: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least `min_shared` baskets.

    `confianza_a` is the fraction of baskets with `producto_a` that also contain `producto_b`, and
    `confianza_b` is the reverse. A `lift` above 1 means they co-occur more often than by chance.
    """
    baskets = encode_baskets(sales, min_shared)
    pair_support = col("tickets")
    item_a = least("about_a", "about_b")
    item_b = greatest("about_a", "about_b")
    return _pairs_with_item_support(baskets).select(
        item_a["producto"].alias("producto_a"),
        item_b["producto"].alias("producto_b"),
        pair_support,
        (pair_support / item_a["support"]).alias("confianza_a"),
        (pair_support / item_b["support"]).alias("confianza_b"),
        (
            pair_support
            * float(baskets.count)
            / (item_a["support"].cast("double") * item_b["support"])
        ).alias("lift"),
    )


def frequent_product_sets(
    sales: DataFrame, min_shared: int = 10, one_in: int = 1000
) -> DataFrame:
    """Return itemsets found in at least `min_shared` baskets and at least 1 in every `one_in`."""
    itemsets = _itemsets_with_product_names(encode_baskets(sales, min_shared, one_in))
    return itemsets.select("productos", size("productos").alias("tamano"), "tickets")


def association_rules(
    sales: DataFrame,
    min_shared: int = 10,
    one_in: int = 1000,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Generate association rules with antecedent `si` and consequent `entonces`.

    Each item of each frequent itemset yields one rule, kept if it meets `min_confidence`. `lift`
    is the rule's confidence divided by the fraction of all baskets that contain `entonces`.
    """
    baskets = encode_baskets(sales, min_shared, one_in)
    itemsets = materialize(_itemsets_with_product_names(baskets))
    product_support = materialize(item_support(baskets).select("producto", "support"))
    antecedents = itemsets.union(
        product_support.select(array("producto"), "support")
    ).toDF("si", "premise")
    lift = col("confianza") * float(baskets.count) / col("support")
    return (
        itemsets.withColumn("entonces", explode("productos"))
        .withColumn("si", array_except("productos", array("entonces")))
        .join(with_join_hint(antecedents), "si")
        .withColumn("confianza", col("tickets") / col("premise"))
        .filter(col("confianza") >= min_confidence)
        .join(
            with_join_hint(product_support.withColumnRenamed("producto", "entonces")),
            "entonces",
        )
        .select("si", "entonces", "tickets", "confianza", lift.alias("lift"))
    )


def product_centrality(
    sales: DataFrame, min_shared: int = 5, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each product in the co-purchase graph."""
    baskets = encode_baskets(sales, min_shared)
    edges = frequent_pairs(baskets).withColumnRenamed("tickets", "weight")
    return (
        weighted_pagerank(edges, iterations, damping)
        .join(baskets.products.withColumnRenamed("item", "node"), "node")
        .select(
            "producto",
            col("degree").alias("vecinos"),
            col("score").alias("centralidad"),
        )
    )


def product_affinity_groups(
    sales: DataFrame, min_shared: int = 3, min_overlap_percent: int = 5
) -> DataFrame:
    """Group products into connected components, each named after its first product in sort order.

    A frequent pair forms an edge if its Jaccard similarity is at least `min_overlap_percent`.
    """
    baskets = encode_baskets(sales, min_shared)
    union_size = col("about_a.support") + col("about_b.support") - col("tickets")
    edges = _pairs_with_item_support(baskets).filter(
        col("tickets") * 100 >= union_size * min_overlap_percent
    )
    members = materialize(
        connected_components(edges.select("a", "b")).join(
            baskets.products.withColumnRenamed("item", "node"), "node"
        )
    )
    groups = members.groupBy("component").agg(
        F.min("producto").alias("grupo"), count("*").alias("tamano")
    )
    labelled_members = members.join(with_join_hint(materialize(groups)), "component")
    return labelled_members.select("producto", "grupo", "tamano")


def _itemsets_with_product_names(baskets: Baskets) -> DataFrame:
    """Return frequent itemsets as sorted names (`productos`) with support counts (`tickets`)."""
    return (
        frequent_itemsets(baskets)
        .withColumn("item", explode("items"))
        .join(with_join_hint(baskets.products), "item")
        .groupBy("items", "tickets")
        .agg(sort_array(collect_list("producto")).alias("productos"))
        .select("productos", "tickets")
    )


def _pairs_with_item_support(baskets: Baskets) -> DataFrame:
    """Return frequent pairs with each item's `producto` and `support` in `about_a`/`about_b`."""
    item_stats = item_support(baskets).select(
        "item", struct("producto", "support").alias("about")
    )
    item_stats = with_join_hint(materialize(item_stats))
    return (
        frequent_pairs(baskets)
        .join(item_stats.toDF("a", "about_a"), "a")
        .join(item_stats.toDF("b", "about_b"), "b")
    )
