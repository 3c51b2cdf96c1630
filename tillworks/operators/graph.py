"""Algorithms on undirected graphs, represented as edge lists with columns `a` and `b`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from tillworks.operators.joins import choose_join_strategy
from tillworks.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 4


def weighted_pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank weighted by edge `weight`, returning `node`, `degree` and `score`."""
    # Cache the edges, as every iteration reads them. Lost partitions recover from the checkpoint.
    directed_edges = _symmetrize_edges(materialize(edges)).persist()
    try:
        return _propagate_scores(directed_edges, iterations, damping)
    finally:
        directed_edges.unpersist()


def _propagate_scores(
    directed_edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    degree_aggs = [count("*").alias("degree"), F.sum("weight").alias("strength")]
    nodes = materialize(directed_edges.groupBy("node").agg(*degree_aggs))
    initial_score = 1 / max(nodes.count(), 1)
    join_strategy = choose_join_strategy(nodes)

    scores = nodes.withColumn("score", lit(initial_score))
    incoming_score = F.sum(col("weight") * col("offer"))
    score = (incoming_score * damping + (1 - damping) * initial_score).alias("score")
    contribution_cols = [
        col("node").alias("other"),
        (col("score") / col("strength")).alias("offer"),
    ]
    for remaining in reversed(range(iterations)):
        contributions = scores.select(*contribution_cols).hint(join_strategy)
        scores = (
            directed_edges.join(contributions, "other")
            .groupBy("node")
            .agg(*degree_aggs, score)
        )
        if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.drop("strength")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list with its `component`, the smallest node connected to it.

    Edges are rewired towards smaller nodes until each component is a star. The number of iterations
    is logarithmic in path length, and no node's neighbours are ever collected into a single row
    (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
    """
    edges = materialize(
        edges.select(greatest("a", "b").alias("a"), least("a", "b").alias("b"))
    )
    # Choose once: iterations never add edges, and a lookup table has at most two rows per edge.
    join_strategy = choose_join_strategy(_symmetrize_edges(edges))
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges, join_strategy)), join_strategy)
        )
    return _min_neighbourhood_node(_symmetrize_edges(edges)).withColumnRenamed(
        "smallest", "component"
    )


def _large_star(edges: DataFrame, join_strategy: str) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest node in its closed neighbourhood."""
    directed_edges = _symmetrize_edges(edges)
    return (
        directed_edges.filter(col("other") > col("node"))
        .join(_min_neighbourhood_node(directed_edges).hint(join_strategy), "node")
        .select(col("other").alias("a"), col("smallest").alias("b"))
    )


def _small_star(edges: DataFrame, join_strategy: str) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    source_node = when(col("b") == col("smallest"), col("a")).otherwise(col("b"))
    return (
        edges.join(min_neighbours.hint(join_strategy), "a")
        .select(source_node.alias("a"), col("smallest").alias("b"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), count("*").alias("degree"))
    )
    return nodes.filter((col("smallest") < col("node")) & (col("degree") > 1)).isEmpty()


def _min_neighbourhood_node(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("node").agg(
        F.min(least("node", "other")).alias("smallest")
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as (`node`, `other`), keeping its remaining columns."""
    directions = array(
        struct(col("a").alias("node"), col("b").alias("other")),
        struct(col("b").alias("node"), col("a").alias("other")),
    )
    return edges.select("*", inline(directions)).drop("a", "b")
