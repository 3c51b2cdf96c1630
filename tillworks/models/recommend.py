"""Suggesting catalogue products to stores, by factorising who sells what (implicit ALS)."""

import math
from collections.abc import Callable
from datetime import date

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    log1p,
    sequence,
    size,
    sqrt,
    when,
)

from tillworks.functions.clock import with_parsed_timestamp
from tillworks.functions.columns import integer_divide
from tillworks.operators.joins import with_join_hint
from tillworks.operators.ordering import running_totals, top_per_group
from tillworks.scratch import materialize, materialize_as_parquet

_RATINGS_PER_ALS_BLOCK = 2_000_000
_TILE_KEY = ("user_block", "item_block")


def recommend_store_products(
    sales: DataFrame,
    catalog: DataFrame,
    cutoff: date,
    k: int = 10,
    rank: int = 8,
    tile: int = 2048,
) -> DataFrame:
    """For each store, the `k` most promising products that only others sold before `cutoff`."""
    sold = materialize(
        with_parsed_timestamp(
            sales.where(
                isnotnull("tienda_id") & (col("timestamp") < cutoff.isoformat())
            )
        )
        .groupBy("tienda_id", "producto")
        .count()
        .join(with_join_hint(catalog.select("producto")), "producto", "left_semi")
    )
    if sold.isEmpty():
        return sold.select("tienda_id", lit(1).alias("puesto"), "producto")

    stores = _build_index_lookup(sold, "tienda_id", "user")
    products = _build_index_lookup(sold, "producto", "item")
    ratings = materialize(
        sold.join(stores, "tienda_id")
        .join(products, "producto")
        .select("user", "item", log1p("count").alias("rating"))
    )
    blocks = max(4, math.ceil(ratings.count() / _RATINGS_PER_ALS_BLOCK))
    model = (
        ALS(implicitPrefs=True, rank=rank, maxIter=6, seed=0)
        .setNumBlocks(blocks)
        .fit(ratings)
    )

    shortlists = _generate_top_k_candidates(model, ratings, k, tile)
    return (
        top_per_group(shortlists, ["user"], [desc("score"), "item"], k)
        .join(stores, "user")
        .join(products, "item")
        .select("tienda_id", "puesto", "producto")
    )


def _build_index_lookup(sold: DataFrame, name: str, code: str) -> DataFrame:
    """A lookup of the distinct values of a column, numbered from 0 in their order."""
    names = running_totals(sold.select(name).distinct(), [], [name], lit(1))
    return with_join_hint(
        materialize(names.select(name, col("preceding").cast("int").alias(code)))
    )


def _generate_top_k_candidates(
    model: ALSModel, ratings: DataFrame, k: int, tile: int
) -> DataFrame:
    """Rows that include each user's `k` best unsold items.

    Items are put in blocks by the length of their factors, the longest first. A score is at most
    the product of two lengths, so the winners of the first block tell how many more a user has to
    visit: the long tail of a catalogue is never scored (Teflioudi et al., "LEMP", SIGMOD 2015).
    """
    length = sqrt(aggregate("features", lit(0.0), lambda total, x: total + F.pow(x, 2)))
    items = model.itemFactors.select(
        col("id").alias("item"), "features", length.alias("length")
    )
    items = materialize(
        running_totals(items, [], [desc("length"), "item"], lit(1)).select(
            "item",
            "features",
            "length",
            integer_divide("preceding", tile).alias("item_block"),
        )
    )
    blocks = items.groupBy("item_block").agg(F.max("length")).collect()
    longest = [block_length for _, block_length in sorted(blocks)]
    placed = ratings.join(with_join_hint(items.select("item", "item_block")), "item")
    own = placed.groupBy("user", "item_block").agg(collect_list("item").alias("own"))
    users = model.userFactors.select(
        col("id").alias("user"),
        "features",
        integer_divide("id", tile).alias("user_block"),
    )

    def visit(visitors: DataFrame) -> DataFrame:
        visitors = visitors.withColumn("item_block", col("item_block").cast("long"))
        visited = materialize_as_parquet(
            visitors.select(*_TILE_KEY).distinct().join(items, "item_block")
        )
        with_own = visitors.join(own, ["user", "item_block"], "left")
        tiles = with_own.groupBy(*_TILE_KEY).cogroup(visited.groupBy(*_TILE_KEY))
        return tiles.applyInPandas(
            _make_tile_scorer(k), "user int, item int, score double"
        )

    first = materialize(visit(users.withColumn("item_block", lit(0))))
    to_beat = first.groupBy("user").agg(
        when(count("*") >= k, F.min("score")).alias("to_beat")
    )
    needed = coalesce("to_beat", lit(-math.inf))
    last_block = size(F.filter(lit(longest), lambda most: most * length >= needed)) - 1
    unsettled = (
        users.join(to_beat, "user", "left")
        .withColumn("last", last_block)
        .where("last > 0")
    )
    later = materialize(
        unsettled.withColumn("item_block", explode(sequence(lit(1), "last")))
    )
    return first if later.isEmpty() else first.union(visit(later))


def _make_tile_scorer(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Scores a block of users against a block of items in one matrix product."""

    def winners(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values("item")
        codes = items["item"].to_numpy()
        scores = (
            np.stack(users["features"]).astype(float) @ np.stack(items["features"]).T
        )
        for row, own in zip(scores, users["own"], strict=True):
            if own is not None:
                row[np.searchsorted(codes, own)] = -np.inf
        cut = max(len(codes) - k, 0)
        kth_best = np.partition(scores, cut, axis=1)[:, cut, None]
        rows, columns = np.nonzero((scores >= kth_best) & np.isfinite(scores))
        user = users["user"].to_numpy()[rows]
        return pd.DataFrame(
            {"user": user, "item": codes[columns], "score": scores[rows, columns]}
        )

    return winners
