"""Approximate nearest neighbour search using a forest of random projection trees.

Each tree recursively splits the points at the median of a random projection until its cells are
small (Dasgupta and Freund, STOC 2008). A point is compared only with those that share one of its
cells, so the number of comparisons per point is bounded regardless of dataset size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, percentile_approx, sequence

from tillworks.functions.draws import uniform_fraction
from tillworks.functions.vectors import random_projection
from tillworks.operators.joins import join_lookup
from tillworks.operators.ordering import top_per_group
from tillworks.schemas import DOUBLE, schema
from tillworks.scratch import materialize

# Scale of the jitter added to projections, so that groups of identical points are also split.
_EPSILON = 1e-9


def nearest_neighbours(
    points: DataFrame, k: int, num_trees: int = 8, cell_size: int = 512
) -> DataFrame:
    """Find `k` approximate nearest neighbours for each `id` and its sparse `vector`.

    Each `neighbour` has a rank (`puesto`) and an exact Euclidean `distance`. Up to `cell_size`
    points fit in a single cell, which makes the search exact. `points` should be materialised.
    """

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("id")
        vectors = cell["vector"].combine_chunks()
        dims, values = (field.to_numpy() for field in vectors.flatten().flatten())
        active_dims, columns = np.unique(dims, return_inverse=True)
        dense = np.zeros((len(cell), len(active_dims)))
        dense[np.repeat(np.arange(len(cell)), np.diff(vectors.offsets)), columns] = (
            values
        )
        # Within a row, this differs from the squared distance by a constant.
        distance_scores = (dense**2).sum(axis=1) - 2 * dense @ dense.T
        np.fill_diagonal(distance_scores, np.inf)
        nearest = np.argsort(distance_scores, axis=1, kind="stable")[
            :, : min(k, len(cell) - 1)
        ]
        src = np.repeat(np.arange(len(cell)), nearest.shape[1])
        dst = nearest.ravel()
        distance = np.linalg.norm(dense[src] - dense[dst], axis=1)
        ids = cell["id"]
        return pa.table(
            {"id": ids.take(src), "neighbour": ids.take(dst), "distance": distance}
        )

    id_type = points.schema["id"].dataType
    candidates = (
        assign_forest_cells(points, num_trees, max(cell_size, 4 * (k + 1)))
        .groupBy("cell")
        .applyInArrow(
            search_cell, schema(id=id_type, neighbour=id_type, distance=DOUBLE)
        )
        .groupBy("id", "neighbour")
        .agg(F.min("distance").alias("distance"))
    )
    return top_per_group(candidates, ["id"], ["distance", "neighbour"], k)


def assign_forest_cells(points: DataFrame, num_trees: int, cell_size: int) -> DataFrame:
    """Assign each point to one `cell` per tree; a cell holds about `cell_size` points or fewer."""
    depth = math.ceil(math.log2(max(points.count() / cell_size, 1)))
    roots = sequence(lit(1).cast("long"), lit(num_trees if depth else 1).cast("long"))
    assignments = points.select("id", "vector", explode(roots).alias("cell"))
    for level in range(depth):
        seed = lit(level), col("cell")
        jitter = uniform_fraction(*seed, "id") * _EPSILON
        assignments = materialize(
            assignments.withColumn(
                "along", random_projection(col("vector"), *seed) + jitter
            )
        )
        medians = assignments.groupBy("cell").agg(
            percentile_approx("along", 0.5).alias("median")
        )
        child_cell = col("cell") * 2 + (col("along") > col("median")).cast("long")
        with_medians = join_lookup(assignments, materialize(medians), ["cell"], ["id"])
        assignments = with_medians.select("id", "vector", child_cell.alias("cell"))
    return assignments
