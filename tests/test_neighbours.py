"""Tests for approximate nearest neighbours against brute-force pairwise distances."""

import numpy as np
import pytest

from tests.scoring import pairwise_distances
from tests.support import rows
from tillworks.operators.neighbours import assign_forest_cells, nearest_neighbours
from tillworks.scratch import materialize


def make_points_df(spark, vectors: np.ndarray):
    sparse_vectors = [list(enumerate(vector)) for vector in vectors.tolist()]
    schema_ddl = "id long, vector array<struct<axis int, value double>>"
    return materialize(spark.createDataFrame(enumerate(sparse_vectors), schema_ddl))


def test_neighbour_distances_are_near_optimal_with_duplicate_points(spark):
    vectors = np.random.default_rng(0).dirichlet(np.ones(12), 960)
    vectors[:320] = vectors[0]
    distances = pairwise_distances(vectors, vectors)
    np.fill_diagonal(distances, np.inf)
    sorted_distances = np.sort(distances, axis=1)

    result = nearest_neighbours(make_points_df(spark, vectors), 3, cell_size=64)
    actual = rows(result, "id", "puesto", "neighbour", "distance")
    assert (
        len({(point, neighbour) for point, _, neighbour, _ in actual})
        == len(actual)
        == 3 * len(vectors)
    )
    assert all(
        distance == pytest.approx(distances[point, neighbour])
        for point, _, neighbour, distance in actual
    )
    within_tolerance = [
        distance <= 1.25 * sorted_distances[point, rank - 1] + 1e-12
        for point, rank, _, distance in actual
    ]
    assert np.mean(within_tolerance) >= 0.95


def test_comparisons_scale_linearly_with_point_count(spark):
    def count_comparisons(num_points: int) -> int:
        points = make_points_df(
            spark, np.random.default_rng(num_points).dirichlet(np.ones(5), num_points)
        )
        return sum(
            size**2
            for _, size in rows(
                assign_forest_cells(points, 4, 50).groupBy("cell").count()
            )
        )

    assert count_comparisons(400) <= 4.1 * count_comparisons(100)


@pytest.mark.parametrize("count", [1, 3])
def test_returns_all_other_points_when_fewer_than_k(spark, count):
    assert nearest_neighbours(
        make_points_df(spark, np.eye(3)[:count]), 3
    ).count() == count * (count - 1)
