"""Tests for graph algorithms on challenging topologies."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests.support import make_df, rows
from tillworks.operators.graph import connected_components, weighted_pagerank
from tillworks.schemas import LONG, schema


def test_connected_components_on_long_chain_star_and_ring(spark):
    chain_nodes = random.Random(0).sample(range(150), 150)
    star_edges = [(999, leaf) for leaf in range(500, 600)]
    ring_edges = [(2000, 2001), (2001, 2002), (2002, 2000)]
    edges_df = make_df(
        spark,
        [*pairwise(chain_nodes), *star_edges, *ring_edges],
        schema(a=LONG, b=LONG),
    )
    assert sorted(rows(connected_components(edges_df))) == [
        *((node, 0) for node in range(150)),
        *((node, 500) for node in [*range(500, 600), 999]),
        *((node, 2000) for node in range(2000, 2003)),
    ]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_pagerank_matches_power_iteration(request, session):
    edges = [(0, 1, 5), (0, 2, 1), (0, 3, 2), (2, 3, 9), (4, 5, 3)]
    weights = np.zeros((6, 6))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected_ranks = np.full(6, 1 / 6)
    for _ in range(5):
        expected_ranks = 0.15 / 6 + 0.85 * weights @ (
            expected_ranks / weights.sum(axis=0)
        )

    edges_df = make_df(
        request.getfixturevalue(session), edges, schema(a=LONG, b=LONG, weight=LONG)
    )
    nodes, degrees, ranks = zip(*sorted(rows(weighted_pagerank(edges_df, 5, 0.85))))
    assert (nodes, degrees) == ((0, 1, 2, 3, 4, 5), (3, 1, 2, 2, 1, 1))
    assert ranks == pytest.approx(expected_ranks, rel=1e-12)
