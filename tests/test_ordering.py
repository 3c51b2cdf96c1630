"""Tests for ranks, running totals and medians when a group spans multiple partitions."""

import random
import statistics

import pytest

from tests.support import make_df, rows, create_session
from tillworks.operators import ordering
from tillworks.schemas import LONG, STRING, schema


@pytest.fixture(scope="module")
def groups() -> dict[str, list[int]]:
    rng = random.Random(0)
    sizes = {"hot": 600, "odd": 31, "pair": 2, "single": 1}
    return {
        key: [rng.randint(-40, 40) for _ in range(size)] for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def table(spark, groups):
    no_coalesce_session = create_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    records = [
        (key, *indexed_value)
        for key in groups
        for indexed_value in enumerate(groups[key])
    ]
    return make_df(
        no_coalesce_session, records, schema(key=STRING, position=LONG, value=LONG)
    )


def test_running_totals(table, groups):
    result = ordering.running_totals(table, ["key"], ["position"], "value")
    assert sorted(rows(result, "key", "position", "preceding", "group_total")) == [
        (key, position, sum(values[:position]), sum(values))
        for key, values in groups.items()
        for position in range(len(values))
    ]


def test_ties_share_a_rank(table, groups):
    result = ordering.rank_descending(table, ["key"], "value")
    assert sorted(rows(result, "key", "position", "puesto")) == [
        (key, position, 1 + sum(other > value for other in values))
        for key, values in groups.items()
        for position, value in enumerate(values)
    ]


def test_medians(table, groups):
    result = ordering.histogram_medians(
        table.groupBy("key", "value").count(), ["key"], "value"
    )
    assert dict(rows(result)) == {
        key: 2 * statistics.median(groups[key]) for key in groups
    }
