"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql.functions import lit, nullif, repeat

from tests.support import row_multiset, physical_plan, create_session
from tillworks.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    with_join_hint,
    prefilter_by_keys,
)
from tillworks.plans import audits, dashboard, products, sales


@pytest.fixture
def plan_of(spark, data_dir):
    verbose_session = create_session(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    )
    return lambda query: physical_plan(query(verbose_session, data_dir))


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (sales.top_stores_in_category, "EqualTo(categoria,Alimentación Fresca)"),
        (audits.invalid_lines, "LessThanOrEqual(cantidad,0)"),
        (dashboard.store_detail, "EqualTo(tienda_id,TIENDA_01)"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan_of, query, condition):
    assert condition in plan_of(query)


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (audits.bronze_row_count, set()),
        (sales.top_products, {"producto", "categoria"}),
        (sales.sales_by_hour, {"timestamp", "precio_unitario", "cantidad"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(plan_of, query, columns):
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan_of(query))
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize("query", [sales.top_stores, sales.top_products])
def test_top_n_avoids_global_sort(plan_of, query):
    assert "TakeOrderedAndProject" in plan_of(query)


def test_store_skew_is_mitigated_by_shuffle_key_or_partial_group_limit(plan_of):
    first_shuffle = re.findall(
        r"hashpartitioning\(.*", plan_of(sales.gold_store_report)
    )[-1]
    assert "ticket_id" in first_shuffle
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(products.best_sellers_by_store)
    )


@pytest.mark.parametrize(
    ("width", "join"), [(1, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, width, join):
    session = create_session(spark, {BROADCAST_LIMIT_SETTING: "10000"})
    lookup = session.range(100).withColumn("name", repeat(lit("x"), width))
    assert join in physical_plan(session.range(1000).join(with_join_hint(lookup), "id"))


def test_key_prefilter_keeps_all_matches_with_few_false_positives(spark):
    join_key = nullif("id", lit(0)).alias("key")
    large_df = spark.range(100_000).select(join_key)
    small_df = spark.range(0, 100_000, 100).select(join_key)
    filtered_rows = row_multiset(prefilter_by_keys(large_df, small_df, ["key"]))
    assert filtered_rows >= row_multiset(small_df) and filtered_rows.total() < 3000
