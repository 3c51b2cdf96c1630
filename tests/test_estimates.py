"""Tests that approximate results stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import row_multiset, connect_duckdb, rows
from tillworks.operators import estimates as operators
from tillworks.operators.tickets import ticket_totals
from tillworks.plans import estimates, sql
from tillworks.sources import inputs


def test_ticket_counts(spark, any_tables):
    exact = connect_duckdb(any_tables).sql(
        f"""SELECT ['tienda_semana', 'tienda', 'semana', 'total'][grouping(tienda_id, semana) + 1],
                   tienda_id, semana, count(DISTINCT ticket_id)
            FROM (SELECT *, date_trunc('week', fecha)::DATE AS semana FROM {sql.DATED_SALES})
            WHERE {sql.HAS_TICKET_KEY} GROUP BY CUBE (tienda_id, semana) HAVING count(*) > 0"""
    )
    estimated = rows(estimates.approx_ticket_counts(spark, any_tables))
    expected = {row[:3]: row[3] for row in exact.fetchall()}
    assert {row[:3]: row[3] for row in estimated} == pytest.approx(
        expected, rel=0.05, abs=2
    )


def test_ticket_quantiles(spark, any_tables):
    exact = connect_duckdb(any_tables).sql(
        f"""SELECT tienda_id, list(amount ORDER BY amount) FROM (
                SELECT tienda_id, {sql.REVENUE}::DOUBLE AS amount FROM bronze_ventas
                WHERE {sql.HAS_TICKET_KEY} GROUP BY tienda_id, ticket_id, timestamp
            ) GROUP BY ROLLUP (tienda_id) HAVING count(*) > 0"""
    )
    amounts = dict(exact.fetchall())
    estimated = rows(estimates.approx_ticket_quantiles(spark, any_tables))
    assert len(estimated) == 3 * len(amounts)
    for store, percentile, ticket_count, amount in estimated:
        lower_rank = bisect_left(amounts[store], amount)
        upper_rank = bisect_right(amounts[store], amount)
        assert ticket_count == len(amounts[store]) and lower_rank < upper_rank
        assert lower_rank <= (percentile / 100 + 0.002) * ticket_count
        assert upper_rank >= (percentile / 100 - 0.002) * ticket_count


def assert_frequent_items(estimated: list[tuple], exact: list[tuple]) -> None:
    estimated_counts, exact_counts = (
        {row[:2]: row[2] for row in table} for table in (estimated, exact)
    )
    total_rows = sum(exact_counts.values())
    assert estimated_counts.keys() >= {
        item for item, count in exact_counts.items() if count >= 0.003 * total_rows
    }
    for item, estimate in estimated_counts.items():
        assert (
            exact_counts[item] >= 0.002 * total_rows
            and abs(estimate - exact_counts[item]) <= 0.001 * total_rows
        )


def test_best_sellers(spark, any_tables):
    exact_sql = "SELECT producto, categoria, count(*) FROM bronze_ventas GROUP BY ALL"
    estimated = rows(estimates.approx_best_sellers(spark, any_tables))
    assert_frequent_items(
        estimated, connect_duckdb(any_tables).sql(exact_sql).fetchall()
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    product = when(row_id < 1250, "early").when(row_id % 300 == 0, "steady")
    sales_df = spark.range(400_000, numPartitions=4).select(
        product.otherwise(row_id.cast("string")).alias("producto"),
        lit("x").alias("categoria"),
    )
    exact = rows(sales_df.groupBy("producto", "categoria").count())
    assert_frequent_items(rows(operators.approx_best_sellers(sales_df)), exact)


def test_sampled_revenue(spark, any_tables):
    exact = connect_duckdb(any_tables).sql(
        f"""SELECT categoria, count(*), sum(amount), sum(amount * amount) FROM (
                SELECT categoria, {sql.REVENUE}::DOUBLE AS amount FROM bronze_ventas
                WHERE {sql.HAS_TICKET_KEY} GROUP BY categoria, tienda_id, ticket_id, timestamp
            ) GROUP BY categoria"""
    )
    expected = {row[0]: row[1:] for row in exact.fetchall()}
    estimated = rows(estimates.sampled_category_revenue(spark, any_tables))
    assert len(estimated) == len(expected)
    for category, sample_size, estimated_revenue in estimated:
        ticket_count, exact_revenue, sum_of_squares = expected[category]
        assert abs(sample_size - ticket_count / 10) <= 3 + 1.5 * math.sqrt(ticket_count)
        assert abs(estimated_revenue - exact_revenue) <= 18 * math.sqrt(sum_of_squares)


def test_sampling_keeps_whole_tickets_and_is_deterministic_per_seed(spark, data_dir):
    sales_df = inputs.sales(spark, data_dir)

    def sample_ticket_totals(df, seed: int):
        return row_multiset(ticket_totals(operators.sample_tickets(df, 0.1, seed)))

    sample = sample_ticket_totals(sales_df, 1)
    assert (
        sample
        == sample_ticket_totals(sales_df.repartition(5, "producto"), 1)
        != sample_ticket_totals(sales_df, 2)
    )
    assert sample < row_multiset(ticket_totals(sales_df))
