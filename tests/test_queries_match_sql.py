"""Tests that every query expressible in SQL matches its reference SQL run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.awkward import write_awkward_tables
from tests.support import (
    NO_BROADCASTS,
    connect_duckdb,
    create_session,
    write_raw_tables,
)
from tillworks.plans import (
    audits,
    dashboard,
    lake,
    prices,
    products,
    reviews,
    sales,
    stores,
    streams,
    warehouse,
)

REFERENCE_SQL = {
    lake.land_sales_batch: sales.ALL_LINES_SQL,
    lake.append_bronze: lake.BATCH_TOTALS_SQL,
    lake.scan_bronze: lake.BRONZE_LINES_SQL,
    lake.scan_glob: lake.FIRST_UPLOADS_SQL,
    lake.refresh_gold: sales.GOLD_REPORT_SQL,
    lake.overwrite_gold: lake.UPDATED_GOLD_SQL,
    lake.ingest_and_refresh: lake.UPDATED_GOLD_SQL,
    lake.resume_interrupted_refresh: lake.LAYERS_BY_STORE_SQL,
    lake.layer_views: lake.VIEW_TOTALS_SQL,
    lake.incremental_gold_merge: lake.MERGED_GOLD_SQL,
    lake.replace_resent_batches: lake.UPSERTED_BATCHES_SQL,
    lake.validate_and_quarantine: lake.LINE_VIOLATIONS_SQL,
    lake.compact_bronze_by_day: lake.DAY_TOTALS_SQL,
    lake.backfill_daily_report: lake.DAILY_REPORT_SQL,
    sales.gold_store_report: sales.GOLD_REPORT_SQL,
    sales.revenue_subtotals: sales.REVENUE_SUBTOTALS_SQL,
    sales.line_totals: sales.LINE_TOTALS_SQL,
    sales.category_lines: sales.CATEGORY_LINES_SQL,
    sales.union_batches: sales.ALL_LINES_SQL,
    sales.top_stores: sales.TOP_STORES_SQL,
    sales.top_stores_in_category: sales.TOP_STORES_IN_CATEGORY_SQL,
    sales.top_products: sales.TOP_PRODUCTS_SQL,
    sales.avg_line_by_category: sales.AVG_LINE_BY_CATEGORY_SQL,
    sales.category_summary: sales.CATEGORY_SUMMARY_SQL,
    sales.sales_by_hour: sales.SALES_BY_HOUR_SQL,
    dashboard.scan_gold: sales.GOLD_REPORT_SQL,
    dashboard.dashboard_kpis: dashboard.DASHBOARD_KPIS_SQL,
    dashboard.store_ranking: dashboard.STORE_RANKING_SQL,
    dashboard.store_list: dashboard.STORE_LIST_SQL,
    dashboard.store_detail: dashboard.STORE_DETAIL_SQL,
    dashboard.below_average: dashboard.BELOW_AVERAGE_SQL,
    dashboard.stores_below_average: dashboard.STORES_BELOW_AVERAGE_SQL,
    dashboard.category_mix_by_store: dashboard.CATEGORY_MIX_SQL,
    audits.bronze_row_count: audits.ROW_COUNT_SQL,
    audits.invalid_line_count: audits.INVALID_LINE_COUNT_SQL,
    audits.invalid_lines: audits.INVALID_LINES_SQL,
    audits.bronze_column_profile: audits.COLUMN_PROFILE_SQL,
    audits.catalog_conformance: audits.CATALOG_CONFORMANCE_SQL,
    audits.price_outlier_lines: audits.PRICE_OUTLIERS_SQL,
    audits.ticket_id_collisions: audits.TICKET_ID_COLLISIONS_SQL,
    audits.batch_arrival_audit: audits.BATCH_ARRIVALS_SQL,
    audits.arrival_completeness: audits.ARRIVAL_COMPLETENESS_SQL,
    audits.duplicate_batches: audits.DUPLICATE_BATCHES_SQL,
    audits.resent_batch_changes: audits.BATCH_CHANGES_SQL,
    audits.reconcile_by_store: audits.RECONCILE_BY_STORE_SQL,
    audits.reconcile_layers: audits.RECONCILE_LAYERS_SQL,
    stores.ticket_baskets: stores.RECEIPTS_SQL,
    stores.store_ticket_metrics: stores.STORE_TICKET_METRICS_SQL,
    stores.store_peak_hours: stores.PEAK_HOURS_SQL,
    stores.daily_store_trend: stores.DAILY_TREND_SQL,
    stores.weekly_store_rank_moves: stores.WEEKLY_RANK_MOVES_SQL,
    stores.store_silent_periods: stores.SALES_GAPS_SQL,
    stores.store_day_anomalies: stores.DAY_ANOMALIES_SQL,
    stores.revenue_bridge: stores.REVENUE_BRIDGE_SQL,
    stores.like_for_like_growth: stores.LIKE_FOR_LIKE_SQL,
    products.best_sellers_by_store: products.STORE_BEST_SELLERS_SQL,
    products.product_abc_classes: products.ABC_CLASSES_SQL,
    products.suspected_stockouts: products.STOCKOUTS_SQL,
    prices.product_price_history: prices.PRICE_HISTORY_SQL,
    prices.price_elasticity: prices.PRICE_ELASTICITY_SQL,
    prices.promotion_uplift: prices.PROMOTION_UPLIFT_SQL,
    prices.calendar_promotion_uplift: prices.CALENDAR_UPLIFT_SQL,
    prices.category_price_index: prices.PRICE_INDEX_SQL,
    products.product_pair_affinity: products.PAIR_AFFINITY_SQL,
    products.product_centrality: products.CENTRALITY_SQL,
    products.product_affinity_groups: products.AFFINITY_GROUPS_SQL,
    reviews.refresh_reviews: reviews.BEST_SELLER_REVIEWS_SQL,
    reviews.review_prompts: reviews.PROMPTS_SQL,
    reviews.complete_prompts: reviews.FAKE_COMPLETIONS_SQL,
    reviews.review_records: reviews.REVIEW_RECORDS_SQL,
    reviews.write_reviews: reviews.LATEST_MODEL_REVIEWS_SQL,
    reviews.upsert_latest_reviews: reviews.CURRENT_REVIEWS_SQL,
    reviews.fill_missing_reviews: reviews.FILLED_REVIEWS_SQL,
    reviews.pending_review_calls: reviews.PENDING_CALLS_SQL,
    reviews.model_call_report: reviews.MODEL_CALLS_SQL,
    reviews.latest_reviews: reviews.LATEST_REVIEWS_SQL,
    reviews.review_length_audit: reviews.REVIEW_LENGTHS_SQL,
    reviews.complaint_terms: reviews.COMPLAINT_TERMS_SQL,
    reviews.product_sales_and_reviews: reviews.PRODUCT_REPORT_SQL,
    reviews.sales_around_reviews: reviews.SALES_AROUND_REVIEWS_SQL,
    streams.stream_bronze_ingest: lake.BATCH_TOTALS_SQL,
    streams.stream_gold_report: sales.GOLD_REPORT_SQL,
    streams.stream_hourly_store_sales: streams.HOURLY_SALES_SQL,
    streams.stream_ticket_totals: streams.TICKET_TOTALS_SQL,
    streams.stream_store_sessions: streams.STORE_SESSIONS_SQL,
    streams.stream_daily_best_sellers: streams.DAILY_BEST_SELLERS_SQL,
    streams.stream_quality_alerts: streams.QUALITY_ALERTS_SQL,
    streams.stream_sales_and_reviews: streams.PRODUCT_DAYS_SQL,
    warehouse.publish_layers_by_path: warehouse.LAYERS_BY_STEP_SQL,
    warehouse.run_sql_questions: warehouse.QUERY_RESULTS_SQL,
    warehouse.gold_report_history: warehouse.GOLD_VERSIONS_SQL,
}

SORTED_RESULTS = {
    audits.reconcile_by_store,
    dashboard.below_average,
    dashboard.store_list,
    dashboard.store_ranking,
    dashboard.stores_below_average,
    reviews.latest_reviews,
    sales.avg_line_by_category,
    sales.category_summary,
    sales.sales_by_hour,
    sales.top_products,
    sales.top_stores,
    sales.top_stores_in_category,
}

# Monetary amounts must match exactly; only these ratios and fitted values use a tolerance.
INEXACT_COLUMNS = {
    "centralidad",
    "crecimiento",
    "cuota",
    "cuota_acumulada",
    "cuota_positiva",
    "descuento",
    "elasticidad",
    "incremento",
    "indice",
    "intercepto",
    "palabras_media",
    "por_cesta",
    "por_precio",
    "por_tickets",
    "tras_0d",
    "tras_1d",
    "tras_3d",
    "tras_7d",
    "unidades_esperadas",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, tmp_path_factory) -> tuple[str, dict[str, str]]:
    """Return an input directory and the Spark session config to query it with."""
    input_dir = tmp_path_factory.mktemp(request.param)
    if request.param == "awkward":
        # Disable broadcasts so joins use the same strategy as on large tables.
        return write_awkward_tables(input_dir), NO_BROADCASTS
    if request.param == "empty":
        return write_raw_tables(input_dir), {}
    return request.getfixturevalue("data_dir"), {}


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield a future per selected query. Small jobs are mostly idle, so run them concurrently."""
    input_dir, session_conf = tables

    def run_query(query) -> pa.Table:
        return query(create_session(spark, session_conf), input_dir).toArrow()

    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["query"] for item in test_items
    )
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, tables, results):
    expected = connect_duckdb(tables[0]).sql(REFERENCE_SQL[query]).to_arrow_table()
    actual = results[query].result()

    assert actual.column_names == expected.column_names
    assert duckdb.from_arrow(actual).types == duckdb.from_arrow(expected).types
    assert actual.num_rows == expected.num_rows
    if query not in SORTED_RESULTS:
        actual = sort_by_exact_columns(actual)
        expected = sort_by_exact_columns(expected)
    for name in actual.column_names:
        if name in INEXACT_COLUMNS:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def sort_by_exact_columns(table: pa.Table) -> pa.Table:
    exact_columns = [
        f'"{name}"' for name in table.column_names if name not in INEXACT_COLUMNS
    ]
    return duckdb.from_arrow(table).order(", ".join(exact_columns)).to_arrow_table()
