"""Registry of named reports whose only input is the data lake."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import curation
from tillworks.jobs.reports import DAILY_REPORT
from tillworks.jobs.reviews import CURRENT_REVIEWS
from tillworks.operators import (
    affinity,
    batches,
    dashboard,
    growth,
    prices,
    products,
    quality,
    reconcile,
    sales,
    stores,
    tickets,
)
from tillworks.sources.bronze import scan_bronze
from tillworks.sources.layers import REVIEWS, gold_or_empty
from tillworks.streaming import reports as live
from tillworks.streaming.sessions import STORE_SESSIONS
from tillworks.streaming.tickets import read_ticket_totals

# Takes a SparkSession and the data lake root path.
Report = Callable[[SparkSession, str], DataFrame]

_BRONZE_REPORTS = (
    quality.bronze_row_count,
    quality.invalid_line_count,
    quality.invalid_lines,
    quality.column_profile,
    quality.price_outlier_lines,
    batches.duplicate_batches,
    sales.top_stores,
    sales.top_stores_in_category,
    sales.top_products,
    sales.avg_line_by_category,
    sales.category_summary,
    sales.sales_by_hour,
    sales.revenue_subtotals,
    tickets.ticket_id_collisions,
    tickets.store_ticket_metrics,
    tickets.store_peak_hours,
    stores.daily_store_trend,
    stores.weekly_store_rank_moves,
    stores.store_silent_periods,
    stores.store_day_anomalies,
    growth.revenue_bridge,
    growth.like_for_like_growth,
    products.best_sellers_by_store,
    products.product_abc_classes,
    products.suspected_stockouts,
    prices.product_price_history,
    prices.price_elasticity,
    prices.promotion_uplift,
    affinity.product_pair_affinity,
    affinity.frequent_product_sets,
    affinity.association_rules,
    affinity.product_centrality,
    affinity.product_affinity_groups,
)
_GOLD_REPORTS = (
    dashboard.dashboard_kpis,
    dashboard.store_ranking,
    dashboard.store_list,
    dashboard.below_average,
    dashboard.category_mix_by_store,
)


def lake_reports() -> dict[str, Report]:
    """Map names to reports with default parameters and to readers of job-maintained tables."""
    return {
        **{
            transform.__name__: _make_report(transform, scan_bronze)
            for transform in _BRONZE_REPORTS
        },
        **{
            transform.__name__: _make_report(transform, gold_or_empty)
            for transform in _GOLD_REPORTS
        },
        "reconcile_by_store": _make_report(
            reconcile.reconcile_by_store, scan_bronze, gold_or_empty
        ),
        "daily_report": DAILY_REPORT.read,
        "quarantine": curation.quarantined_lines,
        "repaired_sales": curation.REPAIRED_SALES.read,
        "reviews": REVIEWS.read,
        "current_reviews": CURRENT_REVIEWS.read,
        "hourly_sales": live.HOURLY_SALES.read,
        "daily_best_sellers": live.DAILY_BEST_SELLERS.read,
        "product_days": live.PRODUCT_DAYS.read,
        "quality_alerts": live.QUALITY_ALERTS.read,
        "store_sessions": STORE_SESSIONS.read,
        "ticket_totals": read_ticket_totals,
    }


def _make_report(transform: Callable[..., DataFrame], *readers: Report) -> Report:
    return lambda spark, root: transform(*(read(spark, root) for read in readers))
