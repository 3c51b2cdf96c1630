"""Approximate aggregations using bounded-size sketches and deterministic sampling."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    from_json,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    to_json,
)

from tillworks.functions.clock import with_parsed_timestamp, week_start
from tillworks.functions.columns import sum_or_zero
from tillworks.functions.draws import uniform_fraction
from tillworks.functions.money import revenue_cents, to_euros
from tillworks.operators.joins import union_by_name
from tillworks.operators.tickets import filter_ticket_lines, ticket_totals
from tillworks.schemas import PRODUCT_KEY, TICKET_KEY

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Per-task sketches are first merged into this many groups, so no single task merges all of them.
_MERGE_GROUPS = 256


def ticket_sketches(sales: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of ticket IDs per store and week.

    Unlike distinct counts, sketches are mergeable.
    """
    return (
        with_parsed_timestamp(sales.dropna(subset=["ticket_id", "tienda_id"]))
        .groupBy("tienda_id", week_start("fecha").alias("semana"))
        .agg(hll_sketch_agg("ticket_id", _SKETCH_PRECISION).alias("sketch"))
    )


def approx_ticket_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ticket counts per store and week, per store, per week and overall."""
    grouping_levels = lit(["tienda_semana", "tienda", "semana", "total"])
    return (
        sketches.cube("tienda_id", "semana")
        .agg(
            grouping_levels[grouping_id()].alias("nivel"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("tickets_aprox"),
        )
        .select("nivel", "tienda_id", "semana", "tickets_aprox")
    )


def approx_ticket_quantiles(
    sales: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of receipt value per store and chain-wide (null `tienda_id`)."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = (
        ticket_totals(sales)
        .rollup("tienda_id")
        .agg(
            count("*").alias("tickets"),
            percentile_approx("cents", fractions, _QUANTILE_ACCURACY).alias("values"),
        )
    )
    by_percentile = map_from_arrays(lit(list(percentiles)), "values")
    return quantiles.select(
        "*", explode(by_percentile).alias("percentil", "cents")
    ).select("tienda_id", "percentil", "tickets", to_euros("cents").alias("importe"))


def approx_best_sellers(
    sales: DataFrame, min_share: float = 0.0025, max_error: float = 0.0005
) -> DataFrame:
    """Estimate which products have at least `min_share` of all lines, using frequent-item sketches.

    Each count is accurate to within `max_error` times the total line count, for any row order.
    """
    # A sketch that tracks m items has an error below 3 / m of its total input count.
    max_items_tracked = lit(math.ceil(3 / max_error))
    top_k = lit(math.ceil(1 / (min_share - max_error)))
    # JSON encoding distinguishes null from empty names and is safe for any characters.
    item = to_json(array(*PRODUCT_KEY))
    partial_sketches = (
        sales.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", item, max_items_tracked).alias(
                "summary"
            ),
            count("*").alias("lines"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches is an error.
    merged_sketch = partial_sketches.groupBy(lit("chain")).agg(
        call_function("approx_top_k_combine", col("summary"), max_items_tracked).alias(
            "summary"
        ),
        F.sum("lines").alias("lines"),
    )
    top_items = call_function("approx_top_k_estimate", col("summary"), top_k)
    key_values = from_json("item", "array<string>")
    return (
        merged_sketch.select("lines", inline(top_items))
        .filter(col("count") >= col("lines") * min_share)
        .select(
            key_values[0].alias("producto"),
            key_values[1].alias("categoria"),
            col("count").alias("total_aprox"),
        )
    )


def sample_tickets(sales: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample a `fraction` of receipts with all their lines, deterministically for a given seed."""
    return filter_ticket_lines(sales).filter(_ticket_sampling_value(seed) < fraction)


def estimate_category_revenue(
    sales: DataFrame, sample: DataFrame, fraction: float
) -> DataFrame:
    """Extrapolate revenue per category from a sample, reporting 0 for unsampled categories."""
    categories = filter_ticket_lines(sales).select("categoria")
    sample_revenue = sample.groupBy("categoria", *TICKET_KEY).agg(
        revenue_cents().alias("cents")
    )
    return (
        union_by_name(categories, sample_revenue.select("categoria", "cents"))
        .groupBy("categoria")
        .agg(
            count("cents").alias("tickets_muestra"),
            to_euros(sum_or_zero("cents") * (1 / fraction)).alias("ingresos_estimados"),
        )
    )


def _ticket_sampling_value(seed: int) -> Column:
    return uniform_fraction(lit(f"{seed}/sample"), *TICKET_KEY)
