"""Exact ranks, running totals and medians of groups that are too large for one task.

A plain window sorts each group in a single task. These operators distribute each group across as
many tasks as its size requires.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    spark_partition_id,
)

from tillworks.functions.columns import ColumnOrName, as_column
from tillworks.scratch import materialize


def ranking_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Return the standard rank order: `measure` descending, tie-breakers ascending, nulls last."""
    return [desc_nulls_last(measure), *map(asc_nulls_last, tie_breakers)]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `puesto`.

    Spark applies the limit within each task before the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("puesto", row_number).filter(col("puesto") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("puesto")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount: ColumnOrName,
) -> DataFrame:
    """Add `preceding`, the sum of `amount` over a group's earlier rows, and `group_total`.

    The rows are range-partitioned evenly. Each partition is summed independently and offset by the
    totals of earlier partitions. `keys` must not be null, and `order_by` must have no ties.
    """
    amount = as_column(amount)
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range", spark_partition_id()
    )
    partitioned = materialize(partitioned)

    # This window holds at most one row per range partition.
    window = Window.partitionBy(*keys)
    range_totals = partitioned.groupBy(*keys, "range").agg(
        F.sum(amount).alias("range_total")
    )
    offsets = range_totals.select(
        *keys,
        "range",
        (F.sum("range_total").over(window.orderBy("range")) - col("range_total")).alias(
            "offset"
        ),
        F.sum("range_total").over(window).alias("group_total"),
    )
    running_window = (
        Window.partitionBy(*keys, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, [*keys, "range"])
        .withColumn(
            "preceding", col("offset") + F.sum(amount).over(running_window) - amount
        )
        .drop("range", "offset")
    )


def rank_descending(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Add the rank `puesto`: 1 plus the number of rows in the group with a strictly higher value.

    `df` is read twice, so it should be stored or materialised.
    """
    value_counts = df.groupBy(*keys, value_column).count()
    ranks = running_totals(value_counts, keys, [desc(value_column)], "count").select(
        *keys, value_column, (col("preceding") + 1).alias("puesto")
    )
    return df.join(ranks, [*keys, value_column])


def histogram_medians(
    histogram: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Compute each group's exact median from one row per distinct value with its `count`.

    The result, `twice_median`, is the sum of the two middle values, so integers stay integers.
    """
    twice_offset = col("preceding") * 2
    is_median_bin = col("group_total").between(
        twice_offset, twice_offset + col("count") * 2
    )
    return (
        running_totals(histogram, keys, [value_column], "count")
        .filter(is_median_bin)
        .groupBy(*keys)
        .agg((F.min(value_column) + F.max(value_column)).alias("twice_median"))
    )
