"""Time series reports on store sales.

Lines are pre-aggregated by store and day, so each store's window partition has at most one row per
calendar day, regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lead,
    median,
    row_number,
    unix_date,
    weekday,
)

from tillworks.functions.clock import with_parsed_timestamp, week_start
from tillworks.functions.money import revenue_cents, to_euros
from tillworks.operators.ordering import rank_descending
from tillworks.scratch import materialize


def daily_store_totals(sales: DataFrame) -> DataFrame:
    """Aggregate `cents` and `lineas` per store and `fecha`.

    Lines with a null store or an unparseable timestamp are excluded.
    """
    return (
        with_parsed_timestamp(sales.filter(isnotnull("tienda_id")))
        .groupBy("tienda_id", "fecha")
        .agg(revenue_cents().alias("cents"), count("*").alias("lineas"))
    )


def daily_store_trend(sales: DataFrame) -> DataFrame:
    """Return daily revenue per store with its 7-day rolling sum, running total and 7-day lag.

    Window frames use date ranges, not row offsets: a day with no sales contributes nothing and
    leaves `ingresos_semana_anterior` null a week later.
    """
    store_window = Window.partitionBy("tienda_id").orderBy("day")

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return to_euros(
            F.sum("cents").over(store_window.rangeBetween(start_offset, end_offset))
        )

    return (
        daily_store_totals(sales)
        .withColumn("day", unix_date("fecha"))
        .select(
            "tienda_id",
            "fecha",
            to_euros("cents").alias("ingresos"),
            sum_revenue_between(-6, 0).alias("ingresos_7d"),
            sum_revenue_between(Window.unboundedPreceding, 0).alias("acumulado"),
            sum_revenue_between(-7, -7).alias("ingresos_semana_anterior"),
        )
    )


def weekly_store_rank_moves(sales: DataFrame) -> DataFrame:
    """Rank stores by weekly revenue and compute the week-over-week rank gain.

    Weeks start on Monday, and stores with equal revenue share a `puesto`. `subida` is null if the
    store had no sales in the previous week.
    """
    weekly_revenue = materialize(
        with_parsed_timestamp(sales.filter(isnotnull("tienda_id")))
        .groupBy(week_start("fecha").alias("semana"), "tienda_id")
        .agg(revenue_cents().alias("cents"))
    )
    prev_week_window = (
        Window.partitionBy("tienda_id")
        .orderBy(unix_date("semana"))
        .rangeBetween(-7, -7)
    )
    return rank_descending(weekly_revenue, ["semana"], "cents").select(
        "semana",
        "tienda_id",
        to_euros("cents").alias("ingresos"),
        "puesto",
        (F.max("puesto").over(prev_week_window) - col("puesto")).alias("subida"),
    )


def store_silent_periods(sales: DataFrame, min_days: int = 3) -> DataFrame:
    """Find gaps of at least `min_days` on which a store reported no sales but other stores did.

    Gaps are derived from each store's successive active days, so missing days are never enumerated.
    """
    active_days = materialize(daily_store_totals(sales).select("tienda_id", "fecha"))
    store_window = Window.partitionBy("tienda_id").orderBy("fecha")
    next_active_position = lead("position").over(store_window)
    gap_days = coalesce(next_active_position - 1, col("last_position")) - col(
        "position"
    )
    return (
        active_days.join(broadcast(_trading_calendar(active_days)), "fecha")
        .select(
            "tienda_id",
            col("next_day").alias("desde"),
            coalesce(lead("previous_day").over(store_window), "last_day").alias(
                "hasta"
            ),
            gap_days.cast("long").alias("dias"),
            next_active_position.isNull().alias("abierto"),
        )
        .filter(col("dias") >= min_days)
    )


def _trading_calendar(active_days: DataFrame) -> DataFrame:
    """Return one row per date on which any store had sales; size is bounded by the date range."""
    date_window = Window.orderBy("fecha")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    dates = active_days.select("fecha").distinct()
    return dates.select(
        "fecha",
        row_number().over(date_window).alias("position"),
        lag("fecha").over(date_window).alias("previous_day"),
        lead("fecha").over(date_window).alias("next_day"),
        count("*").over(full_window).alias("last_position"),
        F.max("fecha").over(full_window).alias("last_day"),
    )


def store_day_anomalies(
    sales: DataFrame, deviations: int = 5, min_days: int = 6
) -> DataFrame:
    """Detect daily revenue outliers using the median absolute deviation (MAD).

    An outlier is more than `deviations` MADs from the store's median for that weekday. Using
    medians keeps outliers from inflating the threshold. A weekday is evaluated only if the store
    has at least `min_days` observations for it and their MAD (`desviacion`) is positive.
    """
    weekday_window = Window.partitionBy("tienda_id", "weekday")
    # These medians are multiples of half or quarter cents, which doubles represent exactly.
    abs_deviation = F.abs(col("cents") - col("median"))
    return (
        daily_store_totals(sales)
        .withColumn("weekday", weekday("fecha"))
        .withColumn("median", median("cents").over(weekday_window))
        .withColumn("spread", median(abs_deviation).over(weekday_window))
        .withColumn("days", count("*").over(weekday_window))
        .filter((col("days") >= min_days) & (col("spread") > 0))
        .filter(abs_deviation > col("spread") * deviations)
        .select(
            "tienda_id",
            "fecha",
            to_euros("cents").alias("ingresos"),
            to_euros("median").alias("mediana"),
            to_euros("spread").alias("desviacion"),
        )
    )
