"""Daily revenue forecast per store: a robust level multiplied by a weekday seasonality profile.

Mistyped prices and duplicate batches cause outliers in daily revenue, so the profile is fitted on
line counts and the level is a median.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    least,
    lit,
    median,
    rint,
    sequence,
    when,
    zeroifnull,
    zip_with,
)

from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import to_euros
from tillworks.operators.stores import daily_store_totals
from tillworks.scratch import materialize

# Lookback window, in days, for the median level.
_LEVEL_DAYS = 56
# A store with no sales for this many days is treated as closed.
_CLOSED_AFTER_DAYS = 14
# Weight of the chain-wide prior, in sales lines, used to smooth each store's weekday profile.
_CHAIN_PRIOR_LINES = 500

_STORE_DAY_KEY = ["tienda_id", "fecha"]


def forecast_store_revenue(
    sales: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Fit on days before `cutoff` and return forecasts (`prevision`) with actuals (`ingresos`)."""
    daily_totals = materialize(daily_store_totals(sales))
    store_profiles = _fit_weekday_profiles(daily_totals.filter(col("fecha") < cutoff))
    weekday_factor = col("profile")[F.weekday("fecha")]

    def days_before_cutoff(days: int) -> Column:
        return lit(cutoff - timedelta(days))

    # Zero-fill days without sales since the store opened, covering at least one week.
    start_date = least(
        greatest("first_day", days_before_cutoff(_LEVEL_DAYS)), days_before_cutoff(7)
    )
    levels = (
        store_profiles.withColumn(
            "fecha", explode(sequence(start_date, days_before_cutoff(1)))
        )
        .join(daily_totals, _STORE_DAY_KEY, "left")
        .groupBy("tienda_id", "profile", "last_day")
        .agg(median(zeroifnull("cents") / weekday_factor).alias("level"))
    )
    is_active = (col("last_day") >= days_before_cutoff(_CLOSED_AFTER_DAYS)) & (
        col("level") > 0
    )
    forecast = when(is_active, rint(col("level") * weekday_factor)).otherwise(0.0)
    forecast_dates = lit([cutoff + timedelta(offset) for offset in range(horizon_days)])
    return (
        levels.withColumn("fecha", explode(forecast_dates))
        .join(daily_totals, _STORE_DAY_KEY, "left")
        .select(
            *_STORE_DAY_KEY,
            to_euros(forecast).alias("prevision"),
            to_euros(zeroifnull("cents")).alias("ingresos"),
        )
    )


def _fit_weekday_profiles(daily_totals: DataFrame) -> DataFrame:
    """Return `first_day`, `last_day` and `profile` (seven positive factors, mean 1) per store."""
    weekday_counts = [
        sum_or_zero(when(F.weekday("fecha") == weekday, col("lineas")))
        for weekday in range(7)
    ]
    chain_shares = daily_totals.agg(
        array(*((count + 1) / (F.sum("lineas") + 7) for count in weekday_counts))
    )
    store_stats = daily_totals.groupBy("tienda_id").agg(
        F.min("fecha").alias("first_day"),
        F.max("fecha").alias("last_day"),
        F.sum("lineas").alias("lines"),
        array(*weekday_counts).alias("own"),
    )
    total_weight = col("lines") + _CHAIN_PRIOR_LINES
    profile = zip_with(
        "own",
        "chain",
        lambda count, share: (count + share * _CHAIN_PRIOR_LINES) / total_weight * 7,
    )
    return store_stats.withColumn("chain", chain_shares.scalar()).select(
        "tienda_id", "first_day", "last_day", profile.alias("profile")
    )
