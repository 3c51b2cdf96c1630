"""Price history, price elasticity, promotion uplift and price indices.

Lines are first aggregated by product and day, so a per-product window holds at most one row per
calendar day, regardless of sales volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    log,
    max_by,
    min_by,
    percentile,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillworks.functions.clock import with_parsed_timestamp, week_start
from tillworks.functions.columns import sum_or_zero
from tillworks.functions.money import revenue_cents, to_cents, to_euros, widen_integer
from tillworks.operators.joins import union_by_name
from tillworks.scratch import materialize


def daily_modal_prices(sales: DataFrame) -> DataFrame:
    """Return `units` and the modal price (`cents`) per product and `fecha`.

    Ties resolve to the lowest price. Unlike the mean, the mode is robust to mistyped prices.
    """
    price_counts = (
        _filter_priced_lines(sales)
        .groupBy("producto", "fecha", to_cents("precio_unitario").alias("cents"))
        .agg(count("*").alias("lines"), sum_or_zero("cantidad").alias("units"))
    )
    return price_counts.groupBy("producto", "fecha").agg(
        max_by("cents", struct("lines", -col("cents"))).alias("cents"),
        F.sum("units").alias("units"),
    )


def product_price_history(sales: DataFrame) -> DataFrame:
    """Return the periods in which each product's modal price was constant."""
    window = Window.partitionBy("producto").orderBy("fecha")
    price_changed = col("cents") != col("previous")
    return (
        daily_modal_prices(sales)
        .withColumn("previous", lag("cents").over(window))
        .withColumn("period", count_if(price_changed).over(window))
        .groupBy("producto", "period")
        .agg(
            F.min("fecha").alias("desde"),
            F.max("fecha").alias("hasta"),
            count("*").alias("dias"),
            to_euros(F.min("cents")).alias("precio"),
            to_euros(F.min(when(price_changed, col("previous")))).alias(
                "precio_anterior"
            ),
        )
        .drop("period")
    )


def price_elasticity(
    sales: DataFrame, min_days: int = 14, min_range_percent: int = 5
) -> DataFrame:
    """Fit a least-squares regression of log daily unit share on log daily price per product.

    Products with fewer than `min_days` selling dates, or a price range below `min_range_percent`,
    are excluded.
    """
    daily_sales = (
        _filter_priced_lines(_filter_purchases(sales))
        .groupBy("producto", "fecha")
        .agg(revenue_cents().alias("cents"), F.sum("cantidad").alias("units"))
    )
    price = col("cents") / col("units")
    log_price = log(to_euros(price))
    log_share = log(col("units") / col("day_units"))
    fits = (
        _with_day_units(daily_sales)
        .groupBy("producto")
        .agg(
            count("*").alias("dias"),
            regr_slope(log_share, log_price).alias("elasticidad"),
            regr_intercept(log_share, log_price).alias("intercepto"),
            min_by(struct("cents", "units"), price).alias("low"),
            max_by(struct("cents", "units"), price).alias("high"),
        )
    )
    # Prices are fractions, so cross-multiply to compare them exactly.
    high = widen_integer("high.cents") * col("low.units")
    low = widen_integer("low.cents") * col("high.units")
    is_valid_fit = (col("dias") >= min_days) & (
        high * 100 >= low * (100 + min_range_percent)
    )
    return fits.filter(is_valid_fit).drop("low", "high")


def promotion_uplift(
    sales: DataFrame,
    min_discount_percent: int = 5,
    lookback_days: int = 28,
    min_days: int = 5,
) -> DataFrame:
    """Compare each product's units sold on promotion with its regular-price baseline.

    On a promotion day the modal price is at least `min_discount_percent` below the trailing median.
    The baseline uses the product's share of chain-wide units on regular days, so high traffic is
    not mistaken for uplift. Days without a sale have no price, so products need at least `min_days`
    promotion days and `min_days` regular days.
    """
    window = Window.partitionBy("producto").orderBy(unix_date("fecha"))
    regular_price = percentile("cents", 0.5).over(
        window.rangeBetween(-lookback_days, -1)
    )
    is_promo = col("cents") * 100 <= col("regular") * (100 - min_discount_percent)

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)))

    baseline_share = sum_if("units", ~is_promo) / sum_if("day_units", ~is_promo)
    return (
        _with_day_units(daily_modal_prices(_filter_purchases(sales)))
        .withColumn("regular", regular_price)
        .groupBy("producto")
        .agg(
            count_if(~is_promo).alias("dias_normales"),
            count_if(is_promo).alias("dias_promocion"),
            avg(when(is_promo, 1 - col("cents") / col("regular"))).alias("descuento"),
            sum_if("units", is_promo).alias("unidades"),
            (baseline_share * sum_if("day_units", is_promo)).alias(
                "unidades_esperadas"
            ),
        )
        .filter(least("dias_normales", "dias_promocion") >= min_days)
        .withColumn("incremento", col("unidades") / col("unidades_esperadas") - 1)
    )


def calendar_promotion_uplift(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Compare units sold on promotion with the baseline for each product in the promotion calendar.

    Unlike `promotion_uplift`, this includes promotion days on which the product had no sales;
    omitting them overstates uplift for slow sellers. The baseline uses the product's share of
    chain-wide units on all other days; `incremento` is null if it has none.

    Only days on which the chain had sales are counted, each once and at its largest discount.
    Entries that are incomplete, cancelled or end before they start are ignored.
    """
    daily_sales = materialize(
        _filter_priced_lines(_filter_purchases(sales))
        .groupBy("producto", "fecha")
        .agg(F.sum("cantidad").alias("units"))
    )
    # One row per calendar date, so the broadcast size is independent of sales volume.
    daily_totals = daily_sales.groupBy("fecha").agg(F.sum("units").alias("day_units"))
    day = unix_date("fecha")
    start, end, total_units = daily_sales.agg(
        F.min(day), F.max(day), sum_or_zero("units")
    ).first()
    promo_days = (
        promotions.dropna(subset=["producto", "desde", "hasta"])
        .withColumn("desde", greatest("desde", date_from_unix_date(lit(start))))
        .withColumn("hasta", least("hasta", date_from_unix_date(lit(end))))
        .filter("descuento > 0 AND desde <= hasta")
        .select(
            "producto", explode(sequence("desde", "hasta")).alias("fecha"), "descuento"
        )
    )
    is_promo = isnotnull("percent")

    def sum_if(column: str, condition: Column) -> Column:
        return sum_or_zero(when(condition, col(column)))

    promo_chain_units = sum_if("day_units", is_promo)
    baseline_share = try_divide(
        sum_if("units", ~is_promo), total_units - promo_chain_units
    )
    return (
        union_by_name(daily_sales, promo_days)
        .groupBy("producto", "fecha")
        .agg(sum_or_zero("units").alias("units"), F.max("descuento").alias("percent"))
        .join(broadcast(daily_totals), "fecha")
        .groupBy("producto")
        .agg(
            count_if(is_promo).alias("dias_promocion"),
            count_if(is_promo & (col("units") == 0)).alias("dias_sin_venta"),
            (avg("percent") / 100).alias("descuento"),
            sum_if("units", is_promo).alias("unidades"),
            (baseline_share * promo_chain_units).alias("unidades_esperadas"),
        )
        .filter("dias_promocion > 0")
        .withColumn("incremento", try_divide("unidades", "unidades_esperadas") - 1)
    )


def category_price_index(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute a weekly price index per category, relative to the products' long-run prices.

    Each product is compared with its own average price, so a shift in product mix towards more
    expensive items does not count as inflation.
    """
    weekly_sales = (
        daily_modal_prices(_filter_purchases(sales))
        .groupBy("producto", week_start("fecha").alias("semana"))
        .agg(
            F.sum(col("cents") * col("units")).alias("cost"),
            F.sum("units").alias("units"),
        )
    )
    window = Window.partitionBy("producto")
    long_run_price = F.sum("cost").over(window) / F.sum("units").over(window)
    return (
        weekly_sales.withColumn("long_run_cost", long_run_price * col("units"))
        .join(catalog, "producto")
        .groupBy("categoria", "semana")
        .agg(
            count("*").alias("productos"),
            F.sum("units").alias("unidades"),
            (F.sum("cost") / F.sum("long_run_cost")).alias("indice"),
        )
    )


def _with_day_units(daily_sales: DataFrame) -> DataFrame:
    """Add `day_units`, the total `units` of all products on that date."""
    daily_sales = materialize(daily_sales)
    daily_totals = daily_sales.groupBy("fecha").agg(F.sum("units").alias("day_units"))
    # One row per calendar date, so the broadcast size is independent of sales volume.
    return daily_sales.join(broadcast(daily_totals), "fecha")


def _filter_purchases(sales: DataFrame) -> DataFrame:
    return sales.filter(col("cantidad") > 0)


def _filter_priced_lines(sales: DataFrame) -> DataFrame:
    return with_parsed_timestamp(
        sales.filter(isnotnull("producto") & (col("precio_unitario") > 0))
    )
