"""Per-store anomaly scoring of receipts for audit review.

Four signals are each bucketed into a small range of integers. A bucket's rarity is the negative log
of its tail probability in the store, and a receipt's score is the sum of its four rarities. The
model is a set of small histograms, so every score can be explained by its largest component.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log2,
    map_from_entries,
    struct,
    when,
    zeroifnull,
)

from tillworks.functions.clock import readable_time
from tillworks.functions.money import to_cents, to_euros
from tillworks.operators.joins import join_lookup
from tillworks.operators.quality import is_invalid, median_prices
from tillworks.operators.tickets import ticket_totals
from tillworks.schemas import TICKET_KEY
from tillworks.scratch import materialize

SIGNALS = ("precio", "cantidad", "devoluciones", "hora")

# Weight of the chain-wide prior, in receipts, used to smooth each store's histograms.
_CHAIN_PRIOR_TICKETS = 50
_INVALID_HOUR = -1


def ticket_anomaly_scores(sales: DataFrame) -> DataFrame:
    """Return each receipt's `rareza_` per signal, their sum, and the top signal as `motivo`."""
    tickets = materialize(_grade_tickets(sales))
    rarity_maps = materialize(
        _compute_rarities(tickets).groupBy("tienda_id").agg(*map(_rarity_map, SIGNALS))
    )
    tickets = join_lookup(tickets, rarity_maps, ["tienda_id"], TICKET_KEY).withColumns(
        {f"rareza_{signal}": col(f"scale_{signal}")[col(signal)] for signal in SIGNALS}
    )

    rarity_cols = {signal: col(f"rareza_{signal}") for signal in SIGNALS}
    top_signal = greatest(
        *(
            struct(rarity.alias("part"), lit(name).alias("name"))
            for name, rarity in rarity_cols.items()
        )
    )
    return tickets.select(
        *TICKET_KEY,
        "lineas",
        to_euros("cents").alias("importe"),
        *rarity_cols.values(),
        sum(rarity_cols.values()).alias("puntuacion"),
        when(top_signal["part"] > 0, top_signal["name"]).alias("motivo"),
    )


def _rarity_map(signal: str) -> Column:
    """Aggregate a store's rows for one signal into a small bucket-to-rarity map."""
    entries = collect_list(when(col("signal") == signal, struct("grade", "rarity")))
    return map_from_entries(entries).alias(f"scale_{signal}")


def _grade_tickets(sales: DataFrame) -> DataFrame:
    """Bucket each receipt's max price deviation, max quantity, voided line count and hour."""
    price_ratio = to_cents("precio_unitario") * 2 / col("twice_median")
    buckets = {
        "precio": _log_bucket(F.max(F.abs(log2(price_ratio))) * 2),
        "cantidad": _log_bucket(log2(F.max("cantidad"))),
        "devoluciones": _log_bucket(log2(count_if(is_invalid()) + 1)),
    }
    hour = coalesce(F.hour(readable_time("timestamp")), lit(_INVALID_HOUR))
    with_medians = join_lookup(
        sales, median_prices(sales), ["producto"], TICKET_KEY, "left"
    )
    tickets = ticket_totals(
        with_medians, *(bucket.alias(signal) for signal, bucket in buckets.items())
    )
    return tickets.withColumn("hora", hour)


def _log_bucket(log_value: Column) -> Column:
    return zeroifnull(floor(log_value).cast("int"))


def _compute_rarities(tickets: DataFrame) -> DataFrame:
    """Compute the `rarity` of each `signal` and `grade` observed in each store."""
    histograms = materialize(
        tickets.unpivot("tienda_id", SIGNALS, "signal", "grade")
        .groupBy("tienda_id", "signal", "grade")
        .count()
    )
    chain_stats = histograms.groupBy("signal", "grade").agg(
        F.sum("count").alias("count")
    )
    chain_stats = _with_tail_counts(chain_stats, "signal").select(
        "signal", "grade", (col("tail") / col("all")).alias("chain_share")
    )
    prior = _CHAIN_PRIOR_TICKETS
    rarity = log((col("all") + prior) / (col("tail") + col("chain_share") * prior))
    return (
        _with_tail_counts(histograms, "tienda_id", "signal")
        # Safe to broadcast: buckets are logarithms or hours, giving a few hundred rows at most.
        .join(broadcast(chain_stats), ["signal", "grade"]).select(
            "tienda_id", "signal", "grade", rarity.alias("rarity")
        )
    )


def _with_tail_counts(histogram: DataFrame, *keys: str) -> DataFrame:
    """Add receipt counts: total (`all`) and in buckets as high or hours as infrequent (`tail`)."""
    severity = when(col("signal") == "hora", -col("count")).otherwise(col("grade"))
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "tail": F.sum("count").over(window.orderBy(severity.desc())),
            "all": F.sum("count").over(window),
        }
    )
