"""Jobs that validate, repair, partition and sample raw sales lines into Silver tables."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnull, when

from tillworks.functions.clock import parse_date
from tillworks.operators.batches import checksum
from tillworks.operators.estimates import sample_tickets
from tillworks.operators.quality import with_first_violation
from tillworks.operators.repair import repair_lines, deduplicate_batches
from tillworks.schemas import DATE, SALES, STRING, schema
from tillworks.sources.tables import Table

# Valid and quarantined lines are two partitions, written in one pass and published atomically.
VALIDATED_SALES = Table(
    "silver/validacion",
    schema(SALES, motivo=STRING, tabla=STRING),
    "tabla",
    folder_count=2,
)
REPAIRED_SALES = Table("silver/ventas_reparadas", schema(SALES, arreglos=STRING))
SALES_BY_DAY = Table("silver/ventas_por_dia", schema(SALES, fecha=DATE), "fecha")
SAMPLED_SALES = Table("silver/ventas_muestra", SALES)

_CLEAN, _QUARANTINE = "limpias", "cuarentena"


def validate_and_quarantine(sales: DataFrame, catalog: DataFrame, root: str) -> None:
    """Write each line, unchanged, to either the clean or the quarantine partition."""
    destination = when(isnull("motivo"), _CLEAN).otherwise(_QUARANTINE)
    VALIDATED_SALES.replace(
        with_first_violation(sales, catalog).withColumn("tabla", destination), root
    )


def read_valid_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines that passed the latest validation."""
    return VALIDATED_SALES.open(spark, root).read([_CLEAN]).select(*SALES.names)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines that failed the latest validation, with the reason in `motivo`."""
    return VALIDATED_SALES.open(spark, root).read([_QUARANTINE]).drop("tabla")


def publish_repaired_sales(
    sales: DataFrame, catalog: DataFrame, root: str
) -> DataFrame:
    """Deduplicate batches, repair obvious data errors, then publish and return the table."""
    return REPAIRED_SALES.replace(
        repair_lines(deduplicate_batches(sales), catalog), root
    )


def compact_by_day(sales: DataFrame, root: str) -> DataFrame:
    """Rewrite sales partitioned by sale date and return the published table.

    Rebalancing coalesces each small partition into one file and splits skewed dates across tasks.
    The new table is published only if its row count and checksum match those of `sales`, which are
    collected as observed metrics during the rewrite.
    """
    source_metrics = Observation()
    by_day = (
        sales.withColumn("fecha", parse_date("timestamp"))
        .observe(source_metrics, *_fingerprint_aggregates())
        .hint("rebalance", "fecha")
    )

    def matches_source(written: DataFrame) -> bool:
        actual = _compute_fingerprint(written)
        # Observed metrics may be missing for empty input and double-count rows on task retries,
        # so fall back to scanning `sales` unless they match.
        return (
            actual["lines"] > 0 and actual == source_metrics.get
        ) or actual == _compute_fingerprint(sales)

    previous_snapshot = SALES_BY_DAY.open(sales.sparkSession, root)
    current_snapshot = previous_snapshot.replace(by_day, accept=matches_source)
    if current_snapshot is previous_snapshot:
        raise RuntimeError(
            "the compacted files differ from their source and were not published"
        )
    return current_snapshot.read()


def write_sample(
    sales: DataFrame, root: str, fraction: float, seed: int = 0
) -> DataFrame:
    """Write a deterministic sample of complete receipts and return the published table."""
    return SAMPLED_SALES.replace(sample_tickets(sales, fraction, seed), root)


def _compute_fingerprint(df: DataFrame) -> dict:
    return df.agg(*_fingerprint_aggregates()).first().asDict()


def _fingerprint_aggregates() -> list[Column]:
    return [count("*").alias("lines"), checksum(SALES.names).alias("checksum")]
