"""The Gold report, the review table, and the SQL views over the layers."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillworks import schemas
from tillworks.sources.bronze import scan_bronze
from tillworks.sources.tables import Table, create_empty_df

log = logging.getLogger(__name__)

GOLD_REPORT = Table("gold/store_report", schemas.GOLD, at_fixed_path=True)
REVIEWS = Table("bronze/reviews", schemas.REVIEWS, at_fixed_path=True)

# Maps C strptime directives to the equivalent Spark datetime patterns.
_TIME_DIRECTIVES = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
}
# The POS timestamp format, and a regex for strings where a cast is equivalent to parsing with it.
_POS_TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"
_CASTABLE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def scan_gold(spark: SparkSession, root: str) -> DataFrame | None:
    """Read the published Gold report, or return None if it does not exist yet."""
    snapshot = GOLD_REPORT.open(spark, root)
    return snapshot.read() if snapshot.exists else None


def gold_or_empty(spark: SparkSession, root: str) -> DataFrame:
    """Read the Gold report, or log a warning and return an empty one before the first refresh."""
    gold_df = scan_gold(spark, root)
    if gold_df is None:
        log.warning("No data yet: the Gold report has not been built")
        return create_empty_df(spark, schemas.GOLD)
    return gold_df


def overwrite_gold(gold_df: DataFrame, root: str) -> None:
    """Overwrite the Gold report. If computing or writing it fails, the previous version is kept."""
    GOLD_REPORT.open(gold_df.sparkSession, root).replace(gold_df)


def write_reviews(reviews_df: DataFrame, root: str, table: Table = REVIEWS) -> bool:
    """Overwrite a review table unless `reviews_df` is empty; return whether it was overwritten."""
    snapshot = table.open(reviews_df.sparkSession, root)
    return (
        snapshot.replace(reviews_df, accept=lambda df: not df.isEmpty()) is not snapshot
    )


def register_layer_views(spark: SparkSession, root: str) -> None:
    """Register `v_bronze_ventas`, its alias `ventas_raw`, and `v_gold_reporte` for ad-hoc SQL.

    A view's file listing is fixed when it is created, so register the views again after a write.
    Also registers the `strptime` SQL function.
    """
    bronze_df = scan_bronze(spark, root)
    bronze_df.createOrReplaceTempView("v_bronze_ventas")
    bronze_df.createOrReplaceTempView("ventas_raw")
    gold_or_empty(spark, root).createOrReplaceTempView("v_gold_reporte")
    _register_strptime(spark)


def _register_strptime(spark: SparkSession) -> None:
    """Register a `strptime(text, '%Y-%m-%d ...')` SQL function that returns null on invalid input.

    `to_timestamp_ntz` raises on malformed input, so it is guarded by `try_to_timestamp`. Timestamps
    in the POS format are cast instead, which is much cheaper than parsing them twice.
    """
    pattern = "layout"
    for directive, spark_pattern in _TIME_DIRECTIVES.items():
        pattern = f"replace({pattern}, '{directive}', '{spark_pattern}')"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION strptime(text STRING, layout STRING)
            RETURNS TIMESTAMP_NTZ
            RETURN CASE WHEN layout = '{_POS_TIMESTAMP_FORMAT}' AND text RLIKE r'{_CASTABLE_TIMESTAMP_PATTERN}'
                        THEN try_cast(text AS TIMESTAMP_NTZ)
                        WHEN year(try_to_timestamp(text, {pattern})) BETWEEN 1 AND 9999
                        THEN to_timestamp_ntz(text, {pattern}) END"""
    )
