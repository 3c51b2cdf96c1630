"""Readers for the raw tables, each a `<name>.parquet` file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks import schemas


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested ticket lines. There is no primary key: identical lines are real sales."""
    return spark.read.schema(schemas.SALES).parquet(sales_path(data_dir))


def sales_path(data_dir: str) -> str:
    """Return the file or directory path of the ingested ticket lines."""
    return f"{data_dir}/bronze_ventas.parquet"


def incoming_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the new, late-arriving and corrected ticket lines that are pending ingestion."""
    return _read(spark, data_dir, "ventas_entrantes", schemas.SALES)


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the batch upload log, which has one row per `lote_id`."""
    return _read(spark, data_dir, "lotes", schemas.UPLOADS)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product catalog, which has one row per `producto`."""
    return _read(spark, data_dir, "catalogo", schemas.CATALOG)


def read_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the promotion calendar. A product's entries may repeat, overlap or be cancelled."""
    return _read(spark, data_dir, "promociones", schemas.PROMOTIONS)


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product reviews. Rows with the same `resena_id` are duplicates."""
    return _read(spark, data_dir, "bronze_resenas", schemas.CUSTOMER_REVIEWS)


def read_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of calls to the review generation model, including the raw responses."""
    return _read(spark, data_dir, "respuestas_modelo", schemas.MODEL_REPLIES)


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
