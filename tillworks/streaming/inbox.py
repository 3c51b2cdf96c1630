"""Streaming file source for Parquet inbox folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.schemas import SALES


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType = SALES,
    max_files: int = 1000,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Stream matching files from `folder` recursively, at most `max_files` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        # By default Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(folder, recursiveFileLookup=True, pathGlobFilter=pattern)
    )
