"""Stateful streaming operators."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from tillworks.session import default_settings

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # This metric costs an extra lookup for every key written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured.

    Without a watermark state is never evicted, and Spark's default store keeps it all on the heap.
    """
    return default_settings(spark, _ROCKSDB_STATE_SETTINGS)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it. Requires update mode.

    `dropDuplicates` would shuffle every duplicate of a hot key to one task, whereas an aggregation
    combines them map-side first. A row is new if it was first and last seen in the same batch.
    """
    return (
        stream.withColumn("increment_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("increment_time") == F.max("increment_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
