"""Working storage that outlives any executor: the shared folder in `spark.checkpoint.dir`."""

import math
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64

from tillworks.sources.storage import Storage


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage and truncate its lineage."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but write compressed Parquet so that reads can use column pruning."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_into_chunks(df: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Split `df` into one or more independently readable chunks of about `chunk_size` rows."""
    spark, df = df.sparkSession, materialize(df)
    num_chunks = math.ceil(df.count() / chunk_size)
    if num_chunks <= 1:
        yield df
        return
    path = new_scratch_path(spark)
    chunk_id = pmod(xxhash64(monotonically_increasing_id()), lit(num_chunks))
    chunked_df = df.withColumn("instalment", chunk_id).hint("rebalance", "instalment")
    chunked_df.write.parquet(path, partitionBy="instalment")
    for name in Storage(spark).names(path):
        if name.startswith("instalment="):
            yield spark.read.schema(df.schema).parquet(f"{path}/{name}")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in shared storage."""
    return f"{_get_scratch_root(spark)}/work-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")
