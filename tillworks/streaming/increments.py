"""Exactly-once micro-batch writes to lake tables.

Receipts can arrive arbitrarily late, so there is no watermark. Each micro-batch is aggregated and
merged with the existing rows of the affected partitions. The table's manifest records the batch
ID, so a micro-batch that Spark retries after a failure is not applied twice.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.scratch import materialize
from tillworks.sources.tables import Snapshot, Table
from tillworks.streaming.state import use_rocksdb_state_store

Transformation = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MicroBatch:
    """Context for writing one micro-batch of a streaming query to the lake."""

    spark: SparkSession
    root: str
    stream_id: str
    number: int

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata that marks this micro-batch as applied to a table."""
        return {"stream": self.stream_id, "increment": self.number}

    def is_in(self, snapshot: Snapshot) -> bool:
        """Return whether `snapshot` includes this micro-batch; raise if another job wrote it."""
        if not snapshot.exists:
            return False
        if snapshot.notes.get("stream") != self.stream_id:
            raise RuntimeError(
                f"{snapshot.path} was written by another job; adding could double it"
            )
        return snapshot.notes["increment"] >= self.number

    def fold_into(
        self, table: Table, df: DataFrame, aggregate: Transformation
    ) -> list[Any]:
        """Pre-aggregate `df` and merge it into a matching table; return the affected partitions."""
        aggregated_df = materialize(aggregate(df))
        partitions = table.partitions_of(aggregated_df)
        self.merge_into(table, partitions, aggregated_df, aggregate)
        return partitions

    def merge_into(
        self,
        table: Table,
        partitions: list[Any],
        df: DataFrame,
        aggregate: Transformation,
    ) -> None:
        """Merge `df` with the existing rows of `partitions`, which must cover all rows of `df`."""
        snapshot = table.open(self.spark, self.root)
        if partitions and not self.is_in(snapshot):
            combined_df = snapshot.read(partitions).select(*df.columns).union(df)
            snapshot.replace(aggregate(combined_df), partitions, self.notes)

    def derive(
        self,
        table: Table,
        source: Table,
        partitions: list[Any],
        transform: Transformation,
    ) -> None:
        """Idempotently recompute partitions of `table` from the same partitions of `source`."""
        if partitions:
            derived_df = transform(source.open(self.spark, self.root).read(partitions))
            table.open(self.spark, self.root).replace(
                derived_df, partitions, self.notes
            )


def for_each_micro_batch(
    stream: DataFrame,
    root: str,
    name: str,
    process_batch: Callable[[DataFrame, MicroBatch], Any],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a `foreachBatch` query that is checkpointed under the lake root.

    `every` is the trigger interval, such as '5 minutes'. If it is None, the query processes all
    available data and stops.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        process_batch(batch_df, MicroBatch(spark, root, stream_id, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with use_rocksdb_state_store(spark):
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{root}/_streams/{name}")
            .foreachBatch(on_batch)
            .trigger(**trigger)
            .start()
        )
