"""Backfill a streaming job's tables by replaying historical data through it."""

import math
import re
from collections.abc import Callable
from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.scratch import new_scratch_path
from tillworks.sources.storage import Storage
from tillworks.sources.tables import ROWS_PER_FILE
from tillworks.streaming.inbox import read_inbox

# Below this row count, a separate task is not worth the overhead.
_MIN_ROWS_PER_TASK = 50_000


class Feed:
    """Stages rows as Parquet and moves them to an inbox in `instalments` chunks, in file order."""

    def __init__(self, rows: DataFrame, instalments: int = 3) -> None:
        spark = rows.sparkSession
        folder = new_scratch_path(spark)
        self._storage = Storage(spark)
        self._waiting = f"{folder}/waiting"
        self.inbox = f"{folder}/inbox"

        rows_per_chunk = math.ceil(rows.count() / instalments)
        rows_per_task = max(
            rows_per_chunk // spark.sparkContext.defaultParallelism, _MIN_ROWS_PER_TASK
        )
        rows_per_file = min(rows_per_chunk, rows_per_task, ROWS_PER_FILE)
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(self._waiting)
        files = [
            name
            for name in self._storage.names(self._waiting)
            if name.endswith(".parquet")
        ]
        self._pending = batched(files, math.ceil(len(files) / instalments))
        self._storage.create_folder(self.inbox)
        self.stream = read_inbox(spark, self.inbox, rows.schema)

    def release(self) -> bool:
        """Move the next chunk of files to the inbox; return False if none remain."""
        files = next(self._pending, ())
        for name in files:
            self._storage.move(f"{self._waiting}/{name}", f"{self.inbox}/{name}")
        return bool(files)


class InPlaceFeed:
    """Exposes a folder's `files` to a stream in `instalments` chunks, without copying them."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        files: list[str],
        instalments: int,
    ) -> None:
        self._read = partial(read_inbox, spark, folder, schema)
        self._pending = batched(
            sorted(files, key=_natural_sort_key), math.ceil(len(files) / instalments)
        )
        self._released: list[str] = []

    @property
    def stream(self) -> DataFrame:
        """A stream of the files released so far. A resumed query skips those already processed."""
        escaped_names = (
            re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name) for name in self._released
        )
        return self._read(pattern="{" + ",".join(escaped_names) + "}")

    def release(self) -> bool:
        """Expose the next chunk of files to the stream; return False if none remain."""
        files = next(self._pending, ())
        self._released += files
        return bool(files)


def create_table_feed(
    spark: SparkSession, path: str, schema: StructType, instalments: int = 3
) -> Feed | InPlaceFeed:
    """Create a feed for a Parquet table, copying it unless it is a flat folder of enough files."""
    df = spark.read.schema(schema).parquet(path)
    files = sorted(unquote(file.rpartition("/")[2]) for file in df.inputFiles())
    if len(files) >= instalments and files == Storage(spark).parquet_names(path):
        return InPlaceFeed(spark, path, schema, files, instalments)
    return Feed(df, instalments)


def replay(
    start_query: Callable[[], StreamingQuery], *feeds: Feed | InPlaceFeed
) -> None:
    """Release one chunk per feed and run the query to completion, until no chunks remain."""
    while any([feed.release() for feed in feeds]):
        start_query().awaitTermination()


def _natural_sort_key(name: str) -> str:
    """Return a sort key that puts `part-2` before `part-10`, preserving write order."""
    return re.sub(r"\d+", lambda match: match[0].zfill(20), name)
