"""Versioned Parquet tables that support safe full-table and partition overwrites.

Spark's overwrite mode clears the target before it computes, so a failed job destroys the table.
Here every write goes to a new folder and becomes visible once a manifest references it::

    _versions/gold/daily_report/_manifests/0000000002.json
    _versions/gold/daily_report/write=1-3f9c.../fecha=2024-04-01/part-....parquet
    _versions/gold/daily_report/write=2-b410.../fecha=2024-04-02/part-....parquet

A fixed-path table also supports clients that do not read manifests. After a commit, the previous
version's files are swapped out for the new ones, so that `gold/store_report/*.parquet` always
contains exactly the current rows.
"""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillworks.schemas import require_schema
from tillworks.session import default_settings
from tillworks.sources.storage import Manifest, Storage

ROWS_PER_FILE = 10_000_000
# Key in `notes` that lists auxiliary folders a version depends on, such as an index.
COMPANIONS = "companions"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Table:
    """A table definition: location under the lake root, schema and partition column.

    Spark sorts each task's rows by partition before writing. For tables known to have few
    partitions, set `folder_count` to use concurrent file writers and skip the sort.
    """

    location: str
    schema: StructType
    partition_by: str | None = None
    at_fixed_path: bool = False
    folder_count: int | None = None

    def open(self, spark: SparkSession, root: str) -> "Snapshot":
        """Return the latest committed snapshot."""
        manifest = Manifest.latest(Storage(spark), f"{root}/_versions/{self.location}")
        fixed_path = f"{root}/{self.location}" if self.at_fixed_path else None
        return Snapshot(spark, self, manifest, fixed_path).in_place()

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the latest snapshot, which is empty if the table was never written."""
        return self.open(spark, root).read()

    def replace(self, df: DataFrame, root: str) -> DataFrame:
        """Overwrite the whole table with `df` and read back the committed rows."""
        return self.open(df.sparkSession, root).replace(df).read()

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Collect the distinct values of the partition column in `df`."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. It stays readable after later commits unless it has a fixed path."""

    spark: SparkSession
    table: Table
    manifest: Manifest
    fixed_path: str | None

    @property
    def exists(self) -> bool:
        """Whether a version has been committed, even an empty one."""
        return self.manifest.version > 0

    @property
    def path(self) -> str:
        """The table's base path."""
        return self.manifest.table_path

    @property
    def notes(self) -> dict[str, Any]:
        """Commit metadata stored by the writer, such as its progress."""
        return self.manifest.content.get("notes", {})

    def read(self, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the others."""
        if self.fixed_path and self.exists:
            return self.spark.read.schema(self.table.schema).parquet(self.fixed_path)
        folders = self._folders
        if partitions is not None:
            folders = {
                name: folders[name] for name in self._names(partitions) & folders.keys()
            }
        return self._scan(folders)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Any] | None = None,
        notes: dict[str, Any] | None = None,
        accept: Callable[[DataFrame], bool] | None = None,
    ) -> "Snapshot":
        """Overwrite the whole table, or only the given partitions, with `df`.

        `accept` checks the written rows before the commit. If it returns False, nothing is
        committed and this snapshot is returned.
        """
        written = self._write(require_schema(df, self.table.schema))
        retained = {}
        if partitions is not None:
            replaced = self._names(partitions)
            if unexpected := written.keys() - replaced:
                raise ValueError(
                    f"rows lie outside the partitions to replace: {sorted(unexpected)}"
                )
            retained = {
                name: path
                for name, path in self._folders.items()
                if name not in replaced
            }
        if accept is not None and not accept(self._scan(written)):
            return self
        content = {"folders": retained | written, "notes": notes or {}}
        if self.fixed_path:
            content["superseded"] = self._folders.get("", "write=0-found")
        manifest = self.manifest.publish_next(content)
        return Snapshot(self.spark, self.table, manifest, self.fixed_path).in_place()

    def in_place(self) -> "Snapshot":
        """Move this version's files to the fixed path, resuming any interrupted move."""
        if not (self.fixed_path and self.exists):
            return self
        storage = self.manifest.storage
        prefix = f"v{self.manifest.version}-"
        staging_path = f"{self.path}/{self._folders['']}"
        archive_path = f"{self.path}/{self.manifest.content['superseded']}"
        if pending := storage.parquet_names(staging_path):
            stale = [
                n
                for n in storage.parquet_names(self.fixed_path)
                if not n.startswith(prefix)
            ]
            storage.finish_moves(
                {f"{self.fixed_path}/{n}": f"{archive_path}/{n}" for n in stale}
            )
            moves = {
                f"{staging_path}/{n}": f"{self.fixed_path}/{prefix}{n}" for n in pending
            }
            storage.finish_moves(moves)
        return self

    def new_folder(self) -> str:
        """Generate a unique folder name for the next version, relative to the table path."""
        return f"write={self.manifest.version + 1}-{uuid.uuid4().hex}"

    def data_folders(self) -> list[str]:
        """Return the folders containing this version's Parquet files, for external readers."""
        if self.fixed_path:
            return [self.fixed_path]
        return sorted(f"{self.path}/{folder}" for folder in self._folders.values())

    def unused_folders(self) -> list[str]:
        """Return folders from earlier or failed writes that this version does not reference."""
        if not self.exists:
            return []
        referenced = {folder.split("/")[0] for folder in self._folders.values()}
        referenced.update(self.notes.get(COMPANIONS, []))
        return [
            f"{self.path}/{name}"
            for name in self.manifest.storage.names(self.path)
            if name.startswith("write=")
            and name not in referenced
            and int(name.removeprefix("write=").split("-")[0]) <= self.manifest.version
        ]

    @property
    def _folders(self) -> dict[str, str]:
        return self.manifest.content.get("folders", {})

    def _names(self, partitions: Iterable[Any]) -> set[str]:
        column = self.table.partition_by
        return {
            f"{column}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }

    def _write(self, df: DataFrame) -> dict[str, str]:
        folder = self.new_folder()
        column = self.table.partition_by
        writer = df.write.option("maxRecordsPerFile", ROWS_PER_FILE)
        # Allow one extra writer: Spark falls back to sorting once open files reach the limit.
        count = self.table.folder_count
        with default_settings(
            df.sparkSession, {_MAX_FILE_WRITERS_KEY: str(count + 1)} if count else {}
        ):
            writer.parquet(f"{self.path}/{folder}", partitionBy=column)
        if column is None:
            return {"": folder}
        names = self.manifest.storage.names(f"{self.path}/{folder}")
        return {
            name: f"{folder}/{name}" for name in names if name.startswith(f"{column}=")
        }

    def _scan(self, folders: dict[str, str]) -> DataFrame:
        schema = self.table.schema
        if not folders:
            return create_empty_df(self.spark, schema)
        paths = sorted(f"{self.path}/{folder}" for folder in folders.values())
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))
