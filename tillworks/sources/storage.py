"""File system operations for any URI that Spark can read. None of them deletes data."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PARALLEL_MOVES = 32


class Storage:
    """Wrapper around the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._file_system(path).exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries."""
        entries = self._file_system(folder).listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def parquet_names(self, folder: str) -> list[str]:
        """Return the sorted Parquet file names directly in a folder, or `[]` if it is missing."""
        names = self.names(folder) if self.exists(folder) else []
        return [name for name in names if name.endswith(".parquet")]

    def create_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._file_system(folder).mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Move a file or folder; raise `FileExistsError` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        file_system = self._file_system(target)
        file_system.mkdirs(self._path(target).getParent())
        if not file_system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def finish_moves(self, targets: Mapping[str, str]) -> None:
        """Move files to their targets in parallel, skipping any moved by another attempt."""

        def move_if_needed(source: str, target: str) -> None:
            try:
                self.move(source, target)
            except (OSError, Py4JJavaError):
                if not self.exists(target):
                    raise

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(move_if_needed, targets, targets.values()))

    def read_json(self, path: str) -> dict[str, Any]:
        """Read and parse a small JSON file."""
        stream = self._file_system(path).open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, content: dict[str, Any]) -> None:
        """Atomically create a small JSON file; raise if it already exists."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._file_system(temp_path).create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def _file_system(self, path: str):
        return self._path(path).getFileSystem(self._configuration)


@dataclass(frozen=True)
class Manifest:
    """A versioned JSON file that lists a table's data folders.

    Creating the next manifest commits a change atomically. A job that fails before the commit
    leaves the table unchanged, and a job that started from a stale manifest gets a write conflict.
    """

    storage: Storage
    table_path: str
    version: int
    content: dict[str, Any]

    @classmethod
    def latest(cls, storage: Storage, table_path: str) -> "Manifest":
        """Return a table's latest manifest, or an empty version 0 if it has no commits."""

        def is_missing(version: int) -> bool:
            return not storage.exists(_manifest_path(table_path, version))

        # Versions are contiguous, so exponential search avoids listing an ever-growing folder.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        version = bisect_left(range(1, upper_bound), True, key=is_missing)
        content = (
            storage.read_json(_manifest_path(table_path, version)) if version else {}
        )
        return cls(storage, table_path, version, content)

    def publish_next(self, content: dict[str, Any]) -> "Manifest":
        """Commit the next version; raise `FileExistsError` if another job committed it first."""
        self.storage.create_json(
            _manifest_path(self.table_path, self.version + 1), content
        )
        return Manifest(self.storage, self.table_path, self.version + 1, content)


def _manifest_path(table_path: str, version: int) -> str:
    return f"{table_path}/_manifests/{version:010d}.json"
