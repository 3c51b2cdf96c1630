"""Helpers for applying Python functions to partitions in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.workers import enable_pickle_by_value

SLICE_BYTES = 4 * 1024 * 1024
_OUTPUT_ROWS = 4096

Batches = Iterable[pa.RecordBatch]


def slice_bounds(
    columns: Sequence[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield row ranges with at most `max_bytes` of string and binary data, or one oversized row."""
    row_sizes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    byte_offsets = np.concatenate([[0], np.cumsum(row_sizes)])
    start = 0
    while start < len(row_sizes):
        max_end = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        end = max(max_end, start + 1)
        yield start, end
        start = end


def map_slices(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to the batch slices of each partition; it yields lists of output columns."""
    enable_pickle_by_value()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[start:end]
            for batch in batches
            for start, end in slice_bounds(batch.columns, slice_bytes)
        )
        for columns in func(slices):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def flat_map_rows(
    rows: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call `func` with the values of each row; it yields zero or more output rows."""

    def process_slices(slices: Batches) -> Iterator[list]:
        for batch in slices:
            results = []
            for values in iter_row_tuples(batch):
                results.extend(func(*values))
                if len(results) >= _OUTPUT_ROWS:
                    yield columns_of(results)
                    results = []
            if results:
                yield columns_of(results)

    return map_slices(rows, process_slices, schema)


def iter_row_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def columns_of(rows: Sequence[tuple]) -> list[list]:
    """Transpose rows into columns. Requires at least one row."""
    return [list(column) for column in zip(*rows)]
