"""Columns computed from texts in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 4_000_000


def slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose ``column`` holds about ``limit``
    bytes; a row longer than that makes a part of its own."""
    values = batch.column(column)
    if pa.types.is_list(values.type):
        sizes = pc.multiply(pc.list_value_length(values), 4)
    else:
        sizes = pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_column(df: DataFrame, source: str, keep: list[str], out: str, kind: T.DataType,
               make: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``out``, computed from column ``source``.

    ``make`` runs once per task and returns the function from an Arrow array
    of values to an Arrow array of results.  Only the named columns travel to
    Python; a column of ``df`` called ``out`` is replaced.
    """
    keep = [c for c in keep if c != out]
    schema = T.StructType([df.schema[c] for c in keep] + [T.StructField(out, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, batch.num_columns - 1):
                columns = [part.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*columns, compute(part.column(part.num_columns - 1))], [*keep, out])

    return df.select(*[df[c] for c in keep], df[source].alias("\x00source")).mapInArrow(run, schema)


def ragged(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """A list array whose rows take ``counts`` consecutive ``values`` each."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def byte_rows(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary array whose rows are the bytes of ``data`` up to each of ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def row_bytes(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary array without nulls, and how many each row has."""
    _, offsets, data = rows.cast(pa.binary()).buffers()
    ends = np.frombuffer(offsets, np.int32)[rows.offset:rows.offset + len(rows) + 1]
    return np.frombuffer(data or b"", np.uint8)[ends[0]:ends[-1]], np.diff(ends)
