"""Helpers for limiting Arrow batch sizes and viewing Arrow columns as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tripstrata.session import borrowed_settings


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to a few megabytes for jobs run in this context.

    Each task holds several off-heap copies of its batch, so Spark's default batch size costs hundreds
    of megabytes per core.
    """
    return borrowed_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    )


def _is_list(column: pa.Array) -> bool:
    return pa.types.is_list(column.type) or pa.types.is_large_list(column.type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _row_offsets(column: pa.Array) -> np.ndarray:
    return lengths_to_offsets(
        (pc.list_value_length if _is_list(column) else pc.binary_length)(
            column
        ).to_numpy()
    )


def flatten_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's flattened list elements or string bytes, and its row offsets. Rows must be non-null."""
    offsets = _row_offsets(column)
    if _is_list(column):
        return column.flatten().to_numpy(), offsets
    data = pa.concat_arrays([column]).buffers()[2] or b""
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def slice_batches(
    batches: Iterable[pa.RecordBatch], col_name: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `target_size` bytes or elements of `col_name`."""
    for batch in batches:
        slice_ids = _row_offsets(batch[col_name])[:-1] // target_size
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column where row i holds the bytes of `data[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )
