"""Utilities for applying vectorized functions to a column in size-limited slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tideline.functions.columns import as_column
from tideline.session import register_pickle_by_value

MAX_SLICE_ROWS = 8192


def sanitize_utf8(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing nulls with an empty string and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text).cast("string"), lit("")))


def map_slices(
    column: Column,
    work: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int,
) -> Column:
    """Apply ``work`` to a string or array column in slices of about ``slice_size`` bytes or elements."""
    register_pickle_by_value()

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(work, slices(batch, slice_size))

    return arrow_udf(process_batches, return_type)(column)


def slices(values: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_size`` bytes or elements. An oversized row gets its own slice."""
    offsets, start = _get_offsets(values), 0
    while start < len(values):
        rows_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start
        )
        num_rows = min(max(rows_within_limit, 1), MAX_SLICE_ROWS)
        yield values.slice(start, num_rows)
        start += num_rows


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated string bytes, along with the string offsets."""
    offsets = _get_offsets(values)
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array whose i-th value is the bytes of ``items[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def padded_matrix(vectors: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Stack arrays as the rows of a matrix, zero-padding shorter ones. The input must not contain nulls."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = np.diff(_get_offsets(vectors))
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _get_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    raw_offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return raw_offsets[values.offset :].astype(np.int64, copy=False)
