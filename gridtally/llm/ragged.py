"""Ragged array helpers for use inside a task: variable-length rows stored as flat values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MEGABYTE = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def iter_balanced_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices of similar total size, each exceeding `limit` by at most its last row."""
    offsets = lengths_to_offsets(sizes)
    target_size = offsets[-1] // (offsets[-1] // limit + 1) + 1
    slice_starts = np.flatnonzero(run_start_mask(offsets[:-1] // target_size)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(sizes)]))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MEGABYTE
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield (row slice, texts) chunks to bound task memory. Texts are never split; nulls become empty strings."""
    texts = texts.cast(pa.large_string())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        (row_slice, texts[row_slice].fill_null(""))
        for row_slice in iter_balanced_slices(sizes, max_bytes)
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Convert ragged rows to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack ragged rows into an Arrow binary array holding the raw bytes of each row's values."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(array: pa.Array, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into offsets and values of `dtype`. The array must not contain nulls."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return (offsets - offsets[0]) // values.itemsize, values


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a list array of equal-length rows to a float64 matrix. Null elements become NaN."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
