"""NumPy and Arrow array helpers shared by the executor-side kernels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """View equal-length Arrow lists as a matrix. ``width`` defaults to the first list's length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    sizes = column.value_lengths().fill_null(-1).to_numpy()
    width = sizes[0] if width is None else width
    if (sizes != max(width, 1)).any() or not np.isfinite(values).all():
        raise ValueError(
            "Feature vectors must be equally long and hold only finite numbers"
        )
    return values.reshape(len(column), width)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_binary_array(records: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack consecutive ``records`` into a binary array with ``sizes[i]`` records in value ``i``."""
    offsets = (np.concatenate([[0], np.cumsum(sizes)]) * records.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def view_binary_records(blobs: pa.Array, dtype: DTypeLike) -> np.ndarray:
    """Return a zero-copy view of all records in a binary array."""
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if blobs.type == pa.large_binary() else np.int32
    )
    start, end = offsets[[blobs.offset, blobs.offset + len(blobs)]].tolist()
    return np.frombuffer(data[start:end], dtype)


def unpack(blob: pa.Scalar | bytes, dtype: DTypeLike = np.float64) -> np.ndarray:
    """Deserialize an array that was stored in a binary column with ``tobytes``."""
    return np.frombuffer(blob.as_py() if isinstance(blob, pa.Scalar) else blob, dtype)


def unpack_binary_column(blobs: pa.ChunkedArray, dtype: DTypeLike) -> np.ndarray:
    """Deserialize all values in a binary column into one concatenated array."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def join_records(pieces: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate same-dtype arrays as raw bytes, which is much faster than copying each field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in pieces]).view(
        pieces[0].dtype
    )


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct row and the inverse indices, as in ``np.unique``."""
    row_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.shape[1] * matrix.itemsize}")
        .ravel()
    )
    _, unique_idx, inverse_idx = np.unique(
        row_bytes, return_index=True, return_inverse=True
    )
    return unique_idx, inverse_idx


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes."""
    return np.cumsum(sizes) - sizes


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all (start, size) pairs."""
    return np.arange(sizes.sum()) + np.repeat(starts - start_offsets(sizes), sizes)


def interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()


def midpoint(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a midpoint in ``[low, high)``, even for adjacent floating-point values."""
    mid = low / 2 + high / 2
    return np.where(mid < high, mid, low)


def descend(
    axis: np.ndarray,
    cut: np.ndarray,
    left: np.ndarray,
    points: np.ndarray,
    n_roots: int = 1,
    first: int = 0,
) -> np.ndarray:
    """Traverse ``n_roots`` trees and return each point's leaf index, grouped by root.

    Roots are consecutive nodes starting at ``first``. A node routes a point to child ``left`` if
    ``point[axis] <= cut`` and to ``left + 1`` otherwise. Leaves have a negative ``left``.
    """
    n_points, n_features = points.shape
    flat_points = np.ascontiguousarray(points).ravel()
    leaf_idx = np.repeat(np.arange(first, first + n_roots), n_points)
    active_idx = np.flatnonzero(left[leaf_idx] >= 0)
    node_idx = leaf_idx[active_idx]
    row_start = active_idx % max(n_points, 1) * n_features
    while len(active_idx):
        node_idx = left.take(node_idx) + (
            flat_points.take(row_start + axis.take(node_idx)) > cut.take(node_idx)
        )
        leaf_idx[active_idx] = node_idx
        internal = np.flatnonzero(left.take(node_idx) >= 0)
        if len(internal) < len(node_idx):
            active_idx = active_idx.take(internal)
            node_idx = node_idx.take(internal)
            row_start = row_start.take(internal)
    return leaf_idx
