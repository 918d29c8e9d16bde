"""Helpers for the Arrow record batches that Spark passes to Python tasks."""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_starts(batch: pa.RecordBatch, *keys: str) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal, non-null ``keys``."""
    is_run_start = np.zeros(batch.num_rows, dtype=bool)
    is_run_start[:1] = True
    for key in keys:
        values = batch[key]
        is_run_start[1:] |= pc.not_equal(values[1:], values[:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(is_run_start)


def iter_key_groups(batch: pa.RecordBatch, *keys: str) -> Iterator[tuple[dict, slice]]:
    """Iterate over the key values and row slice of each run with equal, non-null ``keys``."""
    starts = run_starts(batch, *keys)
    row_slices = starmap(slice, pairwise([*starts.tolist(), batch.num_rows]))
    return zip(
        batch.select(list(keys)).take(starts).to_pylist(), row_slices, strict=True
    )


def flatten(list_array: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into arrays of parent row indices and element values."""
    row_indices = np.repeat(
        np.arange(len(list_array)), pc.list_value_length(list_array).to_numpy()
    )
    return row_indices, pc.list_flatten(list_array).to_numpy()


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
