"""Conversions between Arrow batches and NumPy matrices, for use inside tasks."""

import functools
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa

# Number of vectors a task upcasts to float64 at a time: 20 MB at the default dimension.
CHUNK_ROWS = 2048

Sliceable = TypeVar("Sliceable", pa.Array, pa.RecordBatch)


def chunks(
    batches: Iterable[Sliceable], max_rows: int = CHUNK_ROWS
) -> Iterator[Sliceable]:
    """Yield non-empty views of at most `max_rows` rows, regardless of Spark's batch size."""
    _configure_malloc()
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert Arrow vectors to a matrix with one row per vector.

    The input must be non-empty and contain only equal-length vectors without nulls.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths()
    values = vectors.flatten()
    if vectors.null_count or values.null_count or len(lengths.unique()) != 1:
        raise ValueError(
            "Vectors differ in length or hold nulls; keep only the usable rows first"
        )
    return values.to_numpy().reshape(len(vectors), -1).astype(dtype, copy=False)


def iter_matrices(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[np.ndarray]:
    """Iterate over a vector column as float64 matrices of bounded size."""
    return (to_matrix(chunk[column]) for chunk in chunks(batches))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def row_dot_products(matrix: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Compute the dot product of each row with each direction vector.

    Rows are multiplied individually. The summation order of a single matrix product may depend on
    a row's position in the batch, so identical vectors could get different rounding errors.
    """
    return (directions @ matrix[:, :, None])[:, :, 0]


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


@functools.cache
def _configure_malloc() -> None:
    """Make malloc reuse array memory between chunks.

    By default it returns blocks of this size to the OS, and the resulting page faults take a
    quarter of a task's runtime. Freeing one large block raises the mmap threshold for the process;
    see M_MMAP_THRESHOLD in mallopt(3).
    """
    np.empty(31 * 2**20, np.uint8)
