"""Helpers for tasks that work on Arrow batches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_size(values: pa.Array, target_size: int) -> Iterator[slice]:
    """Return slices of a string or list array, each with about `target_size` bytes or elements.

    Individual values are never split across slices.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    slice_ids = (sizes.cumsum(dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice ``values[offsets[i]:offsets[i + 1]]`` into a binary value without copying.

    Spark transfers a binary value in bulk, whereas it converts an array element by element.
    """
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_blobs(
    blobs: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `to_blobs` into its values and offsets."""
    combined = blobs.cast(pa.binary()).combine_chunks()
    _, byte_offsets, data = combined.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[combined.offset :][
        : len(combined) + 1
    ]
    values = np.frombuffer(data[int(byte_offsets[0]) : int(byte_offsets[-1])], dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize
