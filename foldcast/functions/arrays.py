"""Conversions between Arrow list columns and NumPy matrices, for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def to_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of numeric lists of length ``width`` to a matrix, mapping null to NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Yield a partition in tables of ``batch_size`` rows, regardless of Spark's batch boundaries.

    The last table may be smaller.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        cutoff = len(table) - len(table) % batch_size
        yield from (
            table.slice(start, batch_size) for start in range(0, cutoff, batch_size)
        )
        pending = [
            remainder
            for remainder in table.slice(cutoff).to_batches()
            if len(remainder)
        ]
    if pending:
        yield pa.Table.from_batches(pending)
