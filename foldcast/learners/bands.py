"""Weighted cross products of sparse columns, computed for many models at once.

Each row activates at most two adjacent basis functions of a spline. Rows in the same knot intervals
of two features therefore contribute to the same few sums, so one small matrix multiplication covers
all models.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, groupby, pairwise, product
from typing import NamedTuple, Self

import numpy as np

# Number of weights and products that fit in a CPU core's cache.
_CACHE_BLOCK_ELEMENTS = 50_000

# Cost of sorting the rows for one more pair of bands, measured in products per row.
_PRODUCTS_PER_SORT = 16


class Band(NamedTuple):
    """A sparse block of matrix columns where ``cells`` assigns each row to one of ``size`` bins.

    A *line* is one column of ``values``. ``values[row, line]`` is the matrix entry in column
    ``firsts[line] + cells[row]``; all other entries are 0.
    """

    firsts: Sequence[int]
    values: np.ndarray
    cells: np.ndarray
    size: int

    @classmethod
    def of(cls, lines: Mapping[int, np.ndarray], cells: np.ndarray, size: int) -> Self:
        """Build a band from a mapping of starting column index to values."""
        values = np.ascontiguousarray(np.array(list(lines.values())).T)
        return cls(list(lines), values, cells.astype(int), size)

    @classmethod
    def dense(cls, columns: Mapping[int, np.ndarray]) -> Self:
        """Build a single-cell band from dense columns."""
        return cls.of(columns, np.zeros_like(columns[min(columns)]), 1)

    def lines(self) -> int:
        """Return the number of stored values per row."""
        return len(self.firsts)

    def lines_at(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the given rows' values as a float64 array of shape (lines, rows)."""
        return np.ascontiguousarray(self.values.take(row_indices, 0).T, float)


def to_row_major(weights: np.ndarray) -> np.ndarray:
    """Transpose weights from (models, rows) to (rows, models), downcasting counts to save space."""
    if weights.dtype.kind == "i" and weights.min(initial=0) == 0:
        weights = weights.astype(np.min_scalar_type(weights.max(initial=0)))
    return np.ascontiguousarray(weights.T)


def cross_products(
    left: Sequence[Band],
    right: Sequence[Band],
    shape: tuple[int, int],
    weights: np.ndarray,
) -> np.ndarray:
    """Compute ``left.T @ diag(weight) @ right`` per ``weights`` column, along the last axis."""
    sums = _padded_zeros(shape, weights)
    for lines, left_group in groupby(sorted(left, key=Band.lines), Band.lines):
        dense_bands, sparse_bands = _split_by_density(right, lines)
        for left_band, right_band in product(
            left_group, [*sparse_bands, *_densify(dense_bands)]
        ):
            _scatter_add(
                sums,
                left_band,
                right_band,
                _weighted_cell_sums(left_band, right_band, weights),
            )
    return sums[:-1, :-1]


def gram_matrices(bands: Sequence[Band], width: int, weights: np.ndarray) -> np.ndarray:
    """Compute :func:`cross_products` of bands with themselves, using symmetry to halve the work."""
    sums, (dense_bands, sparse_bands) = _padded_zeros(
        (width, width), weights
    ), _split_by_density(bands, lines=2)
    densified = _densify(dense_bands)
    for left, right in combinations([*sparse_bands, *densified], 2):
        cell_sums = _weighted_cell_sums(left, right, weights)
        _scatter_add(sums, left, right, cell_sums)
        _scatter_add(sums.swapaxes(0, 1), left, right, cell_sums)
    for left, right in [
        *zip(sparse_bands, sparse_bands),
        *product(dense_bands, densified),
    ]:
        _scatter_add(sums, left, right, _weighted_cell_sums(left, right, weights))
    return sums[:-1, :-1]


def _split_by_density(
    bands: Sequence[Band], lines: int
) -> tuple[list[Band], list[Band]]:
    """Split bands into (dense, sparse), given the number of ``lines`` in the other operand.

    A band counts as dense if it has too few zeros to justify the cost of a sort.
    """
    dense_bands, sparse_bands = [], []
    for band in bands:
        used_columns = np.unique(
            np.add.outer(band.firsts, np.flatnonzero(np.bincount(band.cells)))
        )
        (
            dense_bands
            if (len(used_columns) - band.lines()) * lines <= _PRODUCTS_PER_SORT
            else sparse_bands
        ).append(band)
    return dense_bands, sparse_bands


def _densify(bands: Sequence[Band]) -> list[Band]:
    """Merge all columns the bands use into one dense band, or return an empty list if none."""
    columns: dict[int, np.ndarray] = {}
    for band in bands:
        for cell in np.flatnonzero(np.bincount(band.cells)).tolist():
            for start_col, values in zip(band.firsts, band.values.T):
                columns[start_col + cell] = columns.get(
                    start_col + cell, 0
                ) + values * (band.cells == cell)
    return [Band.dense(columns)] if columns else []


def _padded_zeros(shape: tuple[int, int], weights: np.ndarray) -> np.ndarray:
    """Allocate a zero accumulator, padded for the last index's neighbour, which is always 0."""
    return np.zeros((shape[0] + 1, shape[1] + 1, weights.shape[1]))


def _weighted_cell_sums(left: Band, right: Band, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted sum of products for every pair of cells and every pair of lines."""
    num_cell_pairs = left.size * right.size
    num_line_pairs = left.lines() * right.lines()
    cells = (left.cells * right.size + right.cells).astype(
        np.min_scalar_type(num_cell_pairs)
    )
    order = cells.argsort(kind="stable")
    sums = np.zeros((num_cell_pairs, num_line_pairs, weights.shape[1]))
    block_size = max(1, _CACHE_BLOCK_ELEMENTS // (num_line_pairs + weights.shape[1]))
    boundaries = np.union1d(
        np.arange(0, len(cells), block_size), np.bincount(cells).cumsum()
    )
    for cell, (start, stop) in zip(
        cells[order[boundaries[:-1]]].tolist(), pairwise(boundaries.tolist())
    ):
        if not (offset := start % block_size):
            row_indices = order[start : start + block_size]
            products = (
                left.lines_at(row_indices)[:, None] * right.lines_at(row_indices)
            ).reshape(num_line_pairs, -1)
            block_weights = np.asarray(weights.take(row_indices, 0), float)
        segment = slice(offset, offset + stop - start)
        sums[cell] += products[:, segment] @ block_weights[segment]
    return sums.reshape(left.size, right.size, left.lines(), right.lines(), -1)


def _scatter_add(
    sums: np.ndarray, left: Band, right: Band, cell_sums: np.ndarray
) -> None:
    for (left_line, start_row), (right_line, start_col) in product(
        enumerate(left.firsts), enumerate(right.firsts)
    ):
        sums[
            start_row : start_row + left.size, start_col : start_col + right.size
        ] += cell_sums[:, :, left_line, right_line]
