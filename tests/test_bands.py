"""Tests that moments computed from bands match those computed from the dense design matrix."""

from dataclasses import replace

import numpy as np
import pytest

from foldcast.learners import bands
from foldcast.learners.training_set import TrainingSet


@pytest.fixture(scope="module")
def mixed(spark):
    """Build high- and low-cardinality numeric and categorical features with nulls and a constant."""
    df = spark.range(2000).selectExpr(
        "id AS row_id",
        "if(id % 13 = 0, null, string(pmod(xxhash64(id), 40))) AS town",
        "xxhash64('a', id) / pow(2, 63) AS a",
        "if(id % 11 = 0, null, xxhash64('b', id) / pow(2, 63)) AS b",
        "id % 3 = 0 AS flag",
        "1D AS constant",
        "nullif(id % 5, 4) AS rooms",
    )
    target_expr = "3 * a * nvl(b, 0) + if(flag, a, 0) + row_id % 7 / 9 AS target"
    return TrainingSet.of(df.selectExpr("*", target_expr))


def assert_bands_close(actual, expected):
    for actual_moments, expected_moments in zip(actual, expected, strict=True):
        assert actual_moments.basis == expected_moments.basis
        np.testing.assert_allclose(
            actual_moments.products, expected_moments.products, rtol=1e-10, atol=1e-10
        )


@pytest.mark.parametrize("count", [0, 1, 30_000])
def test_band_products_match_dense_matrix_products(count):
    rng = np.random.default_rng(0)
    row_indices = np.arange(count)
    dense, band_list = np.zeros((count, 46)), []
    for offset, size in (0, 20), (21, 20), (42, 3):
        cells = rng.integers(size, size=count)
        values = rng.normal(size=(2, count))
        dense[row_indices, offset + cells], dense[row_indices, offset + cells + 1] = (
            values
        )
        band_list.append(bands.Band.of(dict(enumerate(values, offset)), cells, size))
    weights = rng.integers(300, size=(3, count))
    expected = np.stack([(dense.T * weight) @ dense for weight in weights], axis=2)
    row_major_weights = bands.to_row_major(weights)
    np.testing.assert_allclose(
        bands.gram_matrices(band_list, 46, row_major_weights), expected
    )
    np.testing.assert_allclose(
        bands.cross_products(band_list, band_list, (46, 46), row_major_weights),
        expected,
    )
