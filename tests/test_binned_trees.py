"""Compare trees trained on binned rows with MLlib trees trained on the same data."""

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F
from foldcast.learners import binned_rows, binned_trees, boosting
from foldcast.learners.boosting import VECTOR_COLUMN, Booster, TreeSettings
from tests.support import to_sorted_pandas, compute_r2


@pytest.fixture(scope="module")
def vectors(spark):
    """Return training data with more rows than are sampled to find split points.

    The features include zeros, missing-value sentinels and a constant.
    """
    uniform_exprs = [
        f"xxhash64('{name}', id) / pow(2, 63) AS {name}" for name in ("a", "b", "noise")
    ]
    df = spark.range(24_000, numPartitions=3).selectExpr("id", *uniform_exprs)
    features = F.expr("array(a, if(id % 11 = 0, -2e300, b), double(id % 7 - 3), 1D)")
    target = F.expr("100 * (3 * a * b + id % 7 / 3 + noise)").alias("target")
    return df.select(
        "id", target, array_to_vector(features).alias(VECTOR_COLUMN)
    ).checkpoint()


@pytest.fixture
def as_if_long(monkeypatch):
    """Force small datasets onto the binned training path, with multiple blocks and tasks."""
    monkeypatch.setattr(boosting, "MIN_BINNED_ROWS", 0)
    monkeypatch.setattr(binned_rows, "BLOCK_CELLS", 10_000)
    monkeypatch.setattr(binned_rows, "MAX_TASK_CELLS", 40_000)


def predictions(booster, df):
    return to_sorted_pandas(booster.predict(df, "y").select("id", "y"), "id")[
        "y"
    ].to_numpy()


def test_large_dataset_uses_binned_training(spark, monkeypatch):
    df = spark.range(400_000, numPartitions=4).select(
        "id",
        array_to_vector(F.expr("array(id % 4, id % 5)")).alias(VECTOR_COLUMN),
        F.expr("double(id % 4)").alias("target"),
    )
    monkeypatch.setattr(GBTRegressor, "fit", None)
    initial_cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    booster = Booster.fit(df, TreeSettings(max_depth=2), 2, seed=1)
    assert predictions(booster, df.limit(4)).tolist() == [0, 1, 2, 3]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_cached_rdd_ids


@pytest.mark.parametrize(
    "settings",
    [TreeSettings(max_depth=9), TreeSettings(0.1, 3, 2000, border_count=300)],
)
def test_binned_trees_match_mllib(vectors, settings, request):
    expected = Booster.fit(vectors, settings, 3, seed=5)
    request.getfixturevalue("as_if_long")
    actual = Booster.fit(vectors, settings, 3, seed=5)
    assert actual.model.treeWeights == expected.model.treeWeights
    assert actual.model.totalNumNodes == expected.model.totalNumNodes
    np.testing.assert_allclose(
        predictions(actual, vectors), predictions(expected, vectors)
    )


def test_binned_early_stopping_matches_mllib(vectors, request):
    def fit():
        is_validation = F.col("id") % 10 == 0
        settings = TreeSettings(0.6, max_depth=3)
        return Booster.fit_while_gaining(
            vectors, is_validation, settings, 50, 0.05, seed=5
        )

    expected = fit()
    request.getfixturevalue("as_if_long")
    actual = fit()
    assert 1 < actual.trees == expected.trees < 50
    np.testing.assert_allclose(
        predictions(actual, vectors), predictions(expected, vectors)
    )


def test_wide_tree_levels_are_collected_in_bounded_batches(
    vectors, as_if_long, monkeypatch
):
    def collect_spy(rdd):
        results = original_collect(rdd)
        cell_counts.append(sum(sums.size for _, sums in results))
        return results

    settings = TreeSettings(max_depth=4)
    cell_counts = []
    original_collect = RDD.collect
    expected = predictions(Booster.fit(vectors, settings, 2, seed=5), vectors)
    monkeypatch.setattr(binned_trees, "MAX_CELLS_PER_PASS", 150)
    monkeypatch.setattr(binned_rows, "MAX_NUMBERS_PER_PASS", 300)
    monkeypatch.setattr(binned_rows, "_TREES_PER_CHECKPOINT", 1)
    monkeypatch.setattr(RDD, "collect", collect_spy)
    booster = Booster.fit(vectors, settings, 2, seed=5)
    assert max(cell_counts) <= 150
    np.testing.assert_allclose(predictions(booster, vectors), expected)


@pytest.mark.parametrize("leaves", [1, 4, 300])
def test_histogram_builder_bundles_features_with_few_bins(leaves):
    rng = np.random.default_rng(0)
    bins_per_feature = [256, 1, 2, 32, 8, 3, 256, 16]
    bins = np.array(
        [rng.integers(num_bins, size=2000) for num_bins in bins_per_feature], np.uint8
    )
    residuals = rng.normal(size=2000)
    row_indices = np.arange(0, 2000, 2)
    leaf_indices = rng.integers(leaves, size=len(row_indices)).astype(
        np.min_scalar_type(leaves)
    )
    offsets = np.cumsum([0, *bins_per_feature])
    expected = np.zeros((leaves, offsets[-1]), complex)
    np.add.at(
        expected,
        (leaf_indices, offsets[:-1, None] + bins[:, row_indices]),
        residuals[row_indices][None] + 1j,
    )

    builder = binned_rows._HistogramBuilder(offsets, leaves)
    builder.add(
        binned_rows.Block((0, 0), bins, residuals, None, None),
        row_indices,
        leaf_indices,
    )
    np.testing.assert_allclose(builder.by_leaf(), expected)
    assert len(builder._bundles) <= 5


def test_row_and_feature_sampling_is_deterministic_for_fixed_seed(
    vectors, as_if_long, configure
):
    def fit(**fractions):
        settings = TreeSettings(0.6, max_depth=4, **fractions)
        return predictions(Booster.fit(vectors, settings, 3, seed=5), vectors)

    y_pred = fit(row_fraction=0.5, feature_fraction=0.6)
    assert (
        compute_r2(
            to_sorted_pandas(vectors.select("id", "target"), "id")["target"], y_pred
        )
        > 0.4
    )
    assert (y_pred != fit(row_fraction=0.5)).any() and (
        y_pred != fit(feature_fraction=0.6)
    ).any()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    assert (y_pred == fit(row_fraction=0.5, feature_fraction=0.6)).all()
