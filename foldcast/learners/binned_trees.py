"""Histogram-based gradient boosting for large datasets, aggregated by Spark over binned rows.

Split thresholds, gains, the stopping rule and the resulting model all match MLlib. Training is
faster because rows are read as byte columns and because of histogram subtraction: only the smaller
child of a split is aggregated, and its sibling's histogram is derived from the parent's.
"""

import json
import math
from contextlib import closing

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.learners.binned_rows import NODE_DTYPE, BinnedRows, find_borders
from foldcast.session import create_local_df
from foldcast.storage import files
from foldcast.storage.scratch import new_scratch_dir

# Maximum histogram cells aggregated in one pass. Wider tree levels take multiple passes.
MAX_CELLS_PER_PASS = 500_000

_NO_BORDER = np.iinfo(np.int32).max

# Relative tolerance below which a difference between child means is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12

_SAVED_PARAMETERS = (
    "featuresCol",
    "labelCol",
    "predictionCol",
    "impurity",
    "maxDepth",
    "maxBins",
)

# MLlib's persisted node schema. Split selection does not need variances, so they are stored as NaN.
_NODE_DATA_SQL = """struct(
    id, prediction, double('NaN') AS impurity,
    array(rows, rows * prediction, double('NaN')) AS impurityStats, bigint(rows) AS rawCount, gain,
    if(leaf, -1, left) AS leftChild, if(leaf, -1, left + 1) AS rightChild,
    struct(
        if(leaf, -1, feature) AS featureIndex,
        if(leaf, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
) AS nodeData"""


def fit_binned(
    estimator: GBTRegressor, rows: DataFrame, count: int, train_count: int
) -> GBTRegressionModel:
    """Fit the estimator with squared-error loss on ``count`` rows, including any holdout rows.

    Row and feature subsampling, if enabled, is seeded but draws different samples than MLlib.
    """
    has_validation = estimator.isSet(estimator.validationIndicatorCol)
    is_holdout = (
        F.col(estimator.getValidationIndicatorCol()) if has_validation else F.lit(False)
    )
    features_col = estimator.getFeaturesCol()
    target = F.col(estimator.getLabelCol()).cast("double")
    seed = estimator.getSeed()
    train_df = rows.filter(~is_holdout).select(features_col)
    borders = find_borders(train_df, train_count, estimator.getMaxBins() - 1, seed)
    input_df = rows.select(features_col, target, is_holdout.alias("held_out"))
    binned = BinnedRows(input_df, count, borders, estimator.getSubsamplingRate(), seed)
    with closing(binned):
        trees = _boost_trees(binned, estimator, has_validation)
    return _to_mllib_model(rows.sparkSession, estimator, trees, borders)


def _boost_trees(
    binned: BinnedRows, estimator: GBTRegressor, has_validation: bool
) -> list[np.ndarray]:
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    trees = []
    best_num_trees = 1
    best_error = math.inf
    root_hist, _ = binned.root()
    for iteration in range(max(1, estimator.getMaxIter())):
        trees.append(_grow_tree(binned, root_hist, estimator, rng))
        if not has_validation and len(trees) >= estimator.getMaxIter():
            return trees
        binned.subtract(trees[-1], 2 * estimator.getStepSize() if iteration else 1.0)
        root_hist, error = binned.root()
        if has_validation and best_error - error < estimator.getValidationTol() * max(
            error, 0.01
        ):
            break
        if error < best_error or not has_validation:
            best_num_trees, best_error = len(trees), error
    return trees[:best_num_trees]


def _grow_tree(
    binned: BinnedRows,
    root_hist: np.ndarray,
    estimator: GBTRegressor,
    random: np.random.Generator,
) -> np.ndarray:
    """Grow one tree. Wide levels are processed in batches to bound histogram memory."""
    starts = binned.starts
    nodes_per_pass = max(1, MAX_CELLS_PER_PASS // len(root_hist))
    tree = _create_leaves(0, 0, root_hist[: starts[1]].sum(keepdims=True))
    stack = [(1, np.array([0]), root_hist[None])] if estimator.getMaxDepth() else []
    while stack:
        depth, nodes, hists = stack.pop()
        split_cells, gains, child_sums = _find_best_splits(
            hists, starts, estimator, random
        )
        nodes, hists, split_cells, gains, child_sums = (
            array[gains > 0] for array in (nodes, hists, split_cells, gains, child_sums)
        )
        features = np.searchsorted(starts, split_cells, "right") - 1
        left = len(tree) + 2 * np.arange(len(nodes))
        tree["feature"][nodes], tree["border"][nodes] = (
            features,
            split_cells - starts[features],
        )
        tree["left"][nodes], tree["gain"][nodes] = left, gains
        tree = np.concatenate(
            [tree, _create_leaves(len(tree), depth, child_sums.ravel())]
        )
        if depth == estimator.getMaxDepth():
            continue
        smaller_side = child_sums.imag.argmin(axis=1)
        for start in range(0, len(nodes), nodes_per_pass):
            batch = slice(start, start + nodes_per_pass)
            smaller_ids = (left + smaller_side)[batch]
            larger_ids = (left + 1 - smaller_side)[batch]
            smaller_hists = binned.histograms(tree, smaller_ids)
            larger_hists = hists[batch] - smaller_hists
            larger_hists[larger_hists.imag == 0] = 0
            stack.append(
                (
                    depth + 1,
                    np.r_[smaller_ids, larger_ids],
                    np.vstack([smaller_hists, larger_hists]),
                )
            )
    return tree


def _create_leaves(first: int, depth: int, sums: np.ndarray) -> np.ndarray:
    leaves = np.zeros(len(sums), NODE_DTYPE)
    leaves["depth"], leaves["border"], leaves["gain"] = depth, _NO_BORDER, -1
    leaves["left"] = first + np.arange(len(sums))
    leaves["rows"], leaves["mean"] = sums.imag, sums.real / np.maximum(sums.imag, 1)
    return leaves


def _find_best_splits(
    hists: np.ndarray,
    starts: np.ndarray,
    estimator: GBTRegressor,
    random: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split: the last cell to go left, the gain, and both child sums."""
    bin_counts = np.diff(starts)
    nodes = np.arange(len(hists))
    left = np.hstack(
        [feature_hist.cumsum(axis=1) for feature_hist in np.hsplit(hists, starts[1:-1])]
    )
    right = left[:, starts[1:] - 1].repeat(bin_counts, axis=1) - left
    left_mean, right_mean = (
        child.real / np.maximum(child.imag, 1) for child in (left, right)
    )
    row_counts = np.maximum(left.imag + right.imag, 1)
    mean_diff = np.abs(left_mean - right_mean)

    subset_size = math.ceil(
        float(estimator.getFeatureSubsetStrategy()) * len(bin_counts)
    )
    is_valid = (
        random.random((len(hists), len(bin_counts))).argsort() < subset_size
    ).repeat(bin_counts, axis=1)
    is_valid &= np.minimum(left.imag, right.imag) >= estimator.getMinInstancesPerNode()
    is_valid &= mean_diff > _ROUNDING_TOLERANCE * np.abs(left_mean)
    gains = np.where(
        is_valid, left.imag * right.imag * (mean_diff / row_counts) ** 2, 0
    )
    best_idx = gains.argmax(axis=1)
    return (
        best_idx,
        gains[nodes, best_idx],
        np.column_stack([left[nodes, best_idx], right[nodes, best_idx]]),
    )


def _to_mllib_model(
    spark: SparkSession,
    estimator: GBTRegressor,
    trees: list[np.ndarray],
    borders: list[np.ndarray],
) -> GBTRegressionModel:
    """Convert trees to an MLlib model via its persistence format, for native scoring and saving."""
    thresholds = np.concatenate(
        [np.append(feature_borders, np.inf) for feature_borders in borders]
    )
    starts = np.cumsum([0, *(len(feature_borders) + 1 for feature_borders in borders)])

    def build_metadata(model_type: str) -> dict:
        return {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": {
                name: estimator.getOrDefault(name) for name in _SAVED_PARAMETERS
            },
            "defaultParamMap": {},
        }

    def to_arrow_table(tree_id: int, tree: np.ndarray) -> pa.Table:
        node_ids = np.arange(len(tree), dtype=np.int32)
        is_leaf = tree["left"] == node_ids
        columns = {
            name: tree[name].copy() for name in ("feature", "left", "rows", "gain")
        }
        columns |= {
            "treeID": np.full_like(node_ids, tree_id),
            "id": node_ids,
            "leaf": is_leaf,
        }
        columns["threshold"] = thresholds[
            starts[tree["feature"]] + tree["border"] * ~is_leaf
        ]
        # After the first tree, MLlib's trees predict the gradient, which is twice the residual.
        columns["prediction"] = tree["mean"] * (2 if tree_id else 1)
        return pa.table(columns)

    model_dir = new_scratch_dir(spark, "trees")
    tree_metadata = json.dumps(build_metadata("DecisionTree"))
    size_metadata = {"numFeatures": len(borders), "numTrees": len(trees)}
    files.write_json(
        spark, f"{model_dir}/metadata/part-00000", build_metadata("GBT") | size_metadata
    )
    metadata_rows = [
        (i, tree_metadata, estimator.getStepSize() if i else 1.0)
        for i in range(len(trees))
    ]
    metadata_df = create_local_df(
        spark, "treeID int, metadata string, weights double", metadata_rows
    )
    metadata_df.coalesce(1).write.parquet(f"{model_dir}/treesMetadata")
    nodes_df = spark.createDataFrame(
        pa.concat_tables(map(to_arrow_table, range(len(trees)), trees))
    )
    nodes_df.selectExpr("treeID", _NODE_DATA_SQL).write.parquet(f"{model_dir}/data")
    return GBTRegressionModel.load(model_dir)
