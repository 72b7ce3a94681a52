"""MLlib gradient-boosted trees, extended with patience-based early stopping.

For large datasets, the same models are trained by :mod:`foldcast.learners.binned_trees`.
"""

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise
from typing import Self

from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.learners.binned_rows import get_num_tasks
from foldcast.learners.binned_trees import fit_binned
from foldcast.learners.model import Model
from foldcast.learners.search import ParamRange
from foldcast.learners.training_set import TrainingSet
from foldcast.operators.encoding import TreePreprocessor
from foldcast.session import parallel_map

# Hyperparameter search space per model family: A suits numeric data, B data with many categories.
TREE_SEARCH_SPACES = {
    "tree_a": {
        "learning_rate": ParamRange(0.01, 0.2, logarithmic=True),
        "max_depth": ParamRange(3, 15),
        "min_leaf_rows": ParamRange(10, 100),
        "feature_fraction": ParamRange(0.5, 1.0),
        "row_fraction": ParamRange(0.5, 1.0),
    },
    "tree_b": {
        "learning_rate": ParamRange(0.01, 0.3, logarithmic=True),
        "max_depth": ParamRange(4, 12),
        "border_count": ParamRange(32, 255),
    },
}

VECTOR_COLUMN = "_vector"
_TREE_SUM_COLUMN = "_sum_of_trees"

# MLlib rejects missing values. Use a sentinel below all other values so a split can isolate them.
_MAX_FEATURE_VALUE = 1e300
_MISSING_SENTINEL = -2 * _MAX_FEATURE_VALUE

# Row count at which faster passes outweigh the overhead of binning and starting Python tasks.
MIN_BINNED_ROWS = 400_000


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. ``border_count`` is the number of split thresholds per feature.

    The first tree is the initial estimate; the learning rate applies to all subsequent trees.
    """

    learning_rate: float = 0.3
    max_depth: int = 5
    min_leaf_rows: int = 20
    feature_fraction: float = 1.0
    row_fraction: float = 1.0
    border_count: int = 31

    def estimator(self, num_trees: int, seed: int) -> GBTRegressor:
        """Build an MLlib estimator that trains ``num_trees`` trees with these settings."""
        return GBTRegressor(
            featuresCol=VECTOR_COLUMN,
            labelCol="target",
            predictionCol=_TREE_SUM_COLUMN,
            maxIter=num_trees,
            # MLlib's squared-error gradient is twice the residual.
            stepSize=self.learning_rate / 2,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.feature_fraction)),
            subsamplingRate=self.row_fraction,
            maxBins=self.border_count + 1,
            seed=seed,
        )


def with_vectors(rows: DataFrame, preparation: TreePreprocessor) -> DataFrame:
    """Add the preprocessed features as a vector column of finite values, as MLlib requires."""
    clipped = F.transform(
        VECTOR_COLUMN,
        lambda value: F.when(value.isNull(), _MISSING_SENTINEL).otherwise(
            F.least(
                F.greatest(value, F.lit(-_MAX_FEATURE_VALUE)), F.lit(_MAX_FEATURE_VALUE)
            )
        ),
    )
    return preparation.with_values(rows, VECTOR_COLUMN).withColumn(
        VECTOR_COLUMN, array_to_vector(clipped)
    )


def max_concurrent_fits(training: TrainingSet, preparation: TreePreprocessor) -> int:
    """Return how many fits on a training set can run concurrently before saturating all cores."""
    if training.count < MIN_BINNED_ROWS:
        return training.lanes
    num_cores = training.rows.sparkSession.sparkContext.defaultParallelism
    return math.ceil(
        num_cores / get_num_tasks(training.count * len(preparation.features))
    )


def _fit_gbt(
    estimator: GBTRegressor, rows: DataFrame, is_holdout: Column
) -> GBTRegressionModel:
    total_count, train_count = rows.agg(F.count("*"), F.count_if(~is_holdout)).first()
    if total_count < MIN_BINNED_ROWS or not train_count:
        return estimator.fit(rows)
    # Transferring the params to the JVM triggers MLlib's parameter validation.
    estimator._transfer_params_to_java()
    return fit_binned(estimator, rows, total_count, train_count)


@dataclass(frozen=True)
class Booster:
    """A boosted tree ensemble trained on a feature vector column and a ``target`` column."""

    model: GBTRegressionModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, settings: TreeSettings, num_trees: int, seed: int
    ) -> Self:
        """Train a fixed number of trees."""
        return cls(
            _fit_gbt(settings.estimator(num_trees, seed), train_df, F.lit(False))
        )

    @classmethod
    def fit_while_gaining(
        cls,
        rows: DataFrame,
        is_holdout: Column,
        settings: TreeSettings,
        max_trees: int,
        tolerance: float,
        seed: int,
    ) -> Self:
        """Train until a tree's relative improvement in holdout error is below ``tolerance``.

        If the mean squared error is below 0.01, MLlib applies the tolerance relative to 0.01.
        """
        estimator = settings.estimator(max_trees, seed).setParams(
            validationIndicatorCol="_held_out", validationTol=tolerance
        )
        return cls(
            _fit_gbt(estimator, rows.withColumn("_held_out", is_holdout), is_holdout)
        )

    @property
    def trees(self) -> int:
        """The number of trees."""
        return self.model.getNumTrees

    def predict(self, vectors_df: DataFrame, column: str) -> DataFrame:
        """Add a prediction column to a DataFrame that has feature vectors."""
        return (
            self.model.transform(vectors_df)
            .withColumn(column, F.col(_TREE_SUM_COLUMN))
            .drop(_TREE_SUM_COLUMN)
        )


@dataclass(frozen=True)
class EarlyStoppedBooster:
    """A ``booster`` truncated to its best round, with the per-round validation error ``curve``."""

    booster: Booster
    curve: list[float]

    @property
    def best_round(self) -> int:
        """The 1-based index of the first round with the lowest validation error."""
        return _best_round(self.curve)


def _best_round(curve: list[float]) -> int:
    return curve.index(min(curve)) + 1 if curve else 1


def boost_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    settings: TreeSettings,
    max_trees: int,
    patience: int,
    seed: int,
) -> EarlyStoppedBooster:
    """Train until the validation error has not improved for ``patience`` consecutive rounds.

    MLlib cannot resume training, but a longer fit with the same seed starts with the same trees. A
    fit that ends too early is therefore rerun with twice as many trees, or with ``max_trees`` if
    the error is still falling steadily. The final model is truncated to its best round; the
    validation data is only used to select that round.
    """
    num_trees = patience + patience // 2 + 1
    while True:
        model = Booster.fit(train_df, settings, min(num_trees, max_trees), seed).model
        curve = _truncate_at_early_stop(
            model.evaluateEachIteration(validation_df, "squared"), patience
        )
        if len(curve) == min(_best_round(curve) + patience, max_trees):
            return EarlyStoppedBooster(
                Booster(_truncate_model(model, _best_round(curve))), curve
            )
        num_trees = max_trees if _is_still_improving(curve) else 2 * num_trees


def _is_still_improving(curve: list[float]) -> bool:
    """Return whether most rounds in the last third of the curve reached a new lowest error."""
    improved = [
        current < previous for previous, current in pairwise(accumulate(curve, min))
    ]
    recent = improved[2 * len(improved) // 3 :]
    return 2 * sum(recent) > len(recent)


def _truncate_at_early_stop(errors: Sequence[float], patience: int) -> list[float]:
    curve: list[float] = []
    for error in errors:
        curve.append(error)
        if len(curve) - _best_round(curve) >= patience:
            break
    return curve


def _truncate_model(model: GBTRegressionModel, count: int) -> GBTRegressionModel:
    """Return a model with the first ``count`` trees. Only the JVM class has such a constructor."""
    if count >= model.getNumTrees:
        return model
    sc = SparkContext.getOrCreate()
    java_model = model._java_obj
    regression_pkg = sc._jvm.org.apache.spark.ml.regression
    trees = sc._gateway.new_array(regression_pkg.DecisionTreeRegressionModel, count)
    weights = sc._gateway.new_array(sc._jvm.double, count)
    sc._jvm.System.arraycopy(java_model.trees(), 0, trees, 0, count)
    sc._jvm.System.arraycopy(java_model.treeWeights(), 0, weights, 0, count)
    truncated_model = GBTRegressionModel(
        regression_pkg.GBTRegressionModel(
            java_model.uid(), trees, weights, java_model.numFeatures()
        )
    )
    return truncated_model.setFeaturesCol(VECTOR_COLUMN).setPredictionCol(
        _TREE_SUM_COLUMN
    )


@dataclass(frozen=True)
class TreeModel(Model):
    """Averages the predictions of one or more boosters that share a feature preprocessor."""

    kind = "trees"

    preparation: TreePreprocessor
    boosters: Sequence[Booster]

    def predict(self, rows: DataFrame, column: str = "prediction") -> DataFrame:
        booster_cols = [f"_booster{i}" for i in range(len(self.boosters))]
        rows = with_vectors(rows, self.preparation)
        for booster, booster_col in zip(self.boosters, booster_cols):
            rows = booster.predict(rows, booster_col)
        mean = reduce(operator.add, map(F.col, booster_cols)) / len(booster_cols)
        return rows.withColumn(column, mean).drop(VECTOR_COLUMN, *booster_cols)

    def describe(self, spark: SparkSession, folder: str, name: str) -> dict:
        self.preparation.save(f"{folder}/{name}/preparation")
        paths = [f"{name}/booster{i}" for i in range(1, len(self.boosters) + 1)]
        booster_path_pairs = zip(self.boosters, paths)
        parallel_map(
            spark,
            lambda pair: pair[0].model.save(f"{folder}/{pair[1]}"),
            booster_path_pairs,
        )
        return {"preparation": f"{name}/preparation", "boosters": paths}

    @classmethod
    def read(cls, spark: SparkSession, folder: str, document: dict) -> Self:
        """Load the model that :meth:`describe` saved to ``folder``."""

        def load_booster(path: str) -> Booster:
            return Booster(GBTRegressionModel.load(f"{folder}/{path}"))

        preprocessor = TreePreprocessor.load(
            spark, f"{folder}/{document['preparation']}"
        )
        return cls(
            preprocessor, parallel_map(spark, load_booster, document["boosters"])
        )
