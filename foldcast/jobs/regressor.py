"""A generic fit-and-predict entry point that needs no dataset-specific code."""

import logging

from pyspark.ml import Estimator
from pyspark.ml import Model as PipelineStage
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.metrics import r2
from foldcast.functions.values import is_finite
from foldcast.jobs.scoring import in_row_order
from foldcast.learners import additive
from foldcast.learners.basis import fit_basis
from foldcast.learners.interactions import moments_with_interactions
from foldcast.learners.levels import with_level_effects
from foldcast.learners.model import Model
from foldcast.learners.search import (
    THOROUGH,
    Effort,
    sample_hyperparameters,
    best_score_index,
    mean_and_stddev,
)
from foldcast.learners.training_set import TrainingSet
from foldcast.sources.dataset import Dataset
from foldcast.sources.prediction_files import write_csv

log = logging.getLogger(__name__)


class TabularModel(PipelineStage):
    """Wraps a fitted or loaded ``model`` as a ``pyspark.ml`` stage that adds ``prediction``."""

    def __init__(self, model: Model) -> None:
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.predict(dataset)


class TabularRegressor(Estimator):
    """Fits an additive model to any DataFrame with ``row_id``, ``target`` and feature columns.

    Features are processed by data type, never by name, and the regularization penalties are
    selected by cross-validation.
    """

    def __init__(
        self, seed: int = 42, folds: int = 5, effort: Effort = THOROUGH
    ) -> None:
        super().__init__()
        self.seed = seed
        self.folds = folds
        self.effort = effort

    def _fit(self, dataset: DataFrame) -> TabularModel:
        return self.learn(
            TrainingSet.of(dataset.filter(is_finite("target")), self.seed)
        )

    def learn(self, training_set: TrainingSet) -> TabularModel:
        """Fit a model on an already prepared training set."""
        training_set = training_set.dealt(self.folds)
        basis = fit_basis(training_set.rows, self.effort)
        packed = training_set.packed(basis.kinds)
        main_effect_specs = [(basis, additive.all_rows)]
        (total_moments,) = moments_with_interactions(
            packed, main_effect_specs, self.effort.interaction_slots
        )
        fold_filters = [
            additive.rows_where("cv_fold", fold) for fold in range(1, self.folds + 1)
        ]
        fold_moments = list(
            additive.gather_moments(
                packed,
                [(total_moments.basis, row_filter) for row_filter in fold_filters],
            )
        )
        candidates = sample_hyperparameters(
            additive.PENALTY_SPACE, self.effort.kfold_trials, self.seed
        )
        scores = [
            mean_and_stddev(
                [
                    holdout.r2((total_moments - holdout).solve(**params))
                    for holdout in fold_moments
                ]
            )[0]
            for params in candidates
        ]
        model = total_moments.solve(**candidates[best_score_index(scores)])
        return TabularModel(with_level_effects(training_set, [model], F.lit([1]))[0])


def fit_predict(
    dataset: Dataset, output: str, fold: str = "1", seed: int = 42
) -> DataFrame:
    """Fit on one fold's train split and write predictions for its test split in row order.

    Returns the predictions with a ``test_r2`` column, which is null if there are no test targets.
    Raises an error if the fold does not exist.
    """
    fold_data = dataset.fold(fold)
    model = TabularRegressor(seed).learn(
        TrainingSet.of(fold_data.train, seed, fold_data.finite_targets)
    )
    predictions_df = model.transform(fold_data.test).select("row_id", "prediction")
    scored_df = in_row_order(
        fold_data.with_finite_targets(predictions_df), "prediction", "target"
    )
    write_csv(scored_df, f"{output}/predictions", ["prediction"], order=None)
    test_r2 = scored_df.agg(r2("prediction")).first()[0]
    log.info("Test R2 on fold %s of dataset %s: %s", fold, dataset.name, test_r2)
    return scored_df.drop("target").withColumn("test_r2", F.lit(test_r2).cast("double"))
