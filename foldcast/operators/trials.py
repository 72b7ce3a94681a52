"""Scoring and early-stopping replay for recorded hyperparameter tuning trials.

``reports`` has one row per study, trial and step, and may contain duplicate deliveries.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.metrics import SCORE_TOLERANCE
from foldcast.functions.values import finite_or_null, is_finite
from foldcast.operators.joins import join_lookup
from foldcast.operators.ordering import preceding_frame, cumulative_frame
from foldcast.storage.scratch import materialize

TRIAL_KEY = ["study_id", "trial_no"]


def get_finite_metrics(reports: DataFrame, metric: str) -> DataFrame:
    """Return the deduplicated finite values of one metric by trial and step."""
    is_finite_metric = (F.col("metric") == metric) & is_finite("reading")
    return (
        reports.filter(is_finite_metric)
        .select(*TRIAL_KEY, "step", "reading")
        .distinct()
    )


def compute_cv_scores(
    reports: DataFrame, num_folds: int = 10, with_params: bool = True
) -> DataFrame:
    """Return each trial's count of scored ``folds``, mean ``cv_r2`` and optionally ``params``.

    ``cv_r2`` is null unless every fold has a score. Each fold has its own aggregate expression,
    so duplicate reports need no separate deduplication. Also works on streaming DataFrames.
    """
    fold_scores = [
        F.max(F.when(F.col("step") == fold, finite_or_null("reading")))
        for fold in range(1, num_folds + 1)
    ]
    return (
        reports.filter(
            (F.col("metric") == "fold_r2") & F.col("step").between(1, num_folds)
        )
        .groupBy(*TRIAL_KEY)
        .agg(
            sum(score.isNotNull().cast("int") for score in fold_scores).alias("folds"),
            (sum(fold_scores) / num_folds).alias("cv_r2"),
            *([F.max_by("params", "step").alias("params")] if with_params else []),
        )
    )


def build_leaderboard(trials: DataFrame) -> DataFrame:
    """Return each study's ``trials`` and ``finished`` counts, ``best_trial`` and ``best_r2``.

    Ties go to the earliest trial. Uses two aggregations instead of a window function, so it
    scales to studies of any size.
    """
    max_scores = trials.groupBy("study_id").agg(F.max("cv_r2").alias("highest"))
    top_trial_no = F.when(
        F.col("cv_r2") >= F.col("highest") - SCORE_TOLERANCE, F.col("trial_no")
    )
    return (
        join_lookup(trials.select(*TRIAL_KEY, "cv_r2"), max_scores, ["study_id"])
        .groupBy("study_id")
        .agg(
            F.count("*").alias("trials"),
            F.count("cv_r2").alias("finished"),
            F.min(top_trial_no).alias("best_trial"),
            F.min_by("cv_r2", top_trial_no).alias("best_r2"),
        )
    )


def flag_best_trials(reports: DataFrame, num_folds: int = 10) -> DataFrame:
    """Return :func:`compute_cv_scores` with an ``is_best`` flag for each study's best trial."""
    trials = materialize(compute_cv_scores(reports, num_folds))
    best_trials = build_leaderboard(trials).select("study_id", "best_trial")
    is_best = F.col("trial_no").eqNullSafe(F.col("best_trial"))
    return join_lookup(trials, best_trials, ["study_id"]).select(
        *trials.columns, is_best.alias("is_best")
    )


def replay_early_stopping(reports: DataFrame, patience: int = 20) -> DataFrame:
    """Simulate stopping each trial after ``patience`` consecutive reports without improvement.

    Returns whether the trial ``stopped``, its ``last_step``, the ``best_step`` and validation
    ``best_rmse`` up to that point, and how many reports early stopping would have saved.
    """
    trial_window = Window.partitionBy(*TRIAL_KEY).orderBy("step")
    previous_best = F.min("reading").over(preceding_frame(trial_window))
    is_improvement = F.coalesce(F.col("reading") < previous_best, F.lit(True))

    def get_value_at_last_improvement(column: str) -> Column:
        return F.max(F.when(F.col("improves"), F.col(column))).over(
            cumulative_frame(trial_window)
        )

    stop_position = F.when(
        F.col("place") - F.col("best_place") == patience, F.col("place")
    )

    def get_final_value(column: str) -> Column:
        return F.coalesce(F.min_by(column, stop_position), F.max_by(column, "place"))

    return (
        get_finite_metrics(reports, "val_rmse")
        .withColumns(
            {"place": F.row_number().over(trial_window), "improves": is_improvement}
        )
        .withColumns(
            {
                "best_place": get_value_at_last_improvement("place"),
                "best_step": get_value_at_last_improvement("step"),
                "best_rmse": F.min("reading").over(cumulative_frame(trial_window)),
            }
        )
        .groupBy(*TRIAL_KEY)
        .agg(
            (F.count(stop_position) > 0).alias("stopped"),
            get_final_value("step").alias("last_step"),
            get_final_value("best_step").alias("best_step"),
            get_final_value("best_rmse").alias("best_rmse"),
            (F.count("*") - get_final_value("place")).alias("reports_saved"),
        )
    )
