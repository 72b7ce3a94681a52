"""Aggregate expressions for regression metrics, plus ensemble weighting and scaling helpers."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldcast.functions.values import finite_or_null

# The three model families of a weighted ensemble, in reporting order.
MODEL_FAMILIES = ("bag", "tree", "kfold")

# Scores within this tolerance are tied, so summation order cannot affect model selection.
SCORE_TOLERANCE = 1e-9


def mse(prediction_col: str, target_col: str = "target") -> Column:
    """Compute the mean squared error over rows with a non-null prediction and target."""
    error = F.col(prediction_col) - F.col(target_col)
    return F.avg(error * error)


def count_scored_rows(prediction_col: str, target_col: str = "target") -> Column:
    """Count the rows with a non-null prediction and target."""
    return F.count_if(F.col(prediction_col).isNotNull() & F.col(target_col).isNotNull())


def r2(prediction_col: str, target_col: str = "target") -> Column:
    """Compute R2 (1 - SSE/SST) over rows with a non-null prediction and target.

    Unlike the squared correlation from ``regr_r2``, the result can be negative. It is null for
    fewer than two rows. For a constant target it is 1 if the error is zero and 0 otherwise.
    """
    y_true = F.when(F.col(prediction_col).isNotNull(), F.col(target_col))
    mean_squared_error = mse(prediction_col, target_col)
    return (
        F.when(F.count(y_true) < 2, F.lit(None))
        .when(F.min(y_true) == F.max(y_true), (mean_squared_error == 0).cast("double"))
        .otherwise(1 - F.try_divide(mean_squared_error, F.var_pop(y_true)))
    )


def r2_from_sums(row_count: float, sse: float, sst: float) -> float | None:
    """Compute the same R2 as :func:`r2` from precomputed sums of squares."""
    if row_count < 2:
        return None
    return float(1 - sse / sst) if sst > 0 else float(sse <= 0)


def proportional_weights(scores: Sequence[Column]) -> list[Column]:
    """Return weights proportional to the validation scores.

    Negative, missing and infinite scores count as 0. If all scores count as 0, weights are uniform.
    """
    clipped_scores = [F.greatest(finite_or_null(score), F.lit(0.0)) for score in scores]
    total = reduce(operator.add, clipped_scores)
    return [
        F.when(total > 0, score / total).otherwise(1 / len(clipped_scores))
        for score in clipped_scores
    ]


def standard_scale(value: Column) -> Column:
    """Return the population standard deviation, or 1 if all values are equal."""
    stddev = F.stddev_pop(value)
    return F.when((F.min(value) == F.max(value)) | (stddev == 0), 1.0).otherwise(stddev)
