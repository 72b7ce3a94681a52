"""Standardize targets and convert predictions back to the original target scale."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.metrics import standard_scale
from foldcast.functions.values import clamp, finite_or_null
from foldcast.operators.joins import join_lookup


def scaler_aggregates(target: Column) -> list[Column]:
    """Build the ``target_mean`` and ``target_scale`` aggregates for a column of finite values."""
    # Clamp the mean to [min, max] so that it is exact when all values are equal.
    mean = clamp(F.avg(target), F.min(target), F.max(target))
    return [mean.alias("target_mean"), standard_scale(target).alias("target_scale")]


def unscale_prediction(prediction_col: str) -> Column:
    """Convert a standardized prediction to target units using the row's scaler columns."""
    return F.col(prediction_col) * F.col("target_scale") + F.col("target_mean")


def fit_scalers(train_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean and population standard deviation of each group's finite targets."""
    return train_df.groupBy(*by).agg(*scaler_aggregates(finite_or_null("target")))


def standardize(df: DataFrame, scalers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each row's scaler and its ``scaled`` target, null without a scaler or finite target."""
    scaled = (finite_or_null("target") - F.col("target_mean")) / F.col("target_scale")
    return join_lookup(df, scalers, by).withColumn("scaled", scaled)


def inverse_standardize(
    df: DataFrame,
    scalers: DataFrame,
    by: Sequence[str] = (),
    column: str = "prediction",
) -> DataFrame:
    """Apply the inverse of :func:`standardize` to a prediction column."""
    return (
        join_lookup(df, scalers, by)
        .withColumn(column, unscale_prediction(column))
        .drop("target_mean", "target_scale")
    )
