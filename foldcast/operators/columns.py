"""Stateless, row-wise feature transformations that need no fitting or shuffle."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.schema import (
    NUMERIC_KINDS,
    FeatureKind,
    metadata_columns,
    feature_kinds,
    feature_names,
    named,
)
from foldcast.functions.values import TIMESTAMP_PARTS, epoch_micros, parse_number

log = logging.getLogger(__name__)


def expand_timestamps(df: DataFrame) -> DataFrame:
    """Replace each timestamp feature with appended year, month, day, hour and weekday columns."""
    timestamp_cols = feature_names(df, FeatureKind.TIMESTAMP)
    part_exprs = {
        f"{name}_{part}": F.call_function(part, named(name))
        for name in timestamp_cols
        for part in TIMESTAMP_PARTS
    }
    return df.withColumns(part_exprs).drop(*timestamp_cols)


def cast_to_numeric(
    df: DataFrame, precision: str = "double", features: Sequence[str] | None = None
) -> DataFrame:
    """Cast ``features`` (all by default) to the numeric SQL type ``precision``.

    Unparseable strings become null, booleans 1 or 0, and timestamps epoch microseconds.
    """
    converters = {FeatureKind.TEXT: parse_number, FeatureKind.TIMESTAMP: epoch_micros}
    return df.withColumns(
        {
            name: (
                converters[kind](named(name)) if kind in converters else named(name)
            ).cast(precision)
            for name, kind in feature_kinds(df).items()
            if features is None or name in features
        }
    )


def fill_zero(df: DataFrame) -> DataFrame:
    """Fill the remaining nulls in numeric features with 0."""
    return df.withColumns(
        {
            name: F.coalesce(named(name), F.lit(0).cast(df.schema[name].dataType))
            for name in feature_names(df, *NUMERIC_KINDS)
        }
    )


def find_missing_columns(df: DataFrame, expected_cols: Sequence[str]) -> list[str]:
    """Return the expected columns missing from ``df`` (case-sensitive), warning if any are."""
    missing_cols = [name for name in expected_cols if name not in df.columns]
    if missing_cols:
        log.warning(
            "Expected columns are absent and count as 0: %s", ", ".join(missing_cols)
        )
    return missing_cols


def build_aligned_columns(df: DataFrame, expected_cols: Sequence[str]) -> list[Column]:
    """Return expressions for ``expected_cols`` in order, defaulting missing columns to 0."""
    missing_cols = find_missing_columns(df, expected_cols)
    return [
        (F.lit(0.0) if name in missing_cols else named(name)).alias(name)
        for name in expected_cols
    ]


def align_columns(df: DataFrame, expected_cols: Sequence[str]) -> DataFrame:
    """Replace the features of ``df`` with the result of :func:`build_aligned_columns`."""
    return df.select(*metadata_columns(df), *build_aligned_columns(df, expected_cols))


def align_outer(train_df: DataFrame, test_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align two DataFrames to the union of their features, sorted by name unless they match."""
    train_cols = feature_names(train_df)
    test_cols = feature_names(test_df)
    all_cols = (
        train_cols if train_cols == test_cols else sorted({*train_cols, *test_cols})
    )
    return align_columns(train_df, all_cols), align_columns(test_df, all_cols)
