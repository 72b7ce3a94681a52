"""Schema helpers for identifying feature columns and their kinds."""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

# Identifier, label and split assignment columns. Every other column is a feature.
METADATA_COLUMNS = (
    "row_id",
    "row_index",
    "fold",
    "split",
    "target",
    "held_out",
    "cv_fold",
)


class FeatureKind(StrEnum):
    """How a feature is processed. Derived from the schema type, so numeric strings are text."""

    TEXT = "text"
    INTEGER = "integer"
    FLOAT = "float"
    BOOLEAN = "boolean"
    TIMESTAMP = "timestamp"


NUMERIC_KINDS = (FeatureKind.INTEGER, FeatureKind.FLOAT)

_KIND_BY_TYPE = {
    StringType: FeatureKind.TEXT,
    IntegralType: FeatureKind.INTEGER,
    FractionalType: FeatureKind.FLOAT,
    BooleanType: FeatureKind.BOOLEAN,
    TimestampNTZType: FeatureKind.TIMESTAMP,
    TimestampType: FeatureKind.TIMESTAMP,
    DateType: FeatureKind.TIMESTAMP,
}


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, e.g. for ``hoa_(BRL)`` or ``sepal.width``."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return F.col(quote(name))


def _infer_kind(field: StructField) -> FeatureKind:
    for sql_type, kind in _KIND_BY_TYPE.items():
        if isinstance(field.dataType, sql_type):
            return kind
    raise TypeError(f"Feature {field.name} has the unsupported type {field.dataType}")


def feature_kinds(df: DataFrame, *kinds: FeatureKind) -> dict[str, FeatureKind]:
    """Map feature names to their kinds in schema order, optionally filtered to ``kinds``."""
    kind_by_name = {
        field.name: _infer_kind(field)
        for field in df.schema
        if field.name not in METADATA_COLUMNS
    }
    return {
        name: kind for name, kind in kind_by_name.items() if not kinds or kind in kinds
    }


def feature_names(df: DataFrame, *kinds: FeatureKind) -> list[str]:
    """Return the feature names in schema order, optionally filtered to ``kinds``."""
    return list(feature_kinds(df, *kinds))


def quoted_feature_names(df: DataFrame, *kinds: FeatureKind) -> list[str]:
    """Return :func:`feature_names`, quoted for use in ``select`` or ``groupBy``."""
    return [quote(name) for name in feature_kinds(df, *kinds)]


def metadata_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-feature columns."""
    return [name for name in df.columns if name in METADATA_COLUMNS]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by exact name, in the given order."""
    return df.selectExpr(*map(quote, names))


def select_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Select the metadata columns and the given features."""
    return select_columns(df, [*metadata_columns(df), *features])


def replace_nans_with_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    Spark sorts NaN above all numbers and does not skip it in aggregates. Sources apply this
    once, so downstream operators only need to handle null as a missing value.
    """
    return df.selectExpr(
        *(
            (
                f"nanvl({quote(field.name)}, null) AS {quote(field.name)}"
                if isinstance(field.dataType, (FloatType, DoubleType))
                else quote(field.name)
            )
            for field in df.schema
        )
    )
