"""Assemble feature columns into numeric arrays for model input."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.schema import (
    metadata_columns,
    feature_kinds,
    feature_names,
    named,
)
from foldcast.operators.columns import cast_to_numeric
from foldcast.operators.encoding import CategoryLevels
from foldcast.operators.joins import join_lookup, replicate_rows
from foldcast.operators.ordering import forward_backward_fill, rank_rows
from foldcast.operators.sizes import SizedTable, size_in_bytes
from foldcast.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# Maximum number of missing column names to list in a warning.
_MAX_NAMES_IN_WARNING = 50


def _drop_first_flags(code: Column, num_levels: int) -> Column:
    """One-hot encode a category code, dropping the first level. Code 0 and null give all zeros."""
    zero = F.lit(0).cast("float")
    one = F.lit(1).cast("float")
    code = code.cast("int")
    indicators = F.concat(
        F.array_repeat(zero, code - 1),
        F.array(one),
        F.array_repeat(zero, num_levels - 1 - code),
    )
    return F.when(code > 0, indicators).otherwise(F.array_repeat(zero, num_levels - 1))


def build_float32_matrix(
    df: DataFrame, train_df: DataFrame, one_hot: list[str]
) -> DataFrame:
    """Convert mixed-type columns to fixed-length float32 ``features`` arrays without nulls.

    Features are cast to float, then forward- and backward-filled in each file's row order. Those
    in ``one_hot`` are instead appended as one indicator per training level, dropping the first.
    """
    kinds = feature_kinds(df)
    numeric_cols = [name for name in kinds if name not in one_hot]
    levels = CategoryLevels.learn(train_df, one_hot)
    encoded_df, code_cols = levels.look_up(df, {name: kinds[name] for name in one_hot})
    numeric_df = cast_to_numeric(encoded_df, "float", numeric_cols)
    features = F.concat(
        F.array(*map(named, numeric_cols)),
        *(
            _drop_first_flags(F.col(code_cols[name]), levels.counts.get(name, 0))
            for name in one_hot
        ),
    )
    return forward_backward_fill(numeric_df, numeric_cols).select(
        *metadata_columns(df), features.alias("features")
    )


def find_missing_model_features(df: DataFrame, models: DataFrame) -> DataFrame:
    """Return a (``run_id``, ``feature``) row for each model feature that is missing from ``df``."""
    missing_features = F.array_except("feature_names", F.lit(feature_names(df)))
    return models.select("run_id", F.explode(missing_features).alias("feature"))


def align_features_to_models(df: DataFrame, models: DataFrame) -> DataFrame:
    """Replicate each numeric row per model, with ``features`` in the order that model expects.

    ``models`` has a unique ``run_id`` and its ``feature_names``; null means all features in column
    order. Names must match exactly. Missing features default to 0 and are counted in
    ``absent_columns``.
    """
    names = feature_names(df)
    available = F.lit(names)
    expected = F.coalesce("feature_names", available)
    # Index 0 of each row's values array holds the zero default for missing columns.
    indices = F.transform(
        expected,
        lambda name: F.coalesce(F.array_position(available, name), F.lit(0)).cast(
            "int"
        ),
    )
    layouts = rank_rows(models, [], ["run_id"], "_model").select(
        "_model",
        "run_id",
        indices.alias("_slots"),
        F.size(F.filter(indices, lambda index: index == 0)).alias("absent_columns"),
        F.array_except(expected, available).alias("_absent"),
    )
    layouts, size_bytes, num_models = materialize_with_metrics(
        layouts, size_in_bytes(layouts), F.count("*")
    )
    missing_features = (
        layouts.select(F.explode("_absent")).distinct().take(_MAX_NAMES_IN_WARNING)
    )
    if missing_features:
        missing_names = ", ".join(sorted(str(name) for (name,) in missing_features))
        log.warning(
            "Expected columns are absent and count as 0, among them: %s", missing_names
        )

    values = F.array(F.lit(0.0), *(named(name).cast("double") for name in names))
    packed_df = df.select("row_id", values.alias("_values"))
    replicated_df = replicate_rows(packed_df, "_model", 0, num_models - 1)
    features = F.transform("_slots", lambda index: F.get("_values", index))
    return join_lookup(
        replicated_df, SizedTable(layouts.drop("_absent"), size_bytes), ["_model"]
    ).select("run_id", "row_id", features.alias("features"), "absent_columns")
