"""Null imputation, outlier capping, log transforms and constant feature removal.

Each operator fits its statistics on ``train_df`` only, separately for each ``by`` group, and
applies them to ``df``. ``df`` itself is not shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.folds import is_test, is_train
from foldcast.functions.schema import (
    NUMERIC_KINDS,
    FeatureKind,
    feature_kinds,
    feature_names,
    select_columns,
    select_features,
    named,
)
from foldcast.functions.values import clamp, from_epoch_micros
from foldcast.functions.wide import TO_DOUBLE_SQL, expand_template, literal_array
from foldcast.operators import profiling
from foldcast.operators.joins import join_lookup
from foldcast.operators.quantiles import (
    RankFunction,
    exact_quantiles,
    quantile,
    quantile_after_median_fill,
)
from foldcast.operators.sizes import SizedTable
from foldcast.session import run_concurrently
from foldcast.storage.scratch import materialize

# The quantiles at which outliers are capped.
LOWER_QUANTILE = 0.01
UPPER_QUANTILE = 0.99


class NoFeaturesLeftError(ValueError):
    """Raised when every feature is constant in the training data."""


@dataclass(frozen=True)
class _FittedStep:
    """Fitted statistics (``learned``, one row per group) and the expressions that apply them."""

    learned: SizedTable | None
    by: Sequence[str]
    replacements: dict[str, Column]

    @classmethod
    def of(
        cls,
        stats_df: DataFrame,
        by: Sequence[str],
        features: Sequence[str],
        transform_fn: Callable[[str, Column], Column],
    ) -> Self:
        """Build a step that replaces each feature with ``transform_fn(name, stats)``.

        ``stats`` is the feature's row of ``stats_df`` as a struct, and may be null.
        """
        if not features:
            return cls(None, by, {})
        stats_struct = F.struct(
            *(name for name in stats_df.columns if name not in (*by, "feature"))
        )
        stats_by_feature = F.map_from_entries(
            F.collect_list(F.struct("feature", stats_struct))
        )
        ordered_stats = F.transform(
            literal_array(features), lambda name: F.col("_by_name")[name]
        )
        wide_df = stats_df.groupBy(*by).agg(stats_by_feature.alias("_by_name"))
        return cls(
            SizedTable.of(wide_df.select(*by, ordered_stats.alias("_learned"))),
            by,
            {
                name: transform_fn(name, F.col("_learned")[i])
                for i, name in enumerate(features)
            },
        )

    def apply(self, df: DataFrame) -> DataFrame:
        if self.learned is None:
            return df
        transformed_df = join_lookup(df, self.learned, self.by).withColumns(
            self.replacements
        )
        return select_columns(transformed_df, df.columns)


def _fit_quantile_step(
    df: DataFrame,
    train_df: DataFrame,
    by: Sequence[str],
    rank_fns: Mapping[str, RankFunction],
    transform_fn: Callable[[Column, Column], Column],
) -> _FittedStep:
    """Fit a step that replaces each numeric feature with ``transform_fn(value, stats)``.

    ``value`` is the feature cast to double, and ``stats`` holds its exact training quantiles.
    """
    features = feature_names(df, *NUMERIC_KINDS)
    numeric_df = train_df.selectExpr(
        *by, *expand_template(TO_DOUBLE_SQL + " AS {0}", features)
    )
    counts_df = profiling.value_counts(numeric_df, by, features).select(
        *by, "feature", F.col("real").alias("value"), "row_count"
    )
    quantiles_df = exact_quantiles(counts_df, [*by, "feature"], rank_fns).drop("n")
    return _FittedStep.of(
        quantiles_df,
        by,
        features,
        lambda name, stats: transform_fn(named(name).cast("double"), stats),
    )


def _fit_mode_step(
    df: DataFrame, train_df: DataFrame, by: Sequence[str]
) -> _FittedStep:
    kinds = feature_kinds(
        df, FeatureKind.TEXT, FeatureKind.BOOLEAN, FeatureKind.TIMESTAMP
    )
    counts_df = profiling.value_counts(train_df, by, list(kinds)).filter(
        profiling.has_value()
    )
    modes_df = profiling.top_k_by_count(
        counts_df, [*by, "feature"], ["whole", "text"], 1
    )

    def impute(name: str, stats: Column) -> Column:
        mode = stats[profiling.get_value_column(kinds[name])]
        if kinds[name] == FeatureKind.TIMESTAMP:
            mode = from_epoch_micros(mode)
        return F.coalesce(named(name), mode.cast(df.schema[name].dataType))

    return _FittedStep.of(
        modes_df.select(*by, "feature", "whole", "text"), by, list(kinds), impute
    )


def impute_median(
    df: DataFrame, train_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls in numeric features with the exact training median."""

    def impute(value: Column, stats: Column) -> Column:
        return F.coalesce(value, stats["median"])

    return _fit_quantile_step(
        df, train_df, by, {"median": quantile(0.5)}, impute
    ).apply(df)


def cap_outliers(
    df: DataFrame, train_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Clip numeric features to their exact 1% and 99% training quantiles, preserving nulls."""

    def cap(value: Column, stats: Column) -> Column:
        return clamp(value, stats["lowest"], stats["highest"])

    rank_fns = {"lowest": quantile(LOWER_QUANTILE), "highest": quantile(UPPER_QUANTILE)}
    return _fit_quantile_step(df, train_df, by, rank_fns, cap).apply(df)


def impute_mode(
    df: DataFrame, train_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls in non-numeric features with the training mode (the lowest value on ties)."""
    return _fit_mode_step(df, train_df, by).apply(df)


def impute_and_cap(
    df: DataFrame, train_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Impute nulls with the median or mode, then cap numerics at the post-imputation quantiles."""
    rank_fns = {
        "median": quantile(0.5),
        "lowest": quantile_after_median_fill(LOWER_QUANTILE),
        "highest": quantile_after_median_fill(UPPER_QUANTILE),
    }

    def fill_and_cap(value: Column, stats: Column) -> Column:
        return clamp(
            F.coalesce(value, stats["median"]), stats["lowest"], stats["highest"]
        )

    numeric_step, mode_step = run_concurrently(
        df.sparkSession,
        lambda: _fit_quantile_step(df, train_df, by, rank_fns, fill_and_cap),
        lambda: _fit_mode_step(df, train_df, by),
    )
    return mode_step.apply(numeric_step.apply(df))


def log_transform_positive(
    df: DataFrame, train_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Apply ln(1 + x) to numeric features that are strictly positive in the training data.

    Rows outside the training data may still contain values <= -1, which become null.
    """

    def log_if_positive(name: str, stats: Column) -> Column:
        value = named(name).cast("double")
        return F.when(stats["all_positive"], F.log1p(value)).otherwise(value)

    flags_df = profiling.flag_positive_features(train_df, by).select(
        *by, "feature", "all_positive"
    )
    return _FittedStep.of(
        flags_df, by, feature_names(df, *NUMERIC_KINDS), log_if_positive
    ).apply(df)


@dataclass(frozen=True)
class FeatureSelection:
    """A dataset with per-fold flags marking the features that are constant in the training data."""

    rows: DataFrame
    decisions: DataFrame

    def deliver(self, fold: str) -> tuple[DataFrame, DataFrame]:
        """Return the train and test DataFrames of a fold without its constant features."""
        selected_df = self.decisions.filter((F.col("fold") == fold) & ~F.col("dropped"))
        features = [
            row.feature for row in selected_df.orderBy("column_index").collect()
        ]
        if not features:
            raise NoFeaturesLeftError(f"Fold {fold} has no train rows")
        fold_df = select_features(self.rows.filter(F.col("fold") == fold), features)
        return fold_df.filter(is_train()), fold_df.filter(is_test())


def drop_constant_features(df: DataFrame) -> FeatureSelection:
    """Flag the constant features to drop in each fold. Raises if a fold would have none left."""
    flags_df = materialize(
        profiling.flag_constant_features(df.filter(is_train()), ["fold"])
    )
    invalid_row = (
        flags_df.groupBy("fold")
        .agg(F.bool_and("dropped").alias("bare"))
        .filter("bare")
        .first()
    )
    if invalid_row:
        raise NoFeaturesLeftError(
            f"Every feature is constant in the train rows of fold {invalid_row.fold}"
        )
    return FeatureSelection(df, flags_df)
