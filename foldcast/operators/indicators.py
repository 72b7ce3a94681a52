"""One-hot encodings, stored in sparse form so that levels never need to be merged or truncated."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.folds import SPLITS, is_test, is_train
from foldcast.functions.schema import (
    NUMERIC_KINDS,
    FeatureKind,
    metadata_columns,
    feature_kinds,
    feature_names,
    select_columns,
    named,
    quote,
)
from foldcast.operators import profiling
from foldcast.operators.cleaning import log_transform_positive
from foldcast.operators.columns import expand_timestamps, fill_zero
from foldcast.operators.encoding import CategoryLevels
from foldcast.operators.joins import join_lookup, replicate_rows
from foldcast.operators.ordering import rank_rows
from foldcast.session import create_local_df

# Matrices with more columns than this are only available in sparse form.
MAX_DENSE_COLUMNS = 2000


def _level_to_string(boolean_cols: Sequence[str]) -> Column:
    """Return the value in a row of the levels table as a string."""
    boolean_value = F.when(
        F.col("feature").isin(list(boolean_cols)), F.col("whole") == 1
    )
    return F.coalesce(
        "text", boolean_value.cast("string"), F.col("whole").cast("string")
    )


@dataclass(frozen=True)
class IndexedIndicators:
    """Index-encoded ``rows``, with ``indicators`` mapping each index to its feature and level."""

    rows: DataFrame
    indicators: DataFrame
    column_count: int


def one_hot_with_missing(df: DataFrame) -> IndexedIndicators:
    """Replace each string and boolean feature with the index of its active one-hot indicator.

    Each feature has one indicator per level, in sorted order, followed by a null indicator, even
    if it contains no nulls. Indices start at 0 and continue across features in column order.
    """
    kinds = feature_kinds(df, FeatureKind.TEXT, FeatureKind.BOOLEAN)
    levels = CategoryLevels.learn(df, list(kinds))
    offsets = [0, *accumulate(levels.counts.get(name, 0) + 1 for name in kinds)]
    index_ranges = [
        (name, start, end - 1) for name, start, end in zip(kinds, offsets, offsets[1:])
    ]

    with_codes_df, code_cols = levels.look_up(df, kinds)
    encoded_df = with_codes_df.withColumns(
        {
            name: F.coalesce(F.col(code_cols[name]) + start, F.lit(null_index))
            for name, start, null_index in index_ranges
        }
    )

    offsets_df = create_local_df(
        df.sparkSession, "feature string, start bigint, gap bigint", index_ranges
    )
    level_indicators_df = levels.table.join(offsets_df, "feature").select(
        (F.col("code") + F.col("start")).alias("column_index"),
        "feature",
        _level_to_string(feature_names(df, FeatureKind.BOOLEAN)).alias("level"),
    )
    null_indicators_df = offsets_df.select(
        F.col("gap").alias("column_index"), "feature"
    )
    return IndexedIndicators(
        select_columns(encoded_df, df.columns),
        level_indicators_df.unionByName(null_indicators_df, allowMissingColumns=True),
        offsets[-1],
    )


def one_hot_drop_first(df: DataFrame, train_df: DataFrame, feature: str) -> DataFrame:
    """One-hot encode ``feature`` in long format, dropping the first training level.

    Returns one row per input row and remaining level, with its ``column_name`` and ``flag``.
    All flags are 0 for the first level, nulls and unseen levels.
    """
    levels = CategoryLevels.learn(train_df, [feature])
    level = _level_to_string(feature_names(df, FeatureKind.BOOLEAN))
    names_df = levels.table.select(
        "code", F.concat(F.lit(f"{feature}_"), level).alias("column_name")
    )
    metadata_cols = metadata_columns(df)
    with_codes_df, code_cols = levels.look_up(df, {feature: feature_kinds(df)[feature]})
    codes_df = with_codes_df.select(*metadata_cols, code_cols[feature])
    exploded_df = replicate_rows(codes_df, "code", 1, levels.counts.get(feature, 0) - 1)
    flag = F.col(code_cols[feature]).eqNullSafe(F.col("code")).cast("int")
    return join_lookup(exploded_df, names_df, ["code"]).select(
        *metadata_cols, "column_name", flag.alias("flag")
    )


def _indicator_name(feature: Column, level: Column) -> Column:
    return F.concat(feature, F.lit("_"), F.coalesce(level, F.lit("nan")))


@dataclass(frozen=True)
class AlignedMatrices:
    """The train and test matrices of each fold, with identical columns and no nulls.

    ``columns`` has one row per fold and ``column_name``, with its ``column_index`` in name order,
    the fold's ``column_count`` and, for each split, whether the column existed before alignment
    (``in_train``, ``in_test``) and its number of zeros (``train_zeros``, ``test_zeros``).
    """

    rows: DataFrame
    columns: DataFrame

    def cells(self) -> DataFrame:
        """Return all matrices in sparse form, with one row per non-zero ``cell``."""
        entries = [
            (
                F.struct(
                    F.lit(name).alias("column_name"),
                    named(name).cast("double").alias("cell"),
                )
                if kind in NUMERIC_KINDS
                else F.struct(
                    _indicator_name(F.lit(name), named(name)).alias("column_name"),
                    F.lit(1.0).alias("cell"),
                )
            )
            for name, kind in feature_kinds(self.rows).items()
        ]
        metadata_cols = metadata_columns(self.rows)
        nonzero_df = self.rows.select(
            *metadata_cols, F.inline(F.array(*entries))
        ).filter(F.col("cell") != 0)
        indices_df = self.columns.select(
            "fold", "column_name", "column_index", "column_count"
        )
        return join_lookup(nonzero_df, indices_df, ["fold", "column_name"]).select(
            *metadata_cols, "column_name", "column_index", "column_count", "cell"
        )

    def deliver(self, fold: str) -> tuple[DataFrame, DataFrame]:
        """Return the train and test matrices of a fold as dense DataFrames of doubles.

        Matrices wider than ``MAX_DENSE_COLUMNS`` instead have a single sparse ``cells`` column,
        which maps column index to value and omits zeros.
        """
        in_fold = F.col("fold") == fold
        column_specs = (
            self.columns.filter(in_fold)
            .orderBy("column_index")
            .take(MAX_DENSE_COLUMNS + 1)
        )
        if len(column_specs) > MAX_DENSE_COLUMNS:
            entries = F.sort_array(F.collect_list(F.struct("column_index", "cell")))
            nonzero_df = (
                self.cells()
                .filter(in_fold)
                .groupBy("row_id")
                .agg(entries.alias("cells"))
            )
            matrix_df = (
                self.rows.filter(in_fold)
                .select(*metadata_columns(self.rows))
                .join(nonzero_df, "row_id", "left")
                .withColumn("cells", F.map_from_entries(F.coalesce("cells", F.array())))
            )
            return matrix_df.filter(is_train()), matrix_df.filter(is_test())

        def build_dense_column(feature: str, column_name: str) -> Column:
            if feature == column_name:
                return named(feature)
            return _indicator_name(F.lit(feature), named(feature)) == column_name

        matrix_df = self.rows.filter(in_fold).select(
            *metadata_columns(self.rows),
            *(
                build_dense_column(row.feature, row.column_name)
                .cast("double")
                .alias(row.column_name)
                for row in column_specs
            ),
        )
        return matrix_df.filter(is_train()), matrix_df.filter(is_test())


def align_indicators(df: DataFrame) -> AlignedMatrices:
    """One-hot encode each fold's train and test splits and align them to their column union.

    Strings and booleans become indicators named ``<feature>_<level>``, always including a
    ``<feature>_nan`` indicator for nulls. Nulls in numeric features become 0.
    """
    boolean_cols = feature_names(df, FeatureKind.BOOLEAN)
    df = fill_zero(expand_timestamps(df)).withColumns(
        {name: F.initcap(named(name).cast("string")) for name in boolean_cols}
    )
    split_filters = {split: F.col("split") == split for split in SPLITS}
    all_columns_df = (
        _profile_encoded_columns(df)
        .groupBy("fold", "column_name")
        .agg(
            F.min("feature").alias("feature"),
            *(
                F.bool_or(in_split).alias(f"in_{split}")
                for split, in_split in split_filters.items()
            ),
            *(
                F.sum(F.when(in_split, F.col("filled")).otherwise(0)).alias(
                    f"{split}_filled"
                )
                for split, in_split in split_filters.items()
            ),
        )
    )
    row_counts_df = df.groupBy("fold").agg(
        *(
            F.count_if(in_split).alias(f"{split}_rows")
            for split, in_split in split_filters.items()
        )
    )
    ranked_df = rank_rows(
        all_columns_df, ["fold"], ["column_name"], "column_index", total="column_count"
    )
    columns_df = join_lookup(ranked_df, row_counts_df, ["fold"]).select(
        "fold",
        "column_name",
        F.col("column_index").cast("int"),
        F.col("column_count").cast("int"),
        "feature",
        *(f"in_{split}" for split in SPLITS),
        *(
            (F.col(f"{split}_rows") - F.col(f"{split}_filled")).alias(f"{split}_zeros")
            for split in SPLITS
        ),
    )
    return AlignedMatrices(df, columns_df)


def _profile_encoded_columns(df: DataFrame) -> DataFrame:
    """Return the columns of each fold and split when encoded on its own, with non-zero counts."""
    group_cols = ["fold", "split"]
    kinds = feature_kinds(df)
    text_cols = feature_names(df, FeatureKind.TEXT)
    nonzero_count_exprs = [
        "0L" if name in text_cols else f"count_if({quote(name)} != 0)" for name in kinds
    ]
    null_indicator_name = F.when(
        F.col("feature").isin(text_cols), _indicator_name(F.col("feature"), F.lit(None))
    )
    fixed_columns_df = profiling.aggregate_per_feature(
        df, group_cols, list(kinds), {"filled": nonzero_count_exprs}
    ).withColumn("column_name", null_indicator_name.otherwise(F.col("feature")))
    level_columns_df = profiling.value_counts(df, group_cols, text_cols).select(
        *group_cols,
        "feature",
        _indicator_name(F.col("feature"), F.col("text")).alias("column_name"),
        F.col("row_count").alias("filled"),
    )
    return level_columns_df.unionByName(
        fixed_columns_df.select(*level_columns_df.columns)
    )


def build_one_hot_features(df: DataFrame) -> AlignedMatrices:
    """Preprocess each fold: log-transform positive features, then one-hot encode and align."""
    return align_indicators(log_transform_positive(df, df.filter(is_train()), ["fold"]))
