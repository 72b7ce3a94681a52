"""Ordinal encoding of categorical features, and preprocessing for the tree models.

Category levels are kept in a DataFrame and are ranked, stored and joined on the cluster, so a
feature's cardinality can be as high as the row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from foldcast.functions.schema import (
    FeatureKind,
    metadata_columns,
    feature_kinds,
    feature_names,
    select_columns,
    named,
    quote,
)
from foldcast.functions.values import TIMESTAMP_PARTS
from foldcast.functions.wide import TO_DOUBLE_SQL, array_of
from foldcast.operators import profiling
from foldcast.operators.cleaning import NoFeaturesLeftError
from foldcast.operators.columns import find_missing_columns, expand_timestamps
from foldcast.operators.joins import join_lookup, join_lookups
from foldcast.operators.ordering import rank_rows
from foldcast.operators.sizes import SizedTable, size_in_bytes
from foldcast.session import run_concurrently
from foldcast.storage import files
from foldcast.storage.scratch import materialize, materialize_with_metrics

UNSEEN_CODE = -1

_NUMERIC_VALUE_SQL = f"nanvl({TO_DOUBLE_SQL}, null)"


def _values(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return counts_df.filter(profiling.has_value()).select(
        *by, "feature", "whole", "text"
    )


def _cast_to_level(df: DataFrame, name: str, kind: FeatureKind) -> Column:
    """Cast a feature to the type its levels are stored as."""
    level = F.expr(profiling.stored_value_sql(name, kind))
    if kind == FeatureKind.INTEGER and isinstance(
        df.schema[name].dataType, FractionalType
    ):
        # Files with nulls often store integers as floats; a fractional value matches no level.
        return F.when(level == named(name), level)
    return level


@dataclass(frozen=True)
class CategoryLevels:
    """A lookup table of distinct feature values, each with its 0-based rank as ``code``.

    Integers are ordered numerically and strings by code point. ``counts`` and ``sizes`` hold the
    number of levels and their size in bytes for each feature with at least one level.
    """

    table: DataFrame
    by: list[str]
    counts: dict[str, int]
    sizes: dict[str, int]

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
    ) -> Self:
        """Rank the distinct non-null values of ``features`` within each group of ``df``."""
        return cls.of(
            SizedTable.of(_values(profiling.value_counts(df, by, features), by)), by
        )

    @classmethod
    def of(cls, distinct_values: SizedTable, by: Sequence[str]) -> Self:
        """Rank distinct values given as ``feature`` plus a ``whole`` or ``text`` column."""
        levels_df = materialize(
            rank_rows(distinct_values, [*by, "feature"], ["whole", "text"], "code")
        )
        feature_stats = (
            levels_df.groupBy("feature")
            .agg(F.count("*"), size_in_bytes(levels_df))
            .collect()
        )
        return cls(
            levels_df,
            list(by),
            counts={feature: count for feature, count, _ in feature_stats},
            sizes={feature: size for feature, _, size in feature_stats},
        )

    @property
    def can_broadcast(self) -> bool:
        """Whether the levels of all features can be broadcast, so lookups need no shuffle."""
        return SizedTable(self.table, sum(self.sizes.values())).can_broadcast

    def look_up(
        self, df: DataFrame, kinds: Mapping[str, FeatureKind]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with a code column per feature, and a map from feature to column name.

        Unseen values are encoded as ``UNSEEN_CODE``, and nulls are preserved.
        """
        key_exprs, lookups, code_exprs = {}, [], {}
        for i, (name, kind) in enumerate(kinds.items()):
            level_col = f"_level{i}"
            present_col = f"_present{i}"
            code_col = f"_code{i}"
            value_sql = (
                quote(name)
                if kind == FeatureKind.TEXT
                else _NUMERIC_VALUE_SQL.format(quote(name))
            )
            key_exprs |= {
                level_col: _cast_to_level(df, name, kind),
                present_col: F.expr(f"{value_sql} IS NOT NULL"),
            }
            lookup_df = self.table.filter(F.col("feature") == name).selectExpr(
                *self.by,
                f"{profiling.get_value_column(kind)} AS {level_col}",
                f"code AS {code_col}",
            )
            lookups.append(
                (SizedTable(lookup_df, self.sizes.get(name, 0)), [*self.by, level_col])
            )
            code_exprs[code_col] = F.expr(
                f"if({present_col}, coalesce({code_col}, {UNSEEN_CODE}), null)"
            )
        encoded_df = join_lookups(df.withColumns(key_exprs), lookups).withColumns(
            code_exprs
        )
        return select_columns(encoded_df, [*df.columns, *code_exprs]), dict(
            zip(kinds, code_exprs)
        )

    def save(self, path: str) -> None:
        """Save the levels to a directory that does not already contain saved levels."""
        self.table.write.parquet(f"{path}/levels")
        metadata = {"by": self.by, "counts": self.counts, "sizes": self.sizes}
        files.write_json(self.table.sparkSession, f"{path}/levels.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load levels written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/levels.json")
        return cls(spark.read.parquet(f"{path}/levels"), **metadata)


@dataclass(frozen=True)
class OrdinalEncoder:
    """Per-group ordinal encoder for categorical features: strings and low-cardinality integers.

    ``coded`` lists the features that are categorical in any group. ``roles`` has one row per
    group, listing that group's categorical features.
    """

    levels: CategoryLevels
    coded: list[str]
    roles: SizedTable

    @classmethod
    def fit(cls, train_df: DataFrame, by: Sequence[str] = ()) -> Self:
        """Find the categorical features and their levels in one pass over the training data."""
        text_cols = feature_names(train_df, FeatureKind.TEXT)
        candidate_cols = feature_names(train_df, FeatureKind.TEXT, FeatureKind.INTEGER)
        counts = SizedTable.of(profiling.value_counts(train_df, by, candidate_cols))
        is_low_cardinality = profiling.is_low_cardinality(
            F.count_if(profiling.has_value()), F.sum("row_count")
        )
        categorical_df = (
            counts.table.groupBy(*by, "feature")
            .agg(is_low_cardinality.alias("few"))
            .filter(F.col("few") | F.col("feature").isin(text_cols))
            .drop("few")
        )
        categorical_df, size, categorical_cols = materialize_with_metrics(
            categorical_df, size_in_bytes(categorical_df), F.collect_set("feature")
        )
        values_df = join_lookup(
            _values(counts.table, by),
            SizedTable(categorical_df, size),
            [*by, "feature"],
            "inner",
        )
        roles_df = categorical_df.groupBy(*by).agg(
            F.collect_list("feature").alias("_categorical")
        )
        return cls(
            CategoryLevels.of(SizedTable(values_df, counts.size), by),
            [
                name
                for name in candidate_cols
                if name in text_cols or name in categorical_cols
            ],
            SizedTable(roles_df, size),
        )

    def transform(
        self, df: DataFrame, precision: str = "double", gap: int | None = None
    ) -> DataFrame:
        """Replace categories with their codes, using -1 for unseen values and ``gap`` for nulls."""
        kinds, by = feature_kinds(df), self.levels.by
        with_roles_df = join_lookup(df, self.roles, by) if by else df
        with_codes_df, code_cols = self.levels.look_up(
            with_roles_df, {name: kinds[name] for name in self.coded}
        )

        def encode(name: str) -> Column:
            value = F.coalesce(code_cols[name], F.lit(gap))
            if by and kinds[name] != FeatureKind.TEXT:
                value = F.when(F.array_contains("_categorical", name), value).otherwise(
                    named(name)
                )
            return value.cast(precision)

        encoded_df = with_codes_df.withColumns(
            {name: encode(name) for name in code_cols}
        )
        return select_columns(encoded_df, df.columns)

    def save(self, path: str) -> None:
        """Save the encoder to a directory that does not already contain one."""
        self.levels.save(path)
        self.roles.table.write.parquet(f"{path}/roles")
        metadata = {"coded": self.coded, "roles_size": self.roles.size}
        files.write_json(
            self.roles.table.sparkSession, f"{path}/encoder.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an encoder written by :meth:`save`."""
        metadata = files.read_json(spark, f"{path}/encoder.json")
        roles = SizedTable(spark.read.parquet(f"{path}/roles"), metadata["roles_size"])
        return cls(CategoryLevels.load(spark, path), metadata["coded"], roles)


@dataclass(frozen=True)
class PreparedFeature:
    """A numeric input to the tree models: a raw feature, its ordinal code, or a timestamp part."""

    source: str
    kind: FeatureKind
    coded: bool = False
    part: str | None = None

    @property
    def name(self) -> str:
        """The output column name."""
        return f"{self.source}_{self.part}" if self.part else self.source


@dataclass(frozen=True)
class TreePreprocessor:
    """A fitted preprocessor that encodes categories, expands timestamps and drops constants."""

    features: list[PreparedFeature]
    levels: CategoryLevels

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Fit the preprocessor on the training data. Raises if every feature is constant."""
        constants_df = profiling.flag_constant_features(
            expand_timestamps(train_df)
        ).filter("dropped")
        constant_cols, encoder = run_concurrently(
            train_df.sparkSession,
            lambda: {row.feature for row in constants_df.select("feature").collect()},
            lambda: OrdinalEncoder.fit(train_df),
        )
        base_kinds = {
            name: kind
            for name, kind in feature_kinds(train_df).items()
            if kind != FeatureKind.TIMESTAMP and name not in constant_cols
        }
        timestamp_features = [
            PreparedFeature(name, FeatureKind.TIMESTAMP, part=part)
            for name in feature_names(train_df, FeatureKind.TIMESTAMP)
            for part in TIMESTAMP_PARTS
            if f"{name}_{part}" not in constant_cols
        ]
        if not base_kinds and not timestamp_features:
            raise NoFeaturesLeftError("Every feature is constant in the train rows")
        base_features = [
            PreparedFeature(name, kind, name in encoder.coded)
            for name, kind in base_kinds.items()
        ]
        return cls(base_features + timestamp_features, encoder.levels)

    def with_values(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the preprocessed features as one array of doubles, with null for missing values.

        Input columns are resolved by name, so column order and extra columns are ignored. A missing
        input column yields zeros and logs a warning. Streaming DataFrames are supported.
        """
        source_cols = list(dict.fromkeys(feature.source for feature in self.features))
        missing_cols = find_missing_columns(df, source_cols)
        available_features = [
            feature for feature in self.features if feature.source not in missing_cols
        ]
        categorical_kinds = {
            feature.source: feature.kind
            for feature in available_features
            if feature.coded
        }
        with_codes_df, code_cols = self.levels.look_up(df, categorical_kinds)

        def build_feature_sql(feature: PreparedFeature) -> str:
            if feature.source in missing_cols:
                return "0"
            source_sql = quote(code_cols.get(feature.source, feature.source))
            return f"{feature.part}({source_sql})" if feature.part else source_sql

        feature_array = array_of(
            _NUMERIC_VALUE_SQL.format(build_feature_sql(feature))
            for feature in self.features
        )
        return select_columns(
            with_codes_df.withColumn(output_col, feature_array),
            [*df.columns, output_col],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the features of ``df`` with one double column per preprocessed feature."""
        return self.with_values(df, "_values").selectExpr(
            *metadata_columns(df),
            *(
                f"_values[{i}] AS {quote(feature.name)}"
                for i, feature in enumerate(self.features)
            ),
        )

    def save(self, path: str) -> None:
        """Save the preprocessor to a directory that does not already contain one."""
        self.levels.save(path)
        features = [vars(feature) for feature in self.features]
        files.write_json(
            self.levels.table.sparkSession, f"{path}/features.json", features
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a preprocessor written by :meth:`save`."""
        features = [
            PreparedFeature(**{**fields, "kind": FeatureKind(fields["kind"])})
            for fields in files.read_json(spark, f"{path}/features.json")
        ]
        return cls(features, CategoryLevels.load(spark, path))
