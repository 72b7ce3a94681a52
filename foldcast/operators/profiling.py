"""Column profiling. Each profile covers all features in one pass and has one row per feature."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.schema import (
    NUMERIC_KINDS,
    FeatureKind,
    feature_kinds,
    feature_names,
    quote,
)
from foldcast.functions.values import EPOCH_MICROS_SQL
from foldcast.functions.wide import (
    TO_DOUBLE_SQL,
    HASH_SQL,
    array_of,
    expand_template,
    literal_array,
)
from foldcast.operators.columns import expand_timestamps
from foldcast.session import create_local_df

# An integer feature is categorical if its distinct count is below this percentage of the row count.
CATEGORICAL_PERCENT = 5

# The tree family suited to categorical data is tried first if either threshold is exceeded.
ROUTING_CATEGORICAL_PERCENT = 30
ROUTING_DISTINCT_VALUES = 50

# 2**14 registers give a relative standard error of 0.8%.
_DISTINCT_SKETCH = "hll_sketch_agg({0}, 14)"

# A KLL sketch of size k has a rank error of about 3 / k at 99% confidence. Setting k to this
# constant divided by the allowed error makes the chance of exceeding that error negligible.
_QUANTILE_ENTRIES = 10

_PARTITIONS_PER_MERGE = 128

# Typed columns that let :func:`value_counts` store values without losing order or precision.
VALUE_COLUMNS = {"whole": "bigint", "real": "double", "text": "string"}


def get_value_column(kind: FeatureKind) -> str:
    """Return the column in ``VALUE_COLUMNS`` that stores values of the given feature kind."""
    return {FeatureKind.TEXT: "text", FeatureKind.FLOAT: "real"}.get(kind, "whole")


def stored_value_sql(name: str, kind: FeatureKind) -> str:
    """Return SQL that converts a feature to its representation in :func:`value_counts`."""
    if kind == FeatureKind.TIMESTAMP:
        return EPOCH_MICROS_SQL.format(quote(name))
    return f"try_cast({quote(name)} AS {VALUE_COLUMNS[get_value_column(kind)]})"


def has_value() -> Column:
    """Check whether a :func:`value_counts` row counts a non-null value."""
    return (
        F.col("whole").isNotNull()
        | F.col("real").isNotNull()
        | F.col("text").isNotNull()
    )


def is_low_cardinality(distinct_count: Column, row_count: Column) -> Column:
    """Check whether an integer feature has few enough distinct values to be categorical."""
    return distinct_count * 100 < row_count * CATEGORICAL_PERCENT


def value_counts(
    df: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Count each feature's values, returning ``feature``, ``VALUE_COLUMNS`` and ``row_count``.

    Nulls are counted in a row whose value columns are all null. Counts are partially aggregated
    before the shuffle, so a skewed value contributes only one row per partition.
    """
    kinds = feature_kinds(df)
    features_by_column = {
        column: [name for name in features if get_value_column(kinds[name]) == column]
        for column in VALUE_COLUMNS
    }

    def count_values(column: str) -> DataFrame:
        names = features_by_column[column]
        sql_type = VALUE_COLUMNS[column]
        values = array_of(
            (stored_value_sql(name, kinds[name]) for name in names), sql_type
        )
        value_exprs = (
            name if name == column else f"cast(null AS {other_type}) AS {name}"
            for name, other_type in VALUE_COLUMNS.items()
        )
        return (
            (df if names else df.limit(0))
            .select(*by, F.posexplode(values).alias("place", column))
            .groupBy(*by, "place", column)
            .agg(
                F.count("*").alias("row_count"),
                _feature_name_at_index(names).alias("feature"),
            )
            .selectExpr(*by, "feature", *value_exprs, "row_count")
        )

    required_cols = [
        column for column, names in features_by_column.items() if names
    ] or ["text"]
    return reduce(DataFrame.union, map(count_values, required_cols))


def _feature_name_at_index(names: Sequence[str]) -> Column:
    return F.get(literal_array(names), "place")


def _is_feature_in(features: Sequence[str]) -> Column:
    return F.array_contains(literal_array(features), F.col("feature"))


def aggregate_per_feature(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    measures: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Aggregate all features in one pass and unpivot to one row per group and feature.

    ``measures`` maps each output column name to one SQL aggregate per feature. The result also
    includes the group's ``row_count`` and ``place``, the feature's index in ``features``.
    """
    wide_df = df.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        *(array_of(aggregates).alias(name) for name, aggregates in measures.items()),
    )
    return wide_df.select(
        "*", F.posexplode(literal_array(features)).alias("place", "feature")
    ).select(
        *by,
        "feature",
        "place",
        "row_count",
        *(F.get(name, "place").alias(name) for name in measures),
    )


def count_missing_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count nulls per feature, returning ``row_count``, ``missing`` and ``has_missing``."""
    features = feature_names(df)
    non_null_counts = expand_template("count({0})", features)
    null_count = F.col("row_count") - F.col("present")
    return aggregate_per_feature(df, by, features, {"present": non_null_counts}).select(
        *by,
        "feature",
        "row_count",
        null_count.alias("missing"),
        (null_count > 0).alias("has_missing"),
    )


def distinct_values(
    df: DataFrame, by: Sequence[str] = (), features: Sequence[str] | None = None
) -> DataFrame:
    """Return each feature's ``kind``, group ``row_count`` and exact ``distinct_values`` count.

    If ``features`` is given, only those are counted; ``distinct_values`` is null for the rest.
    """
    kinds = feature_kinds(df)
    selected_features = list(kinds if features is None else features)
    counts = value_counts(df, by, selected_features)
    if other_features := [name for name in kinds if name not in selected_features]:
        counts = counts.unionByName(
            aggregate_per_feature(df, by, other_features, {}), allowMissingColumns=True
        )
    if not by:
        # Add zero counts so that every feature appears even when the input is empty.
        zero_counts = [(name, 0) for name in selected_features]
        defaults_df = create_local_df(
            df.sparkSession, "feature string, row_count bigint", zero_counts
        )
        counts = counts.unionByName(defaults_df, allowMissingColumns=True)
    kind_by_feature = F.map_from_arrays(
        literal_array(kinds), literal_array(kinds.values())
    )
    return counts.groupBy(*by, "feature").agg(
        kind_by_feature[F.col("feature")].alias("kind"),
        F.sum("row_count").alias("row_count"),
        F.when(_is_feature_in(selected_features), F.count_if(has_value())).alias(
            "distinct_values"
        ),
    )


def _merge_sketches(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    sketch_template: str,
    merge_sql: str,
) -> DataFrame:
    """Return each feature's non-null count ``n`` and merged ``sketch`` (null if ``n`` is 0).

    Sketches are merged per batch of partitions and then per feature, so no task reads them all.
    """
    measures = {
        "n": expand_template("count({0})", features),
        "sketch": expand_template(sketch_template, features),
    }
    batched_df = df.withColumn(
        "_run", F.floor(F.spark_partition_id() / _PARTITIONS_PER_MERGE)
    )
    sketches = aggregate_per_feature(batched_df, [*by, "_run"], features, measures)
    if not by:
        # Add zero counts so that every feature appears even when the input is empty.
        zero_counts = [(name, 0) for name in features]
        defaults_df = create_local_df(
            df.sparkSession, "feature string, n bigint", zero_counts
        )
        sketches = sketches.unionByName(defaults_df, allowMissingColumns=True)
    return sketches.groupBy(*by, "feature").agg(
        F.sum("n").alias("n"), F.when(F.sum("n") > 0, F.expr(merge_sql)).alias("sketch")
    )


def approximate_distinct_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each feature's non-null count (``present``) and distinct count ``estimate``.

    Only fixed-size HyperLogLog sketches are shuffled, never the values.
    """
    features = feature_names(df)
    hashed_df = df.selectExpr(*by, *expand_template(HASH_SQL + " AS {0}", features))
    sketches = _merge_sketches(
        hashed_df, by, features, _DISTINCT_SKETCH, "hll_union_agg(sketch)"
    )
    estimate = F.least(F.hll_sketch_estimate("sketch"), "n")
    return sketches.select(
        *by, "feature", F.col("n").alias("present"), estimate.alias("estimate")
    )


def approximate_quantiles(
    df: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Return the count ``n`` and named quantiles of each numeric feature, using KLL sketches.

    The rank error of each quantile is less than ``rank_error * n``.
    """
    sketch_size = math.ceil(_QUANTILE_ENTRIES / rank_error)
    sketch_template = f"kll_sketch_agg_double({TO_DOUBLE_SQL}, {sketch_size})"
    merge_sql = f"kll_merge_agg_double(sketch, {sketch_size})"
    quantiles = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([*map(float, probabilities.values())])
    )
    sketches = _merge_sketches(
        df, by, feature_names(df, *NUMERIC_KINDS), sketch_template, merge_sql
    )
    return sketches.withColumn("found", quantiles).select(
        *by,
        "feature",
        "n",
        *(
            F.get("found", index).alias(name)
            for index, name in enumerate(probabilities)
        ),
    )


def _is_categorical() -> Column:
    low_cardinality = is_low_cardinality(F.col("distinct_values"), F.col("row_count"))
    return (F.col("kind") == FeatureKind.TEXT.value) | (
        (F.col("kind") == FeatureKind.INTEGER.value) & low_cardinality
    )


def infer_column_roles(train_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag text features and low-cardinality integer features as categorical."""
    return distinct_values(
        train_df, by, feature_names(train_df, FeatureKind.INTEGER)
    ).select(
        *by,
        "feature",
        "kind",
        F.col("row_count").alias("train_rows"),
        F.col("distinct_values").alias("integer_levels"),
        _is_categorical().alias("is_categorical"),
    )


def flag_positive_features(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag numeric features as ``all_positive`` if every value is non-null and greater than 0."""
    features = feature_names(df, *NUMERIC_KINDS)
    values = array_of(expand_template(TO_DOUBLE_SQL, features), "double")
    violation_count = F.count("*") - F.count_if(F.col("value") > 0)
    return (
        df.select(*by, F.posexplode(values).alias("place", "value"))
        .groupBy(*by, "place")
        .agg(F.min("value").alias("smallest"), violation_count.alias("offending"))
        .select(
            *by,
            _feature_name_at_index(features).alias("feature"),
            "smallest",
            "offending",
            (F.col("offending") == 0).alias("all_positive"),
        )
    )


def flag_constant_features(train_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Flag features with at most one distinct value as ``dropped`` and reindex the rest.

    Comparing the minimum with the maximum avoids a distinct count.
    """
    kinds = feature_kinds(train_df)
    # Hash strings first, because min/max on a string column forces a sort-based aggregation.
    value_exprs = [
        HASH_SQL.format(quote(name)) if kind == FeatureKind.TEXT else quote(name)
        for name, kind in kinds.items()
    ]
    is_constant_exprs = [f"min({expr}) <=> max({expr})" for expr in value_exprs]
    retained_count = F.count_if(~F.col("dropped")).over(
        Window.partitionBy(*by).orderBy("place")
    )
    return aggregate_per_feature(
        train_df, by, list(kinds), {"dropped": is_constant_exprs}
    ).select(
        *by,
        "feature",
        "dropped",
        F.when(~F.col("dropped"), retained_count - 1).cast("int").alias("column_index"),
    )


def route_tree_family(train_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Choose the boosted-tree ``family`` to try first, based on the trees' input features.

    A high proportion of categorical features, or any high-cardinality feature, selects ``tree_b``.
    """
    is_non_constant = F.col("distinct_values") > 1
    # Expanded timestamp parts are low-cardinality integers but are never treated as categorical.
    is_categorical = (
        is_non_constant & _is_categorical() & _is_feature_in(feature_names(train_df))
    )
    profile = (
        distinct_values(expand_timestamps(train_df), by)
        .groupBy(*by)
        .agg(
            F.count_if(is_non_constant).cast("int").alias("feature_count"),
            F.count_if(is_categorical).cast("int").alias("categorical_count"),
            F.max(F.when(is_non_constant, F.col("distinct_values")).otherwise(0)).alias(
                "max_distinct"
            ),
        )
    )
    has_many_categoricals = (
        F.col("categorical_count") * 100
        > F.col("feature_count") * ROUTING_CATEGORICAL_PERCENT
    )
    has_high_cardinality = F.col("max_distinct") > ROUTING_DISTINCT_VALUES
    return profile.withColumn(
        "family",
        F.when(has_many_categoricals | has_high_cardinality, "tree_b").otherwise(
            "tree_a"
        ),
    )


def select_tree_family(train_df: DataFrame) -> str:
    """Return the family that :func:`route_tree_family` chooses for the entire DataFrame."""
    return route_tree_family(train_df).first().family


def top_k_by_count(
    counts: DataFrame, by: Sequence[str], value_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group by ``row_count``, breaking ties by lowest value.

    ``place`` is the 1-based rank. Spark applies the limit to each partition before the shuffle.
    """
    rank_window = Window.partitionBy(*by).orderBy(F.desc("row_count"), *value_cols)
    return counts.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= limit
    )


def top_values(
    df: DataFrame, column: str, by: Sequence[str] = (), limit: int = 5
) -> DataFrame:
    """Return a column's most frequent values with their rank (``place``) and ``row_count``."""
    counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("row_count"))
    )
    return top_k_by_count(counts, by, [column], limit).select(
        *by, "place", column, "row_count"
    )
