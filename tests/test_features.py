"""Tests for fitted feature preprocessors, their output tables, and approximate profiling."""

import math
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcast.functions.schema import feature_names
from foldcast.operators import (
    cleaning,
    columns,
    indicators,
    matrices,
    profiling,
    scaling,
)
from foldcast.operators.cleaning import NoFeaturesLeftError
from foldcast.operators.encoding import OrdinalEncoder, TreePreprocessor
from foldcast.plans import load_expected_sql, profiles
from foldcast.storage.scratch import get_checkpoint_dir
from tests.support import (
    INF,
    NAN,
    to_sorted_pandas,
    get_physical_plan,
    query,
    to_sorted_tuples,
)

KEYS_SCHEMA = "row_id bigint, fold string, split string"


@pytest.fixture
def listings(table):
    """Sixty train rows, plus two test rows with an unseen category, nulls and a new currency."""
    models = ["10", "2", "b"] * 20
    doors = [10, 2] * 30
    train_rows = [
        (i, "1", "train", models[i], doors[i], i, "ZQK", datetime(2023, 1, 2, i % 2))
        for i in range(60)
    ]
    feature_schema = "`model.name` string, doors int, `km_(total)` int, currency string, at timestamp_ntz"
    return table(
        f"{KEYS_SCHEMA}, {feature_schema}",
        [
            *train_rows,
            (60, "1", "test", "new", 3, 500, "other", datetime(2030, 5, 5, 7)),
            (61, "1", "test", None, 10, None, None, None),
        ],
    )


def test_tree_preprocessor_fits_on_train_and_round_trips(spark, listings, tmp_path):
    TreePreprocessor.fit(listings.where("split = 'train'")).save(str(tmp_path))
    transformed_df = TreePreprocessor.load(spark, str(tmp_path)).transform(
        listings.where("row_id > 57")
    )
    assert feature_names(transformed_df) == [
        "model.name",
        "doors",
        "km_(total)",
        "at_hour",
    ]
    assert [row[3:] for row in to_sorted_tuples(transformed_df)] == [
        (1.0, 1.0, 58.0, 0.0),
        (2.0, 0.0, 59.0, 1.0),
        (-1.0, -1.0, 500.0, 7.0),
        (None, 1.0, None, None),
    ]


def test_tree_preprocessor_handles_schema_drift(listings, table, caplog):
    preprocessor = TreePreprocessor.fit(listings.where("split = 'train'"))
    rows = [(1, 10.0, 1), (1, 2.5, 2), (1, NAN, 3)]
    drifted_df = table("extra int, doors double, row_id bigint", rows)
    assert to_sorted_tuples(preprocessor.transform(drifted_df)) == [
        (1, 0.0, 1.0, 0.0, 0.0),
        (2, 0.0, -1.0, 0.0, 0.0),
        (3, 0.0, None, 0.0, 0.0),
    ]
    assert "model.name, km_(total), at" in caplog.text


def test_large_category_lookup_is_joined_without_checkpointing(
    spark, listings, as_if_large
):
    def list_checkpoints():
        return set(Path(get_checkpoint_dir(spark)).glob("*/rdd-*"))

    preprocessor = TreePreprocessor.fit(listings)
    checkpoints_before = list_checkpoints()
    assert preprocessor.transform(listings).count() == listings.count()
    assert (
        not preprocessor.levels.can_broadcast
        and list_checkpoints() <= checkpoints_before
    )


def test_preprocessing_raises_when_all_features_are_constant(listings):
    constant_df = listings.select("row_id", "fold", "split", "currency")
    with pytest.raises(NoFeaturesLeftError):
        TreePreprocessor.fit(constant_df.where("split = 'train'"))
    with pytest.raises(NoFeaturesLeftError, match="fold 1"):
        cleaning.drop_constant_features(constant_df)


def test_drops_constant_features_from_both_splits(listings):
    train_df, test_df = cleaning.drop_constant_features(listings).deliver("1")
    assert train_df.columns == test_df.columns == listings.drop("currency").columns
    assert (train_df.count(), test_df.count()) == (60, 2)


def test_ordinal_encoder_saves_categories_per_fold(spark, table, tmp_path):
    train_df = table("fold string, city string", [("1", "b"), ("1", "a"), ("2", "b")])
    OrdinalEncoder.fit(train_df, ["fold"]).save(str(tmp_path))
    new_df = table(
        "fold string, city string", [("1", "b"), ("2", "b"), ("2", "a"), ("3", "b")]
    )
    encoded_df = OrdinalEncoder.load(spark, str(tmp_path)).transform(new_df)
    assert to_sorted_tuples(encoded_df) == [
        ("1", 1.0),
        ("2", -1.0),
        ("2", 0.0),
        ("3", -1.0),
    ]


def test_one_hot_indicators_map_every_index_to_a_category(table):
    cars = [(1, "nan", True), (2, None, False)]
    df = table("row_id bigint, color string, manual boolean", cars)
    encoded = indicators.one_hot_with_missing(df)
    assert to_sorted_tuples(encoded.rows) == [(1, 0, 3), (2, 1, 2)]
    assert encoded.column_count == 5
    assert to_sorted_tuples(encoded.indicators) == [
        (0, "color", "nan"),
        (1, "color", None),
        (2, "manual", "false"),
        (3, "manual", "true"),
        (4, "manual", None),
    ]


def test_train_and_test_matrices_have_identical_columns(table):
    df = table(
        f"{KEYS_SCHEMA}, size double, city string, lift boolean",
        [
            (1, "1", "train", math.e - 1, "a", True),
            (2, "1", "test", -5.0, "b", None),
            (3, "2", "train", 0.0, "c", False),
        ],
    )
    train_df, test_df = indicators.build_one_hot_features(df).deliver("1")
    names = ["city_a", "city_b", "city_nan", "lift_True", "lift_nan", "size"]
    assert feature_names(train_df) == feature_names(test_df) == names
    assert to_sorted_tuples(train_df, *names) == [pytest.approx((1, 0, 0, 1, 0, 1))]
    assert to_sorted_tuples(test_df, *names) == [(0, 1, 0, 0, 1, 0)]


def test_matrices_above_dense_column_limit_are_sparse(table):
    count = indicators.MAX_DENSE_COLUMNS + 5
    df = table(
        f"{KEYS_SCHEMA}, name string", [(i, "1", "train", str(i)) for i in range(count)]
    )
    aligned = indicators.align_indicators(df)
    train_df, test_df = aligned.deliver("1")
    index_by_name = {
        name: index for index, name in enumerate(sorted(map(str, range(count))))
    }
    assert to_sorted_tuples(train_df, "row_id", "cells") == [
        (i, {index_by_name[str(i)]: 1}) for i in range(count)
    ]
    assert test_df.isEmpty()
    assert to_sorted_tuples(aligned.cells(), "column_index") == [
        (index,) for index in range(count)
    ]


def test_outer_alignment_adds_zero_columns_in_name_order(table):
    train_df, test_df = columns.align_outer(
        table("b int, c int", [(1, 2)]), table("a int", [(None,)])
    )
    assert train_df.columns == test_df.columns == ["a", "b", "c"]
    assert to_sorted_tuples(train_df) + to_sorted_tuples(
        columns.fill_zero(test_df)
    ) == [(0, 1, 2), (0, 0, 0)]


def test_align_features_to_models_warns_about_missing_columns(table, caplog):
    df = table("row_id bigint, ph double, sugar double", [(1, 3.0, None)])
    models_df = table(
        "run_id bigint, feature_names array<string>", [(9, ["sugar", "PH", "ph"])]
    )
    assert to_sorted_tuples(matrices.align_features_to_models(df, models_df)) == [
        (9, 1, [None, 0.0, 3.0], 1)
    ]
    assert "PH" in caplog.text


@pytest.mark.parametrize(
    ("size", "family"),
    [("id % 50", "tree_a"), ("id % 51", "tree_b"), ("greatest(id, 4949)", "tree_b")],
)
def test_tree_family_selection_uses_all_rows(spark, size, family):
    df = spark.range(5_000).selectExpr(
        "id AS row_id", f"if(id > 0, double({size}), null) AS m2"
    )
    assert profiling.select_tree_family(df) == family
    assert profiling.route_tree_family(df).first().family == family


def test_empty_table_has_no_distinct_values(table):
    counts_df = profiling.distinct_values(
        table("row_id bigint, city string, size double", [])
    )
    assert to_sorted_tuples(counts_df) == [
        ("city", "text", 0, 0),
        ("size", "float", 0, 0),
    ]


def test_inverse_standardize_restores_targets(table):
    df = table(
        "fold string, target double",
        [
            ("1", 1e6),
            ("1", 3e6),
            ("1", INF),
            ("2", 0.1),
            ("2", 0.1),
            ("2", 0.1),
            ("3", None),
        ],
    )
    scalers_df = scaling.fit_scalers(df, ["fold"])
    assert to_sorted_tuples(scalers_df) == [
        ("1", 2e6, 1e6),
        ("2", 0.1, 1.0),
        ("3", None, None),
    ]
    scaled_df = (
        scaling.standardize(df, scalers_df, ["fold"]).select("fold", "scaled").dropna()
    )
    restored_df = scaling.inverse_standardize(scaled_df, scalers_df, ["fold"], "scaled")
    assert to_sorted_tuples(restored_df) == [("1", 1e6), ("1", 3e6), *[("2", 0.1)] * 3]


@pytest.mark.parametrize("schema", ["name string", "size double"])
def test_operators_handle_text_only_and_numeric_only_features(table, schema):
    value = "x" if "string" in schema else 0.0
    df = table(
        f"{KEYS_SCHEMA}, {schema}", [(1, "1", "train", value), (2, "1", "train", None)]
    )
    assert [row[3] for row in to_sorted_tuples(cleaning.impute_and_cap(df, df))] == [
        value,
        value,
    ]
    assert to_sorted_tuples(
        cleaning.log_transform_positive(df, df)
    ) == to_sorted_tuples(df)
    assert OrdinalEncoder.fit(df).transform(df).count() == 2
    assert matrices.build_float32_matrix(df, df, one_hot=[]).count() == 2
    assert profiling.infer_column_roles(df).first().is_categorical == (value == "x")
    assert profiling.approximate_quantiles(df, {"median": 0.5}).count() == (
        value != "x"
    )


@pytest.mark.parametrize("tables", ["samples", "awkward"])
def test_approximate_distinct_counts_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = query(load_expected_sql("distinct_counts"), data_dir)
    missing_counts = query(load_expected_sql("missing_value_census"), data_dir).query(
        "split == 'train'"
    )
    actual = to_sorted_pandas(
        profiles.distinct_counts_approx(spark, data_dir), "dataset"
    )
    actual = actual.merge(exact).merge(missing_counts)
    error = (actual["estimate"] - actual["distinct_values"]).abs()
    assert len(actual) == len(exact)
    assert (actual["present"] == actual["row_count"] - actual["missing"]).all()
    assert (error <= np.maximum(2, 0.05 * actual["distinct_values"])).all()
    assert (
        actual["estimate"]
        .between(actual["present"].clip(upper=1), actual["present"])
        .all()
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    count = 300_000
    probabilities = {"low": 0.01, "middle": 0.5, "high": 0.99}
    ranks_df = spark.range(0, count, numPartitions=16).select(
        (F.col("id") * 7919 % count).alias("x")
    )
    df = ranks_df.withColumn("never", F.lit(None).cast("double"))
    null_stats, x_stats = to_sorted_tuples(
        profiling.approximate_quantiles(df, probabilities)
    )
    assert null_stats == ("never", 0, None, None, None)
    assert x_stats[1] == count
    exact = [probability * count for probability in probabilities.values()]
    assert x_stats[2:] == pytest.approx(exact, abs=count / 1000)


def test_sketches_merge_within_error_bounds_without_single_partition_shuffle(spark):
    df = spark.range(600_000, numPartitions=300).selectExpr(
        "double(id) AS x", "id % 7 AS day"
    )
    quantiles_df = profiling.approximate_quantiles(df, {"low": 0.01, "median": 0.5})
    distinct_df = profiling.approximate_distinct_values(df)
    assert "SinglePartition" not in get_physical_plan(quantiles_df) + get_physical_plan(
        distinct_df
    )
    assert to_sorted_tuples(quantiles_df)[1][1:] == pytest.approx(
        (600_000, 6_000, 300_000), abs=600
    )
    assert to_sorted_tuples(distinct_df, "estimate") == [
        (7,),
        (pytest.approx(600_000, rel=0.05),),
    ]


def test_approximate_cleaning_quantiles_cover_all_wide_table_features(spark, samples):
    train = query("SELECT * FROM conductor_features WHERE split = 'train'", samples)
    actual = profiles.cleaning_quantiles_approx(spark, samples).collect()
    assert sorted(row.feature for row in actual) == sorted(train.columns[3:])
    for feature, count, *estimates in actual:
        values = np.sort(train[feature].dropna())
        assert count == len(values)
        for probability, estimate in zip((0.01, 0.5, 0.99), estimates):
            low = math.floor((probability - 0.001) * count)
            high = math.ceil((probability + 0.001) * count)
            assert values[low - 1] <= estimate <= values[high]
