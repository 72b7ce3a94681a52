"""Tests for the learners, checked against reference computations on the same data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from foldcast.functions.metrics import mse
from foldcast.learners.basis import fit_basis, model_inputs
from foldcast.learners.boosting import (
    VECTOR_COLUMN,
    Booster,
    TreeModel,
    TreeSettings,
    boost_with_early_stopping,
    with_vectors,
)
from foldcast.learners.external import predict_in_python
from foldcast.learners.in_context import Layer, score_in_context
from foldcast.learners.search import (
    Effort,
    ParamRange,
    sample_hyperparameters,
    best_score_index,
)
from foldcast.learners.store import load_model, save_model
from foldcast.learners.training_set import TrainingSet
from foldcast.operators.encoding import TreePreprocessor
from foldcast.operators.sampling import hold_out
from tests.support import NAN, to_sorted_pandas, to_sorted_tuples


@pytest.fixture(scope="module")
def training(rentals):
    return TrainingSet.of(rentals.labelled(rentals.train))


@pytest.fixture(scope="module")
def basis(training):
    return fit_basis(training.rows)


@pytest.fixture(scope="module")
def local(training, basis):
    """The ``basis.locate`` output and targets of all train rows, ordered by row index."""
    inputs = model_inputs(training.rows, basis.kinds)
    pdf = to_sorted_pandas(
        training.rows.select("row_index", "target", inputs), "row_index"
    )
    return basis.locate(np.stack(pdf["inputs"])), pdf["target"].to_numpy()


def test_hyperparameter_sampling_covers_ranges_and_is_reproducible():
    space = {
        "depth": ParamRange(3, 12),
        "rate": ParamRange(1e-4, 1e6, logarithmic=True),
    }
    sampled = sample_hyperparameters(space, 10, seed=1)
    assert sorted(params["depth"] for params in sampled) == list(range(3, 13))
    assert sorted(np.floor(np.log10(params["rate"])) for params in sampled) == list(
        range(-4, 6)
    )
    assert (
        sampled
        == sample_hyperparameters(space, 10, seed=1)
        != sample_hyperparameters(space, 10, seed=2)
    )


def test_best_score_index_returns_first_maximum():
    assert best_score_index([None, NAN, -3.0, 0.5, 0.5]) == 3
    assert best_score_index([None, None]) == 0


@pytest.mark.parametrize("count", [4, 30, 31, 2019])
def test_holdout_and_cv_folds_have_exact_sizes(spark, count):
    df = spark.range(count).selectExpr("id * 7 - 90 AS row_id", "1D AS target")
    train_set, holdout_df = TrainingSet.of(df).hold_out()
    cv_pdf = to_sorted_pandas(train_set.dealt(3).rows, "row_index")
    holdout_pdf = to_sorted_pandas(holdout_df, "row_id")

    assert len(holdout_pdf) == -(-count // 10) == count - train_set.count
    assert sorted([*cv_pdf["row_id"], *holdout_pdf["row_id"]]) == [
        7 * i - 90 for i in range(count)
    ]
    assert cv_pdf["row_index"].tolist() == list(range(train_set.count))
    expected_sizes = {
        fold: train_set.count // 3 + (fold <= train_set.count % 3) for fold in (1, 2, 3)
    }
    assert cv_pdf["cv_fold"].value_counts().to_dict() == expected_sizes
    with pytest.raises(ValueError):
        train_set.dealt(count)


def test_training_set_order_depends_only_on_seed(rentals, training):
    def get_row_order(training_set):
        return to_sorted_tuples(training_set.rows, "row_index", "row_id")

    repartitioned_df = rentals.labelled(rentals.train).orderBy("listed").repartition(3)
    assert get_row_order(TrainingSet.of(repartitioned_df)) == get_row_order(training)
    assert get_row_order(TrainingSet.of(repartitioned_df, seed=1)) != get_row_order(
        training
    )


def test_basis_produces_finite_float32_matrices(basis, local):
    assert "never" not in basis.kinds
    design = basis.design(local[0])
    compact = basis.compact(local[0])
    assert (design.shape[1], compact.shape[1]) == (basis.width, basis.compact_width)
    assert design.dtype == compact.dtype == np.float32
    assert np.isfinite(design).all() and np.isfinite(compact).all()
    np.testing.assert_allclose(design.sum(axis=1), 1 + len(basis.terms), rtol=1e-6)


@pytest.mark.parametrize("max_trees", [2, 60])
def test_early_stopping_respects_patience_and_keeps_best_round(
    spark, training, tmp_path, max_trees
):
    split_df = hold_out(training.rows)
    train_df = split_df.where(~F.col("held_out"))
    validation_df = split_df.where("held_out")
    preprocessor = TreePreprocessor.fit(train_df)
    vector_dfs = [with_vectors(df, preprocessor) for df in (train_df, validation_df)]
    settings = TreeSettings(learning_rate=0.9, max_depth=2)
    result = boost_with_early_stopping(
        *vector_dfs, settings, max_trees, patience=3, seed=1
    )

    assert len(result.curve) == min(result.best_round + 3, max_trees)
    for num_rounds in range(1, len(result.curve)):
        assert num_rounds - 1 - np.argmin(result.curve[:num_rounds]) < 3
    assert result.booster.trees == result.best_round
    model_path = save_model(
        spark, TreeModel(preprocessor, [result.booster]), str(tmp_path)
    )
    validation_mse = (
        load_model(spark, model_path)
        .predict(validation_df)
        .agg(mse("prediction"))
        .first()[0]
    )
    assert validation_mse == pytest.approx(min(result.curve))


def test_patience_affects_only_the_stopping_round(training):
    train_set, validation_df = training.hold_out()
    preprocessor = TreePreprocessor.fit(train_set.rows)
    vector_dfs = [
        with_vectors(df, preprocessor) for df in (train_set.rows, validation_df)
    ]
    settings = TreeSettings(learning_rate=0.01, max_depth=1, row_fraction=0.7)
    low_patience, high_patience = (
        boost_with_early_stopping(*vector_dfs, settings, 9, patience, seed=1)
        for patience in (2, 100)
    )
    assert len(low_patience.curve) == 9 and low_patience.curve == pytest.approx(
        high_patience.curve, rel=1e-12
    )
    assert low_patience.booster.model.treeWeights[1:] == [0.005] * 8


def test_min_leaf_rows_is_respected_on_large_table(spark):
    df = spark.range(500_000, numPartitions=4).select(
        array_to_vector(
            F.expr("array(id % 25, id div 25 % 25, id div 625 % 25)")
        ).alias(VECTOR_COLUMN),
        F.expr("double(id % 15625 = 0)").alias("target"),
    )

    def predict_first_row(min_leaf_rows):
        settings = TreeSettings(max_depth=3, min_leaf_rows=min_leaf_rows)
        return Booster.fit(df, settings, 1, seed=1).predict(df.limit(1), "y").first().y

    assert predict_first_row(10) == 1 > predict_first_row(100)


def test_knot_count_is_independent_of_feature_count(spark):
    feature_exprs = [f"double(xxhash64({i}, id)) AS x{i}" for i in range(90)]
    df = spark.range(300).selectExpr("id AS row_id", "1D AS target", *feature_exprs)
    assert {len(term.points) for term in fit_basis(df, Effort(knots=14)).terms} == {14}


def test_attention_over_partitioned_context_matches_numpy(table):
    rng = np.random.default_rng(0)
    points = rng.uniform(size=(60, 2))
    targets = rng.normal(size=50)
    layers = [Layer(*rng.normal(size=(2, 4, 2)), rng.uniform(size=4)) for _ in range(3)]
    context_rows = [(i, *points[i].tolist(), float(targets[i])) for i in range(50)]
    context = TrainingSet.of(
        table("row_id bigint, a double, b double, target double", context_rows)
    )
    partitioned_context = replace(
        context, rows=context.rows.repartition(5), partitions=5
    )
    df = table(
        "row_id bigint, a double, b double", [*zip(range(60), *points.T.tolist())]
    )

    scaled = (points - points[:50].mean(axis=0)) / points[:50].std(axis=0)
    expected = np.full(60, targets.mean())
    for layer in layers:
        keys = np.exp(scaled[:50] @ layer.keys.T)
        queries = np.exp(scaled @ layer.queries.T)
        attention = (queries / queries.sum(1, keepdims=True) * layer.gains) @ (
            keys / keys.sum(0)
        ).T
        expected += attention @ (targets - expected[:50])
    scored = to_sorted_pandas(
        score_in_context(partitioned_context, df, layers), "row_id"
    )
    np.testing.assert_allclose(scored["prediction"], expected)
    assert {*scored["context_rows"]} == {50}


def test_predict_in_python_scores_in_batches_with_model_columns(table, caplog):
    def load_predictor():
        def predict(batch):
            if list(batch) != ["size_(m2)", "absent", "city"] or len(batch) > 3:
                raise ValueError(batch)
            return (
                batch["size_(m2)"].fillna(-1)
                + batch["absent"]
                + batch["city"].str.len()
            )

        return predict

    rows = [(i, "ab", float(i) if i else None, True) for i in range(50)]
    df = table(
        "row_id bigint, city string, `size_(m2)` double, extra boolean", rows
    ).coalesce(1)
    scored_df = predict_in_python(
        df, load_predictor, ["size_(m2)", "absent", "city"], chunk_rows=3
    )
    assert to_sorted_tuples(scored_df, "row_id", "prediction") == [
        (i, (i or -1) + 2) for i in range(50)
    ]
    assert "absent" in caplog.text
