"""Tests for training jobs: model quality, saved outputs and independence from test targets."""

import json
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline

from foldcast.functions.folds import is_test
from foldcast.jobs import regressor
from foldcast.learners.store import load_model
from foldcast.sources.dataset import Dataset
from tests.support import (
    to_sorted_pandas,
    get_latest_version_dir,
    compute_r2,
    read_csv_parts,
    to_sorted_tuples,
)


def compute_holdout_r2(dataset, model_path):
    scored_df = load_model(dataset.spark, str(model_path)).predict(
        dataset.labelled(dataset.test)
    )
    return compute_r2(*zip(*to_sorted_tuples(scored_df, "target", "prediction")))


@pytest.fixture(scope="module")
def makes(spark):
    """Return a dataset whose target is a 400-level categorical effect plus a numeric interaction."""
    features_df = spark.range(8000).selectExpr(
        "id AS row_id",
        "'1' AS fold",
        "if(id < 7000, 'train', 'test') AS split",
        "string(pmod(hash(id), 400)) AS make",
        "string(id) AS serial",
        "xxhash64(1, id) / pow(2, 63) AS a",
        "xxhash64(2, id) / pow(2, 63) AS b",
    )
    target_expr = "xxhash64(make) / pow(2, 63) + a * b AS target"
    return Dataset("makes", features_df, features_df.selectExpr("row_id", target_expr))


def test_learns_high_cardinality_categorical_feature(makes, tmp_path, at_either_size):
    assert regressor.fit_predict(makes, str(tmp_path)).first().test_r2 > 0.9


def test_fit_predict_does_not_require_test_targets(rentals, tmp_path):
    scored_pdf = to_sorted_pandas(
        regressor.fit_predict(rentals, str(tmp_path), fold="2"), "row_index"
    )
    without_test_targets = replace(rentals, targets=rentals.targets.where(~is_test()))
    unscored_pdf = to_sorted_pandas(
        regressor.fit_predict(without_test_targets, str(tmp_path), fold="2"),
        "row_index",
    )
    written_pdf = read_csv_parts(get_latest_version_dir(tmp_path / "predictions"))
    assert (
        [*scored_pdf["prediction"]]
        == [*unscored_pdf["prediction"]]
        == [*written_pdf["prediction"]]
    )
    assert scored_pdf["test_r2"].min() > 0.9 and unscored_pdf["test_r2"].isna().all()
    with pytest.raises(LookupError):
        regressor.fit_predict(rentals, str(tmp_path), fold="3")


def test_regressor_works_as_spark_ml_pipeline_stage(rentals):
    pipeline = Pipeline(stages=[regressor.TabularRegressor()])
    pipeline_model = pipeline.fit(rentals.with_targets(rentals.train))
    scored_df = pipeline_model.transform(rentals.labelled(rentals.test))
    assert compute_r2(*zip(*to_sorted_tuples(scored_df, "target", "prediction"))) > 0.9
