"""Tests for the invariants and held-out accuracy of the built-in training and scoring queries."""

import numpy as np
import pytest

from foldcast.learners.search import TRIALS_ENV_VAR
from foldcast.plans import streams
from tests.support import to_sorted_pandas, query, compute_r2


@pytest.fixture(autouse=True)
def two_trials(monkeypatch):
    monkeypatch.setenv(TRIALS_ENV_VAR, "2")


def load_split_rows(data_dir, dataset, split, condition="true"):
    """Return the row ID, fold and target for one split of the numbered folds, ordered by ID."""
    return query(
        f"""SELECT row_id, x.fold, target
            FROM {dataset}_features x LEFT JOIN fold_targets USING (row_id)
            WHERE x.split = '{split}' AND regexp_full_match(x.fold, '[0-9]+') AND {condition}
            ORDER BY row_id""",
        data_dir,
    )


def load_labelled_rows(data_dir, dataset):
    return load_split_rows(data_dir, dataset, "train", "isfinite(target)")


def compute_test_r2(predictions, data_dir, dataset, column, condition="true"):
    """Assert that each test row has exactly one finite prediction and return the test R2."""
    expected = load_split_rows(data_dir, dataset, "test", condition)
    assert predictions["row_id"].tolist() == expected["row_id"].tolist()
    assert np.isfinite(predictions[column]).all()
    return compute_r2(expected["target"], predictions[column])


def has_sequential_row_index(pdf):
    return pdf["row_index"].tolist() == list(range(len(pdf)))


@pytest.mark.parametrize(
    ("job", "dataset", "floor"),
    [
        (streams.stream_score_rows, "car", 0.75),
    ],
)
def test_single_models_exceed_minimum_r2(spark, samples, job, dataset, floor):
    assert (
        compute_test_r2(
            to_sorted_pandas(job(spark, samples), "row_id"),
            samples,
            dataset,
            "prediction",
        )
        > floor
    )
