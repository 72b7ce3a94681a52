"""Tests for run reports that have no SQL equivalent, and for their output files and warnings."""

import json
from pathlib import Path

import numpy as np
import pytest

from foldcast.operators.blending import average_bagged_predictions
from foldcast.plans import load_expected_sql, logs, runs
from foldcast.sources.tables import SCHEMAS
from foldcast.storage.scratch import get_checkpoint_dir
from tests.support import (
    INF,
    to_sorted_pandas,
    get_latest_version_dir,
    prune_trials_reference,
    query,
    read_csv_parts,
    to_sorted_tuples,
)

MODEL_FAMILIES = ["bag", "tree", "kfold"]


def get_latest_output_dir(spark, prefix):
    output_dirs = Path(get_checkpoint_dir(spark)).glob(f"{prefix}-*")
    return get_latest_version_dir(
        max(output_dirs, key=lambda path: path.stat().st_mtime_ns)
    )


@pytest.mark.parametrize("tables", ["samples", "awkward"])
def test_pruning_replay_matches_reference_implementation(
    spark, request, configure, tables
):
    data_dir = request.getfixturevalue(tables)
    reports = query(
        "SELECT DISTINCT study_id, trial_no, step, reading FROM trial_reports "
        "WHERE metric = 'oob_r2' AND isfinite(reading) ORDER BY ALL",
        data_dir,
    )
    expected = []
    for study_id, study_reports in reports.groupby("study_id"):
        trials = study_reports.groupby("trial_no")
        curves = {
            trial: list(zip(rows["step"], rows["reading"])) for trial, rows in trials
        }
        decisions = prune_trials_reference(curves.values())
        expected += [
            (study_id, trial, *decision) for trial, decision in zip(curves, decisions)
        ]
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    assert to_sorted_tuples(logs.median_prune_replay(spark, data_dir)) == expected
    assert {row[2] for row in expected} == {"pruned", "complete"}


@pytest.mark.parametrize("tables", ["samples", "awkward"])
def test_meta_models_match_numpy_ridge_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    avg_exprs = ", ".join(
        f"avg(value) FILTER (family = '{name}') AS {name}" for name in MODEL_FAMILIES
    )
    features_pdf = query(
        f"WITH {load_expected_sql('shared/member_values')} "
        f"SELECT run_id, stage, row_id, target, {avg_exprs} FROM outputs GROUP BY ALL",
        data_dir,
    )
    actual = to_sorted_tuples(runs.stack_ridge_meta_model(spark, data_dir))
    assert [run_id for run_id, *_ in actual] == sorted(features_pdf["run_id"].unique())

    for run_id, fit_count, test_count, *coefficients, rmse in actual:
        run_pdf = features_pdf[features_pdf["run_id"] == run_id].dropna()
        fit_pdf = run_pdf[run_pdf["stage"] == "valid"]
        test_pdf = run_pdf[run_pdf["stage"] == "test"]
        assert (fit_count, test_count) == (len(fit_pdf), len(test_pdf))
        if len(fit_pdf) < 5:
            assert {*coefficients, rmse} == {None}
            continue
        design_matrix = np.vstack(
            [
                np.column_stack([np.ones(len(fit_pdf)), fit_pdf[MODEL_FAMILIES]]),
                np.eye(4)[1:],
            ]
        )
        expected = np.linalg.lstsq(
            design_matrix, np.append(fit_pdf["target"], [0, 0, 0])
        )[0]
        errors = (
            expected[0] + test_pdf[MODEL_FAMILIES] @ expected[1:] - test_pdf["target"]
        )
        assert coefficients == pytest.approx(expected, rel=1e-6, abs=1e-6)
        assert rmse == pytest.approx(
            np.sqrt(np.mean(errors**2)) if len(test_pdf) else None, abs=1e-6
        )
    assert spark.read.parquet(
        str(get_latest_output_dir(spark, "meta-models"))
    ).count() == len(actual)


def test_blend_is_written_per_run_in_row_order(spark, awkward):
    blend_pdf = to_sorted_pandas(runs.weighted_blend(spark, awkward), "row_id")
    assert blend_pdf["y_pred"].isna().any()
    for run_id, run_pdf in blend_pdf.groupby("run_id"):
        written_pdf = read_csv_parts(
            get_latest_output_dir(spark, "blends") / f"run_id={run_id}"
        )
        assert list(written_pdf) == ["y_pred"]
        np.testing.assert_array_equal(written_pdf["y_pred"], run_pdf["y_pred"])


def test_candidate_scores_are_written_under_their_metric_names(spark, samples):
    candidates = runs.select_best_candidate(spark, samples).collect()
    part_files = get_latest_output_dir(spark, "candidate-scores").glob("*.json")
    records = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    scores_by_run = {record["run_id"]: record for record in records}
    assert candidates and all(
        scores_by_run[row.run_id][row.metric_name] == row.r2 for row in candidates
    )


def test_warns_about_missing_scalers(spark, awkward, caplog):
    runs.kfold_unscaled_mean(spark, awkward)
    assert "without a scaler" in caplog.text


def test_warns_about_rows_with_no_valid_member_prediction(table, caplog):
    predictions = [(1, 5, None), (2, 5, INF), (1, 6, 2.0)]
    outputs_df = table(
        SCHEMAS["member_outputs"],
        [
            (1, "bag", member, "test", row_id, value, None)
            for member, row_id, value in predictions
        ],
    )
    assert to_sorted_tuples(
        average_bagged_predictions(outputs_df), "row_id", "prediction"
    ) == [(5, None), (6, 2.0)]
    assert (
        "No member could predict 1 rows, among them (run, row) [(1, 5)]" in caplog.text
    )
