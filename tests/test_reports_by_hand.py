"""Tests for reports on small inputs with hand-computed expected results."""

from datetime import datetime

import pytest

from foldcast.operators import evaluation, logs, trials
from foldcast.sources.tables import SCHEMAS
from tests.support import INF, NAN, to_sorted_tuples

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def outputs(table):
    """Factory for the outputs of run 1, from (family, member, stage, row ID, prediction) tuples."""
    return lambda rows: table(
        SCHEMAS["member_outputs"], [(1, *row, NOON) for row in rows]
    )


@pytest.fixture
def targets(table):
    """Targets 0 and 4 for rows 1-2 (fold 1), and 8, 12 and infinity for rows 3-5 (fold 2)."""
    finite_rows = [
        (row_id, "d", "1" if row_id < 3 else "2", "test", 4.0 * row_id - 4)
        for row_id in (1, 2, 3, 4)
    ]
    return table(SCHEMAS["fold_targets"], [*finite_rows, (5, "d", "2", "test", INF)])


@pytest.fixture
def reports(table):
    """Factory for the trial reports of study 1, from a metric name and each trial's values."""

    def build_reports(metric, *curves):
        rows = [
            (1, trial, step, "tree_a", metric, value, f"step {step}", NOON)
            for trial, curve in enumerate(curves)
            for step, value in enumerate(curve, 1)
        ]
        return table(SCHEMAS["trial_reports"], [*reversed(rows), *rows[:3]])

    return build_reports


def test_oob_curve_accumulates_earlier_predictions(outputs, targets):
    predictions = [
        (1, 1, 2.0),
        (1, 1, 2.0),
        (2, 2, 6.0),
        (2, 5, 1.0),
        (4, 1, 0.0),
        (4, 3, 7.0),
    ]
    rows = [
        ("bag", member, "valid", row_id, value)
        for member, row_id, value in [*predictions, (4, 2, NAN)]
    ]
    curve_df = evaluation.compute_oob_curve(outputs(rows), targets)
    assert to_sorted_tuples(curve_df) == [
        (1, 1, 1, None),
        (1, 2, 2, 0.0),
        (1, 4, 3, pytest.approx(1 - 6 / 32)),
    ]


def test_pooled_r2_differs_from_the_mean_over_folds(outputs, targets):
    predictions = [
        (1, 1, 0.0),
        (2, 1, 2.0),
        (1, 2, 3.0),
        (1, 3, 10.0),
        (1, 4, 12.0),
        (2, 4, INF),
    ]
    rows = [
        ("bag", member, "test", row_id, value) for member, row_id, value in predictions
    ]
    (report,) = to_sorted_tuples(
        evaluation.compute_pooled_test_r2(outputs(rows), targets)
    )
    assert report == pytest.approx((1, 4, 1 - 6 / 80, 2, (0.75 + 0.5) / 2))


def test_blend_requires_only_families_with_positive_weight(table, outputs, targets):
    rows = [
        ("bag", 1, "test", row_id, value)
        for row_id, value in ((1, 2.0), (2, 4.0), (3, 8.0))
    ]
    rows += [("kfold", 1, "test", 1, -1.0), ("kfold", 1, "test", 2, 0.5)]
    members_df = table(SCHEMAS["ensemble_members"], [(1, "kfold", 1, 2.0, 4.0)])
    ensembles_df = table(SCHEMAS["saved_ensembles"], [(1, "d", 0.6, -1.0, 0.2, None)])
    assert to_sorted_tuples(
        evaluation.build_ensemble_report(
            outputs(rows), members_df, ensembles_df, targets
        )
    ) == [
        (1, "bag", 3, pytest.approx(1 - 4 / 32)),
        (1, "blend", 2, pytest.approx(1 - 1 / 8)),
        (1, "kfold", 2, pytest.approx(1 - 4 / 8)),
        (1, "tree", 0, None),
    ]


def test_validation_scores_are_selected_by_component(table):
    logged_metrics = [
        ("KFold/Bagging", "OOB_r2_iter", 1, 0.1),
        ("KFold/Bagging", "final_val_r2", 1, 0.2),
        ("kfold", "final_val_r2", 1, INF),
        ("rebased", "val_r2", 9, 0.4),
        ("rebased", "val_r2", 2, 0.5),
        ("street", "val_r2", 1, 0.6),
        ("street", "val_r2_tree_a", 1, 0.7),
        ("other", "val_r2_tree_a", 1, 0.8),
    ]
    events = [
        (event_id, 1, folder, "events.out.tfevents.1", *rest, NOON)
        for event_id, (folder, *rest) in enumerate(logged_metrics)
    ]
    scores_df = logs.select_validation_scores(
        table(SCHEMAS["metric_events"], events * 2)
    )
    assert to_sorted_tuples(
        scores_df, "event_id", "component", "reading", "fallback"
    ) == [
        (0, "bagging", 0.1, False),
        (2, "kfold", None, False),
        (4, "tree", 0.5, True),
        (6, "tree", 0.7, False),
    ]


def test_trial_stops_after_twenty_reports_without_improvement(reports):
    curves = [[3.0, 2.0, *[2.0] * plateau_steps, 1.0] for plateau_steps in (20, 19)]
    replayed_df = trials.replay_early_stopping(reports("val_rmse", *curves, [NAN, 5.0]))
    assert to_sorted_tuples(replayed_df) == [
        (1, 0, True, 22, 2, 2.0, 1),
        (1, 1, False, 22, 22, 1.0, 0),
        (1, 2, False, 2, 2, 5.0, 0),
    ]


def test_best_trial_tie_is_broken_by_earliest_complete_trial(reports):
    curves = [[0.9] * 9 + [NAN], [0.25, 0.75] * 5, [0.5 + 1e-10] * 11]
    assert to_sorted_tuples(trials.flag_best_trials(reports("fold_r2", *curves))) == [
        (1, 0, 9, None, "step 10", False),
        (1, 1, 10, 0.5, "step 10", True),
        (1, 2, 10, pytest.approx(0.5), "step 10", False),
    ]
