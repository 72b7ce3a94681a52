"""End-to-end CLI tests on a dataset stored as one directory per fold."""

import json
import shutil

import pytest

from foldcast.cli import main
from foldcast.plans import load_expected_sql
from foldcast.sources.fold_folders import write_fold
from tests.support import assert_tables_equal, get_latest_version_dir, run_duckdb_sql

FAST_EFFORT_ARGS = "--effort quick --tree-folds 2 --max-trees 2 --bag-trials 1".split()


@pytest.fixture(scope="module")
def flats(rentals, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("delivered") / "flats"
    for fold in ("1", "2"):
        write_fold(
            rentals.labelled(rentals.fold(fold).features), str(dataset_dir), fold
        )
    return dataset_dir


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command, asserts success and returns its stdout."""

    def run(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run


def test_trains_scores_and_exports_from_fold_directories(command, flats, tmp_path):
    fold_dir = flats / "2"
    command("run", flats, tmp_path, "--fold", 2, *FAST_EFFORT_ARGS)
    report = json.loads(
        command("train-ensemble", flats, tmp_path, "--fold", 2, *FAST_EFFORT_ARGS)
    )
    assert len(list((tmp_path / "tree").glob("edition=*"))) == 1
    assert sum(report["weights"].values()) == pytest.approx(1)

    command(
        "score-ensemble", flats, tmp_path / "ensemble", tmp_path / "again", "--fold", 2
    )
    command("score-files", fold_dir, tmp_path / "tree", tmp_path / "trees")
    for output_subdir in (
        "predictions",
        "export",
        "again/predictions",
        "trees/predictions",
    ):
        metrics_json = command(
            "evaluate-predictions",
            tmp_path / output_subdir,
            fold_dir / "y_test.parquet",
        )
        assert json.loads(metrics_json)["r2"] > 0.8
    assert "y_pred" in command(
        "score-bagged", flats, tmp_path / "bag", tmp_path / "again"
    )
    assert "raw_outputs" in command(
        "score-kfold", flats, tmp_path / "kfold", tmp_path / "again"
    )
    assert "row_index" in command(
        "export", tmp_path / "predictions", tmp_path / "hand-in"
    )
    assert "bagging" in command("report-scores", tmp_path)


def test_trains_and_evaluates_trees_from_feature_and_target_files(
    command, flats, tmp_path
):
    train_paths, test_paths = (
        [flats / "1" / f"{prefix}_{split}.parquet" for prefix in "Xy"]
        for split in ("train", "test")
    )
    assert (
        json.loads(
            command("train-trees-on-files", *train_paths, tmp_path, *FAST_EFFORT_ARGS)
        )["r2"]
        > 0.7
    )
    assert "r2" in command("evaluate-model", tmp_path / "tree", *test_paths)


@pytest.mark.parametrize(
    "arguments",
    [
        ["train-bagged", "--replicates", 2],
        ["tune-bagged", *FAST_EFFORT_ARGS],
        ["train-kfold", "--folds", 3, *FAST_EFFORT_ARGS],
        ["train-trees", *FAST_EFFORT_ARGS],
        ["tune-trees", "--family", "tree_b", *FAST_EFFORT_ARGS],
        ["fit-predict"],
    ],
    ids=lambda arguments: arguments[0],
)
def test_single_model_family_commands_report_r2(command, flats, tmp_path, arguments):
    assert "r2" in command(arguments[0], flats, tmp_path, *arguments[1:])


def test_trains_and_scores_per_fold_models(command, flats, rentals_dir, tmp_path):
    report = json.loads(command("train-per-fold", flats, tmp_path))
    command("score-per-fold", flats, tmp_path / "per_fold", tmp_path)
    sidecar_file = get_latest_version_dir(tmp_path / "r2") / "r2.txt"
    assert sidecar_file.read_text() == f"{report['pooled_r2']:.6f}\n"
    average_output = command("average-models", tmp_path / "per_fold", tmp_path / "mean")
    assert json.loads(average_output)["members"] == ["fold1", "fold2"]
    model_path = f"{rentals_dir}/context_model.parquet"
    assert "context_rows" in command(
        "score-in-context", flats, model_path, tmp_path, "--fold", 1
    )


def test_cleans_lists_validates_and_ingests_folds(command, flats, tmp_path):
    dataset_copy = shutil.copytree(flats, tmp_path / "data" / "flats")
    command("clean-fold", dataset_copy, "--test-share", "1/5")
    assert "|11|" in command("list-folds", dataset_copy.parent).replace(" ", "")
    assert "false" not in command("check-folds", dataset_copy, "--strict")
    assert "|11|test|" in command("ingest", dataset_copy, tmp_path / "table").replace(
        " ", ""
    )


def test_unknown_dataset_or_fold_exits_with_error(spark, flats, tmp_path, caplog):
    assert main(["fit-predict", str(flats.parent / "castles"), str(tmp_path)]) == 1
    assert main(["fit-predict", str(flats), str(tmp_path), "--fold", "9"]) == 1
    assert "No dataset castles" in caplog.text and "no fold 9" in caplog.text


def test_training_ignores_test_files_and_requires_all_train_files(
    command, flats, tmp_path
):
    dataset_copy = shutil.copytree(
        flats, tmp_path / "flats", ignore=shutil.ignore_patterns("*_test.*")
    )
    assert "r2" in command("train-bagged", dataset_copy, tmp_path, "--replicates", 1)
    shutil.copytree(
        dataset_copy / "1",
        dataset_copy / "3",
        ignore=shutil.ignore_patterns("y_train.*"),
    )
    assert main(["train-bagged", str(dataset_copy), str(tmp_path)]) == 1


def test_runs_predefined_queries_by_name(spark, command, awkward, tmp_path):
    assert "weight" in command(
        "query", "logged_r2_weights", awkward, tmp_path / "weights"
    )
    result_df = spark.read.parquet(str(get_latest_version_dir(tmp_path / "weights")))
    assert_tables_equal(
        result_df.toArrow(),
        run_duckdb_sql(load_expected_sql("logged_r2_weights"), awkward),
    )
    assert main(["query", "logged_r2_weights", str(tmp_path), str(tmp_path)]) == 1

    for _ in range(2):
        assert "max_reading" in command(
            "stream", "stream_latest_metrics", awkward, tmp_path
        )
    assert len(list((tmp_path / "table").glob("edition=*"))) == 1
