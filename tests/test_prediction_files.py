"""Tests for writing, reading, scoring and exporting prediction files."""

import numpy as np
import pandas as pd
import pytest

from foldcast.jobs.submissions import evaluate_file, export_files
from foldcast.operators.submissions import Submissions
from foldcast.sources.tables import SCHEMAS
from tests.support import get_latest_version_dir, compute_r2, to_sorted_tuples


@pytest.mark.parametrize("prediction_format", ["csv", "parquet"])
@pytest.mark.parametrize("truth_format", ["csv", "parquet"])
def test_files_are_scored_by_row_position(
    spark, tmp_path, prediction_format, truth_format
):
    y_true = [3, 1, 4, 1, 5]
    y_pred = [2.5, 1e-7, 4.0, 1.5, 5.25]

    def write_file(name, file_format, **columns):
        path = tmp_path / f"{name}.{file_format}"
        getattr(pd.DataFrame(columns), f"to_{file_format}")(path, index=False)
        return str(path)

    predictions_path = write_file(
        "predicted", prediction_format, model=["a, b"] * 5, y_pred=y_pred
    )
    result = evaluate_file(
        spark, predictions_path, write_file("truth", truth_format, grade=y_true)
    ).first()
    assert (result.status, result.r2) == (
        "ok",
        pytest.approx(compute_r2(y_true, y_pred)),
    )


@pytest.mark.parametrize(
    ("content", "status"),
    [
        ("guess\r\n1\r\n\r\n 2 \r\n", "ok"),
        ("y_pred\n1\n", "length_mismatch"),
        ("y_pred\n", "length_mismatch"),
        ("y_pred\n1\nnan\n", "bad_value"),
    ],
)
def test_evaluate_file_reports_validation_status(spark, tmp_path, content, status):
    (tmp_path / "predicted.csv").write_text(content)
    (tmp_path / "truth.csv").write_text("grade\n1\n2\n")
    result_df = evaluate_file(
        spark, str(tmp_path / "predicted.csv"), str(tmp_path / "truth.csv")
    )
    assert to_sorted_tuples(result_df, "status", "r2") == [
        (status, 1.0 if status == "ok" else None)
    ]


def test_rejected_files_are_reported_and_not_exported(spark, table, tmp_path, caplog):
    # Synthetic files; all but the first are intentionally invalid.
    lines_by_file = {
        "sound.csv": ["name,value", "a,0.1", "b,2"],
        "gap.csv": ["pred", "1", "NaN"],
        "word.csv": ["value,pred", "1,one"],
        "texts.csv": ["name", "a"],
        "empty.csv": ["pred"],
        "sound.txt": ["pred", "1"],
    }
    lines = [
        (name, text)
        for name, file_lines in lines_by_file.items()
        for text in file_lines
    ]
    rows = [(i, "wine", "1", *line) for i, line in enumerate(lines)]
    export_files(
        Submissions.from_lines(table(SCHEMAS["prediction_lines"], rows)), str(tmp_path)
    )

    (accepted_dir,) = get_latest_version_dir(tmp_path / "accepted").glob(
        "*/*/file_name=*"
    )
    assert accepted_dir.name == "file_name=sound.csv"
    assert pd.read_parquet(accepted_dir)["prediction"].tolist() == [
        np.float32(0.1),
        2.0,
    ]
    rejected_df = spark.read.parquet(str(get_latest_version_dir(tmp_path / "rejected")))
    assert dict(to_sorted_tuples(rejected_df, "file_name", "reason")) == {
        "gap.csv": "missing_predictions",
        "word.csv": "not_numeric",
        "texts.csv": "no_numeric_column",
        "empty.csv": "no_predictions",
        "sound.txt": "bad_format",
    }
    assert "wine/1/gap.csv: missing_predictions" in caplog.text
