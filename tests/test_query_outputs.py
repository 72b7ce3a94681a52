"""Tests for the files that built-in queries write to a caller-specified output folder."""

import pandas as pd

from foldcast.plans import features, profiles, runs
from tests.support import (
    to_sorted_pandas,
    get_latest_version_dir,
    query,
    read_csv_parts,
)


def read_latest_output(folder):
    return pd.read_parquet(get_latest_version_dir(folder), partitioning=None)


def test_output_excludes_constant_columns(spark, rentals, rentals_dir, tmp_path):
    profiles.drop_constant_columns(spark, rentals_dir, output=str(tmp_path))
    test_pdf = read_latest_output(tmp_path / "rows" / "rentals" / "2" / "test")
    assert {*rentals.features.columns} - {*test_pdf.columns} == {"currency", "never"}
    assert len(test_pdf) == rentals.fold("2").test.count()


def test_aligned_output_matches_reported_columns(spark, samples, tmp_path):
    aligned_df = features.align_train_test_columns(spark, samples, output=str(tmp_path))
    expected_columns = to_sorted_pandas(aligned_df.where("fold = '1'"), "column_index")[
        "column_name"
    ].tolist()
    for split in ("train", "test"):
        assert (
            list(read_latest_output(tmp_path / "rows" / "house" / "1" / split))[3:]
            == expected_columns
        )


def test_blends_are_written_to_output_folder(spark, samples, tmp_path):
    blend_df = runs.weighted_blend(spark, samples, output=str(tmp_path))
    folders = {path.parent for path in (tmp_path / "blends").rglob("*.csv")}
    written_count = sum(read_csv_parts(folder)["y_pred"].count() for folder in folders)
    assert written_count == blend_df.where("y_pred IS NOT NULL").count()
