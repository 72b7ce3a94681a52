"""Tests for reading and ingesting fold folders, whose files are aligned by row position."""

from datetime import datetime

import pandas as pd
import pytest
from foldcast.sources.catalog import (
    list_datasets,
    load_dataset,
    load_dataset_from_files,
)
from foldcast.sources.fold_folders import list_folds, read_fold_folders
from foldcast.sources.fold_table import FoldTable
from tests.support import NAN, query, to_sorted_tuples


def write(path, **columns):
    """Write a Parquet file with pandas, including the index column."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pdf = pd.DataFrame(columns)
    pdf.set_axis([7 * i * i for i in range(len(pdf))]).to_parquet(path)


def write_fold(folder, split, sizes, targets=None):
    write(
        folder / f"X_{split}.parquet",
        **{"city": ["07"] * len(sizes), "size_(m2)": sizes},
    )
    if targets is not None:
        write(folder / f"y_{split}.parquet", **{f"price {folder.name}": targets})


@pytest.fixture
def homes(tmp_path):
    """A dataset folder with one valid fold, two invalid folds and a non-fold subfolder."""
    folder = tmp_path / "my data+%" / "homes"
    write_fold(folder / "2", "train", [5, 5, 3], [50, 50, 30])
    write_fold(folder / "2", "test", [4, 3], [NAN, 30.0])
    write_fold(folder / "10", "train", [8, 9], [80.0])
    write_fold(folder / "10", "test", [6])
    write_fold(folder / "1", "train", [1, 2], [10.0, 20.0])
    write_fold(folder / "2_old", "test", [99], [990.0])
    # Simulate a corrupt file.
    (folder / "1" / "X_test.parquet").write_text("not Parquet")
    return folder


def test_folders_are_listed_in_numeric_order(spark, homes):
    assert list_datasets(spark, str(homes.parent)) == ["homes"]
    assert list_folds(spark, str(homes)) == ["1", "2", "10"]
    with pytest.raises(LookupError, match="homes"):
        load_dataset(spark, str(homes.parent), "castles")


def test_ingest_joins_by_position_and_logs_invalid_files(
    spark, homes, tmp_path, caplog
):
    fold_table = FoldTable(spark, str(tmp_path / "table"))
    assert to_sorted_tuples(fold_table.read(fold_table.ingest(str(homes)))) == [
        ("1", "train", 0, "07", 1, 10.0),
        ("1", "train", 1, "07", 2, 20.0),
        ("10", "test", 0, "07", 6, None),
        ("10", "train", 0, "07", 8, None),
        ("10", "train", 1, "07", 9, None),
        ("2", "test", 0, "07", 4, None),
        ("2", "test", 1, "07", 3, 30.0),
        ("2", "train", 0, "07", 5, 50.0),
        ("2", "train", 1, "07", 5, 50.0),
        ("2", "train", 2, "07", 3, 30.0),
    ]
    for message in (
        "1/X_test.parquet is unreadable",
        "10/y_test.parquet is absent",
        "has 2 rows",
    ):
        assert message in caplog.text
    assert list(
        (tmp_path / "table").glob("dataset=homes/*/fold=10/split=test/*.parquet")
    )


def test_reingesting_a_fold_overwrites_only_that_fold(spark, homes, tmp_path):
    fold_table = FoldTable(spark, str(tmp_path / "table"))
    fold_table.ingest(str(homes))
    write_fold(tmp_path / "redelivery" / "homes" / "2", "train", [7], [70.0])
    fold_table.ingest(str(tmp_path / "redelivery" / "homes"))
    df = fold_table.read("homes")
    assert to_sorted_tuples(df.where("fold = '2'")) == [
        ("2", "train", 0, "07", 7, 70.0)
    ]
    assert df.count() == 6


def test_parts_are_read_in_natural_order_and_corrupt_part_invalidates_file(
    spark, tmp_path
):
    for fold in ("1", "2"):
        for part_name, sizes in {
            "part-1": [1, 2],
            "part-2": [3],
            "part-10": [4, 5],
        }.items():
            write(
                tmp_path / fold / "X_train.parquet" / f"{part_name}.parquet", size=sizes
            )
        write(tmp_path / fold / "y_train.parquet", price=[10, 20, 30, 40, 50])
    # Simulate a corrupt part file.
    (tmp_path / "2" / "X_train.parquet" / "part-3.parquet").write_text("not Parquet")
    dataset = read_fold_folders(spark, str(tmp_path))
    actual = to_sorted_tuples(
        dataset.with_targets(dataset.features), "fold", "size", "target"
    )
    assert actual == [("1", size, 10.0 * size) for size in range(1, 6)]


def test_merges_schemas_and_reads_nanosecond_timestamps(spark, tmp_path):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 5)
    write(tmp_path / "1" / "X_train.parquet", size=[1], kind=pd.Categorical(["a"]))
    write(
        tmp_path / "1" / "X_test.parquet",
        at=pd.to_datetime([timestamp]).as_unit("ns"),
        size=[1.5],
    )
    features_df = read_fold_folders(spark, str(tmp_path)).features
    assert to_sorted_tuples(features_df, "size", "kind", "at") == [
        (1.0, "a", None),
        (1.5, None, timestamp),
    ]


def test_strict_mode_tolerates_only_missing_test_targets(spark, homes):
    assert (
        read_fold_folders(spark, str(homes), ["10"], ["test"], strict=True).test.count()
        == 1
    )
    assert (
        read_fold_folders(
            spark, str(homes), ["1"], ["train"], strict=True
        ).train.count()
        == 2
    )
    for fold in ("1", "10"):
        with pytest.raises(ValueError, match="rows"):
            read_fold_folders(spark, str(homes), [fold], strict=True)


def test_rejects_features_with_reserved_column_names(spark, tmp_path):
    write(tmp_path / "x.parquet", target=[1])
    write(tmp_path / "y.parquet", price=[1])
    with pytest.raises(ValueError, match="reserved"):
        load_dataset_from_files(
            spark, str(tmp_path / "x.parquet"), str(tmp_path / "y.parquet"), "train"
        )


def test_folds_without_a_test_file_are_reported(spark, homes, caplog):
    dataset = load_dataset(spark, str(homes.parent), "homes")
    assert dataset.checked_test().count() == 3
    assert "Fold 1 of dataset homes has no test file" in caplog.text
    with pytest.raises(FileNotFoundError):
        dataset.fold("1").checked_test()
