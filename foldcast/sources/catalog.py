"""Discover and load the datasets in a data directory.

A dataset is either a keyed table ``<name>_features.parquet``, with its targets in
``fold_targets.parquet``, or a directory ``<name>/`` with one subdirectory per fold.
"""

import posixpath
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.folds import is_train
from foldcast.functions.schema import feature_names, replace_nans_with_nulls
from foldcast.operators.folds import FoldFiles
from foldcast.session import parallel_map, create_local_df
from foldcast.sources.dataset import Dataset
from foldcast.sources.fold_folders import (
    FilePair,
    list_folds,
    read_fold_folders,
    read_file_pairs,
)
from foldcast.sources.positional import has_column
from foldcast.sources.tables import SCHEMAS, read_table, table_path
from foldcast.storage import files

_TABLE_SUFFIX = "_features.parquet"


def list_datasets(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted names of the datasets in a data directory."""
    entries = files.list_children(spark, data_dir)
    table_names = {
        name.removesuffix(_TABLE_SUFFIX)
        for name in entries
        if name.endswith(_TABLE_SUFFIX)
    }
    dir_names = {
        name
        for name in entries
        if not name.endswith(".parquet") and list_folds(spark, f"{data_dir}/{name}")
    }
    return sorted(table_names | dir_names)


def read_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the targets of all keyed datasets in a data directory, replacing NaNs with nulls."""
    return replace_nans_with_nulls(read_table(spark, data_dir, "fold_targets"))


def load_dataset(spark: SparkSession, data_dir: str, name: str) -> Dataset:
    """Load a dataset by name from either storage layout. Raise ``LookupError`` if not found."""
    if files.exists(spark, f"{data_dir}/{name}{_TABLE_SUFFIX}"):
        features = replace_nans_with_nulls(
            read_table(spark, data_dir, f"{name}_features")
        )
        if files.exists(spark, table_path(data_dir, "fold_targets")):
            return Dataset(name, features, read_targets(spark, data_dir))
        return Dataset(
            name, features, create_local_df(spark, SCHEMAS["fold_targets"], [])
        )
    if list_folds(spark, f"{data_dir}/{name}"):
        return read_fold_folders(spark, f"{data_dir}/{name}")
    raise LookupError(
        f"No dataset {name} in {data_dir}; it has {list_datasets(spark, data_dir)}"
    )


def load_training_dataset(
    spark: SparkSession, data_dir: str, name: str, fold: str | None = None
) -> Dataset:
    """Load the training rows of one numbered fold, or of all of them if ``fold`` is None.

    For fold directories, test files are never opened, and a missing or incomplete training file
    raises an error.
    """
    dataset_dir = f"{data_dir}/{name}"
    folds = [
        fold_name
        for fold_name in list_folds(spark, dataset_dir)
        if fold in (None, fold_name)
    ]
    if folds and not files.exists(spark, f"{dataset_dir}{_TABLE_SUFFIX}"):
        return read_fold_folders(spark, dataset_dir, folds, ["train"], strict=True)
    return load_dataset(spark, data_dir, name).numbered().fold(fold).only(is_train())


def load_dataset_from_files(
    spark: SparkSession, feature_path: str, target_path: str, split: str
) -> Dataset:
    """Load a dataset from one feature file and one target file.

    Keyed tables are joined on ``row_id`` and keep their own splits. Files without ``row_id`` are
    aligned by row position and assigned to the given ``split`` of fold 1.
    """
    name = (
        posixpath.basename(feature_path)
        .removesuffix(_TABLE_SUFFIX)
        .removesuffix(".parquet")
    )
    if has_column(spark, feature_path, "row_id"):
        features = spark.read.parquet(feature_path)
        targets = spark.read.parquet(target_path)
        return Dataset(
            name, replace_nans_with_nulls(features), replace_nans_with_nulls(targets)
        )
    return read_file_pairs(
        spark, name, [FilePair("1", split, feature_path, target_path)], strict=True
    )


def load_datasets(
    spark: SparkSession, data_dir: str, names: Sequence[str] | None = None
) -> list[Dataset]:
    """Load the named datasets (default: all). Raise ``LookupError`` if there are none."""
    names = names or list_datasets(spark, data_dir)
    if not names:
        raise LookupError(f"There are no datasets in {data_dir}")
    return parallel_map(spark, lambda name: load_dataset(spark, data_dir, name), names)


def union_dataset_reports(
    spark: SparkSession,
    data_dir: str,
    report_fn: Callable[[Dataset], DataFrame],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Union the reports of the named datasets (default: all), prepending a ``dataset`` column."""

    def build_report(dataset: Dataset) -> DataFrame:
        return report_fn(dataset).select(F.lit(dataset.name).alias("dataset"), "*")

    reports = parallel_map(spark, build_report, load_datasets(spark, data_dir, names))
    return reduce(DataFrame.unionByName, reports)


def combine_fold_files(datasets: Sequence[Dataset]) -> FoldFiles:
    """Combine the fold files of several datasets, scanning each shared target table only once."""
    id_dfs = (
        ds.features.select("row_id", F.lit(ds.name).alias("dataset"), "fold", "split")
        for ds in datasets
    )
    target_dfs, remaining = [], list(datasets)
    while remaining:
        targets_df = remaining[0].targets
        dataset_names = [
            ds.name for ds in remaining if ds.targets.sameSemantics(targets_df)
        ]
        target_dfs.append(targets_df.filter(F.col("dataset").isin(dataset_names)))
        remaining = [ds for ds in remaining[1:] if ds.name not in dataset_names]
    return FoldFiles(
        reduce(DataFrame.unionByName, id_dfs),
        reduce(DataFrame.unionByName, target_dfs),
        {ds.name: len(feature_names(ds.features)) for ds in datasets},
    )
