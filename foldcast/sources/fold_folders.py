"""Read and write datasets laid out as ``<dataset>/<fold>/{X,y}_{train,test}.parquet``.

Feature and target files have no id column and are aligned by row position.
"""

import logging
import posixpath
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.folds import SPLITS
from foldcast.functions.schema import METADATA_COLUMNS, quoted_feature_names, quote
from foldcast.functions.wide import literal_array
from foldcast.operators.ordering import sort_into_range_partitions
from foldcast.session import parallel_map, create_local_df
from foldcast.sources.dataset import Dataset
from foldcast.sources.positional import read_positional
from foldcast.sources.tables import SCHEMAS
from foldcast.storage import files

log = logging.getLogger(__name__)

# Number of low bits in a row id that hold the row position. The high bits hold the file index.
POSITION_BITS = 44


@dataclass(frozen=True)
class FilePair:
    """Paths to the feature file and the optional target file of one fold and split."""

    fold: str
    split: str
    features: str
    targets: str | None


def list_folds(
    spark: SparkSession, dataset_dir: str, numbered_only: bool = True
) -> list[str]:
    """List numbered folds in numeric order, optionally followed by other subdirectories."""
    names = [
        name
        for name in files.list_children(spark, dataset_dir)
        if not name.startswith(("_", "."))
        and files.is_folder(spark, f"{dataset_dir}/{name}")
    ]
    numbered = sorted((name for name in names if re.fullmatch("[0-9]+", name)), key=int)
    return numbered if numbered_only else numbered + sorted({*names} - {*numbered})


def read_fold_folders(
    spark: SparkSession,
    dataset_dir: str,
    folds: Sequence[str] | None = None,
    splits: Sequence[str] = SPLITS,
    strict: bool = False,
) -> Dataset:
    """Read the given folds of a dataset directory (default: all numbered folds).

    Only files in ``splits`` are opened. A missing or unreadable file is treated as empty and logs
    a warning; with ``strict`` it raises an error, unless it is a test target file.
    """
    pairs = []
    for fold in list_folds(spark, dataset_dir) if folds is None else folds:
        fold_dir = f"{dataset_dir}/{fold}"
        pairs += [
            FilePair(
                fold,
                split,
                f"{fold_dir}/X_{split}.parquet",
                f"{fold_dir}/y_{split}.parquet",
            )
            for split in splits
        ]
    return read_file_pairs(
        spark, posixpath.basename(dataset_dir.rstrip("/")), pairs, strict
    )


def read_test_folders(spark: SparkSession, input_dir: str) -> Dataset:
    """Read test features, without targets, from ``input_dir`` or else from its subdirectories."""
    if files.exists(spark, f"{input_dir}/X_test.parquet"):
        fold_dirs = {"1": input_dir}
    else:
        folds = list_folds(spark, input_dir, numbered_only=False)
        fold_dirs = {fold: f"{input_dir}/{fold}" for fold in folds}
    pairs = [
        FilePair(fold, "test", f"{path}/X_test.parquet", None)
        for fold, path in fold_dirs.items()
    ]
    return read_file_pairs(spark, posixpath.basename(input_dir.rstrip("/")), pairs)


def read_file_pairs(
    spark: SparkSession, name: str, pairs: Sequence[FilePair], strict: bool = False
) -> Dataset:
    """Read feature and target files, deriving a ``row_id`` join key from each row's position.

    If a target file's row count differs from its feature file's, the mismatch is reported and its
    targets are left unmatched.
    """
    features = read_positional(
        spark, {file_idx: pair.features for file_idx, pair in enumerate(pairs)}
    )
    if features.rows is None:
        raise FileNotFoundError(f"Dataset {name} has no readable feature file")
    columns = [
        column
        for column in features.rows.columns
        if column not in ("_file", "row_index")
    ]
    if reserved := sorted({*columns} & {*METADATA_COLUMNS}):
        raise ValueError(f"Dataset {name} has features with reserved names: {reserved}")
    target_paths = {
        file_idx: pair.targets for file_idx, pair in enumerate(pairs) if pair.targets
    }
    targets = read_positional(spark, target_paths, first_column_as="target")

    mismatched_files = []
    for file_idx, pair in enumerate(pairs):
        x_count = features.lengths.get(file_idx, 0)
        y_count = targets.lengths.get(file_idx, 0)
        is_unlabelled_test = pair.split == "test" and not y_count
        message = f"{pair.features} has {x_count} rows and its target file {y_count}"
        if strict and not (x_count and (x_count == y_count or is_unlabelled_test)):
            raise ValueError(message)
        if y_count and x_count != y_count:
            log.warning("%s; its targets are not used", message)
            mismatched_files.append(file_idx)

    row_id = positional_id(F.col("_file"))
    fold_split_cols = [
        F.get(literal_array(pair.fold for pair in pairs), "_file").alias("fold"),
        F.get(literal_array(pair.split for pair in pairs), "_file").alias("split"),
    ]
    features_df = features.rows.select(
        row_id.alias("row_id"), *fold_split_cols, *map(quote, columns)
    )
    if targets.rows is None:
        return Dataset(
            name, features_df, create_local_df(spark, SCHEMAS["fold_targets"], [])
        )
    # Mismatched targets get negative ids, so they can be counted but never join to a feature row.
    target_id = (
        F.when(F.col("_file").isin(mismatched_files), -row_id - 1)
        .otherwise(row_id)
        .alias("row_id")
    )
    targets_df = targets.rows.select(
        target_id, F.lit(name).alias("dataset"), *fold_split_cols, "target"
    )
    return Dataset(name, features_df, targets_df, own_targets=True)


def positional_id(file_idx: Column) -> Column:
    """Build a row id from a file index and the ``row_index`` column."""
    return F.shiftleft(file_idx.cast("bigint"), POSITION_BITS) + F.col("row_index")


def position_in_file() -> Column:
    """Extract a row's 0-based position in its file from its :func:`positional_id`."""
    return F.col("row_id") % (1 << POSITION_BITS)


def write_fold(df: DataFrame, dataset_dir: str, fold: str) -> str:
    """Write rows with ``split`` and ``target`` as the four files of a fold, in ``row_id`` order.

    An existing fold of that name is replaced, and its files are archived in its ``_superseded``
    subdirectory. Other folds are unaffected. An interrupted job never leaves a mix of old and new
    files.
    """
    spark = df.sparkSession
    fold_dir = f"{dataset_dir}/{fold}"
    # All four outputs come from one sorted checkpoint, so their part files stay row-aligned.
    sorted_df = sort_into_range_partitions(df, ["row_id"])
    outputs = {
        f"{prefix}_{split}.parquet": sorted_df.filter(F.col("split") == split).select(
            *columns
        )
        for prefix, columns in (("X", quoted_feature_names(df)), ("y", ["target"]))
        for split in SPLITS
    }
    with files.staging(spark, fold_dir) as staging_dir:
        parallel_map(
            spark,
            lambda name: outputs[name].write.parquet(f"{staging_dir}/{name}"),
            outputs,
        )
        if existing := [
            name for name in outputs if files.exists(spark, f"{fold_dir}/{name}")
        ]:
            _move_all(
                spark,
                existing,
                fold_dir,
                f"{fold_dir}/_superseded/{uuid.uuid4().hex[:12]}",
            )
        _move_all(spark, list(outputs), staging_dir, fold_dir)
    return fold_dir


def _move_all(
    spark: SparkSession, names: Sequence[str], src_dir: str, dst_dir: str
) -> None:
    files.make_folder(spark, dst_dir)
    for name in names:
        if not files.move(spark, f"{src_dir}/{name}", f"{dst_dir}/{name}"):
            raise FileExistsError(f"Another job has written {dst_dir}/{name}")
