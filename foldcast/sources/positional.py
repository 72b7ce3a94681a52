"""Read Parquet files whose rows are identified only by position.

A *file* is either a single Parquet file or a directory of part files ordered by name. A row's
position is its Parquet row index plus the row count of the preceding part files, so the data is
never sorted or shuffled on read.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldcast.functions.schema import named, replace_nans_with_nulls
from foldcast.functions.values import from_epoch_micros
from foldcast.operators.joins import join_lookup
from foldcast.operators.ordering import cumulative_frame
from foldcast.operators.sizes import SizedTable
from foldcast.session import create_local_df
from foldcast.storage import files

log = logging.getLogger(__name__)

_READ_ERRORS = (Py4JJavaError, PySparkException)
_NANOSECOND_COLUMN = re.compile(r"int64 (.+) \(TIMESTAMP\(NANOS")
_PANDAS_INDEX = re.compile(r"__index_level_\d+__")


@dataclass(frozen=True)
class PositionalRows:
    """Rows with their ``_file`` index and ``row_index``, plus the row count of each file.

    ``rows`` is None if no file could be read.
    """

    rows: DataFrame | None
    lengths: dict[int, int]


def natural_order(name: str) -> list[str | int]:
    """Return a natural sort key, so that ``part-2`` sorts before ``part-10``."""
    tokens = re.split(r"([0-9]+)", name)
    return [int(token) if i % 2 else token for i, token in enumerate(tokens)]


def list_part_files(spark: SparkSession, path: str) -> list[str]:
    """List the part files under ``path``, or return ``[path]`` if there are none."""
    names = [
        name
        for name in files.list_children(spark, path)
        if not name.startswith(("_", "."))
    ]
    return [f"{path}/{name}" for name in names] or [path]


def has_column(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether the file's Parquet schema contains the named column."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    column_pattern = rf"^\s*\w+ \w+ {re.escape(name)}(;| \(| =)"
    # A partitioned table nests its part files in partition directories, so descend to a leaf.
    while (first_child := list_part_files(spark, path)[0]) != path:
        path = first_child
    return bool(
        re.search(column_pattern, _read_footer_schema(spark, path), re.MULTILINE)
    )


def read_positional(
    spark: SparkSession, paths: Mapping[int, str], first_column_as: str | None = None
) -> PositionalRows:
    """Read files keyed by index, using one scan per distinct schema.

    Missing and unreadable files are treated as empty. If ``first_column_as`` is set, only the
    first column of each file is kept, cast to double and aliased to that name.
    """
    paths_by_schema: dict[str, dict[int, str]] = defaultdict(dict)
    for file_idx, path in paths.items():
        if not files.exists(spark, path):
            log.warning("%s is absent and counts as empty", path)
            continue
        try:
            paths_by_schema[
                _read_footer_schema(spark, list_part_files(spark, path)[0])
            ][file_idx] = path
        except _READ_ERRORS:
            log.warning("%s is unreadable and counts as empty", path)

    scans = [
        scan
        for schema, schema_paths in paths_by_schema.items()
        for scan in _scan_readable(spark, schema, schema_paths, first_column_as)
    ]
    if not scans:
        return PositionalRows(None, {})
    df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (scan.rows for scan in scans),
    )
    row_counts = {
        file_idx: count for scan in scans for file_idx, count in scan.lengths.items()
    }
    return PositionalRows(replace_nans_with_nulls(df), row_counts)


def _read_footer_schema(spark: SparkSession, part_file: str) -> str:
    """Read the schema from a part file's footer, as a Parquet message type string."""
    fs, hadoop_path = files.locate(spark, part_file)
    input_file_cls = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file_cls.fromPath(hadoop_path, fs.getConf())
    )
    try:
        return reader.getFileMetaData().getSchema().toString()
    finally:
        reader.close()


def _is_readable(spark: SparkSession, path: str) -> bool:
    try:
        for part_file in list_part_files(spark, path):
            _read_footer_schema(spark, part_file)
    except _READ_ERRORS:
        log.warning("%s has an unreadable piece and counts as empty", path)
        return False
    return True


def _scan_readable(
    spark: SparkSession,
    schema: str,
    paths: Mapping[int, str],
    first_column_as: str | None,
) -> list[PositionalRows]:
    """Scan files that share a schema, skipping any that contain a corrupt part file.

    The whole file is skipped because dropping only that part would shift later row positions.
    """
    try:
        return [_scan(spark, schema, paths, first_column_as)]
    except _READ_ERRORS:
        readable_paths = {
            file_idx: path
            for file_idx, path in paths.items()
            if _is_readable(spark, path)
        }
        if len(readable_paths) == len(paths):
            raise
        return (
            [_scan(spark, schema, readable_paths, first_column_as)]
            if readable_paths
            else []
        )


def _scan(
    spark: SparkSession,
    schema: str,
    paths: Mapping[int, str],
    first_column_as: str | None,
) -> PositionalRows:
    # pandas writes timestamps in nanoseconds, which Spark can only read as longs.
    nanos_columns = _NANOSECOND_COLUMN.findall(schema)
    if nanos_columns:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    raw_df = spark.read.parquet(*paths.values())
    columns = [
        (
            from_epoch_micros(F.call_function("div", named(name), F.lit(1000))).alias(
                name
            )
            if name in nanos_columns
            else named(name)
        )
        for name in raw_df.columns
        if not _PANDAS_INDEX.fullmatch(name)
    ]
    if first_column_as:
        columns = [columns[0].try_cast("double").alias(first_column_as)]
    df = raw_df.select(
        F.col("_metadata.file_path").alias("_piece"),
        F.col("_metadata.row_index").alias("_position"),
        *columns,
    )
    offsets = SizedTable.of(_with_offsets(df.groupBy("_piece").count(), paths))
    row_counts = dict.fromkeys(paths, 0) | dict(
        offsets.table.groupBy("_file").sum("count").collect()
    )
    joined_df = join_lookup(
        df, SizedTable(offsets.table.drop("count"), offsets.size), ["_piece"]
    )
    indexed_df = joined_df.withColumn(
        "row_index", F.col("_position") + F.col("_offset")
    )
    return PositionalRows(indexed_df.drop("_piece", "_position", "_offset"), row_counts)


def _natural_sort_key(name: Column) -> Column:
    """Column equivalent of :func:`natural_order`: zero-pad every number to the same width."""
    padded = F.regexp_replace(name, "[0-9]+", "0" * 20 + "$0")
    return F.regexp_replace(padded, "0*([0-9]{20,})", "$1")


def _with_offsets(part_counts_df: DataFrame, paths: Mapping[int, str]) -> DataFrame:
    """Add each part file's ``_file`` index and its starting row ``_offset`` within that file."""
    spark = part_counts_df.sparkSession
    file_lookup = []
    for file_idx, path in paths.items():
        fs, hadoop_path = files.locate(spark, path)
        file_lookup.append((fs.makeQualified(hadoop_path).toUri().getPath(), file_idx))
    encoded_path = F.regexp_replace("_piece", "^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.regexp_replace(encoded_path, r"\+", "%2B"))
    path_or_parent = F.explode(F.array(path, F.regexp_replace(path, "/[^/]*$", "")))
    file_window = cumulative_frame(
        Window.partitionBy("_file").orderBy(_natural_sort_key(path), "_piece")
    )
    return (
        part_counts_df.withColumn("path", path_or_parent)
        .join(create_local_df(spark, "path string, _file int", file_lookup), "path")
        .withColumn("_offset", F.sum("count").over(file_window) - F.col("count"))
        .drop("path")
    )
