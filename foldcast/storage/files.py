"""File operations and small text and JSON I/O for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it is missing or a file."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = locate(spark, folder)
    fs.mkdirs(hadoop_path)


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging directory under ``parent`` and delete it on exit."""
    staging_dir = f"{parent}/_staged-{uuid.uuid4().hex}"
    make_folder(spark, staging_dir)
    try:
        yield staging_dir
    finally:
        fs, hadoop_path = locate(spark, staging_dir)
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or directory unless the target exists, and return whether it was renamed.

    The move is atomic if the file system supports atomic renames.
    """
    (fs, src_path), (_, dst_path) = locate(spark, source), locate(spark, target)
    if fs.exists(dst_path):
        return False
    file_context = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileContext"
    ).getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration())
    rename_option_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    try:
        file_context.rename(
            src_path,
            dst_path,
            spark.sparkContext._gateway.new_array(rename_option_cls, 0),
        )
    except Py4JJavaError:
        if not (fs.exists(src_path) and fs.exists(dst_path)):
            raise
        return False
    return True


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file. Fail if it already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file. Fail if it already exists."""
    write_text(spark, path, json.dumps(document) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))
