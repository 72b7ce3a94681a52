"""Versioned outputs that can be replaced without deleting existing data.

Each write goes to a new subdirectory, ``<output>/edition=<number>-<token>``, and is committed by
adding a marker file. Readers use the latest committed version, so an interrupted job leaves the
previous result intact and can safely be rerun. Cleanup of old versions is left to the storage
system's retention policy.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldcast.storage import files

_VERSION_PREFIX = "edition="
_COMMIT_MARKER = "_COMPLETE"


def _list_all_versions(spark: SparkSession, output: str) -> list[str]:
    return [
        name
        for name in files.list_children(spark, output)
        if name.startswith(_VERSION_PREFIX)
    ]


@contextmanager
def new_edition(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a new version directory to write to, and commit it if the block succeeds."""
    versions = _list_all_versions(spark, output)
    last_version = (
        int(versions[-1].removeprefix(_VERSION_PREFIX).partition("-")[0])
        if versions
        else 0
    )
    version_dir = (
        f"{output}/{_VERSION_PREFIX}{last_version + 1:09d}-{uuid.uuid4().hex[:8]}"
    )
    yield version_dir
    files.write_text(spark, f"{version_dir}/{_COMMIT_MARKER}")


def iter_committed_versions(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the directories of an output's committed versions, newest first."""
    for name in reversed(_list_all_versions(spark, output)):
        if files.exists(spark, f"{output}/{name}/{_COMMIT_MARKER}"):
            yield f"{output}/{name}"


def get_latest_version(spark: SparkSession, output: str) -> str | None:
    """Return the directory of the latest committed version, or None if there is none."""
    return next(iter_committed_versions(spark, output), None)


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the latest committed version of ``path``, or ``path`` itself for unversioned data."""
    return get_latest_version(spark, path) or path


def publish_version(
    df: DataFrame, output: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new version of ``output`` and return it read back from storage."""
    spark = df.sparkSession
    with new_edition(spark, output) as version_dir:
        df.write.partitionBy(*partition_by).parquet(version_dir)
    return spark.read.schema(df.schema).parquet(version_dir)
