"""A Parquet table that supports upserts, for results maintained by streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldcast.functions.schema import quote
from foldcast.storage import editions, files

# Marks a version as a full snapshot of the table, so readers can skip older versions.
_SNAPSHOT_MARKER = "_SNAPSHOT"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Keys may be null.

    Upserts are idempotent and write only the changed rows, as a new version. Reads keep the latest
    row for each key. Once a read would span more than ``max_editions`` versions, they are
    compacted into a snapshot.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    max_editions: int = 32

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert rows, which must be unique by key, and return them read back from storage."""
        written_df = editions.publish_version(df, self.path)
        if len(self._live_editions()) > self.max_editions:
            snapshot_df = self.read()
            with editions.new_edition(self.spark, self.path) as version_dir:
                snapshot_df.write.parquet(version_dir)
                files.write_text(self.spark, f"{version_dir}/{_SNAPSHOT_MARKER}")
        return written_df

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row per key, applying ``key_filter`` before the deduplication shuffle."""
        version_dirs = self._live_editions()
        df = self.spark.read.schema(self.schema).parquet(*version_dirs)
        if len(version_dirs) <= 1:
            return key_filter(df)
        latest_first = Window.partitionBy(*map(quote, self.keys)).orderBy(
            F.desc("_file")
        )
        return (
            key_filter(df.withColumn("_file", F.col("_metadata.file_path")))
            .withColumn("_age", F.row_number().over(latest_first))
            .filter(F.col("_age") == 1)
            .drop("_file", "_age")
        )

    def _live_editions(self) -> list[str]:
        version_dirs = []
        for version_dir in editions.iter_committed_versions(self.spark, self.path):
            version_dirs.append(version_dir)
            if files.exists(self.spark, f"{version_dir}/{_SNAPSHOT_MARKER}"):
                break
        return version_dirs
