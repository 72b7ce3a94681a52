"""Streaming sinks that write to tables without losing or duplicating rows on restart.

Each job has its own output directory, with offsets and state under ``checkpoint`` and results
under ``table``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldcast.storage import editions, files
from foldcast.storage.keyed_table import KeyedTable

# Late and duplicate rows must be handled regardless of delay, so state is never evicted. RocksDB
# keeps it on disk, and changelog checkpointing uploads only each micro-batch's changes.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` callback that returns its output so far."""

    spark: SparkSession
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start the query in the background with any trigger options, resuming from its checkpoint.

        ``STATE_STORE_DEFAULTS`` apply to this query for any keys not already set on the session.
        """
        writer = (
            self.writer.trigger(**trigger_options) if trigger_options else self.writer
        )
        unset_keys = [
            key
            for key in STATE_STORE_DEFAULTS
            if self.spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                self.spark.conf.set(key, STATE_STORE_DEFAULTS[key])
            return writer.start()
        finally:
            for key in unset_keys:
                self.spark.conf.unset(key)

    def catch_up(self) -> DataFrame:
        """Process all available input, stop the query, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def _create_writer(stream: DataFrame, output_dir: str) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", f"{output_dir}/checkpoint")


def foreach_update_batch(
    stream: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], object],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Pass each micro-batch's updated rows to ``write_batch``, which must be idempotent."""
    writer = (
        _create_writer(stream, output_dir)
        .outputMode("update")
        .foreachBatch(write_batch)
    )
    return StreamJob(stream.sparkSession, writer, read_output)


def append_rows(stream: DataFrame, output_dir: str) -> StreamJob:
    """Append a non-aggregated stream using Spark's exactly-once file sink."""
    spark = stream.sparkSession
    table_path = f"{output_dir}/table"
    writer = (
        _create_writer(stream, output_dir).format("parquet").option("path", table_path)
    )
    return StreamJob(
        spark, writer, lambda: spark.read.schema(stream.schema).parquet(table_path)
    )


def append_changes(stream: DataFrame, output_dir: str) -> StreamJob:
    """Append the rows of a streaming aggregation that emits each key at most once."""
    spark = stream.sparkSession
    table_path = f"{output_dir}/table"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if editions.get_latest_version(spark, f"{table_path}/batch{batch_id}"):
            # A replayed batch is already written, but must still run to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            editions.publish_version(batch_df, f"{table_path}/batch{batch_id}")

    def read_output() -> DataFrame:
        batch_names = files.list_children(spark, table_path)
        batch_paths = (
            editions.get_latest_version(spark, f"{table_path}/{name}")
            for name in batch_names
        )
        return spark.read.schema(stream.schema).parquet(*filter(None, batch_paths))

    return foreach_update_batch(stream, output_dir, write_batch, read_output)


def upsert_changes(
    stream: DataFrame, output_dir: str, keys: Sequence[str]
) -> StreamJob:
    """Upsert a streaming aggregation into a table that holds the latest row per key."""
    table = KeyedTable(stream.sparkSession, f"{output_dir}/table", stream.schema, keys)
    return foreach_update_batch(
        stream, output_dir, lambda batch_df, _: table.upsert(batch_df), table.read
    )
