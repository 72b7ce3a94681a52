"""Schemas and readers for a data directory's tables, each a ``<name>.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldcast.storage import files

# Schemas of the tables produced by training runs. Feature table schemas vary by dataset and are
# inferred on read.
SCHEMAS = {
    "fold_targets": "row_id bigint, dataset string, fold string, split string, target double",
    "saved_ensembles": (
        "run_id bigint, dataset string, bag_score double, tree_score double, "
        "kfold_score double, feature_names array<string>"
    ),
    "ensemble_members": (
        "run_id bigint, family string, member_no int, target_mean double, target_scale double"
    ),
    "member_outputs": (
        "run_id bigint, family string, member_no int, stage string, row_id bigint, "
        "prediction double, scored_at timestamp_ntz"
    ),
    "prediction_lines": (
        "line_id bigint, dataset string, fold string, file_name string, line_text string"
    ),
    "metric_events": (
        "event_id bigint, job_id bigint, log_dir string, file_name string, tag string, "
        "step int, reading double, wall_time timestamp_ntz"
    ),
    "trial_reports": (
        "study_id bigint, trial_no int, step int, family string, metric string, "
        "reading double, params string, reported_at timestamp_ntz"
    ),
}

BATCH_BYTES_SETTING = "spark.foldcast.streamBatchBytes"
DEFAULT_BATCH_BYTES = str(16 << 30)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame. Raise ``FileNotFoundError`` if it does not exist."""
    if not files.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"There is no table {name} in {data_dir}")
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Stream a table's existing and new files in size-limited micro-batches."""
    # The file source treats a plain path as a directory; a glob also matches a single file.
    escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", table_path(data_dir, name))
    glob_pattern = f"{escaped_path[:-1]}[{escaped_path[-1]}]"
    return (
        spark.readStream.schema(schema or SCHEMAS[name])
        .option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, DEFAULT_BATCH_BYTES),
        )
        .parquet(glob_pattern)
    )
