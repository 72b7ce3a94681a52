"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from foldcast.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    It may be left unconfigured only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    if configured_dir := spark.conf.get(CHECKPOINT_SETTING, None):
        if not (
            active_dir
            and active_dir.startswith(files.qualify_path(spark, configured_dir))
        ):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not active_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="foldcast-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for jobs with no output path."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def resolve_output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``<output>/<name>``, or a path from :func:`new_scratch_dir` if ``output`` is unset."""
    return f"{output}/{name}" if output else new_scratch_dir(spark, name)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint, preserving its partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Materialize ``df`` and return it followed by aggregate values computed in the same pass."""
    observation = Observation()
    metric_exprs = {f"figure{i}": aggregate for i, aggregate in enumerate(aggregates)}
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    checkpointed_df = materialize(observed_df)
    metrics = observation.get
    return checkpointed_df, *(metrics[name] for name in metric_exprs)
