"""Session defaults, small local DataFrames, and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PARALLEL_JOBS_SETTING = "spark.foldcast.parallelJobs"
DEFAULT_PARALLEL_JOBS = 10

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression is slow on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job has a dedicated session, so generated code can be shared and cached.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("foldcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def create_local_df(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame from rows computed on the driver, such as one score per fold.

    The rows are embedded in the query plan via Arrow, so reading them needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_parallel_jobs(spark: SparkSession) -> int:
    """Return the maximum number of jobs that :func:`parallel_map` runs concurrently."""
    return int(spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS)))


def parallel_map[T, R](
    spark: SparkSession,
    job: Callable[[T], R],
    items: Iterable[T],
    max_workers: int | None = None,
) -> list[R]:
    """Run ``job`` on every item in a thread pool and return the results in input order.

    A single model fit leaves the cluster idle between stages; concurrent fits improve utilization.
    The first failure is raised, and jobs that have not started by then are cancelled.
    ``max_workers`` lowers the session's concurrency limit for memory-intensive jobs.
    """
    session_limit = get_max_parallel_jobs(spark)
    pool = ThreadPoolExecutor(min(session_limit, max_workers or session_limit))
    try:
        # Wrap each call separately so that it gets its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently using :func:`parallel_map`."""
    return parallel_map(spark, lambda job: job(), jobs)
