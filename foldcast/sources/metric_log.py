"""A persistent log of the scalar metrics reported by training and scoring jobs."""

import secrets
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.operators.logs import EVENT_FILE_PREFIX
from foldcast.session import parallel_map
from foldcast.sources.tables import SCHEMAS
from foldcast.storage import editions

_SCHEMA = SCHEMAS["metric_events"]
_EVENT_KEY = ["job_id", "event_id"]


def _time_range_aggregates() -> list[Column]:
    """Return min and max ``wall_time`` aggregates, as strings to avoid time zone conversion."""
    return [F.min("wall_time").cast("string"), F.max("wall_time").cast("string")]


@dataclass(frozen=True)
class MetricLog:
    """An append-only, deduplicated table of metric events.

    Each batch is written as a separate version and is visible only once committed, so an
    interrupted append can safely be retried.
    """

    spark: SparkSession
    path: str

    def events(self) -> DataFrame:
        """Read all committed events."""
        version_dirs = editions.iter_committed_versions(self.spark, self.path)
        return self.spark.read.schema(_SCHEMA).parquet(*version_dirs)

    def append(self, events: DataFrame) -> None:
        """Append a batch of events, skipping those already in the log."""
        start_time, end_time = events.agg(*_time_range_aggregates()).first()
        if start_time is not None:
            self._append_between(events, start_time, end_time)

    def append_by_month(self, events: DataFrame) -> None:
        """Backfill one batch per calendar month, in parallel since the batches are disjoint."""
        months = (
            events.groupBy(F.trunc("wall_time", "month"))
            .agg(*_time_range_aggregates())
            .collect()
        )
        parallel_map(
            self.spark, lambda month: self._append_between(events, *month[1:]), months
        )

    def _append_between(
        self, events: DataFrame, start_time: str, end_time: str
    ) -> None:
        # Duplicates share the same wall time, so files outside this time range can be skipped.
        bounds = [
            F.lit(bound).cast("timestamp_ntz") for bound in (start_time, end_time)
        ]
        in_range = F.col("wall_time").between(*bounds)
        existing_df = self.events().filter(in_range)
        self._store(
            events.filter(in_range)
            .distinct()
            .join(existing_df, _EVENT_KEY, "left_anti")
        )

    @contextmanager
    def job(self, dataset: str) -> Iterator["JobLog"]:
        """Buffer the metrics of one job and write them on exit, even if the job fails."""
        job_log = JobLog(dataset)
        try:
            yield job_log
        finally:
            if job_log.events:
                events = self.spark.createDataFrame(
                    pa.Table.from_pylist(job_log.events), _SCHEMA
                )
                self._store(events.coalesce(1))

    def _store(self, events: DataFrame) -> None:
        with editions.new_edition(self.spark, self.path) as version_dir:
            events.write.parquet(version_dir)


@dataclass
class JobLog:
    """A buffer of one job's scalar metrics, using the naming convention the log reports expect.

    Tags are prefixed with their component, as in ``Bagging/final_oob_r2``.
    """

    dataset: str
    job_id: int = field(default_factory=lambda: secrets.randbits(62))
    events: list[dict] = field(default_factory=list)
    # Start the counter at the current time so that ids also increase across jobs.
    _event_ids: Iterator[int] = field(
        default_factory=lambda: count(time.time_ns()), repr=False
    )

    def record(self, tag: str, value: float | None, step: int = 0) -> None:
        """Record one scalar metric."""
        self.events.append(
            {
                "event_id": next(self._event_ids),
                "job_id": self.job_id,
                "log_dir": f"job{self.job_id}/{tag.partition('/')[0].lower()}",
                "file_name": f"{EVENT_FILE_PREFIX}.{self.dataset}",
                "tag": tag,
                "step": step,
                "reading": None if value is None else float(value),
                "wall_time": datetime.now(UTC).replace(tzinfo=None),
            }
        )

    def record_all(
        self, prefix: str, metrics: Mapping[str, float | None], step: int = 0
    ) -> None:
        """Record several metrics, tagging each with ``prefix`` followed by its name."""
        for name, value in metrics.items():
            self.record(f"{prefix}{name}", value, step)

    @contextmanager
    def timed(self, tag: str) -> Iterator[None]:
        """Record the elapsed time of a block, in seconds."""
        start = time.perf_counter()
        yield
        self.record(tag, time.perf_counter() - start)
