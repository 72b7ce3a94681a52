"""Shared state and helpers for the stages of a training job."""

import hashlib
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.schema import quote
from foldcast.learners.basis import Basis, fit_basis
from foldcast.learners.search import THOROUGH, Effort
from foldcast.learners.training_set import TrainingSet
from foldcast.operators.evaluation import compute_prediction_histograms
from foldcast.sources.dataset import Dataset
from foldcast.sources.metric_log import JobLog, MetricLog
from foldcast.storage import editions, files

log = logging.getLogger(__name__)


def open_metric_log(spark: SparkSession, output: str) -> MetricLog:
    """Open the metric log shared by jobs that write to the ``output`` directory."""
    return MetricLog(spark, f"{output}/metrics")


def checksum(df: DataFrame) -> str:
    """Return a checksum of the DataFrame's schema and values. Rows must be distinct."""
    # xxhash64 skips nulls, so hash each column's null indicator as well.
    hash_inputs = [f"{quote(name)}, {quote(name)} IS NULL" for name in df.columns]
    digest = df.agg(F.expr(f"bit_xor(xxhash64({', '.join(hash_inputs)}))")).first()[0]
    return f"{df.schema.simpleString()}:{digest}"


def log_histograms(job_log: JobLog, prefix: str, scored_df: DataFrame) -> None:
    """Log histogram bin counts and value ranges for predictions and residuals."""
    for row in compute_prediction_histograms(scored_df).collect():
        tag = f"{prefix}{row.series}"
        job_log.record(f"{tag}_histogram", row.row_count, row.bin)
        if row.bin == 0:
            job_log.record_all(
                f"{tag}_", {"lowest": row.lowest, "highest": row.highest}
            )


@dataclass(frozen=True)
class FamilyResult:
    """The output path, model count and validation R2 of a trained model family."""

    path: str
    members: int
    r2: float | None


def _compute_once[T](compute: Callable[[], T]) -> Callable[[], T]:
    """Return a thread-safe getter that calls ``compute`` on first use and caches the result."""
    lock, cached_compute = Lock(), cache(compute)

    def get_value() -> T:
        with lock:
            return cached_compute()

    return get_value


class TrainingRun:
    """Holds the training data, output directory, metric log and settings of a training job."""

    def __init__(
        self,
        training: TrainingSet,
        output: str,
        job_log: JobLog,
        seed: int,
        effort: Effort,
    ) -> None:
        self.spark = training.rows.sparkSession
        self.training = training
        self.output = output
        self.log = job_log
        self.seed, self.effort = seed, effort
        self._basis = _compute_once(lambda: fit_basis(training.rows, effort))
        self._packed = _compute_once(lambda: training.packed(self.basis.kinds))
        self._checksum = _compute_once(lambda: checksum(training.rows))

    @property
    def basis(self) -> Basis:
        """The feature basis shared by the bagged and cross-validation models."""
        return self._basis()

    @property
    def packed(self) -> TrainingSet:
        """The training set reduced to the numeric inputs that the basis needs."""
        return self._packed()

    def once(self, stage: str, stage_fn: Callable[[], dict], *inputs: object) -> dict:
        """Run a stage and checkpoint its result, or return the result of an earlier completed run.

        A checkpoint is reused only if the training data, seed, effort and ``inputs`` all match.
        """
        cache_key = (
            self._checksum(),
            self.training.partitions,
            self.seed,
            self.effort,
            inputs,
        )
        digest = hashlib.sha256(repr(cache_key).encode()).hexdigest()[:16]
        checkpoint_dir = f"{self.output}/stages/{stage}/{digest}"
        if latest_version := editions.get_latest_version(self.spark, checkpoint_dir):
            log.info("Stage %s is already finished", stage)
            return files.read_json(self.spark, f"{latest_version}/outcome.json")
        with self.log.timed(f"Time/{stage}_s"):
            result = stage_fn()
        with editions.new_edition(self.spark, checkpoint_dir) as version_dir:
            files.write_json(self.spark, f"{version_dir}/outcome.json", result)
        return result


@contextmanager
def training_run(
    dataset: Dataset, output: str, seed: int = 42, effort: Effort = THOROUGH
) -> Iterator[TrainingRun]:
    """Start a run on the dataset's training rows that have a finite target, excluding test rows."""
    with open_metric_log(dataset.spark, output).job(dataset.name) as job_log:
        with job_log.timed("Time/total_s"):
            training = TrainingSet.of(dataset.train, seed, dataset.finite_targets)
            log.info("Training on %d rows of dataset %s", training.count, dataset.name)
            job_log.record_all(
                "Data/", {"rows": training.count, "partitions": training.partitions}
            )
            yield TrainingRun(training, output, job_log, seed, effort)
