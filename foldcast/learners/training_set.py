"""Labelled training data, partitioned and checkpointed for iterative learners."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.schema import FeatureKind
from foldcast.learners.basis import model_inputs
from foldcast.operators.bootstrap import BLOCK_ROWS
from foldcast.operators.sampling import RandomOrder
from foldcast.storage.scratch import materialize

# A table of n * MIN cells gets about sqrt(n) partitions, each capped at MAX cells.
MIN_PARTITION_CELLS = 200_000
MAX_PARTITION_CELLS = 32_000_000

# Maximum rows per partition when partitions are merged for concurrent fits.
MAX_COARSE_ROWS = 250_000

# Maximum number of values summed in one pass, and the fan-in of the tree aggregation.
MAX_NUMBERS_PER_PASS = 4_000_000
FAN_IN = 8

# Maps the Arrow batches of one partition to one vector of sums per model.
PartialSums = Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]]

_SUMS_SCHEMA = "model int, slot int, sums binary"


@dataclass(frozen=True)
class TrainingSet:
    """``count`` checkpointed rows with a finite ``target``, randomly ordered by ``row_index``.

    Ordering and partitioning depend only on the seed and the data, so training is reproducible
    across input layouts and clusters. The ordering also makes every partition a random sample, and
    allows exact-size random splits to be computed directly from ``row_index``.
    """

    rows: DataFrame
    count: int
    partitions: int
    packed_features: tuple[str, ...] | None = None

    @classmethod
    def of(
        cls, df: DataFrame, seed: int = 42, targets_df: DataFrame | None = None
    ) -> Self:
        """Build a training set from rows with ``row_id``, features and a finite ``target``.

        Targets can be passed separately as ``targets_df``, which avoids shuffling the features for
        a join. Rows without a matching target are then dropped.
        """
        order = RandomOrder.of(df, seed, partners=targets_df)
        if not order.count:
            raise ValueError("There are no train rows with a target")
        num_cells = order.count * len(order.columns)
        target_partitions = max(
            math.sqrt(num_cells / MIN_PARTITION_CELLS), num_cells / MAX_PARTITION_CELLS
        )
        # A power of two gives the same partition boundaries for any histogram of the random order.
        num_partitions = (
            1
            << (
                math.ceil(min(target_partitions, order.count / BLOCK_ROWS)) - 1
            ).bit_length()
        )
        return cls(
            materialize(order.arrange(num_partitions)), order.count, num_partitions
        )

    @property
    def keys(self) -> list[str]:
        """The non-feature columns that learners need."""
        candidate_cols = ("row_index", "fold", "cv_fold", "target")
        return [name for name in candidate_cols if name in self.rows.columns]

    @property
    def lanes(self) -> int:
        """The number of concurrent passes needed to saturate all cores."""
        return math.ceil(
            self.rows.sparkSession.sparkContext.defaultParallelism / self.partitions
        )

    def packed(self, kinds: Mapping[str, FeatureKind]) -> Self:
        """Materialize the features as a numeric array so later passes avoid reading strings."""
        packed_df = materialize(
            self.rows.select(*self.keys, model_inputs(self.rows, kinds))
        )
        return replace(self, rows=packed_df, packed_features=tuple(kinds))

    def inputs(self, kinds: Mapping[str, FeatureKind]) -> Column:
        """Return the given features as the ``inputs`` array column."""
        is_packed = tuple(kinds) == self.packed_features
        return F.col("inputs") if is_packed else model_inputs(self.rows, kinds)

    def restore_order(self, df: DataFrame) -> DataFrame:
        """Restore this set's partitioning and row order after a join has shuffled the rows."""
        partition_id = F.floor(F.col("row_index") / self.count * self.partitions).cast(
            "int"
        )
        return df.repartitionById(self.partitions, partition_id).sortWithinPartitions(
            "row_index"
        )

    def coarser(self, factor: int) -> Self:
        """Repartition into up to ``factor`` times fewer partitions, for concurrent fits."""
        num_cells = self.count * len(self.rows.columns)
        min_partitions = math.ceil(
            max(num_cells / MAX_PARTITION_CELLS, self.count / MAX_COARSE_ROWS)
        )
        coarsened = replace(
            self, partitions=max(min_partitions, math.ceil(self.partitions / factor))
        )
        if coarsened.partitions >= self.partitions:
            return self
        return replace(coarsened, rows=coarsened.restore_order(self.rows))

    def coalesced(self, factor: int) -> Self:
        """Coalesce into ``factor`` times fewer partitions, for order-independent sums."""
        num_partitions = math.ceil(self.partitions / factor)
        return replace(
            self, rows=self.rows.coalesce(num_partitions), partitions=num_partitions
        )

    def dealt(self, num_folds: int) -> Self:
        """Assign ``cv_fold`` round-robin; the first ``count % num_folds`` folds get an extra row."""
        if not 2 <= num_folds <= self.count:
            raise ValueError(
                f"{self.count} rows cannot be dealt into {num_folds} folds"
            )
        cv_fold = (F.col("row_index") % num_folds + 1).cast("int")
        return replace(self, rows=self.rows.withColumn("cv_fold", cv_fold))

    def hold_out(self, stride: int = 10) -> tuple[Self, DataFrame]:
        """Split into a reindexed training set and ``ceil(count / stride)`` holdout rows."""
        row_index = F.col("row_index")
        preceding_holdouts = F.call_function("div", row_index, F.lit(stride)) + 1
        train_df = self.rows.filter(row_index % stride > 0).withColumn(
            "row_index", row_index - preceding_holdouts
        )
        holdout_df = self.rows.filter(row_index % stride == 0)
        return (
            replace(self, rows=train_df, count=self.count * (stride - 1) // stride),
            holdout_df,
        )

    def add_up(
        self,
        columns: Sequence[Column | str],
        partial_sums_fn: PartialSums,
        values_per_partition: int = 1,
    ) -> list[np.ndarray]:
        """Compute partial sums for several models in one pass and aggregate them across partitions.

        Partial sums are tree-aggregated on the executors, ``FAN_IN`` at a time and in a fixed
        order, so the result is deterministic and the collected size does not grow with the data.
        If ``values_per_partition`` is large, only the final totals are collected to the driver.
        """

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for model_index, sums in enumerate(partial_sums_fn(batches)):
                yield _sums_to_batch(model_index, partition_id, sums)

        partials_df = self.rows.select(*columns).mapInArrow(sum_partition, _SUMS_SCHEMA)
        num_slots = self.partitions
        while num_slots > min(
            FAN_IN, max(1, MAX_NUMBERS_PER_PASS // values_per_partition)
        ):
            keyed_df = partials_df.withColumn(
                "merged", (F.col("slot") / FAN_IN).cast("int")
            )
            partials_df = keyed_df.groupBy("model", "merged").applyInArrow(
                _merge_partial_sums, _SUMS_SCHEMA
            )
            num_slots = math.ceil(num_slots / FAN_IN)
        totals = _sum_by_model(partials_df.toArrow())
        return [totals[model_index] for model_index in range(len(totals))]


def split_into_passes[T](
    models: Sequence[T], values_per_model: int
) -> Iterator[tuple[T, ...]]:
    """Batch models into as few passes as ``MAX_NUMBERS_PER_PASS`` allows."""
    return batched(models, max(1, MAX_NUMBERS_PER_PASS // values_per_model))


def _sums_to_batch(model_index: int, slot: int, sums: np.ndarray) -> pa.RecordBatch:
    serialized = np.asarray(sums, np.float64).tobytes()
    columns = [
        pa.array([model_index], pa.int32()),
        pa.array([slot], pa.int32()),
        pa.array([serialized]),
    ]
    return pa.record_batch(columns, names=["model", "slot", "sums"])


def _sum_by_model(parts: pa.Table) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    model_indices = parts["model"].to_pylist()
    for row in np.argsort(parts["slot"].to_numpy(), kind="stable"):
        sums = np.frombuffer(parts["sums"][row].as_buffer())
        totals[model_indices[row]] = totals.get(model_indices[row], 0.0) + sums
    return totals


def _merge_partial_sums(key: tuple, parts: pa.Table) -> pa.Table:
    model_index, slot = (scalar.as_py() for scalar in key)
    return pa.Table.from_batches(
        [_sums_to_batch(model_index, slot, _sum_by_model(parts)[model_index])]
    )
