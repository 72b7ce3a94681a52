"""Training data cached as blocks of bin indices and residuals, with histogram aggregation.

A histogram has one complex cell per feature bin. The real part holds the residual sum and the
imaginary part holds the row count, so a single scatter-add updates both.
"""

import gc
import math
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from foldcast.functions.arrays import rebatch, to_matrix
from foldcast.learners.training_set import FAN_IN, MAX_NUMBERS_PER_PASS
from foldcast.storage.scratch import get_checkpoint_dir

# A tree is an array of nodes. Rows with a bin index above ``border`` go to ``left + 1``, the rest
# to ``left``. A leaf's ``left`` points to itself, and its border is above every bin index.
NODE_DTYPE = np.dtype(
    [(name, np.int32) for name in ("depth", "feature", "border", "left")]
    + [(name, np.float64) for name in ("rows", "mean", "gain")]
)

# Binned values per block, sized to fit in a core's CPU cache.
BLOCK_CELLS = 600_000

# A fit over n * MIN_TASK_CELLS values uses about sqrt(n) tasks, each capped at MAX_TASK_CELLS.
MIN_TASK_CELLS = 1_500_000
MAX_TASK_CELLS = 32_000_000

# Number of top splits that are faster to evaluate on all rows than with per-row lookups.
_TOP_SPLITS = 31

# Joint histogram limits: max features, max cells per leaf, and max cells across all leaves.
_JOINT_FEATURES = 12
_JOINT_CELLS = 8192
_CACHED_CELLS = 16_384

_TREES_PER_CHECKPOINT = 64
_BLOCK_SCHEMA = (
    "part int, run int, bin_bytes int, bins binary, targets binary, held_out binary"
)


class Block(NamedTuple):
    """A batch of consecutive rows.

    ``bins`` has shape (features, rows). ``drawn`` masks the rows sampled for the next tree.
    """

    place: tuple[int, int]
    bins: np.ndarray
    residuals: np.ndarray
    held_out: np.ndarray
    drawn: np.ndarray


def get_num_tasks(num_cells: int) -> int:
    """Return the number of tasks for one pass over ``num_cells`` binned values."""
    return math.ceil(
        max(math.sqrt(num_cells / MIN_TASK_CELLS), num_cells / MAX_TASK_CELLS, 2)
    )


def _values(vector: Column) -> Column:
    """Convert a vector column to an array. Dense vectors are unwrapped to skip the conversion."""
    unwrapped = F.unwrap_udt(vector)
    dense_values = F.when(unwrapped["indices"].isNull(), unwrapped["values"])
    return dense_values.otherwise(vector_to_array(vector)).alias("values")


def find_borders(
    vectors_df: DataFrame, count: int, border_count: int, seed: int
) -> list[np.ndarray]:
    """Compute each feature's split thresholds from the same bounded sample that MLlib uses."""
    spark = vectors_df.sparkSession
    fraction = min(1.0, max((border_count + 1) ** 2, 10_000) / count)
    # Only the JVM sampler selects the same rows as MLlib for this seed.
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = vectors_df._jdf.javaRDD().sample(False, fraction, sample_seed)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, vectors_df._jdf.schema()),
        spark,
    )
    (arrays,) = sample_df.select(_values(sample_df[0])).toArrow().columns
    columns = to_matrix(arrays, len(arrays[0])).T
    return [
        _borders_from_sample(column, fraction * count, min(border_count, count - 1))
        for column in columns
    ]


def _borders_from_sample(
    sample: np.ndarray, size: float, max_borders: int
) -> np.ndarray:
    """Return midpoints that split a sample into equal-frequency bins.

    The sample is padded with zeros up to its expected ``size``.
    """
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    if (num_zeros := size - counts.sum()) > 1e-9:
        idx = np.searchsorted(values, 0)
        values = np.insert(values, idx, 0)
        counts = np.insert(counts.astype(float), idx, num_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) <= max_borders:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    selected = []
    target_count = stride = size / (max_borders + 1)
    for idx in range(len(midpoints)):
        if abs(cumulative_counts[idx] - target_count) < abs(
            cumulative_counts[idx + 1] - target_count
        ):
            selected.append(idx)
            target_count += stride
    return midpoints[selected]


class BinnedRows:
    """The cached blocks of one fit. Each tree uses a seeded ``fraction`` of the training rows.

    The input has ``count`` rows and three columns: feature vector, target and holdout flag. The
    input partitioning determines the blocks and their order, so sums are identical on any cluster.
    """

    def __init__(
        self,
        rows: DataFrame,
        count: int,
        borders: list[np.ndarray],
        fraction: float,
        seed: int,
    ) -> None:
        get_checkpoint_dir(rows.sparkSession)
        self.starts = np.cumsum(
            [0, *(len(feature_borders) + 1 for feature_borders in borders)]
        )
        self._tasks = get_num_tasks(count * len(borders))
        self._draw = partial(_draw, fraction, seed)
        self._steps: list[Broadcast] = []
        self._packed = (
            rows.select(_values(rows[0]), rows[1], rows[2])
            .mapInArrow(
                partial(_pack_blocks, borders, math.ceil(BLOCK_CELLS / len(borders))),
                _BLOCK_SCHEMA,
            )
            .repartitionById(self._tasks, (F.col("part") + F.col("run")) % self._tasks)
            .sortWithinPartitions("part", "run")
            .rdd
        )
        self._cached: list[RDD] = []
        self._keep(self._packed.map(_unpack_block))

    def root(self) -> tuple[np.ndarray, float]:
        """Return the histogram of all sampled rows and the mean squared error on holdout rows."""
        sums = self._add_up(
            partial(_compute_root_histogram, self.starts), self.starts[-1]
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return sums[:-1], sums[-1].real / max(sums[-1].imag, 1)

    def histograms(self, tree: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the histogram of the sampled rows in each of the given leaves."""
        partition_fn = partial(_compute_leaf_histograms, self.starts, tree, leaves)
        return self._add_up(partition_fn, len(leaves) * self.starts[-1])

    def subtract(self, tree: np.ndarray, rate: float) -> None:
        """Subtract a tree's weighted predictions from the residuals and resample for the next."""
        self._steps.append(self._packed.context.broadcast((tree, rate)))
        self._keep(self._cached[-1].map(partial(_update_residuals, self._steps[-1])))
        if len(self._steps) % _TREES_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()

    def close(self) -> None:
        """Release the cached blocks, broadcast variables and shuffle files on the executors."""
        for rdd in self._cached:
            rdd.unpersist()
        for broadcast in self._steps:
            broadcast.destroy()
        self._packed.cleanShuffleDependencies()

    def _keep(self, blocks: RDD) -> None:
        sampled_rdd = blocks.map(partial(self._draw, len(self._steps)))
        self._cached.append(sampled_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER))

    def _add_up(self, partition_fn: Callable, num_cells: int) -> np.ndarray:
        """Sum per-partition results, tree-reducing on executors until small enough to collect."""
        sums_rdd = self._cached[-1].mapPartitionsWithIndex(partition_fn)
        num_partitions = self._tasks
        while num_partitions > max(1, MAX_NUMBERS_PER_PASS // (2 * num_cells)):
            num_partitions = math.ceil(num_partitions / FAN_IN)
            sums_rdd = sums_rdd.groupBy(
                lambda kv: kv[0] // FAN_IN, num_partitions, int
            ).mapValues(_sum_in_order)
        return _sum_in_order(sums_rdd.collect())


def _sum_in_order(parts: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    return sum(sums for _, sums in sorted(parts, key=lambda kv: kv[0]))


def _pack_blocks(
    borders: list[np.ndarray], block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    bin_dtype = np.min_scalar_type(max(map(len, borders)))
    for batch_idx, batch in enumerate(rebatch(batches, block_rows)):
        columns = to_matrix(batch[0], len(borders)).T
        bins = np.array(list(map(np.searchsorted, borders, columns)), bin_dtype)
        arrays = bins, batch[1].to_numpy(), batch[2].to_numpy()
        header = [
            pa.array([value], pa.int32())
            for value in (partition_id, batch_idx, bin_dtype.itemsize)
        ]
        yield pa.record_batch(
            [*header, *(pa.array([array.tobytes()]) for array in arrays)],
            names=["part", "run", "bin_bytes", "bins", "targets", "held_out"],
        )


def _unpack_block(row: Row) -> Block:
    targets = np.frombuffer(row.targets)
    is_holdout = np.frombuffer(row.held_out, bool)
    bins = np.frombuffer(row.bins, f"u{row.bin_bytes}").reshape(-1, len(targets))
    return Block((row.part, row.run), bins, targets, is_holdout, ~is_holdout)


def _draw(fraction: float, seed: int, tree_number: int, block: Block) -> Block:
    if fraction == 1:
        return block
    rng = np.random.default_rng([seed % 2**64, tree_number, *block.place])
    return block._replace(
        drawn=(rng.random(len(block.drawn)) < fraction) & ~block.held_out
    )


def _update_residuals(step: Broadcast, block: Block) -> Block:
    tree, rate = step.value
    predictions = (rate * tree["mean"]).take(_assign_leaves(tree, block.bins))
    return block._replace(residuals=block.residuals - predictions)


def _assign_leaves(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf node ID for each row of a block."""
    num_rows = bins.shape[1]
    left = tree["left"].astype(np.intp)
    is_internal = left != np.arange(len(tree))
    is_top = left < 2 * _TOP_SPLITS
    node_ids = np.zeros(num_rows, np.uint8)
    for node_id in np.flatnonzero(is_internal & is_top).tolist():
        _, feature, border, left_child, *_ = tree.item(node_id)
        deltas = (bins[feature] > border).view(np.uint8)
        deltas += left_child - node_id
        deltas *= (node_ids == node_id).view(np.uint8)
        node_ids += deltas
    node_ids = node_ids.astype(np.intp)
    if (is_deep := is_internal & ~is_top).any():
        offsets = tree["feature"].astype(np.intp) * num_rows
        borders = tree["border"].copy()
        row_indices = np.arange(num_rows)
        for _ in range(tree["depth"][is_deep].min(), tree["depth"].max()):
            node_ids = left.take(node_ids) + (
                bins.take(offsets.take(node_ids) + row_indices) > borders.take(node_ids)
            )
    return node_ids


@cache
def _freeze_worker_gc() -> None:
    """Exclude a worker's loaded modules from the garbage collection that runs after each task.

    Traversing them takes about as long as aggregating a million rows.
    """
    gc.collect()
    gc.freeze()


class _HistogramBuilder:
    """Accumulates one task's histograms for a set of leaves.

    Features with few bins are bundled into a joint histogram, so one scatter-add per row updates
    all of them. Per-feature histograms are then recovered as its marginals.
    """

    def __init__(self, starts: np.ndarray, leaves: int) -> None:
        self._widths = np.diff(starts).tolist()
        self._bundles = _bundles(
            self._widths, min(_JOINT_CELLS, _CACHED_CELLS // leaves)
        )
        self._joint = [
            np.zeros([*(self._widths[feature] for feature in bundle), leaves], complex)
            for bundle in self._bundles
        ]

    def add(self, block: Block, rows: np.ndarray, leaves: np.ndarray | int) -> None:
        """Accumulate the given rows of a block. ``leaves`` holds each row's histogram index."""
        values = block.residuals.take(rows) + 1j
        for (first_feature, *other_features), sums in zip(self._bundles, self._joint):
            joint_bins = block.bins[first_feature].astype(np.min_scalar_type(sums.size))
            for feature in other_features:
                joint_bins *= self._widths[feature]
                joint_bins += block.bins[feature]
            flat_indices = joint_bins.take(rows) * sums.shape[-1] + leaves
            np.add.at(sums.ravel(), flat_indices.astype(np.intp), values)

    def by_leaf(self) -> np.ndarray:
        """Return the concatenated per-feature histograms for each leaf."""
        marginals = {}
        for bundle, sums in zip(self._bundles, self._joint):
            for feature in bundle:
                marginals[feature] = (
                    sums.reshape(len(sums), -1, sums.shape[-1]).sum(axis=1).T
                )
                sums = sums.sum(axis=0)
        return np.hstack([marginals[feature] for feature in sorted(marginals)])


def _bundles(bin_counts: list[int], max_cells: int) -> list[list[int]]:
    """Bundle features up to ``max_cells`` joint bins. An oversized feature gets its own bundle."""
    bundles: list[list[int]] = []
    for feature in sorted(
        range(len(bin_counts)), key=bin_counts.__getitem__, reverse=True
    ):
        for bundle in bundles:
            num_cells = math.prod(bin_counts[i] for i in (*bundle, feature))
            if num_cells <= max_cells and len(bundle) < _JOINT_FEATURES:
                bundle.append(feature)
                break
        else:
            bundles.append([feature])
    return bundles


def _compute_root_histogram(
    starts: np.ndarray, slot: int, blocks: Iterable[Block]
) -> list[tuple]:
    _freeze_worker_gc()
    builder = _HistogramBuilder(starts, 1)
    holdout_stats = 0j
    for block in blocks:
        builder.add(block, np.flatnonzero(block.drawn), 0)
        errors = block.residuals[block.held_out]
        holdout_stats += complex(np.square(errors).sum(), len(errors))
    return [(slot, np.append(builder.by_leaf(), holdout_stats))]


def _compute_leaf_histograms(
    starts: np.ndarray,
    tree: np.ndarray,
    leaves: np.ndarray,
    slot: int,
    blocks: Iterable[Block],
) -> list[tuple]:
    _freeze_worker_gc()
    builder = _HistogramBuilder(starts, len(leaves))
    leaf_index_by_node = np.full(
        len(tree), len(leaves), np.min_scalar_type(len(leaves))
    )
    leaf_index_by_node[leaves] = np.arange(len(leaves))
    for block in blocks:
        leaf_indices = leaf_index_by_node.take(_assign_leaves(tree, block.bins))
        row_indices = np.flatnonzero((leaf_indices < len(leaves)) & block.drawn)
        builder.add(block, row_indices, leaf_indices.take(row_indices))
    return [(slot, builder.by_leaf())]
