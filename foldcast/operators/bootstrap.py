"""Exact-size bootstrap sampling without shuffling the draws.

A sample is represented by a draw count per row. Rows are indexed and grouped into blocks, and the
draws are split recursively between the two halves of the block range using a seeded binomial.
Each task can reproduce the splits for its own blocks independently, and the combined counts have
exactly the distribution of independent uniform draws with replacement.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.arrays import to_list_array
from foldcast.operators.sampling import RandomOrder, as_fraction
from foldcast.session import get_shuffle_partitions

BLOCK_ROWS = 2048


@dataclass(frozen=True)
class BootstrapSample:
    """A seeded sample of ``size`` draws with replacement from rows 0 to ``population - 1``."""

    seed: int
    size: int
    population: int

    def draws(self, row_index: np.ndarray) -> np.ndarray:
        """Return the draw count of each given row. This is fastest for contiguous indices."""
        if len(row_index) and (np.diff(row_index) == 1).all():
            first_block, offset = divmod(row_index[0], BLOCK_ROWS)
            counts = self._counts(range(first_block, row_index[-1] // BLOCK_ROWS + 1))
            return counts.ravel()[offset : offset + len(row_index)]
        blocks, offsets = np.divmod(row_index, BLOCK_ROWS)
        target_blocks = np.unique(blocks)
        return self._counts(target_blocks.tolist())[
            np.searchsorted(target_blocks, blocks), offsets
        ]

    def _counts(self, target_blocks: Sequence[int]) -> np.ndarray:
        """Return a matrix of draw counts, one row per block. ``target_blocks`` must be sorted."""
        counts = np.zeros((len(target_blocks), BLOCK_ROWS), np.int32)
        rng = np.random.default_rng(0)
        all_blocks = range(-(-self.population // BLOCK_ROWS))
        for row, block_counts in zip(
            counts, self._share(self.size, all_blocks, target_blocks, rng)
        ):
            row[: len(block_counts)] = block_counts
        return counts

    def _share(
        self,
        num_draws: int,
        blocks: range,
        target_blocks: Sequence[int],
        rng: np.random.Generator,
    ) -> Iterator[np.ndarray]:
        """Recursively split ``num_draws`` across ``blocks``, yielding each target's counts."""
        if not (target_blocks := [block for block in target_blocks if block in blocks]):
            return
        rng.bit_generator.state = _get_rng_state(self.seed, blocks.start, blocks.stop)
        num_rows = (
            min(blocks.stop * BLOCK_ROWS, self.population) - blocks.start * BLOCK_ROWS
        )
        if len(blocks) == 1:
            yield np.bincount(rng.integers(num_rows, size=num_draws))
            return
        mid = len(blocks) // 2
        left_draws = rng.binomial(num_draws, mid * BLOCK_ROWS / num_rows)
        yield from self._share(left_draws, blocks[:mid], target_blocks, rng)
        yield from self._share(num_draws - left_draws, blocks[mid:], target_blocks, rng)


@lru_cache(maxsize=8192)
def _get_rng_state(seed: int, start: int, stop: int) -> dict:
    """Return the RNG state for a block range. Cached: seeding is slow and searches reuse seeds."""
    return np.random.PCG64([seed % 2**64, start, stop]).state


def plan_samples(
    population_size: int, replicates: int, fraction: float, seed: int
) -> list[BootstrapSample]:
    """Return one sample of ``floor(population_size * fraction)`` draws per replicate.

    Replicates are numbered from 1 and seeded with ``seed + replicate``.
    """
    if replicates < 1 or fraction <= 0:
        raise ValueError(
            "A bootstrap needs at least one replicate and a positive fraction"
        )
    sample_size = math.floor(population_size * as_fraction(fraction))
    return [
        BootstrapSample(seed + replicate, sample_size, population_size)
        for replicate in range(1, replicates + 1)
    ]


def draw_counts(samples: Sequence[BootstrapSample]) -> Column:
    """Return an array column with each sample's draw count for the row's ``row_index``."""

    @F.arrow_udf("array<int>")
    def draws(row_index: pa.Array) -> pa.Array:
        indices = row_index.to_numpy()
        return to_list_array(
            np.column_stack([sample.draws(indices) for sample in samples])
        )

    return draws("row_index")


def bootstrap(
    df: DataFrame, replicates: int = 30, fraction: float = 0.8, seed: int = 42
) -> DataFrame:
    """Return the ``draws`` count and ``out_of_bag`` flag for each ``replicate`` and ``row_id``."""
    order = RandomOrder.of(df.select("row_id"), seed)
    samples = plan_samples(order.count, replicates, fraction, seed)
    return (
        order.arrange(get_shuffle_partitions(df.sparkSession))
        .select("row_id", F.posexplode(draw_counts(samples)).alias("place", "draws"))
        .select(
            (F.col("place") + 1).alias("replicate"),
            "row_id",
            F.lit(samples[0].size).cast("bigint").alias("sample_size"),
            "draws",
            (F.col("draws") == 0).alias("out_of_bag"),
        )
    )
