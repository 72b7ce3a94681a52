"""Seeded, exact-size splits that are independent of input partitioning and row order.

A seeded hash of ``row_id`` defines a random order within each group. The hash is one-to-one on
IDs, so there are no ties. Splitting avoids a full sort: the hash values at the split boundaries
are located with a histogram, and each row's hash is compared against them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.schema import select_columns
from foldcast.operators.joins import join_lookup
from foldcast.operators.ordering import to_contiguous_index, cumulative_frame
from foldcast.session import get_shuffle_partitions

VALIDATION_FRACTION = Fraction(1, 10)

# The histogram has at least 2**6 buckets per shuffle partition.
_EXTRA_BUCKET_BITS = 6


def as_fraction(share: float | Fraction) -> Fraction:
    """Convert ``share`` to an exact fraction via its decimal string to avoid rounding errors."""
    return share if isinstance(share, Fraction) else Fraction(str(share))


def random_sort_key(seed: int, column: str = "row_id") -> Column:
    """Return a seeded hash that sorts rows in a deterministic random order."""
    return F.xxhash64(F.lit(seed).cast("bigint"), column)


def _bucket_bits(rows: DataFrame) -> int:
    return get_shuffle_partitions(rows.sparkSession).bit_length() + _EXTRA_BUCKET_BITS


def _bucket_id(seed: int, bits: int) -> Column:
    """Return a row's 0-based bucket among ``2**bits`` contiguous ranges of the random sort key."""
    return F.shiftright(random_sort_key(seed), 64 - bits) + 2 ** (bits - 1)


@dataclass(frozen=True)
class RandomOrder:
    """A DataFrame and a histogram of its seeded random sort keys.

    If ``partners`` is set, this represents the inner join of both DataFrames on ``row_id``.
    """

    rows: DataFrame
    seed: int
    bits: int
    histogram: np.ndarray
    partners: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        seed: int,
        bits: int | None = None,
        partners: DataFrame | None = None,
    ) -> Self:
        """Compute the histogram. By default, its size scales with the shuffle partition count."""
        bits = bits or _bucket_bits(rows)
        source_df = rows if partners is None else rows.join(partners, "row_id")
        buckets, counts = (
            source_df.groupBy(_bucket_id(seed, bits)).count().toArrow().columns
        )
        histogram = np.zeros(2**bits, np.int64)
        histogram[buckets.to_numpy()] = counts.to_numpy()
        return cls(rows, seed, bits, histogram, partners)

    @property
    def count(self) -> int:
        """The number of rows."""
        return int(self.histogram.sum())

    @property
    def columns(self) -> list[str]:
        """The columns of ``rows``, followed by the non-key columns of ``partners``."""
        partner_cols = (
            [] if self.partners is None else self.partners.drop("row_id").columns
        )
        return [*self.rows.columns, *partner_cols]

    def arrange(self, num_partitions: int) -> DataFrame:
        """Sort the rows into this order with a single shuffle and add a 0-based ``row_index``."""
        if num_partitions > len(self.histogram):
            refined_order = self.of(
                self.rows, self.seed, num_partitions.bit_length(), self.partners
            )
            return refined_order.arrange(num_partitions)
        bucket_to_partition = (
            np.arange(len(self.histogram)) * num_partitions >> self.bits
        )
        partition_sizes = (
            np.bincount(bucket_to_partition, self.histogram, num_partitions)
            .astype(np.int64)
            .tolist()
        )
        partition_id = F.shiftright(
            _bucket_id(self.seed, self.bits) * num_partitions, self.bits
        ).cast("int")
        return (
            select_columns(self._sorted(num_partitions, partition_id), self.columns)
            .withColumn("row_index", F.monotonically_increasing_id())
            .withColumn(
                "row_index", to_contiguous_index(F.col("row_index"), partition_sizes)
            )
        )

    def _sorted(self, num_partitions: int, partition_id: Column) -> DataFrame:
        """Repartition by ``partition_id``, then join ``partners`` and sort within partitions."""
        sort_key = random_sort_key(self.seed)
        # Spark may reshuffle a join of two single-partition inputs, so join first in that case.
        if self.partners is None or num_partitions == 1:
            rows = (
                self.rows
                if self.partners is None
                else self.rows.join(self.partners, "row_id")
            )
            return rows.repartitionById(
                num_partitions, partition_id
            ).sortWithinPartitions(sort_key)

        def copartition(df: DataFrame) -> DataFrame:
            partitioned_df = df.withColumn("_owner", partition_id).repartitionById(
                num_partitions, "_owner"
            )
            return partitioned_df.withColumn("_key", sort_key)

        # Lead with _key: Spark's fast prefix sort uses only the first column, and _owner is
        # constant within a partition.
        join_keys = ["_key", "_owner", "row_id"]
        joined_df = copartition(self.rows).join(
            copartition(self.partners).hint("merge"), join_keys
        )
        partition_check = F.assert_true(
            F.spark_partition_id() == F.col("_owner"), "The join moved its rows"
        )
        return joined_df.sortWithinPartitions(*join_keys).filter(
            partition_check.isNull()
        )


def _assign_splits(
    rows: DataFrame,
    by: Sequence[str],
    seed: int,
    cumulative_sizes: Callable[[Column], list[Column]],
) -> DataFrame:
    """Add the 0-based split index as ``_part`` and the group's row count as ``_group_rows``.

    ``cumulative_sizes(n)`` returns the cumulative sizes of all splits except the last, each
    between 1 and n.
    """
    sort_key = random_sort_key(seed)
    keys_df = rows.select(
        *by, sort_key.alias("key"), _bucket_id(seed, _bucket_bits(rows)).alias("bucket")
    )

    group_window = Window.partitionBy(*by)
    cumulative_count = F.sum("count").over(
        cumulative_frame(group_window.orderBy("bucket"))
    )
    histogram = (
        keys_df.groupBy(*by, "bucket")
        .count()
        .withColumns(
            {
                "_group_rows": F.sum("count").over(group_window),
                "start": cumulative_count - F.col("count"),
            }
        )
    )
    boundary_positions = [
        size - F.col("start") for size in cumulative_sizes(F.col("_group_rows"))
    ]
    boundary_buckets = histogram.withColumn(
        "places",
        F.filter(
            F.array(*boundary_positions),
            lambda position: position.between(1, F.col("count")),
        ),
    ).filter(F.size("places") > 0)

    bucket_window = Window.partitionBy(*by, "bucket").orderBy("key")
    thresholds = (
        join_lookup(keys_df, boundary_buckets, [*by, "bucket"], "inner")
        .withColumn("place", F.row_number().over(bucket_window))
        .filter(F.array_contains("places", F.col("place")))
        .groupBy(*by)
        .agg(
            F.max("_group_rows").alias("_group_rows"),
            F.collect_list("key").alias("_cuts"),
        )
    )
    split_index = sum(
        F.when(sort_key > F.get("_cuts", i), 1).otherwise(0)
        for i in range(len(boundary_positions))
    )
    return (
        join_lookup(rows, thresholds, by).withColumn("_part", split_index).drop("_cuts")
    )


def hold_out(
    rows: DataFrame,
    share: float | Fraction = VALIDATION_FRACTION,
    seed: int = 42,
    by: Sequence[str] = (),
    with_sizes: bool = False,
) -> DataFrame:
    """Flag exactly ``ceil(n * share)`` random rows of each group as ``held_out``.

    ``with_sizes`` adds the group's ``pool_rows`` and ``validation_rows`` counts.
    """
    share = as_fraction(share)
    if not 0 < share < 1:
        raise ValueError(f"The held-out share must lie between 0 and 1, not {share}")

    def holdout_size(row_count: Column) -> Column:
        dividend = row_count.cast("decimal(19,0)") * share.numerator + (
            share.denominator - 1
        )
        return F.call_function("div", dividend, F.lit(share.denominator))

    split_df = _assign_splits(
        rows, by, seed, lambda row_count: [holdout_size(row_count)]
    )
    split_df = split_df.withColumn("held_out", F.col("_part") == 0)
    if with_sizes:
        row_count = F.col("_group_rows")
        size_cols = {
            "pool_rows": row_count - holdout_size(row_count),
            "validation_rows": holdout_size(row_count),
        }
        split_df = split_df.withColumns(size_cols)
    return split_df.drop("_part", "_group_rows")


def deal_folds(
    rows: DataFrame,
    folds: int = 10,
    seed: int = 42,
    by: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Randomly assign each group's rows to a ``cv_fold`` from 1 to ``folds``.

    The first ``n mod folds`` folds get one extra row. If given, ``total`` names an extra column
    for the group's row count n.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")

    def cumulative_sizes(row_count: Column) -> list[Column]:
        base_size = F.call_function("div", row_count, F.lit(folds))
        return [
            base_size * fold + F.least(row_count % folds, F.lit(fold))
            for fold in range(1, folds)
        ]

    folds_df = (
        _assign_splits(rows, by, seed, cumulative_sizes)
        .withColumn("cv_fold", F.col("_part") + 1)
        .drop("_part")
    )
    return (
        folds_df.withColumnRenamed("_group_rows", total)
        if total
        else folds_df.drop("_group_rows")
    )
