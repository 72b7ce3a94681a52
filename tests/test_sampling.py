"""Tests for holdout splits, cross-validation folds and bootstrap samples."""

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcast.operators.bootstrap import (
    BLOCK_ROWS,
    BootstrapSample,
    bootstrap,
    plan_samples,
)
from foldcast.operators.sampling import (
    RandomOrder,
    deal_folds,
    hold_out,
    random_sort_key,
)
from tests.support import query, to_sorted_tuples

GROUP_SIZES = {"one": 1, "few": 7, "thirty": 30, "many": 2013}


@pytest.fixture
def groups(table):
    names = [name for name, size in GROUP_SIZES.items() for _ in range(size)]
    return table(
        "row_id bigint, dataset string", [(7 * i, name) for i, name in enumerate(names)]
    )


@pytest.mark.parametrize("share", [0.1, 0.7, Fraction(1378, 13776)])
def test_hold_out_has_exact_size(groups, share):
    split_df = hold_out(groups, share, by=["dataset"], with_sizes=True)
    sizes_df = split_df.groupBy("dataset", "pool_rows", "validation_rows").agg(
        F.count_if("held_out")
    )
    holdout_sizes = {
        name: math.ceil(size * Fraction(str(share)))
        for name, size in GROUP_SIZES.items()
    }
    assert to_sorted_tuples(sizes_df) == sorted(
        (name, GROUP_SIZES[name] - n, n, n) for name, n in holdout_sizes.items()
    )


def test_remainder_rows_are_assigned_to_first_folds(groups):
    fold_sizes = Counter(
        to_sorted_tuples(deal_folds(groups, by=["dataset"]), "dataset", "cv_fold")
    )
    for name, size in GROUP_SIZES.items():
        expected = [size // 10 + (fold < size % 10) for fold in range(10)]
        assert [fold_sizes[name, fold] for fold in range(1, 11)] == expected


@pytest.mark.parametrize("split", [hold_out, deal_folds])
def test_splits_depend_only_on_seed_and_rows_in_group(groups, configure, split):
    in_largest_group = F.col("dataset") == "many"

    def collect_assignments(df, **options):
        split_df = split(df, **options).filter(in_largest_group)
        return to_sorted_tuples(split_df, "row_id", split_df.columns[-1])

    baseline = collect_assignments(groups, by=["dataset"])
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        collect_assignments(
            groups.filter(in_largest_group).orderBy(F.desc("row_id")).repartition(5)
        )
        == baseline
    )
    assert collect_assignments(groups, by=["dataset"], seed=1) != baseline


@pytest.mark.parametrize("partitions", [1, 7, 50])
def test_random_order_indexes_rows_by_sort_key_for_any_partition_count(
    groups, partitions
):
    indexed_df = (
        RandomOrder.of(groups, seed=5).arrange(partitions).select("row_index", "row_id")
    )
    sorted_rows = to_sorted_tuples(groups.select(random_sort_key(5), "row_id"))
    assert indexed_df.collect() == [
        (index, row_id) for index, (_, row_id) in enumerate(sorted_rows)
    ]


def test_random_order_balances_partitions_with_sparse_ids(spark):
    ids_df = spark.range(40_000).select(F.shiftleft("id", 40).alias("row_id"))
    partition_sizes_df = (
        RandomOrder.of(ids_df, seed=5)
        .arrange(8)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert [
        4_700 < row_count < 5_300 for _, row_count in partition_sizes_df.collect()
    ] == [True] * 8


def test_hold_out_samples_uniformly_across_id_range(spark):
    split_df = hold_out(spark.range(50_000).withColumnRenamed("id", "row_id"))
    bucket_counts_df = split_df.groupBy(F.floor(F.col("row_id") / 5_000)).agg(
        F.count_if("held_out")
    )
    assert all(420 < count < 580 for _, count in bucket_counts_df.collect())


def test_empty_input_returns_no_rows(groups):
    assert hold_out(groups.limit(0)).count() == deal_folds(groups.limit(0)).count() == 0
    assert bootstrap(groups.limit(0)).count() == 0


def test_invalid_arguments_raise_value_error(groups):
    for invalid_call in (lambda: hold_out(groups, 1.0), lambda: deal_folds(groups, 1)):
        with pytest.raises(ValueError):
            invalid_call()
    with pytest.raises(ValueError):
        plan_samples(100, replicates=0, fraction=0.8, seed=1)


@pytest.mark.parametrize(
    "population", [1, 5, BLOCK_ROWS, BLOCK_ROWS + 1, 5 * BLOCK_ROWS + 17]
)
def test_draw_counts_sum_to_sample_size_and_are_independent_of_batching(population):
    sample = BootstrapSample(seed=3, size=population * 4 // 5, population=population)
    draw_counts = sample.draws(np.arange(population))
    batch_indices = np.random.default_rng(0).permutation(population)[:100]
    assert draw_counts.sum() == sample.size
    assert sample.draws(batch_indices).tolist() == draw_counts[batch_indices].tolist()


def test_draw_counts_scale_to_trillion_row_population():
    sample = BootstrapSample(seed=3, size=8 * 10**11, population=10**12)
    assert sample.draws(np.arange(10**12 - 20_000, 10**12)).mean() == pytest.approx(
        0.8, abs=0.03
    )
    assert sample.draws(np.arange(0)).tolist() == []


def test_draw_counts_match_uniform_sampling_with_replacement():
    population = 2 * BLOCK_ROWS + 500
    indices = np.arange(population)
    draw_counts = np.array(
        [
            BootstrapSample(seed, population, population).draws(indices)
            for seed in range(600)
        ]
    )
    for mask in (indices < BLOCK_ROWS, indices >= 2 * BLOCK_ROWS, indices % 2 == 0):
        fraction = mask.mean()
        totals = draw_counts[:, mask].sum(axis=1)
        assert totals.mean() == pytest.approx(population * fraction, rel=0.01)
        assert totals.var() == pytest.approx(
            population * fraction * (1 - fraction), rel=0.2
        )
    assert (draw_counts == 0).mean() == pytest.approx(math.exp(-1), abs=0.005)


def test_bootstrap_is_independent_of_row_order_partitioning_and_batch_size(
    groups, configure
):
    baseline = to_sorted_tuples(bootstrap(groups, replicates=2))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    assert (
        to_sorted_tuples(
            bootstrap(groups.orderBy(F.desc("row_id")).repartition(3), replicates=2)
        )
        == baseline
    )
