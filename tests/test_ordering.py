"""Tests for row indexing, ranking, null filling, quantiles and joins against pandas and NumPy."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foldcast.operators.joins import join_lookup
from foldcast.operators.ordering import (
    forward_backward_fill,
    add_row_index,
    rank_rows,
    sort_with_row_index,
)
from foldcast.operators.quantiles import (
    exact_quantiles,
    quantile,
    quantile_after_median_fill,
)
from tests.support import INF, to_sorted_pandas, to_sorted_tuples


def generate_sparse_ids(count):
    """Generate unique IDs, both clustered and widely spaced, to span many blocks and ranges."""
    rng = random.Random(0)
    ids = {
        rng.randrange(-50, 50) << rng.choice([0, 9, 15, 33, 40, 56])
        for _ in range(count)
    }
    return rng.sample([*ids, -(2**63), 2**63 - 1], len(ids) + 2)


def test_row_index_is_sequential_within_groups_across_sections(table, at_either_size):
    df = table(
        "row_id bigint, owner string, fold string",
        [
            (row_id, "aab"[row_id % 3], str(row_id % 11))
            for row_id in generate_sparse_ids(900)
        ],
    )
    actual = to_sorted_pandas(
        add_row_index(df, ["owner"], section=F.col("fold")), "owner", "fold", "row_id"
    )
    assert list(actual) == [*df.columns, "row_index"]
    assert actual["row_index"].tolist() == actual.groupby("owner").cumcount().tolist()


def test_add_row_index_distributes_large_group_across_partitions(spark, as_if_large):
    indexed_df = add_row_index(
        spark.range(600_000).select((F.col("id") * 3).alias("row_id"))
    )
    partition_stats_df = indexed_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"),
        F.bool_and(F.col("row_index") * 3 == F.col("row_id")).alias("ok"),
    )
    assert all(
        stats.ok and stats.rows < 150_000 for stats in partition_stats_df.collect()
    )


def test_add_row_index_handles_hashed_ids_in_separate_blocks(spark, as_if_large):
    actual = to_sorted_pandas(
        add_row_index(spark.range(20_000).selectExpr("xxhash64(id) AS row_id")),
        "row_id",
    )
    assert actual["row_index"].tolist() == list(range(20_000))


@pytest.mark.parametrize("count", [0, 1, 3, 400])
def test_sort_with_row_index_preserves_sort_order(table, at_either_size, count):
    keys = [(str(row_id % 11), row_id) for row_id in generate_sparse_ids(900)[:count]]
    indexed_df = sort_with_row_index(
        table("fold string, row_id bigint", keys), ["fold", "row_id"]
    )
    assert indexed_df.collect() == [
        (*key, index) for index, key in enumerate(sorted(keys))
    ]


def test_nulls_are_filled_across_blocks_but_not_across_splits(table, at_either_size):
    rng = random.Random(1)
    df = table(
        "row_id bigint, fold string, split string, dense double, rare double, never int",
        [
            (row_id, "1", rng.choice(["train", "test"]))
            + tuple(
                rng.random() if rng.random() < density else None
                for density in (0.6, 0.02)
            )
            + (None,)
            for row_id in generate_sparse_ids(900)
        ],
    )
    features = ["dense", "rare", "never"]
    expected = to_sorted_pandas(df, "row_id")
    for direction in ("ffill", "bfill"):
        expected[features] = expected.groupby("split")[features].transform(direction)
    actual = to_sorted_pandas(forward_backward_fill(df, features), "row_id")
    pd.testing.assert_frame_equal(actual, expected.fillna(0), check_dtype=False)


def test_strings_are_ranked_by_code_point_across_partitions(table, at_either_size):
    texts = [*map(str, range(300)), "", "Z", "a", "￮", "\U0001f697"]
    df = table("owner int, text string", [(1, text) for text in texts] + [(2, "only")])
    ranked_df = rank_rows(df, ["owner"], ["text"], "place", total="size")
    expected = [(1, rank, text, len(texts)) for rank, text in enumerate(sorted(texts))]
    assert to_sorted_tuples(ranked_df, "owner", "place", "text", "size") == [
        *expected,
        (2, 0, "only", 1),
    ]


def test_quantiles_are_exact_before_and_after_median_imputation(table, at_either_size):
    rng = np.random.default_rng(2)
    sizes = [
        (1, 0),
        (1, 4),
        (2, 1),
        (2, 300),
        (7, 3),
        (8, 700),
        (400, 0),
        (501, 40),
        (0, 3),
    ]
    groups = {
        group: rng.normal(size=size).round(1) for group, (size, _) in enumerate(sizes)
    }
    rows = [
        (group, float(value)) for group, values in groups.items() for value in values
    ]
    rows += [
        (group, None)
        for group, (_, null_count) in enumerate(sizes)
        for _ in range(null_count)
    ]
    grouped = table("owner int, value double", rows).groupBy("owner", "value")
    probabilities = [0.0, 0.01, 0.4, 0.5, 0.99, 1.0]
    ranks = {
        f"{quantile_fn.__name__}{i}": quantile_fn(probability)
        for quantile_fn in (quantile, quantile_after_median_fill)
        for i, probability in enumerate(probabilities)
    }
    actual = to_sorted_tuples(
        exact_quantiles(grouped.agg(F.count("*").alias("row_count")), ["owner"], ranks)
    )

    assert [group for group, *_ in actual] == list(range(len(sizes) - 1))
    for group, count, *quantiles in actual:
        values = groups[group]
        imputed = np.append(values, [np.median(values)] * sizes[group][1])
        assert count == len(values)
        expected = [
            *np.quantile(values, probabilities),
            *np.quantile(imputed, probabilities),
        ]
        assert quantiles == pytest.approx(expected)


def test_quantiles_handle_infinite_values(table, at_either_size):
    counts_df = table(
        "value double, row_count bigint", [(-INF, 1), (1.0, 1), (2.0, 1), (INF, 2)]
    )
    ranks = {"low": quantile(0.1), "middle": quantile(0.5), "high": quantile(0.9)}
    assert to_sorted_tuples(exact_quantiles(counts_df, [], ranks)) == [
        (5, -INF, 2.0, INF)
    ]


def test_non_broadcast_join_distributes_skewed_key_across_partitions(
    spark, as_if_large
):
    skewed_key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = spark.range(40_000).select(
        F.col("id").alias("row_id"), skewed_key.alias("key")
    )
    lookup_df = spark.range(20_000).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("found")
    )
    joined_df = join_lookup(df, lookup_df, ["key"])

    expected = F.when(F.col("key") < 20_000, F.col("key") + 1)
    assert (
        joined_df.where(F.col("found").eqNullSafe(expected)).count()
        == joined_df.count()
        == 40_000
    )
    partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(size for _, size in partition_sizes) < 20_000


@pytest.mark.parametrize(("length", "broadcast"), [(10, True), (5_000, False)])
def test_broadcast_threshold_accounts_for_string_size(
    table, configure, capsys, length, broadcast
):
    configure("spark.foldcast.broadcastBytes", 1_000)
    lookup_df = table("key int, text string", [(1, "x" * length)])
    join_lookup(table("key int", [(1,), (2,)]), lookup_df, ["key"]).explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == broadcast
