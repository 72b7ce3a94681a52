"""Tests for temperature sampling weights and for mixing sources within their token budgets."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldcast.llm.mixing import MixTarget, mix_sources, temperature_weights
from tests.llm.texts import DOCS_SCHEMA
from tests.support import to_sorted_pandas, get_physical_plan, to_sorted_tuples

TOKEN_COUNTS = np.array([10**6, 10**7, 5 * 10**7, 10**9])


@pytest.fixture
def weigh(table):
    sources = table(
        "tokens bigint", [(count,) for count in [0, *TOKEN_COUNTS.tolist()]]
    )
    return lambda **kwargs: to_sorted_pandas(
        temperature_weights(sources, MixTarget(**kwargs)), "tokens"
    )


def test_exponent_meets_target_entropy(weigh):
    result = weigh(entropy=0.6, max_repeats=1000)
    raw_weights = TOKEN_COUNTS ** result["exponent"][0]
    np.testing.assert_allclose(result["weight"], raw_weights / raw_weights.sum())
    assert (
        0.6
        <= -(result["weight"] * np.log(result["weight"])).sum() / np.log(4)
        < 0.600001
    )


def test_max_repeats_takes_precedence_over_entropy(weigh):
    assert (
        2.9999
        < (weigh(entropy=None, max_repeats=3)["budget"] / TOKEN_COUNTS).max()
        <= 3
    )


def test_entropy_extremes_and_infeasible_budget(weigh):
    assert weigh(entropy=0.1)["budget"].tolist() == TOKEN_COUNTS.tolist()
    np.testing.assert_allclose(weigh(entropy=1, budget=1000)["weight"], 0.25, rtol=1e-5)
    with pytest.raises(ValueError, match="cannot fill"):
        weigh(budget=10**10)


def test_mix_fills_each_budget_with_full_epochs_and_one_partial_epoch(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 2500 THEN 'hot' WHEN id < 2900 THEN 'small' END AS source",
        "pmod(hash(id), 40) AS cost",
    )
    target = MixTarget(entropy=0.9, max_repeats=8)
    cost = F.col("cost")
    sources = docs.groupBy("source").agg(F.sum(cost).alias("tokens"))
    budgets = dict(
        to_sorted_tuples(
            temperature_weights(sources, target).fillna("none"), "source", "budget"
        )
    )
    mixed_df = mix_sources(docs, target, cost)
    rows = to_sorted_pandas(mixed_df.fillna("none"), "doc_id", "epoch")
    for source, source_rows in rows.groupby("source"):
        assert budgets[source] - 40 < source_rows["cost"].sum() <= budgets[source]
        epochs_by_doc = source_rows.groupby("doc_id")["epoch"].agg(list)
        assert all(epochs == list(range(len(epochs))) for epochs in epochs_by_doc)
        assert (
            np.ptp(epochs_by_doc.map(len)) <= 1
            and source_rows["mix_order"].between(0, 1).all()
        )
        assert source_rows["mix_order"].median() == pytest.approx(0.5, abs=0.2)
    assert rows["epoch"].max() > 1 and "Python" not in get_physical_plan(mixed_df)
    repartitioned_df = mix_sources(docs.repartition(3), target, cost)
    assert to_sorted_tuples(repartitioned_df, "doc_id", "epoch") == list(
        zip(rows["doc_id"], rows["epoch"])
    )


def test_balanced_sources_keep_null_and_duplicate_rows_once(table):
    rows = [
        *[(1, "a b", "x")] * 2,
        (2, None, "x"),
        (None, " c\n" * 4, None),
        (3, "", "y"),
    ]
    docs = table(f"{DOCS_SCHEMA}, source string", rows).selectExpr(
        "*", "'old' AS epoch", "7 AS tokens"
    )
    assert to_sorted_tuples(
        mix_sources(docs), "doc_id", "tokens", "epoch", "weight"
    ) == [(doc_id, 7, 0, 0.5) for doc_id in (1, 1, 2, None)]
    assert mix_sources(docs.limit(0)).collect() == []


def test_document_exceeding_budget_is_dropped(table):
    rows = [(1, "word " * 300_000, "long"), (2, "word " * 100_000, "short")]
    mixed_df = mix_sources(
        table(f"{DOCS_SCHEMA}, source string", rows), MixTarget(entropy=1)
    )
    assert to_sorted_tuples(mixed_df, "doc_id", "epoch") == [(2, 0), (2, 1)]
