"""Tests for the positive-unlabelled (PU) toxicity classifier. The toxic words are synthetic."""

from random import Random

import numpy as np
import pytest

from foldcast.llm.toxicity import (
    SparseFeatureMatrix,
    Training,
    minimize_pu_risk,
    train_from_labels,
    train_toxicity,
)
from tests.llm.texts import DOCS_SCHEMA, generate_random_words
from tests.support import to_sorted_pandas, to_sorted_tuples


def text(rng, is_toxic, n_words=80):
    toxic_words = (
        [f"grumk{suffix}" for suffix in generate_random_words(rng, 3)]
        if is_toxic
        else []
    )
    return " ".join(
        rng.sample(
            generate_random_words(rng, n_words) + toxic_words,
            n_words + len(toxic_words),
        )
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus in which every tenth document is toxic."""
    rng = Random(1)
    return spark.createDataFrame(
        [(doc_id, text(rng, doc_id % 10 == 0)) for doc_id in range(1500)], DOCS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(corpus):
    positive_df = corpus.where("doc_id % 10 = 0 AND doc_id < 400")
    unlabelled_df = corpus.where("doc_id < 1200")
    config = Training(max_examples=900)
    return train_toxicity(positive_df, unlabelled_df, prior=0.1, training=config)


def test_detects_toxicity_in_unlabelled_and_unseen_documents(corpus, model):
    scored_pdf = to_sorted_pandas(model.score(corpus), "doc_id")
    is_toxic = scored_pdf["doc_id"] % 10 == 0
    is_flagged = scored_pdf["score"] >= 0.5
    assert is_flagged[is_toxic].mean() > 0.97 and is_flagged[~is_toxic].mean() < 0.003


def test_negative_class_risk_stays_near_zero_when_model_can_overfit():
    positive = SparseFeatureMatrix(np.arange(20), np.arange(20), np.ones(20), 20)
    unlabelled = SparseFeatureMatrix(
        np.arange(100), np.arange(20, 120), np.ones(100), 100
    )
    weights = minimize_pu_risk(positive, unlabelled, 120, prior=0.4, penalty=0)
    positive_probs, unlabelled_probs = (
        1 / (1 + np.exp(-matrix.margins(weights))) for matrix in (positive, unlabelled)
    )
    assert unlabelled_probs.mean() - 0.4 * positive_probs.mean() > -0.02


def test_scores_edge_case_rows_and_drops_only_toxic_rows(table, model):
    rng = Random(2)
    long_text = text(rng, False, 200_000)
    toxic_text = (
        f"{long_text} {' '.join(text(rng, True, 0) for _ in range(500)).upper()}"
    )
    clean_rows = [(1, "", "a"), (1, "", "a"), (2, long_text, "b"), (None, None, None)]
    docs_df = table(f"{DOCS_SCHEMA}, score string", [*clean_rows, (3, toxic_text, "c")])
    assert to_sorted_tuples(model.drop_toxic(docs_df)) == clean_rows
    assert all(0 <= row.score <= 1 for row in model.score(docs_df).collect())
    assert model.drop_toxic(docs_df.limit(0)).collect() == []


def test_drops_no_rows_without_positive_labels(table, corpus):
    labels_df = table(
        "doc_id bigint, toxic int", [(1, 0), (1, 0), (10, None), (None, 1)]
    )
    assert train_from_labels(corpus, labels_df).drop_toxic(corpus).count() == 1500
