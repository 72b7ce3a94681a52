"""Tests for PII detection: regex patterns, the CRF, network gradients and the trained tagger.

All addresses and numbers here are synthetic.
"""

import re
from dataclasses import replace
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm import crf
from foldcast.llm.pii import find_pii, redact_pii, train_from_spans
from foldcast.llm.pii_examples import generate_examples
from foldcast.llm.pii_patterns import PII_KINDS, find_pattern_spans
from foldcast.llm.tagger import (
    Weights,
    compute_emissions,
    fit_tagger,
    init_weights,
    likelihood_gradients,
)
from tests.llm.texts import DOCS_SCHEMA, find_pii_reference, generate_random_words
from tests.support import to_sorted_tuples

TEXT_FRAGMENTS = [
    "a",
    "é",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    "0",
    "7",
    "255",
    "256",
    "1.2",
    "4242",
    "b.c",
]


@pytest.fixture(scope="module")
def tagger():
    examples = generate_examples(
        [" ".join(generate_random_words(Random(1), 5000))], 12_000
    )
    return fit_tagger(examples, PII_KINDS, steps=900)


def path_score(emissions, transitions, path):
    transition_score = sum(
        transitions[tag_pair] for tag_pair in pairwise((0, *path, 0))
    )
    return transition_score + emissions[np.arange(len(path)), path].sum()


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, database=None, max_examples=500)
def test_linear_time_patterns_match_reference(text):
    assert sorted(find_pattern_spans(text)) == sorted(find_pii_reference(text))


def test_patterns_handle_very_long_character_runs():
    text = f"{'7' * 300_000} {'a' * 300_000} {'0' * 5000}1.2.3.4 4242-4242-4242-4242"
    assert [span.kind for span in find_pattern_spans(text)] == ["ip"]


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    tags = crf.viterbi_decode(emissions, np.array([0, 1, 7]), transitions)
    for start, end in pairwise([0, 1, 7, 12]):
        paths = map(list, product(range(3), repeat=end - start))
        best_path = max(
            paths, key=lambda path: path_score(emissions[start:end], transitions, path)
        )
        assert tags[start:end].tolist() == best_path


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_assigns_outside_tag_to_non_candidate_positions(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(3000, 3))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += np.where(rng.random(3000) < 0.01, -9, 11)
    is_candidate = crf.find_candidate_positions(
        emissions.reshape(30, 100, 3).transpose(1, 2, 0), transitions
    ).ravel()
    tags = crf.viterbi_decode(emissions, np.array([0]), transitions)
    assert tags.any() and not tags[~is_candidate].any() and is_candidate.mean() < 0.5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_weights = init_weights(3, width=2, hidden=2, random=rng)
    weights = Weights(
        *(param + rng.normal(0, 0.2, param.shape) for param in initial_weights)
    )
    codes = rng.integers(3, size=(4, 1))
    tags = rng.integers(3, size=(4, 1))

    def compute_loss():
        potentials = compute_emissions(weights, codes)[:, :, 0], weights.transitions
        path_scores = [
            path_score(*potentials, list(path)) for path in product(range(3), repeat=4)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(*potentials, tags[:, 0])

    for param, gradient in zip(
        weights, likelihood_gradients(weights, codes, tags, handicap=0)
    ):
        perturbation = 1e-7 * rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        param -= perturbation


def test_tagger_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_examples(
        [" ".join(generate_random_words(Random(2), 5000))], 1000, seed=9
    )
    predictions = tagger.tag([text for text, _ in examples])
    true_positives = sum(
        len({*predicted} & {*expected})
        for predicted, (_, expected) in zip(predictions, examples)
    )
    assert true_positives > 0.85 * sum(
        map(len, predictions)
    ) and true_positives > 0.85 * sum(len(s) for _, s in examples)


def test_detects_spans_across_window_boundaries(tagger):
    texts = [f"{'o' * offset} call (202) 555-0143 today" for offset in range(1, 70)]
    predictions = replace(tagger, core=32).tag(texts)
    assert predictions == [
        [("phone", offset + 6, offset + 20)] for offset in range(1, 70)
    ]


def test_tagger_supplements_pattern_matches_without_false_positives(table, tagger):
    long_text = " ".join(generate_random_words(Random(3), 100_000))
    texts = [
        "😀 to ann@mail.example.org or (202) 555-0143 now",
        f"{long_text} 192.0.2.17",
    ]
    texts += [long_text, None, ""]
    rows = sorted(
        find_pii(table(DOCS_SCHEMA, list(enumerate(texts))), tagger).collect()
    )
    assert rows[0].base_spans == [("email", 5, 25)]
    assert rows[0].spans == [("email", 5, 25), ("phone", 29, 43)]
    assert rows[1].spans == [("ip", len(long_text) + 1, len(long_text) + 11)]
    assert [row.spans for row in rows[2:]] == [[], [], []]


def test_redaction_preserves_rows_columns_and_nulls(table, tagger):
    rows = [(1, "pay with 4242 4242 4242 4242 or at 192.0.2.17 now", "x")] * 2
    docs = table(
        f"{DOCS_SCHEMA}, redacted string",
        [*rows, (2, "nothing", None), (None, None, "y")],
    )
    assert to_sorted_tuples(redact_pii(docs, tagger)) == [
        *[(1, "pay with [CARD] or at [IP] now", "x")] * 2,
        (2, "nothing", None),
        (None, None, "y"),
    ]
    assert redact_pii(docs.limit(0), tagger).collect() == []


def test_learns_custom_entity_types_from_labelled_spans(table):
    rng = Random(4)
    rows = [(None, None), ("short", [("badge", 2, 99), (None, 0, 1)])]
    for _ in range(300):
        text = " ".join(
            rng.sample(
                [*generate_random_words(rng, 4), f"ID-{rng.randrange(10**5)}"], 5
            )
        )
        rows.append((text, [("badge", *re.search(r"ID-\d+", text).span())]))
    labelled_df = table(
        "text string, spans array<struct<kind: string, start: int, end: int>>", rows
    )
    assert train_from_spans(labelled_df, steps=120).tag(["set ID-4711 on"]) == [
        [("badge", 4, 11)]
    ]
