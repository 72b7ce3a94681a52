"""Tests for near-duplicate clustering and connected components against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from foldcast.llm.components import connected_components
from foldcast.llm.minhash import MinHash
from foldcast.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates
from tests.llm.texts import DOCS_SCHEMA, lower_ascii, generate_random_words, words_of
from tests.support import to_sorted_tuples


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(docs, threshold_percent):
    shingles = {}
    for doc_id, text in docs:
        words = words_of(lower_ascii(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingles.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    labels = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    )


def make_near_duplicate_corpus():
    """Build a corpus of near-threshold clusters, a transitive chain, duplicates and edge cases."""
    rng = Random(5)
    texts = [None, "", " \n", "One", "one", "one two", "é", "É"]
    for group_size, edit_counts in ((60, (1, 2, 3, 4)), (25, (0, 1)), (12, (3, 4, 5))):
        base_words = generate_random_words(rng, 150)
        for _ in range(group_size):
            variant = list(base_words)
            for i in rng.sample(range(150), rng.choice(edit_counts)):
                variant[i] = f"edit{rng.randrange(3)}"
            texts.append(rng.choice(" \n").join(variant))
    chain_words = generate_random_words(rng, 300)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    long_doc = generate_random_words(rng, 30_000)
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[:28_000]).upper(),
        " ".join(long_doc[:15_000]),
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("percent", "block_shingles"), [(85, 3000), (80, 250_000)])
def test_clusters_match_brute_force(table, percent, block_shingles):
    docs = make_near_duplicate_corpus()
    minhash = MinHash(percent)
    clusters_df = cluster_near_duplicates(
        table(DOCS_SCHEMA, docs), minhash, block_shingles=block_shingles
    )
    assert to_sorted_tuples(clusters_df.drop("n_rows")) == brute_force_clusters(
        docs, percent
    )


def test_finds_pairs_across_blocks_of_skewed_bucket(table, as_if_large):
    rng, docs = Random(1), []
    common_words = generate_random_words(rng, 100)
    for pair_id in range(20):
        pair_words = generate_random_words(rng, 20)
        docs += [
            (pair_id, " ".join(common_words + pair_words)),
            (100 + pair_id, " ".join([*common_words, *pair_words, "more"])),
        ]
    clusters_df = cluster_near_duplicates(
        table(DOCS_SCHEMA, docs), MinHash(85, rows=1), block_shingles=600
    )
    assert to_sorted_tuples(clusters_df.drop("n_rows")) == brute_force_clusters(
        docs, 85
    )


def test_similarity_threshold_is_inclusive():
    words = generate_random_words(Random(2), 104)
    for prefix_length, should_match in ((89, True), (88, False)):
        texts = pa.array([" ".join(words), " ".join(words[:prefix_length])])
        assert (
            MinHash(85).unite(texts, np.arange(2), np.zeros(2))[1] == 0
        ) == should_match


def test_signatures_estimate_jaccard_similarity():
    minhash = MinHash()
    words = generate_random_words(Random(3), 3004)
    shingles = minhash.shingle_sets(
        pa.array([" ".join(words[:2004]), " ".join(words[1000:])])
    )
    signature_a, signature_b = minhash.signatures(shingles)
    assert (signature_a == signature_b).mean() == pytest.approx(1 / 3, abs=0.1)


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(table):
    rows = [
        (2, "a b c", "second", 1),
        (1, "A b  c", "first", 2),
        (1, "A b  c", "first", 2),
        (None, "a b c", "no id", None),
        (3, None, None, 3),
        (4, "", "empty", 4),
    ]
    docs = table(f"{DOCS_SCHEMA}, kept string, doc int", rows)
    assert to_sorted_tuples(drop_near_duplicates(docs)) == [
        rows[1],
        rows[4],
        rows[5],
        rows[3],
    ]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_connected_components_match_reference_on_long_chain_and_random_edges(table):
    rng = Random(4)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(200, 500), k=2) for _ in range(200)),
    ]
    labels = reference_connected_components(range(500), edges)
    components_df = connected_components(
        table("a bigint, b bigint", [*edges, *edges[:9], (7, None)])
    )
    assert to_sorted_tuples(components_df) == [
        (node, label) for node, label in labels.items() if node != label
    ]
