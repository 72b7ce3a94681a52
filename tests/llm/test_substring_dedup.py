"""Tests for the FM-index and substring deduplication against brute-force references."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm.fm_index import SEPARATOR, FMIndex, WaveletTree
from foldcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.texts import DOCS_SCHEMA, generate_random_words, words_of
from tests.support import to_sorted_tuples


def sequence_strategy(alphabet_size):
    lists = st.lists(
        st.lists(st.integers(1, alphabet_size), max_size=25), min_size=1, max_size=5
    )
    return lists.map(
        lambda parts: [symbol for part in parts for symbol in (*part, SEPARATOR)]
    )


@given(sequence_strategy(3), sequence_strategy(4), st.integers(1, 7))
@settings(deadline=None, database=None, max_examples=200)
def test_matching_statistics_match_brute_force(text, query, depth):
    lengths, sources = FMIndex(np.array(text), depth).matching_statistics(
        np.array(query)
    )
    for pos in range(len(query)):
        window = bytes(query[pos : pos + depth]).partition(bytes([SEPARATOR]))[0]
        longest = max(
            size for size in range(len(window) + 1) if window[:size] in bytes(text)
        )
        assert lengths[pos] == longest
        assert sources[pos] == (bytes(text).find(window) if longest == depth else -1)


def test_wavelet_tree_rank_is_correct_and_storage_is_compact():
    symbols = np.random.default_rng(0).integers(1000, size=50_000).astype(np.int32)
    tree = WaveletTree(symbols, 1000)
    positions = np.arange(0, 50_001, 500)
    expected = [(symbols[:pos] == symbols[pos - 1]).sum() for pos in positions]
    assert tree.rank(symbols[positions - 1], positions).tolist() == expected
    stored_bytes = sum(
        bits.words.nbytes + bits.counts.nbytes for bits, _ in tree.levels
    )
    assert stored_bytes < symbols.nbytes / 2


def reference_substring_dedup(docs, length):
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        words, removed = words_of(text), set()
        for start in range(len(words) - length + 1):
            if (window := tuple(words[start : start + length])) in seen:
                removed.update(range(start, start + length))
            seen.add(window)
        kept_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        results.append((doc_id, len(words), len(removed), kept_text))
    return results


def make_repetitive_corpus():
    rng = Random(8)
    passages = [generate_random_words(rng, size) for size in (9, 19, 20, 21, 60)]
    texts = [
        None,
        "",
        "short text",
        "a " * 300,
        "a b " * 90,
        " ".join(generate_random_words(rng, 3000, 2)),
    ]
    texts += [
        " ".join((generate_random_words(rng, period) * 21)[: 20 + period])
        for period in range(1, 25)
    ]
    for _ in range(80):
        parts = [
            rng.choice([*passages, generate_random_words(rng, rng.randrange(30))])
            for _ in range(4)
        ]
        delimiter = rng.choice([" ", "\n", " \t"])
        texts.append(delimiter.join(word for part in parts for word in part))
    long_text = " ".join(generate_random_words(rng, 40_000))
    texts += [
        *texts[10:20],
        long_text,
        f"{long_text[100_000:]} {long_text[:999].upper()}",
    ]
    return list(zip(rng.sample(range(-200, 200), len(texts)), texts))


@pytest.mark.parametrize(
    ("length", "shard_words"), [(20, 300_000), (20, 3000), (4, 3000)]
)
def test_substring_dedup_matches_reference(table, length, shard_words):
    docs = make_repetitive_corpus()
    rows = remove_repeated_passages(
        table(DOCS_SCHEMA, docs), length, shard_words=shard_words
    ).collect()
    actual = sorted(
        (row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in rows
    )
    assert actual == reference_substring_dedup(docs, length)
    for row in rows:
        removed_text = " ".join(row.text[start:end] for start, end in row.removed)
        assert len(words_of(removed_text)) == row.n_removed


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(table):
    text = " ".join(generate_random_words(Random(1), 30))
    rows = [(1, text), (1, text), (2, text), (2, "too short"), (None, text)]
    docs_df = table(
        f"{DOCS_SCHEMA}, marks string, n_removed string",
        [(*row, "mine", "old") for row in rows],
    )
    assert to_sorted_tuples(
        remove_repeated_passages(docs_df), "doc_id", "n_removed", "marks"
    ) == [
        (1, 0, "mine"),
        (1, 0, "mine"),
        (2, 0, "mine"),
        (2, 30, "mine"),
        (None, 0, "mine"),
    ]
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []
