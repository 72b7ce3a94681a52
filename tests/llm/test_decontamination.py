"""Tests for benchmark decontamination: matching, original-text offsets and sharded benchmarks."""

from random import Random

import pytest

from foldcast.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.texts import DOCS_SCHEMA, generate_random_words
from tests.support import to_sorted_tuples

# The questions and answers are synthetic.
ITEMS_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = "Which café on the 3rd corner sells one two three four five?"


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 60])
def test_matches_ignore_case_and_punctuation_and_report_original_offsets(
    table, automaton_bytes
):
    items = [(9, QUESTION, "The blue one"), (10, "four, five, six", None)]
    items += [
        (10, "four five six", ""),
        (None, "nameless item", "?!"),
        (11, None, None),
    ]
    texts = [
        "😀 WHICH café -- on the 3rd corner sells one\ntwo three (four) five six. End",
        "café on the 3rd corner sells one two three",
        "not the blue ones, but the blue one, the blue one",
        "a Nameless item",
        "the blue",
        "one",
        None,
        "",
    ]
    result_df = find_contamination(
        table(DOCS_SCHEMA, list(enumerate(texts))).coalesce(1),
        table(ITEMS_SCHEMA, items),
        item_text_columns=["question", "answer"],
        automaton_bytes=automaton_bytes,
    )
    rows = sorted(result_df.collect())
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated) for row in rows
    ] == [
        (15, 13, ["10", "9"], True),
        (9, 0, [], False),
        (11, 6, ["9"], True),
        (3, 2, [], True),
        (2, 0, [], False),
        (1, 0, [], False),
        (0, 0, [], False),
        (0, 0, [], False),
    ]
    matched_texts = [
        [row.text[span.start : span.end] for span in row.passages] for row in rows[:4]
    ]
    assert matched_texts == [
        [texts[0][2:-5]],
        [],
        ["the blue one"] * 2,
        ["Nameless item"],
    ]


def test_drop_contaminated_matches_end_of_long_text_and_preserves_clean_rows(table):
    long_text = " ".join(generate_random_words(Random(1), 300_000))
    rows = [
        (1, f"{long_text} {QUESTION}", "x"),
        (2, long_text, "y"),
        (None, None, None),
        (None, None, None),
    ]
    docs = table(f"{DOCS_SCHEMA}, contaminated string", rows)
    benchmark = table("item_id bigint, text string", [(1, QUESTION)])
    assert to_sorted_tuples(drop_contaminated(docs, benchmark)) == rows[1:]
    assert to_sorted_tuples(drop_contaminated(docs, benchmark.limit(0))) == rows
    assert drop_contaminated(docs.limit(0), benchmark).collect() == []
