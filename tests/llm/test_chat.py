"""Tests for chat windows: token budgets, history, loss masks and parsing. All turns are synthetic."""

from itertools import groupby
from operator import attrgetter
from random import Random

import pytest
import tokenizers

from foldcast.llm.chat import (
    WindowBudget,
    plan_windows,
    format_conversations,
    parse_turns,
    unescape,
)
from foldcast.llm.tokens import load_tokenizer
from tests.llm.texts import generate_random_words

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    "\\",
    "</turn>",
    "<turn>",
    "\\[/turn]",
    "\n",
    "\\n",
    "<",
    "/turn>",
    "assistant\n",
    "😀",
]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return load_tokenizer(spark, "byte_bpe_50k.json")


def test_plan_windows_splits_on_cumulative_token_counts():
    budget = WindowBudget(history_turns=2, history_tokens=5)
    spans = list(plan_windows([4, 3, 2, 4, 9, 30, 1, 1], 0, 10, budget))
    assert spans == [(0, 0, 3), (1, 3, 4), (4, 4, 5), (5, 5, 6), (6, 6, 8)]


@pytest.mark.parametrize("section_turns", [256, 7])
def test_windows_cover_each_turn_once_within_token_budget(
    table, tokenizer, section_turns
):
    rng = Random(1)
    budget = WindowBudget(tokens=160, history_turns=2, history_tokens=90)
    turns = [("system", "Be brief.")]
    for index in range(60):
        text = "".join(
            rng.choices(
                [*ADVERSARIAL_FRAGMENTS, *generate_random_words(rng, 4)],
                k=rng.randrange(7),
            )
        )
        turns.append((("user", "assistant")[index % 2], text))
    rows = [(1, 1000 * index, *turn) for index, turn in enumerate(turns)]
    formatted_df = format_conversations(
        table(TURNS_SCHEMA, rows[::-1]), tokenizer, budget, section_turns
    )
    decode = tokenizers.Tokenizer.from_buffer(tokenizer.content.value).decode

    offset, all_targets = 0, []
    for window in sorted(formatted_df.collect()):
        history = turns[offset - window.n_repeated + 1 : offset] if offset else []
        new_turns = turns[offset : offset + window.n_turns]
        assert parse_turns(window.text) == turns[: bool(offset)] + history + new_turns
        assert window.first_turn == offset and (1 <= len(history) <= 2 or not offset)
        assert (
            len(window.input_ids) <= budget.tokens
            and decode(window.input_ids) == window.text
        )
        targets = [window.text[start:end] for start, end in window.loss_spans]
        loss_tokens = [
            token for token, mask in zip(window.input_ids, window.loss_mask) if mask
        ]
        assert decode(loss_tokens) == "".join(targets)
        offset = offset + window.n_turns
        all_targets = all_targets + list(map(unescape, targets))
    assert offset == len(turns) and all_targets == [
        text for role, text in turns if role == "assistant"
    ]


@pytest.mark.usefixtures("at_either_size")
def test_consecutive_mode_keeps_conversation_contiguous_in_one_partition(
    table, tokenizer
):
    turn_counts = {None: 23, 1: 3, 2: 40, 3: 5, 4: 6}
    rows = [
        (conv_id, n, "user", f"turn {n}")
        for conv_id, count in turn_counts.items()
        for n in range(count)
    ]
    Random(2).shuffle(rows)
    formatted_df = format_conversations(
        table(TURNS_SCHEMA, rows), tokenizer, WindowBudget(40), 5, consecutive=True
    )
    windows = formatted_df.selectExpr("*", "spark_partition_id() AS part").collect()
    groups = [
        list(group) for _, group in groupby(windows, attrgetter("part", "conv_id"))
    ]
    assert len(groups) == len(turn_counts)
    for group in groups:
        turn_indices = [
            row.first_turn + offset for row in group for offset in range(row.n_turns)
        ]
        assert turn_indices == list(range(turn_counts[group[0].conv_id]))


def test_handles_nulls_ties_duplicates_and_oversized_turn(table, tokenizer):
    long_text = "word " * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (1, 0, "user", "b"),
    ]
    rows += [
        (None, 0, "system", "alone"),
        (2, 0, "odd\n</turn>", "x"),
        (2, 1, "assistant", long_text),
    ]
    turns_df = table(
        f"{TURNS_SCHEMA}, section string", [(*row, "mine") for row in rows]
    )
    windows = (
        format_conversations(turns_df, tokenizer)
        .orderBy("conv_id", "first_turn")
        .collect()
    )
    assert [
        (row.conv_id, parse_turns(row.text), row.over_budget) for row in windows
    ] == [
        (None, [("system", "alone")], False),
        (1, [("", ""), ("user", "b"), ("user", "b"), ("user", "last")], False),
        (2, [("odd\n</turn>", "x")], False),
        (2, [("assistant", long_text)], True),
    ]
    assert format_conversations(turns_df.limit(0), tokenizer).collect() == []
