"""Split conversations into training windows that fit a token budget.

A window contains the system turn, some overlapping history, and as many new turns as fit. The loss
mask covers only the text of new assistant turns, so each is trained on exactly once.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.frames import SPANS_TYPE, arrow_schema, prepare_join_side, text_of
from foldcast.llm.tokens import Encoder, Tokenizer
from foldcast.operators.ordering import rank_rows

OPEN, CLOSE = "<turn>", "</turn>"
SECTION_TURNS = 256

# No escape sequence contains a turn delimiter, so text cannot close its turn or inject another.
_TEXT_ESCAPES = {"\\": "\\\\", OPEN: "\\[turn]", CLOSE: "\\[/turn]"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": "\\n"}
_UNESCAPES = {escaped: original for original, escaped in _ROLE_ESCAPES.items()}
_ESCAPE_PATTERN = re.compile("|".join(map(re.escape, _UNESCAPES)))

_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "text"]
_ROWS_PER_BATCH = 256
_WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_repeated int, n_turns int, text string, "
    f"loss_spans {SPANS_TYPE}, input_ids array<int>, loss_mask array<boolean>, over_budget boolean"
)


@dataclass(frozen=True)
class WindowBudget:
    """A window's total token limit, and the turn and token limits for its repeated history."""

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384

    def __post_init__(self) -> None:
        if self.tokens < 1 or min(self.history_turns, self.history_tokens) < 0:
            raise ValueError(f"{self} is out of range")


def _escape(text: str, escapes: dict[str, str]) -> str:
    for original, escaped in escapes.items():
        text = text.replace(original, escaped)
    return text


def unescape(text: str) -> str:
    """Restore the original value of an escaped role or text from a formatted window."""
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPES[match[0]], text)


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a formatted window into ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(OPEN).partition("\n")
        for turn in window.split(f"{CLOSE}\n")[:-1]
    )
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def plan_windows(
    token_counts: Sequence[int], start: int, capacity: int, budget: WindowBudget
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(history_start, start, end)`` indices of windows covering the turns from ``start``.

    History is trimmed to fit the first new turn, which is included even if it exceeds ``capacity``.
    """
    offsets = list(accumulate(token_counts, initial=0))
    while start < len(token_counts):
        history_limit = max(
            min(budget.history_tokens, capacity - token_counts[start]), 0
        )
        history_start = max(
            start - budget.history_turns,
            bisect_left(offsets, offsets[start] - history_limit),
        )
        end = max(
            bisect_right(offsets, offsets[history_start] + capacity) - 1, start + 1
        )
        yield history_start, start, end
        start = end


class _Turn(NamedTuple):
    """A turn's header, escaped text and closing delimiter, with the token IDs of each part."""

    role: str
    parts: tuple[str, ...]
    tokens: tuple[list[int], ...]

    @property
    def cost(self) -> int:
        return sum(map(len, self.tokens))


def _encode_turn(role: str, text: str, encode: Encoder) -> _Turn:
    parts = (
        f"{OPEN}{_escape(role, _ROLE_ESCAPES)}\n",
        _escape(text, _TEXT_ESCAPES),
        f"{CLOSE}\n",
    )
    return _Turn(role, parts, tuple(map(encode, parts)))


def _build_window(
    repeated_turns: list[_Turn],
    new_turns: list[_Turn],
    first_turn: int,
    budget: WindowBudget,
) -> dict:
    text = ""
    loss_spans = []
    input_ids = []
    loss_mask = []
    for i, turn in enumerate(repeated_turns + new_turns):
        is_target = i >= len(repeated_turns) and turn.role == "assistant"
        for part, tokens, in_loss in zip(
            turn.parts, turn.tokens, (False, is_target, False)
        ):
            if in_loss:
                loss_spans.append((len(text), len(text) + len(part)))
            text += part
            input_ids += tokens
            loss_mask += [in_loss] * len(tokens)
    return {
        "first_turn": first_turn,
        "n_repeated": len(repeated_turns),
        "n_turns": len(new_turns),
        "text": text,
        "loss_spans": loss_spans,
        "input_ids": input_ids,
        "loss_mask": loss_mask,
        "over_budget": len(input_ids) > budget.tokens,
    }


def _build_section_windows(
    rows: list[dict], section_start: int, encode: Encoder, budget: WindowBudget
) -> list[dict]:
    """Build a section's windows. Its new turns begin at ``section_start``, after any overlap."""
    turns = [_encode_turn(row["role"], row["text"], encode) for row in rows]
    num_overlap = sum(row["borrowed"] for row in rows)
    system_turns = (
        turns[:1] if rows[0]["role"] == "system" and not rows[0]["number"] else []
    )
    turns, offset = turns[len(system_turns) :], section_start - num_overlap + len(
        system_turns
    )
    capacity = budget.tokens - sum(turn.cost for turn in system_turns)
    bounds = plan_windows(
        [turn.cost for turn in turns], max(section_start - offset, 0), capacity, budget
    )
    return [
        (
            _build_window(
                system_turns + turns[history_start:start],
                turns[start:end],
                start + offset,
                budget,
            )
            if start or section_start
            else _build_window([], system_turns + turns[:end], 0, budget)
        )
        for history_start, start, end in (bounds if turns else [(0, 0, 0)])
    ]


def _assign_sections(
    turns_df: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Add each turn's ``section``, replicating the system turn and history into later sections."""
    # This arbitrary ID only breaks ties between otherwise identical rows.
    with_id_df = turns_df.withColumn("copy", F.monotonically_increasing_id())
    ranked_df = rank_rows(
        with_id_df, ["key"], [*_TURN_SORT_COLUMNS, "copy"], "number", total="length"
    )
    last_use_expr = (
        f"if(number = 0 AND role = 'system', length, number + {history_turns})"
    )
    sections_expr = f"sequence(number div {section_turns}, least({last_use_expr}, length - 1) div {section_turns})"
    exploded_df = ranked_df.withColumn(
        "section", F.explode(F.expr(sections_expr))
    ).drop("copy", "length")
    return exploded_df.withColumn(
        "borrowed", F.expr(f"section > number div {section_turns}")
    )


def format_conversations(
    conversations_df: DataFrame,
    tokenizer: Tokenizer,
    budget: WindowBudget = WindowBudget(),
    section_turns: int = SECTION_TURNS,
    consecutive: bool = False,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per training window.

    Each window has its ``conv_id``, the formatted ``text`` with ``loss_spans`` in code points, and
    ``input_ids`` with a ``loss_mask``. It starts with ``n_repeated`` turns from earlier windows,
    followed by ``n_turns`` new turns from the 0-based index ``first_turn``. Turns are never
    truncated: one that does not fit gets a window flagged ``over_budget``.

    Rows are sorted by ``turn`` with nulls last, then by role and text, and are not deduplicated. A
    null role or text is treated as empty, rows with a null ``conv_id`` form one conversation, and
    other columns are ignored. A window also ends after every ``section_turns`` turns, so that the
    sections of a very long conversation can be formatted by different tasks.

    Windows are contiguous and ordered within a section. With ``consecutive``, this also holds for
    each whole conversation; only multi-section conversations need an extra shuffle for that.
    """
    schema = arrow_schema(_WINDOW_SCHEMA)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        encode = tokenizer.encode
        windows = (
            {"conv_id": key["conv_id"], **window}
            for (key, section), group in groupby(rows, itemgetter("key", "section"))
            for window in _build_section_windows(
                [*group], section * section_turns, encode, budget
            )
        )
        for chunk in batched(windows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    def format_sections(sections_df: DataFrame) -> DataFrame:
        return (
            sections_df.repartition("key", "section")
            .sortWithinPartitions(
                "key.conv_id", "section", "number", *_TURN_SORT_COLUMNS
            )
            .mapInArrow(format_partition, _WINDOW_SCHEMA)
        )

    turns_df = conversations_df.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_of("role").alias("role"),
        text_of("text").alias("text"),
        F.lit(None).cast("bigint").alias("number"),
    )
    turn_counts_df = turns_df.groupBy("key").count()
    long_keys_df = prepare_join_side(
        turn_counts_df.filter(F.col("count") > section_turns).select("key")
    )
    short_df = turns_df.join(long_keys_df, "key", "anti").selectExpr(
        "*", "0L AS section", "false AS borrowed"
    )
    short_windows_df = format_sections(short_df)
    if long_keys_df.isEmpty():
        return short_windows_df
    sections_df = _assign_sections(
        turns_df.join(long_keys_df, "key", "semi"), section_turns, budget.history_turns
    )
    long_windows_df = format_sections(sections_df)
    if consecutive:
        long_windows_df = long_windows_df.repartition("conv_id").sortWithinPartitions(
            "conv_id", "first_turn"
        )
    return short_windows_df.union(long_windows_df)
