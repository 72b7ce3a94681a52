"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Benchmark items and documents are normalised the same way: A-Z is lower-cased, and every
non-alphanumeric ASCII character is a word delimiter. Words are encoded as fixed-width codes, which
keeps the automaton small and maps a match position to a word index, and from there to offsets in
the original text.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.schema import named
from foldcast.llm.frames import Columns, annotate_texts, passthrough_columns, text_of
from foldcast.llm.words import ALPHANUMERIC_TABLE, merge_intervals, split_words
from foldcast.storage.scratch import materialize

WINDOW_WORDS = 10
AUTOMATON_BYTES = 1 << 20

_PASSAGES_TYPE = (
    "array<struct<first: bigint, stop: bigint, start: bigint, end: bigint>>"
)
_RESULT_COLUMNS = ["n_words", "n_hit", "item_ids", "passages", "contaminated"]

# Trie children are searched linearly, so word ids use digits of this many bits to limit fan-out.
_DIGIT_BITS = 5


def _digits_per_word(vocabulary: pa.Array) -> int:
    return max(-(-len(vocabulary).bit_length() // _DIGIT_BITS), 1)


def _encode_word_ids(indices: pa.Array, n_digits: int) -> str:
    """Encode 1-based vocabulary ids (0 if unknown), with a separate alphabet per digit position."""
    word_ids = indices.fill_null(-1).to_numpy() + 1
    encoded = np.empty((len(indices), n_digits), np.uint8)
    for position in range(n_digits):
        encoded[:, position] = word_ids >> position * _DIGIT_BITS & 2**_DIGIT_BITS - 1
        encoded[:, position] |= position << _DIGIT_BITS
    return encoded.tobytes().decode("latin-1")


def _build_automaton(
    items: pa.Table, window: int
) -> tuple[pa.Array, ahocorasick.Automaton]:
    """Return the vocabulary and an automaton mapping each n-gram to its length and item ids."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_TABLE)
    dict_array = words.spellings().dictionary_encode()
    n_digits = _digits_per_word(dict_array.dictionary)
    ids_by_pattern = defaultdict(set)
    encoded = _encode_word_ids(dict_array.indices, n_digits)
    for item_id, first, stop in zip(
        items["item"].to_pylist(), words.firsts, words.firsts[1:]
    ):
        length = min(window, stop - first)
        for start in range(first, stop - length + 1) if length else ():
            ids_by_pattern[encoded[start * n_digits : (start + length) * n_digits]].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for pattern, ids in ids_by_pattern.items():
        automaton.add_word(pattern, (len(pattern) // n_digits, tuple(ids - {None})))
    automaton.make_automaton()
    return dict_array.dictionary, automaton


def _scan_for_matches(df: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Scan with a single automaton, adding ``n_words``, ``new_items`` and ``new_passages``."""
    automaton_bc = df.sparkSession.sparkContext.broadcast(
        _build_automaton(items.toArrow(), window)
    )

    def scan_batch(texts: pa.Array) -> Columns:
        vocabulary, automaton = automaton_bc.value
        words = split_words(texts, ALPHANUMERIC_TABLE)
        n_digits = _digits_per_word(vocabulary)
        encoded = _encode_word_ids(
            pc.index_in(words.spellings(), value_set=vocabulary), n_digits
        )
        offsets = words.firsts.tolist()
        matches = []
        matched_ids = [set() for _ in range(len(texts))]
        for ids, first, stop in (
            zip(matched_ids, offsets, offsets[1:]) if len(automaton) else ()
        ):
            for last, (length, item_ids) in automaton.iter(
                encoded[first * n_digits : stop * n_digits]
            ):
                end = first + last // n_digits + 1
                matches.append((end - length, end))
                ids.update(item_ids)
        first, stop = merge_intervals(*np.array(matches, np.int64).reshape(-1, 2).T)
        spans = words.character_spans(first, stop)
        doc_offsets = words.firsts[words.owners(first)]
        passages = pa.StructArray.from_arrays(
            [first - doc_offsets, stop - doc_offsets, *spans.values.flatten()],
            ["first", "stop", "start", "end"],
        )
        return {
            "n_words": words.counts,
            "new_items": [sorted(ids) for ids in matched_ids],
            "new_passages": pa.ListArray.from_arrays(spans.offsets, passages),
        }

    fields = f"n_words bigint, new_items array<string>, new_passages {_PASSAGES_TYPE}"
    return annotate_texts(df, "text", fields, scan_batch)


def _merge_passages(passages: Column) -> Column:
    def merge_or_append(acc: Column, passage: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last
        for field in ("stop", "end"):
            extended = extended.withField(
                field, F.greatest(last[field], passage[field])
            )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(passage.first < last.stop, merged).otherwise(
            F.array_append(acc, passage)
        )

    return F.aggregate(
        F.sort_array(passages), F.array().cast(_PASSAGES_TYPE), merge_or_append
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_columns: Sequence[str] = ("text",),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Annotate each document with its benchmark overlap, without shuffling the documents.

    Every n-gram of ``window`` words in an item's texts (e.g. its question and answer) is a pattern;
    a shorter text is a single pattern. Adds ``n_words``, ``n_hit`` (words covered by a match),
    ``item_ids`` (sorted strings), ``contaminated`` and ``passages``: the merged match spans, from
    word ``first`` to ``stop`` and from code point ``start`` to ``end``.

    Null and empty texts have no words. Duplicate items count once, an item with a null id still
    matches but is omitted from ``item_ids``, and an empty benchmark matches nothing. Duplicate
    documents get identical results.

    The benchmark size is computed first, because an automaton needs a few hundred times as much
    memory as its text. A benchmark with more than ``automaton_bytes`` of text is split into shards,
    and the documents are scanned once per shard.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    items = benchmark.select(
        named(item_column).cast("string").alias("item"),
        F.explode(F.array(*map(text_of, item_text_columns))).alias("text"),
    ).distinct()
    (total_bytes,) = items.agg(F.sum(F.octet_length("text"))).first()
    n_shards = (total_bytes or 0) // automaton_bytes + 1
    first_shard, *other_shards = (
        items.filter(F.pmod(F.xxhash64("item", "text"), n_shards) == shard)
        for shard in range(n_shards)
    )

    def scan_and_merge(acc: DataFrame, shard: DataFrame) -> DataFrame:
        return _scan_for_matches(materialize(acc), shard, window).withColumns(
            {
                "item_ids": F.sort_array(F.array_union("item_ids", "new_items")),
                "passages": _merge_passages(F.concat("passages", "new_passages")),
            }
        )

    df = docs.select(
        F.struct(*passthrough_columns(docs, _RESULT_COLUMNS)).alias("doc"),
        named(text_column).alias("text"),
    )
    df = _scan_for_matches(df, first_shard, window).withColumnsRenamed(
        {"new_items": "item_ids", "new_passages": "passages"}
    )
    return reduce(scan_and_merge, other_shards, df).selectExpr(
        "doc.*",
        "n_words",
        "aggregate(passages, 0L, (hit, passage) -> hit + passage.stop - passage.first) AS n_hit",
        "item_ids",
        "passages",
        "size(passages) > 0 AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **match_options
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving the input schema."""
    df = docs.select(F.struct("*").alias("row"), named(text_column).alias("text"))
    return (
        find_contamination(df, benchmark, **match_options)
        .filter("NOT contaminated")
        .select("row.*")
    )
