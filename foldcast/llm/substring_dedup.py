"""Removing passages that occurred earlier in the corpus, with one FM-index per shard.

Streaming every document past every shard would be quadratic, so shards go by content. A *window*
is a run of as many words as a passage must have, and its *anchor* is its short phrase with the
lowest hash. Consecutive windows with one anchor form a *piece*, which belongs to the anchor's
shard. Equal windows have equal anchors, so they always meet.

Nothing is lost by three savings. A piece whose anchor occurs once cannot repeat anything. Equal
pieces are indexed and streamed once, and share the outcome. And where an anchor has too many
different pieces for a shard, their windows travel singly, each under its own hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.schema import named
from foldcast.llm.fm_index import SEPARATOR, FMIndex
from foldcast.llm.frames import (
    SPANS_TYPE,
    Columns,
    annotate_rows,
    compress_text,
    flat_map_texts,
    prepare_join_side,
    text_of,
)
from foldcast.llm.words import (
    CASE_SENSITIVE_TABLE,
    TokenizedBatch,
    lengths_to_offsets,
    merge_intervals,
    concat_ranges,
    split_words,
)
from foldcast.session import get_shuffle_partitions
from foldcast.storage.scratch import materialize, materialize_with_metrics

PASSAGE_WORDS = 20
SHARD_WORDS = 300_000

_ANCHOR_WORDS = 6

# The windows of a piece are the bits of one long.
_MAX_CHUNK_WINDOWS = 62

# The different pieces of one anchor may fill this share of a shard.
_ANCHOR_SHARE = 1 / 3

# Frequent anchors are looked for in this share of the documents, only in order to salt them.
_SKEW_SAMPLE_FRACTION = 1 / 64
_MAX_SALTED_ANCHORS = 20_000

_CHUNK_SCHEMA = "anchor bigint, content bigint, doc_id bigint, start int, windows int"
_EXCERPT_SCHEMA = "shard int, doc_id bigint, start int, text string"
_MATCH_SCHEMA = (
    "content bigint, first_id bigint, first_start int, found bigint, preceded bigint"
)
_RESULT_SCHEMA = (
    f"n_words bigint, n_removed bigint, removed {SPANS_TYPE}, kept_text string"
)


def _build_chunks(
    docs: pa.RecordBatch,
    words: TokenizedBatch,
    first: np.ndarray,
    windows: np.ndarray,
    length: int,
) -> Columns:
    owners = words.owners(first)
    return {
        "content": words.phrase_hashes(first, first + windows + length - 1).view(
            np.int64
        ),
        "doc_id": docs["doc_id"].take(owners),
        "start": first - words.firsts[owners],
        "windows": windows,
    }


def _chunk_at_anchors(docs: pa.RecordBatch, length: int) -> Columns:
    words = split_words(docs["text"], CASE_SENSITIVE_TABLE)
    width = min(_ANCHOR_WORDS, length)
    places = np.arange(max(len(words.starts) - width + 1, 0))
    phrases = words.phrase_hashes(places, places + width)
    lowest, span = phrases, 1
    while step := min(span, length - width + 1 - span):
        lowest = np.minimum(lowest[:-step], lowest[step:])
        span = span + step

    windows = concat_ranges(words.firsts[:-1], np.maximum(words.counts - length + 1, 0))
    anchors = lowest[windows]
    opens = np.ones(len(windows), bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(windows) > 1)
    # Each new occurrence of the anchor opens a piece too, or a text could repeat itself unseen.
    opens |= phrases[windows + length - width] == anchors
    into_run = windows - np.maximum.accumulate(windows * opens)
    heads = np.flatnonzero(into_run % _MAX_CHUNK_WINDOWS == 0)
    pieces = _build_chunks(
        docs, words, windows[heads], np.diff(heads, append=len(windows)), length
    )
    return {"anchor": anchors[heads].view(np.int64), **pieces}


def _flatten_marks(
    docs: pa.RecordBatch, words: TokenizedBatch
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """For all ``marks`` of some documents: the first word, the end of the text, and the mark."""
    owners = np.repeat(np.arange(len(docs)), docs["marks"].value_lengths().fill_null(0))
    marks = docs["marks"].flatten()
    return (
        words.firsts[owners] + marks.field("start").to_numpy(),
        words.firsts[owners + 1],
        marks,
    )


def _split_into_windows(docs: pa.RecordBatch, length: int) -> Columns:
    words = split_words(docs["text"], CASE_SENSITIVE_TABLE)
    first, limit, marks = _flatten_marks(docs, words)
    counts = np.clip(limit - length + 1 - first, 0, marks.field("windows").to_numpy())
    windows = _build_chunks(
        docs, words, concat_ranges(first, counts), np.ones(counts.sum(), int), length
    )
    return {"anchor": windows["content"], **windows}


def _extract_excerpts(docs: pa.RecordBatch, length: int) -> Columns:
    words = split_words(docs["text"], CASE_SENSITIVE_TABLE)
    first, limit, marks = _flatten_marks(docs, words)
    last = first + marks.field("windows").to_numpy() + length - 2
    first, last, marks = (
        first[last < limit],
        last[last < limit],
        marks.filter(last < limit),
    )
    content = words.data.tobytes()
    edges = (words.starts[first].tolist(), words.ends[last].tolist())
    return {
        "shard": marks.field("shard"),
        "doc_id": docs["doc_id"].take(words.owners(first)),
        "start": marks.field("start"),
        "text": [content[start:end] for start, end in zip(*edges)],
    }


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Index a shard's pieces in corpus order and stream them through the index.

    Gives each piece's windows that were ``found`` in full, and those ``preceded`` by an equal one.
    """
    shard = shard.sort_by(
        [("doc_id", "ascending"), ("start", "ascending")]
    ).combine_chunks()
    words = split_words(shard["text"].chunk(0), CASE_SENSITIVE_TABLE)
    symbols = words.spellings().dictionary_encode().indices.to_numpy() + 1
    text = np.insert(symbols, words.firsts[1:], SEPARATOR)
    lengths, sources = FMIndex(text, length).matching_statistics(text)

    contents = words.phrase_hashes(words.firsts[:-1], words.firsts[1:]).view(np.int64)
    contents, pieces = np.unique(contents, return_index=True)
    counts = words.counts[pieces] - length + 1
    origins = words.firsts[pieces] + pieces
    windows = concat_ranges(origins, counts)
    found = (lengths[windows] >= length) << (windows - np.repeat(origins, counts))
    heads = lengths_to_offsets(counts)[:-1]
    return pa.table(
        {
            "content": contents,
            "first_id": shard["doc_id"].take(pieces),
            "first_start": shard["start"].take(pieces),
            "found": np.add.reduceat(found, heads),
            "preceded": np.add.reduceat(found * (sources[windows] < windows), heads),
        }
    )


def _remove_marked_passages(docs: pa.RecordBatch, length: int) -> Columns:
    words = split_words(docs["text"], CASE_SENSITIVE_TABLE)
    first, limit, marks = _flatten_marks(docs, words)
    bits = np.unpackbits(
        marks.field("repeats").to_numpy().view(np.uint8), bitorder="little"
    )
    mark, offset = np.nonzero(bits.reshape(-1, 64))
    windows = (first[mark] + offset)[first[mark] + offset + length <= limit[mark]]
    starts, ends = merge_intervals(windows, windows + length)
    kept = np.ones(len(words.starts), bool)
    kept[concat_ranges(starts, ends - starts)] = False
    firsts = lengths_to_offsets(kept)[words.firsts]
    remaining = pa.LargeListArray.from_arrays(firsts, words.spellings().filter(kept))
    return {
        "n_words": words.counts,
        "n_removed": words.counts - np.diff(firsts),
        "removed": words.character_spans(starts, ends),
        "kept_text": pc.binary_join(remaining, pa.scalar(b" ", pa.large_binary())),
    }


def _with_marks(
    docs: DataFrame, pieces: DataFrame, how: str, *fields: str | Column
) -> DataFrame:
    """Add each document's pieces as ``marks``.

    All these joins are null-safe, so that their plans for the texts are equal and share a shuffle.
    """
    marks = pieces.groupBy(F.col("doc_id").alias("marked")).agg(
        F.collect_list(F.struct("start", *fields)).alias("marks")
    )
    return docs.join(marks.hint("shuffle_hash"), F.expr("doc_id <=> marked"), how).drop(
        "marked"
    )


def _chunks_with_repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    texts = texts.filter("doc_id IS NOT NULL")
    cut = partial(_chunk_at_anchors, length=length)
    scouted = texts.filter(F.abs(F.hash("doc_id") / 2.0**31) < _SKEW_SAMPLE_FRACTION)
    frequent = (
        flat_map_texts(scouted, _CHUNK_SCHEMA, cut)
        .groupBy("anchor")
        .count()
        .filter("count > 1")
        .orderBy(F.desc("count"), "anchor")
        .limit(_MAX_SALTED_ANCHORS)
    )
    peers = F.count("*").over(Window.partitionBy("anchor", "salt"))
    return (
        flat_map_texts(texts, _CHUNK_SCHEMA, cut)
        .join(F.broadcast(frequent), "anchor", "left")
        .withColumn("salt", F.when(F.col("count").isNotNull(), F.col("doc_id")))
        .withColumn("repeated", F.col("salt").isNotNull() | (peers > 1))
        .filter("repeated")
        .drop("count", "salt", "repeated")
    )


def _deduplicate_chunks(pieces: DataFrame) -> DataFrame:
    """Of equal pieces, the one that comes first in the corpus."""
    place = F.min(F.struct("doc_id", "start")).alias("place")
    firsts = pieces.groupBy("anchor", "content", "windows").agg(place)
    return firsts.select("anchor", "content", "place.*", "windows")


def _assign_shards(
    pieces: DataFrame, texts: DataFrame, length: int, shard_words: int
) -> tuple[DataFrame, DataFrame]:
    """The pieces with those of crowded anchors divided, and the different ones with a ``shard``."""
    firsts = materialize(_deduplicate_chunks(pieces))
    words = F.sum(F.col("windows") + length - 1)
    crowded = words > shard_words * _ANCHOR_SHARE
    load = F.when(crowded, F.sum("windows") * length).otherwise(words)
    anchors, total = materialize_with_metrics(
        firsts.groupBy("anchor").agg(crowded.alias("crowded"), load.alias("load")),
        F.sum("load"),
    )
    crowds = prepare_join_side(anchors.filter("crowded").select("anchor"))
    divided = _with_marks(
        texts, pieces.join(crowds, "anchor", "semi"), "inner", "windows"
    )
    singles = flat_map_texts(
        divided, _CHUNK_SCHEMA, partial(_split_into_windows, length=length)
    )
    pieces = pieces.join(crowds, "anchor", "anti").unionByName(singles)
    firsts = firsts.join(crowds, "anchor", "anti").unionByName(
        _deduplicate_chunks(singles)
    )
    shards = max(
        (total or 0) // shard_words + 1, get_shuffle_partitions(texts.sparkSession)
    )
    return pieces, firsts.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), shards).cast("int")
    )


def remove_repeated_passages(
    docs: DataFrame,
    length: int = PASSAGE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Take out every word in a run of ``length`` words that also starts earlier in the corpus.

    Earlier means under a lower id, or before in the same text. Words are split at white space and
    compared unchanged. Adds ``n_words``, ``n_removed``, the ``removed`` spans in code points of the
    original, and ``kept_text``, the remaining words joined by single spaces.

    A null text has no words, and a short one loses none. Rows that share an id are copies of one
    document: they do not count as repeating each other, and lose the same word positions. Rows
    without an id take no part and keep all words. A task indexes about ``shard_words`` at a time.
    """
    added = ["n_words", "n_removed", "removed", "kept_text"]
    kept = [name for name in docs.columns if name.lower() not in added]
    # Columns travel singly under neutral names, so that unused ones are pruned before the shuffle.
    is_key = {name: (name, kind) == (id_column, "bigint") for name, kind in docs.dtypes}
    carried = {
        name: f"column{place}" for place, name in enumerate(kept) if not is_key[name]
    }
    rows = docs.select(
        named(id_column).cast("bigint").alias("doc_id"),
        text_of(text_column).alias("text"),
        *(named(name).alias(neutral) for name, neutral in carried.items()),
    )
    repeated = materialize(
        _chunks_with_repeated_anchors(rows.select("doc_id", "text"), length)
    )
    rows = rows.withColumn("text", compress_text(F.col("text")))
    texts = rows.select("doc_id", "text")
    pieces, firsts = _assign_shards(repeated, texts, length, shard_words)
    wanted = _with_marks(texts, firsts, "inner", "windows", "shard")

    def search(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, length)

    outcomes = (
        flat_map_texts(
            wanted, _EXCERPT_SCHEMA, partial(_extract_excerpts, length=length)
        )
        .groupBy("shard")
        .applyInArrow(search, _MATCH_SCHEMA)
    )
    place = F.struct("doc_id", "start")
    first = F.struct(
        F.col("first_id").alias("doc_id"), F.col("first_start").alias("start")
    )
    repeats = F.when(place > first, F.col("found")).when(
        place == first, F.col("preceded")
    )
    cuts = pieces.join(outcomes.hint("merge"), "content").withColumn("repeats", repeats)
    marked = _with_marks(rows, cuts.filter("repeats != 0"), "left", "repeats")
    cleaned = annotate_rows(
        marked,
        ["text", "marks"],
        _RESULT_SCHEMA,
        partial(_remove_marked_passages, length=length),
    )
    return cleaned.select(
        *(F.col(carried.get(own, "doc_id")).alias(own) for own in kept), *added
    )
