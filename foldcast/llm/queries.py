"""Compact audit reports that run the text operators on the tables in a data directory.

Texts and spans are reported as digests, so runs can be compared without transferring full outputs.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.llm import chat, pii, toxicity
from foldcast.llm.decontamination import find_contamination
from foldcast.llm.frames import arrow_schema
from foldcast.llm.minhash import MinHash
from foldcast.llm.mixing import mix_sources, word_count
from foldcast.llm.near_dedup import cluster_near_duplicates
from foldcast.llm.pii_patterns import PII_KINDS
from foldcast.llm.substring_dedup import remove_repeated_passages
from foldcast.llm.tokens import load_tokenizer
from foldcast.llm.url_filter import UrlRule, classify_urls
from foldcast.sources.tables import read_table
from foldcast.storage.scratch import materialize

PAGE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

_ROUND_TRIP_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


def _format_spans(spans_column: str) -> Column:
    formatted = F.transform(
        spans_column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def _count_spans_of_kind(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda span: span.kind == kind)).cast("bigint")


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's regex match counts and digest, along with all of its PII spans."""
    docs = read_table(spark, data_dir, "documents")
    return pii.find_pii(docs, pii.train_for_corpus(docs)).select(
        "doc_id",
        *(_count_spans_of_kind(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``PAGE_RULES`` and verdict."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), PAGE_RULES)
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 85% similarity, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, MinHash(percent=85)).drop("n_rows")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document occurrence in a source-rebalanced mix of the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    token_counts_df = docs.select(
        "doc_id", "source", word_count().cast("bigint").alias("n_tokens")
    )
    return mix_sources(materialize(token_counts_df), tokens=F.col("n_tokens"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages, and a digest of the rest."""
    deduplicated_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark passages, and a digest of matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, using a model trained with 20% of the documents held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_from_labels(docs.filter(~held_out), labels.filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _summarize_windows(conv_id: int | None, windows: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0)
    for window in windows:
        for role, text in chat.parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in window["loss_spans"]:
            loss_text = chat.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(window["text"])
        totals["n_windows"] += 1
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **totals, **digests}


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations, then parse their windows back and summarize the turns and loss spans.

    SHA-256 is sequential, so a conversation's windows are streamed in order through a single task.
    """
    schema = arrow_schema(_ROUND_TRIP_SCHEMA)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        windows = (window for batch in batches for window in batch.to_pylist())
        summaries = (
            _summarize_windows(*group)
            for group in groupby(windows, itemgetter("conv_id"))
        )
        for summary_batch in batched(summaries, 4096):
            yield pa.RecordBatch.from_pylist(summary_batch, schema)

    tokenizer = load_tokenizer(conversations.sparkSession)
    return (
        chat.format_conversations(conversations, tokenizer, consecutive=True)
        .select("conv_id", "n_repeated", "text", "loss_spans")
        .mapInArrow(summarize_partition, _ROUND_TRIP_SCHEMA)
    )
