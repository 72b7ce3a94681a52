"""Tests for token counting, and for incremental ledger totals against a full recomputation."""

from collections import Counter
from random import Random

import pytest
from pyspark.errors import PySparkException

from foldcast.llm.token_ledger import ACTIONS, TokenLedger, count_tokens
from foldcast.llm.tokens import load_tokenizer
from foldcast.storage import files
from tests.llm.texts import DOCS_SCHEMA
from tests.support import to_sorted_tuples

CHANGES_SCHEMA = (
    "doc_id bigint, tokenizer string, sequence int, action string, source string, lang string, "
    "n_tokens bigint"
)


def make_insert_row(doc_id, n_tokens):
    return doc_id, "v1", None, "insert", "web", "en", n_tokens


def test_token_counts_match_across_libraries_for_same_vocabulary(spark, table):
    texts = [None, "", "Hello world", "<|endoftext|> grüße 😀", "word " * 100_000]
    docs_df = table(
        f"{DOCS_SCHEMA}, n_tokens string", [(*row, "old") for row in enumerate(texts)]
    )
    tiktoken_counts, json_counts, sentencepiece_counts = (
        to_sorted_tuples(
            count_tokens(docs_df, load_tokenizer(spark, filename)), "doc_id", "n_tokens"
        )
        for filename in (
            "byte_bpe_50k.tiktoken",
            "byte_bpe_50k.json",
            "piece_bpe_32k.model",
        )
    )
    assert tiktoken_counts == json_counts and tiktoken_counts[4] == (4, 100_001)
    assert tiktoken_counts[:3] == sentencepiece_counts[:3] == [(0, 0), (1, 0), (2, 2)]


def test_totals_match_full_recomputation_after_each_batch(spark, table, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), compact_every=2)
    rng = Random(1)
    state = {}
    assert ledger.totals().collect() == []
    for batch in range(4):
        changes = []
        for sequence in range(40):
            key = rng.randrange(20), rng.choice(["v1", None])
            action = rng.choice(ACTIONS)
            value = (
                rng.choice(["web", None]),
                rng.choice(["en", "de"]),
                rng.randrange(9),
            )
            changes.append((*key, sequence, action, *value))
            state[key] = None if action == "delete" else value
        assert ledger.commit(
            f"batch {batch}", table(CHANGES_SCHEMA, changes[::-1] + changes[:9])
        )
        doc_counts, token_counts = Counter(), Counter()
        for (_, tokenizer), value in state.items():
            if value:
                doc_counts[*value[:2], tokenizer] += 1
                token_counts[*value[:2], tokenizer] += value[2]
        expected = {
            (*group, count, token_counts[group]) for group, count in doc_counts.items()
        }
        assert {*to_sorted_tuples(ledger.totals())} == expected


def test_commit_handles_ties_null_ids_replays_and_empty_batches(spark, table, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    rows = [
        make_insert_row(1, 5),
        make_insert_row(1, 7),
        make_insert_row(2, 9),
        (2, "v1", None, "delete", None, None, None),
    ]
    rows += [
        make_insert_row(None, 100),
        make_insert_row(None, 100),
        (3, "v1", None, None, "web", "en", None),
    ]
    changes_df = table(CHANGES_SCHEMA, rows).selectExpr("*", "-1 AS n_documents")
    assert ledger.commit("first", changes_df) and ledger.commit(
        "empty", changes_df.limit(0)
    )
    assert not ledger.commit("first", changes_df) and not ledger.commit(
        "empty", changes_df
    )
    for version in (1, None):
        assert to_sorted_tuples(ledger.totals(as_of=version)) == [
            ("web", "en", "v1", 4, 207)
        ]
    with pytest.raises(PySparkException, match="Unknown ledger action"):
        ledger.commit("odd", changes_df.replace("insert", "upsert"))
    assert files.list_children(spark, str(tmp_path)) == ["batches", "commits"]


def test_conflicting_commit_retries_on_latest_state(
    spark, table, tmp_path, monkeypatch
):
    def move_after_concurrent_commit(*args):
        monkeypatch.undo()
        ledger.commit(
            "rival",
            table(CHANGES_SCHEMA, [make_insert_row(1, 5), make_insert_row(2, 30)]),
        )
        return files.move(*args)

    ledger = TokenLedger(spark, str(tmp_path))
    monkeypatch.setattr(files, "move", move_after_concurrent_commit)
    assert ledger.commit("slow", table(CHANGES_SCHEMA, [make_insert_row(1, 8)]))
    assert to_sorted_tuples(ledger.totals(), "n_documents", "n_tokens") == [(2, 38)]


def test_streaming_sink_is_idempotent_after_checkpoint_loss(spark, table, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path / "ledger"))
    table(CHANGES_SCHEMA, [make_insert_row(None, 4)]).write.parquet(
        str(tmp_path / "feed")
    )
    stream_df = spark.readStream.schema(CHANGES_SCHEMA).parquet(str(tmp_path / "feed"))
    for checkpoint in ("lost", "new"):
        writer = stream_df.writeStream.foreachBatch(ledger.sink("feed")).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=str(tmp_path / checkpoint)).awaitTermination()
    assert to_sorted_tuples(ledger.totals(), "n_documents", "n_tokens") == [(1, 4)]
