"""Tests for the built-in corpus queries and the pipeline, on sample tables and edge-case rows."""

import zlib
from hashlib import sha256
from pathlib import Path
from random import Random

import pytest

import corpus_pipeline
from foldcast.llm import queries, sql
from foldcast.sources.tables import read_table
from tests.llm.texts import find_pii_reference, generate_random_words
from tests.support import (
    assert_tables_equal,
    get_data_dir,
    to_sorted_pandas,
    get_physical_plan,
    query,
    run_duckdb_sql,
    to_sorted_tuples,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def tables(samples):
    """Return the sample data directory, preferring the variant with nulls and duplicate rows."""
    return get_data_dir("odd") if Path(get_data_dir("odd")).is_dir() else samples


def sha256_hex(parts):
    return sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.url_verdicts, sql.URL_VERDICTS_SQL),
        (queries.near_duplicates, sql.NEAR_DUPLICATES_SQL),
        (queries.repeated_passages, sql.REPEATED_PASSAGES_SQL),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["urls", "duplicates", "passages", "benchmark"],
)
def test_queries_match_reference_sql(spark, tables, job, statement):
    assert_tables_equal(job(spark, tables).toArrow(), run_duckdb_sql(statement, tables))


def test_repeated_passages_scans_documents_once(spark, tables):
    result_df = queries.repeated_passages(spark, tables)
    result_df.collect()
    assert (
        get_physical_plan(result_df)
        .partition("== Initial Plan ==")[0]
        .count("FileScan parquet")
        == 1
    )


def test_pii_report_includes_all_pattern_matches(spark, tables):
    report = to_sorted_pandas(queries.pii_report(spark, tables), "doc_id")
    texts = query("SELECT text FROM documents ORDER BY doc_id", tables)["text"]
    for row, text in zip(report.itertuples(), texts, strict=True):
        expected = [":".join(map(str, span)) for span in find_pii_reference(text)]
        assert row.base_sha256 == sha256_hex(",".join(expected))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected)
        assert {*expected} <= {*row.spans.split(",")}
        assert any(map(str.isdigit, text or "")) or not row.spans


def test_toxicity_is_accurate_on_held_out_labels(spark, samples):
    scores = to_sorted_pandas(queries.toxicity_scores(spark, samples), "doc_id")
    assert [*scores["held_out"]] == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores["doc_id"]
    ]
    labelled_holdout = scores[scores["held_out"]].merge(query("FROM labels", samples))
    positive_rates = labelled_holdout.groupby("toxic")["predicted"].mean()
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.6


def test_chat_round_trip_preserves_conversations(spark, tables):
    result = to_sorted_pandas(
        queries.chat_round_trip(read_table(spark, tables, "conversations")), "conv_id"
    )
    turns = query("FROM conversations", tables).fillna({"role": "", "text": ""})
    conversations = turns.sort_values(["turn", "role", "text"]).groupby("conv_id")
    for row, (_, conv_turns) in zip(result.itertuples(), conversations, strict=True):
        assistant_text = "".join(conv_turns[conv_turns["role"] == "assistant"]["text"])
        assert row.turns_sha256 == sha256_hex(
            conv_turns["role"] + "\n" + conv_turns["text"] + "\n"
        )
        assert (row.n_turns, row.loss_chars) == (len(conv_turns), len(assistant_text))
        assert row.loss_sha256 == sha256_hex(assistant_text)


def test_pipeline_applies_every_stage(spark, table, tmp_path):
    # The toxic words, benchmark item and email address are synthetic.
    rng = Random(1)
    texts = [" ".join(generate_random_words(rng, 60)) for _ in range(200)]
    benchmark_item = " ".join(generate_random_words(rng, 12))
    texts[:20] = [f"{text} grumk blarg snorf" for text in texts[:20]]
    texts[21] = f"{texts[20]} again"
    texts[22] += f" {benchmark_item}"
    texts[23] += " ann@example.org"
    texts[24:26] = None, ""
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    input_tables = {
        "documents": table(
            DOCUMENTS_SCHEMA, [*rows, rows[30], (None, "no id", "en", "web", 5)]
        ),
        "labels": table(
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id < 20)) for doc_id in range(200)],
        ),
        "benchmark": table(
            "item_id bigint, text string", [(1, benchmark_item), (None, None)]
        ),
    }
    input_tables["documents"] = input_tables["documents"].selectExpr(
        "*", "'mine' AS score", "1 AS doc"
    )
    for name, df in input_tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    texts[23] = texts[23].replace("ann@example.org", "[EMAIL]")
    expected = [
        (doc_id, texts[doc_id], len(texts[doc_id] or ""), "mine")
        for doc_id in [20, *range(23, 200)]
    ]
    expected.append((None, "no id", 5, "mine"))
    assert to_sorted_tuples(result_df, "doc_id", "text", "n_chars", "score") == expected
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "stages" / name))
        assert stage_df.dtypes == input_tables["documents"].dtypes


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_stage_returns_empty_output_for_empty_input(spark, table, tables, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, table(DOCUMENTS_SCHEMA, []), tables
        ).collect()
        == []
    )
