"""Tests for word tokenization, phrase hashing and the related DataFrame helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from foldcast.llm.frames import SLICE_BYTES, annotate_texts, sample_distinct
from foldcast.llm.words import ALPHANUMERIC_TABLE, CASE_SENSITIVE_TABLE, split_words
from tests.llm.texts import DOCS_SCHEMA, lower_ascii, words_of
from tests.support import get_physical_plan, to_sorted_tuples

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB9é😀\0 \n\x0b\xa0.", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_words_and_offsets_match_regex_reference(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    words = split_words(column, CASE_SENSITIVE_TABLE)
    positions = np.arange(len(words.starts))
    spans = words.character_spans(positions, positions + 1).to_pylist()
    for text, text_spans in zip(texts, spans, strict=True):
        assert [text[span["start"] : span["end"]] for span in text_spans] == words_of(
            text
        )

    normalized_words = split_words(column, ALPHANUMERIC_TABLE).spellings().to_pylist()
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    expected = (
        word for text in texts for word in re.findall(pattern, lower_ascii(text))
    )
    assert normalized_words == [word.encode() for word in expected]


@given(st.lists(st.text("ab\0", min_size=1, max_size=20), min_size=2, max_size=30))
@settings(deadline=None, database=None)
def test_phrase_hashes_match_only_for_equal_phrases(tokens):
    words = split_words(pa.array([" ".join(tokens * 2)]), CASE_SENSITIVE_TABLE)
    positions = np.arange(2 * len(tokens) - 1)
    phrases = [tuple((tokens * 2)[pos : pos + 2]) for pos in positions]
    hashes = words.phrase_hashes(positions, positions + 2).tolist()
    assert len({*phrases}) == len({*hashes}) == len({*zip(phrases, hashes)})


def test_annotate_texts_aligns_rows_across_slices_and_runs_udf_once_when_filtered(
    table,
):
    sizes = [3, SLICE_BYTES + 5, 0, SLICE_BYTES // 2, SLICE_BYTES // 2, 1]
    docs_df = table(DOCS_SCHEMA, [(size, "x" * size) for size in sizes]).coalesce(1)
    annotated_df = annotate_texts(
        docs_df, "text", "n int", lambda texts: {"n": [*map(len, texts.to_pylist())]}
    )
    filtered_df = annotated_df.filter("n > 0")
    assert to_sorted_tuples(filtered_df, "doc_id", "n") == sorted(
        (size, size) for size in sizes if size
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_sample_is_distinct_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("if(id < 1000, 0, nullif(id, 2000)) AS value")
    sample = to_sorted_tuples(sample_distinct(df, "value", 50, seed=1))
    assert len({*sample}) == len(sample) == 50
    assert sample == to_sorted_tuples(
        sample_distinct(df.repartition(5), "value", 50, seed=1)
    )
