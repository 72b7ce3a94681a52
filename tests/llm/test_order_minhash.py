"""Tests for Order MinHash: reference parity and sensitivity to edits, reordering and repetition."""

import struct
from collections import Counter, defaultdict
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from foldcast.llm.order_minhash import (
    signature_to_hex,
    signature_similarity,
    with_signature,
)
from tests.llm.texts import DOCS_SCHEMA, generate_random_words, words_of
from tests.support import get_physical_plan, to_sorted_tuples


def spark_hash(*values):
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def reference_signature(text, k, tuple_size, bin_bits):
    words = [word.encode() for word in words_of(text)]
    kmer_counts = Counter()
    bins = defaultdict(list)
    for position in range(max(len(words) - k, 0) + 1):
        kmer = struct.pack("<q", spark_hash(*words[position : position + k]) >> 32)
        rank = spark_hash(kmer, struct.pack("<i", kmer_counts[kmer])) >> 32
        bins[rank >> 32 - bin_bits].append((rank, position, kmer))
        kmer_counts[kmer] += 1
    lowest_by_bin = {
        bin_id: sorted(entries)[:tuple_size] for bin_id, entries in bins.items()
    }
    return sorted(
        bin_id << 24
        | spark_hash(*(kmer for _, kmer in sorted(entry[1:] for entry in entries)))
        >> 40
        for bin_id, entries in lowest_by_bin.items()
    )


@pytest.mark.parametrize("settings", [(2, 2, 6), (3, 4, 2)])
def test_signatures_match_reference(table, settings):
    rng = Random(1)
    texts = [
        None,
        "",
        " \n",
        "one",
        "a " * 700,
        " ".join(generate_random_words(rng, 400, 5)),
    ]
    texts += ["\t ".join(generate_random_words(rng, 50_000)), "one"]
    signatures_df = with_signature(
        table(DOCS_SCHEMA, list(enumerate(texts))), "text", "signature", *settings
    )
    assert to_sorted_tuples(signatures_df, "doc_id", "signature") == [
        (doc_id, reference_signature(text, *settings))
        for doc_id, text in enumerate(texts)
    ]


def test_similarity_decreases_with_edits_reordering_and_repetition(table):
    rng = Random(2)
    words = generate_random_words(rng, 2000)
    variants = [
        words,
        words[:1900] + generate_random_words(rng, 100),
        words[:1200] + generate_random_words(rng, 800),
    ]
    variants += [
        generate_random_words(rng, 2000),
        words[1000:] + words[:1000],
        words * 3,
    ]
    rows = [
        (doc_id, " ".join(words), " ".join(variant))
        for doc_id, variant in enumerate(variants)
    ]
    signatures_df = with_signature(
        with_signature(table(f"{DOCS_SCHEMA}, other string", rows)), "other", "theirs"
    )
    similarities = to_sorted_tuples(
        signatures_df.select("doc_id", signature_similarity("signature", "theirs"))
    )
    identical, minor_edit, major_edit, unrelated, reordered, repeated = (
        value for _, value in similarities
    )
    assert 1 == identical > minor_edit > major_edit > unrelated == 0
    assert 0.25 < reordered < 0.75 and repeated < 0.4


def test_with_signature_preserves_columns_and_avoids_python_udfs_and_shuffles(table):
    docs = table(
        f"{DOCS_SCHEMA}, words string, Signature int, doc int",
        [(None, "a b", "mine", 1, 2)],
    )
    signatures_df = with_signature(docs)
    assert signatures_df.columns == ["doc_id", "text", "words", "doc", "signature"]
    hex_length = F.length(signature_to_hex("signature"))
    assert to_sorted_tuples(signatures_df.select("words", "doc", hex_length)) == [
        ("mine", 2, 8)
    ]
    assert with_signature(docs.limit(0)).collect() == []
    distributed_df = with_signature(
        docs.sparkSession.range(9).selectExpr("string(id) AS text")
    )
    plan = get_physical_plan(distributed_df)
    assert "Python" not in plan and "Exchange" not in plan and plan.count("split(") == 1
