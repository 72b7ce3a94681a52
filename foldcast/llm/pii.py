"""PII detection and redaction, combining regex patterns with a trained character-level tagger."""

from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.schema import named, quote
from foldcast.llm.frames import Columns, annotate_texts, sample_distinct, text_of
from foldcast.llm.pii_examples import generate_examples
from foldcast.llm.pii_patterns import PII_KINDS, find_pattern_spans
from foldcast.llm.tagger import Span, Tagger, fit_tagger

MAX_EXAMPLES = 12_000

# Length of the shortest possible PII value, an IP address such as 1.2.3.4.
_MIN_SPAN_LENGTH = 7
_EXCERPT_LENGTH = 200
_PII_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


def train_from_spans(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    **tagger_kwargs,
) -> Tagger:
    """Train a tagger on short texts with ``spans`` (``kind``, ``start``, ``end`` in code points).

    Uses a uniform sample of at most ``max_examples`` distinct rows. Null texts and null span arrays
    are treated as empty. Incomplete or out-of-bounds spans are ignored.
    """
    examples_df = labelled_df.select(
        F.struct(text_of("text"), "spans").alias("example")
    )
    examples = []
    for ((text, raw_spans),) in sample_distinct(
        examples_df, "example", max_examples, seed
    ).collect():
        spans = (
            Span(**span.asDict())
            for span in raw_spans or ()
            if span and None not in [*span]
        )
        examples.append(
            (text, [span for span in spans if 0 <= span.start < span.end <= len(text)])
        )
    custom_kinds = {span.kind for _, spans in examples for span in spans} - {*PII_KINDS}
    return fit_tagger(
        sorted(examples),
        (*PII_KINDS, *sorted(custom_kinds)),
        seed=seed,
        **tagger_kwargs,
    )


def train_for_corpus(
    docs: DataFrame,
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    **tagger_kwargs,
) -> Tagger:
    """Train a tagger on ``max_examples`` synthetic examples generated from corpus excerpts.

    The excerpts are a uniform sample of at most ``max_examples // 4`` rows, which may be empty.
    """
    text = text_of(text_column)
    start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - _EXCERPT_LENGTH, F.lit(1))) + 1
    )
    excerpts_df = docs.select(
        F.substring(text, start, _EXCERPT_LENGTH).alias("excerpt")
    )
    sampled_rows = sample_distinct(
        excerpts_df, "excerpt", max_examples // 4, seed
    ).collect()
    examples = generate_examples(
        sorted(row.excerpt for row in sampled_rows), max_examples, seed
    )
    return fit_tagger(examples, PII_KINDS, seed=seed, **tagger_kwargs)


def _sort_spans(spans: Sequence[Span], kinds: Sequence[str]) -> list[Span]:
    return sorted(
        spans,
        key=lambda span: (span.start, (*PII_KINDS, *kinds).index(span.kind), span.end),
    )


def _merge_overlapping_spans(spans: Sequence[Span]) -> list[Span]:
    """Merge overlapping spans, keeping the kind of the longest. The input must be sorted."""
    groups, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            groups.append([])
        groups[-1].append(span)
        max_end = max(max_end, span.end)
    return [
        max(group, key=lambda span: span.end - span.start)._replace(
            start=group[0].start, end=max(span.end for span in group)
        )
        for group in groups
    ]


def _detect_spans(
    texts: Sequence[str], tagger: Tagger
) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the regex spans of each text, and the combined regex and tagger spans of each text."""
    pattern_spans = [_sort_spans(find_pattern_spans(text), ()) for text in texts]
    combined_spans = []
    for base_spans, predicted_spans in zip(pattern_spans, tagger.tag(texts)):
        merged_spans = _merge_overlapping_spans(base_spans)
        new_spans = []
        for span in predicted_spans:
            insert_index = bisect_right(
                merged_spans, span.start, key=lambda other: other.start
            )
            is_new = not insert_index or span.end > merged_spans[insert_index - 1].end
            if is_new and span.end - span.start >= _MIN_SPAN_LENGTH:
                new_spans.append(span)
        combined_spans.append(_sort_spans(base_spans + new_spans, tagger.kinds))
    return pattern_spans, combined_spans


def find_pii(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """Add the PII spans detected in the full text of each row, without a shuffle.

    ``base_spans`` holds the regex matches. ``spans`` also includes the tagger spans that those
    matches do not fully cover. Each span has ``kind``, ``start`` and ``end`` (in code points), and
    spans are sorted by start, then in ``PII_KINDS`` order. Null and empty texts have no spans, and
    duplicate rows get identical results.
    """

    def detect_batch(texts: pa.Array) -> Columns:
        return dict(
            zip(("base_spans", "spans"), _detect_spans(texts.to_pylist(), tagger))
        )

    return annotate_texts(
        docs,
        text_column,
        f"base_spans {_PII_SPANS_TYPE}, spans {_PII_SPANS_TYPE}",
        detect_batch,
    )


def _redact_text(text: str, spans: Sequence[Span]) -> str:
    parts, prev_end = [], 0
    for kind, start, end in _merge_overlapping_spans(spans):
        parts += text[prev_end:start], f"[{kind.upper()}]"
        prev_end = end
    return "".join([*parts, text[prev_end:]])


def redact_pii(docs: DataFrame, tagger: Tagger, text_column: str = "text") -> DataFrame:
    """Replace the spans detected by :func:`find_pii` with placeholders such as ``[EMAIL]``.

    Overlapping spans share one placeholder. All rows and columns are preserved, and null texts
    remain null.
    """

    def redact_batch(batch: pa.Array) -> Columns:
        texts = batch.to_pylist()
        texts_with_spans = zip(texts, _detect_spans(texts, tagger)[1])
        return {
            "redacted": [
                _redact_text(text, spans) if spans else None
                for text, spans in texts_with_spans
            ]
        }

    nested_df = docs.select(
        F.struct("*").alias("doc"), named(text_column).alias("text")
    )
    redacted_df = annotate_texts(nested_df, "text", "redacted string", redact_batch)
    doc = F.col("doc").withField(quote(text_column), F.coalesce("redacted", "text"))
    return redacted_df.select(doc.alias("doc")).select("doc.*")
