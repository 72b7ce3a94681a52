"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No labelled negatives are required. The unlabelled corpus contains a known fraction of toxic texts,
the class *prior*, so the risk on negatives is estimated as the risk on the unlabelled data minus
the prior-weighted risk on the positives. A flexible model could drive this estimate below zero by
overfitting, so it is constrained to be non-negative (Kiryo et al., 2017).

Features are hashed words and word prefixes, which capture inflected and compound forms in any
language. They are counted in Spark, and only those significantly more frequent in toxic texts are
selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.schema import named
from foldcast.llm.frames import (
    Columns,
    annotate_texts,
    flat_map_texts,
    prepare_join_side,
    sample_distinct,
    text_of,
)
from foldcast.llm.words import (
    GOLDEN_RATIO_64,
    ALPHANUMERIC_TABLE,
    TokenizedBatch,
    mix64,
    split_words,
)
from foldcast.storage.scratch import materialize, materialize_with_metrics

_FEATURE_BITS = 24
_ANY_WORD = -1
_PREFIX_LENGTHS = range(4, 9)
_STEPS, _STEP_SIZE = 300, 0.05


@dataclass(frozen=True)
class Training:
    """Training hyperparameters.

    At most ``max_examples`` distinct texts are sampled uniformly from each of the positive and
    unlabelled sets. A feature needs a likelihood-ratio statistic of at least ``min_evidence`` and
    an estimated precision of at least ``min_precision``; the top ``max_features`` are kept.
    ``penalty`` is the L2 regularization strength, which spreads weight across correlated features.
    """

    max_examples: int = 30_000
    max_features: int = 2_000
    min_evidence: float = 20.0
    min_precision: float = 0.3
    penalty: float = 3e-5
    seed: int = 0


def _tokenize(texts: pa.Array) -> TokenizedBatch:
    return split_words(pc.utf8_lower(texts), ALPHANUMERIC_TABLE)


def _features(words: TokenizedBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, feature ids) for whole words, then for each prefix length."""
    lengths = words.ends - words.starts
    shift = 64 - _FEATURE_BITS
    yield np.arange(len(lengths)), (words.hashes >> shift).view(np.int64)
    for prefix_length in _PREFIX_LENGTHS:
        word_idx = np.flatnonzero(lengths >= prefix_length)
        hashes = mix64(
            words.packed(words.starts[word_idx], prefix_length) * GOLDEN_RATIO_64
        )
        yield word_idx, (hashes >> shift).view(np.int64)


def _count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _count_features(batch: pa.RecordBatch) -> Columns:
    """Count each feature's document frequency (``texts``) and occurrences (``uses``).

    Words are deduplicated within each text before counting.
    """
    words = _tokenize(batch["text"])
    text_idx = np.repeat(np.arange(len(batch)), words.counts)
    is_first = np.zeros(len(text_idx), bool)
    is_first[
        np.unique(words.hashes + text_idx.view(np.uint64), return_index=True)[1]
    ] = True
    pairs = [
        (ids << 32 | text_idx[word_idx])[is_first[word_idx]]
        for word_idx, ids in _features(words)
    ]
    pairs = np.concatenate([*pairs, _ANY_WORD << 32 | text_idx[is_first]])
    features, counts = _count_unique(pairs >> 32)
    return {
        "feature": features,
        "texts": _count_unique(_count_unique(pairs)[0] >> 32)[1],
        "uses": counts,
    }


class SparseFeatureMatrix(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format, with ``size`` rows."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    size: int

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds of each text. The last weight is the intercept."""
        return (
            np.bincount(self.rows, self.values * weights[self.columns], self.size)
            + weights[-1]
        )

    def gradient(self, margin_grads: np.ndarray, num_features: int) -> np.ndarray:
        """Return the gradient of the mean loss, given its derivative at each text's margin."""
        sums = np.bincount(
            self.columns, self.values * margin_grads[self.rows], num_features
        )
        return np.append(sums, margin_grads.sum()) / self.size


@dataclass(frozen=True)
class Vocabulary:
    """The sorted feature ids used by a model."""

    features: np.ndarray

    @cached_property
    def _known(self) -> np.ndarray:
        mask = np.zeros(1 << _FEATURE_BITS, bool)
        mask[self.features] = True
        return np.packbits(mask, bitorder="little")

    def encode(self, texts: pa.Array) -> SparseFeatureMatrix:
        """Vectorize texts as feature counts, normalized by the square root of the text length.

        The normalization down-weights chance matches in long texts.
        """
        words, pairs = _tokenize(texts), []
        for word_idx, feature_ids in _features(words):
            in_vocab = np.flatnonzero(
                self._known[feature_ids >> 3] >> (feature_ids & 7) & 1
            )
            columns = np.searchsorted(self.features, feature_ids[in_vocab])
            pairs.append(words.owners(word_idx[in_vocab]) << 32 | columns)
        pairs, counts = _count_unique(np.concatenate(pairs))
        rows, columns = np.divmod(pairs, 1 << 32)
        return SparseFeatureMatrix(
            rows, columns, counts / np.sqrt(1 + words.counts[rows] / 100), len(texts)
        )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def minimize_pu_risk(
    positive: SparseFeatureMatrix,
    unlabelled: SparseFeatureMatrix,
    num_features: int,
    prior: float,
    penalty: float,
) -> np.ndarray:
    """Fit weights and an intercept with Adam, minimizing the non-negative PU risk (sigmoid loss).

    Whenever the estimated risk on negatives is below zero, the step performs gradient ascent on
    it instead. Features only indicate toxicity, so their weights are clipped to be non-negative.
    """
    weights = np.append(np.ones(num_features), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, num_features + 1))
    for step in range(1, _STEPS + 1):
        p_positive, p_unlabelled = (
            _sigmoid(matrix.margins(weights)) for matrix in (positive, unlabelled)
        )
        positive_grad = prior * positive.gradient(
            p_positive * (1 - p_positive), num_features
        )
        negative_grad = (
            unlabelled.gradient(p_unlabelled * (1 - p_unlabelled), num_features)
            - positive_grad
        )
        is_overfitting = p_unlabelled.mean() < prior * p_positive.mean()
        gradient = -negative_grad if is_overfitting else negative_grad - positive_grad
        gradient[:-1] += penalty * weights[:-1]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights -= _STEP_SIZE * (1 - (step - 1) / _STEPS) * direction
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier. ``weights`` holds one weight per feature, followed by the intercept."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``score``, the probability that the whole text is toxic, without a shuffle.

        The score depends only on the text. Null and empty texts get the same score as a text with
        no matching features.
        """
        vocabulary = Vocabulary(self.features)
        weights = self.weights

        def score_batch(texts: pa.Array) -> Columns:
            return {"score": _sigmoid(vocabulary.encode(texts).margins(weights))}

        return annotate_texts(docs, text_column, "score double", score_batch)

    def drop_toxic(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the documents that score below ``threshold``, preserving the input schema."""
        nested_df = docs.select(
            F.struct("*").alias("doc"), named(text_column).alias("text")
        )
        return self.score(nested_df).filter(F.col("score") < threshold).select("doc.*")


def _select_features(
    positive: DataFrame, unlabelled: DataFrame, prior: float, training: Training
) -> np.ndarray:
    positive_counts, unlabelled_counts = (
        flat_map_texts(texts, "feature int, texts int, uses int", _count_features)
        .groupBy("feature")
        .agg(
            F.struct(
                *(F.sum(metric).alias(metric) for metric in ("texts", "uses"))
            ).alias(corpus)
        )
        for texts, corpus in ((positive, "toxic"), (unlabelled, "mixed"))
    )
    is_total_row = F.col("feature") == _ANY_WORD
    counts, *totals = materialize_with_metrics(
        positive_counts.filter("toxic.texts > 1").join(
            unlabelled_counts, "feature", "left"
        ),
        *(F.max(F.when(is_total_row, F.col(corpus))) for corpus in ("toxic", "mixed")),
    )
    if None in totals:
        return np.zeros(0, np.int64)

    def estimate_precision(metric: str) -> Column:
        expected = (
            prior * F.col("toxic")[metric] * totals[1][metric] / totals[0][metric]
        )
        return expected / F.coalesce(F.col("mixed")[metric], F.lit(1))

    occurrences = [
        F.coalesce(F.col(corpus)["uses"], F.lit(0)) for corpus in ("toxic", "mixed")
    ]
    pooled_rate = sum(occurrences) / sum(total.uses for total in totals)
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(observed / total.uses / pooled_rate)
        ).otherwise(0)
        for observed, total in zip(occurrences, totals)
    )
    top_features = (
        counts.filter(~is_total_row & (occurrences[0] > pooled_rate * totals[0].uses))
        .filter(
            F.least(estimate_precision("texts"), estimate_precision("uses"))
            >= training.min_precision
        )
        .filter(g_statistic >= training.min_evidence)
        .orderBy(g_statistic.desc(), "feature")
        .limit(training.max_features)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _collect_feature_matrix(
    texts: DataFrame, vocabulary: Vocabulary
) -> SparseFeatureMatrix:
    def encode_batch(batch: pa.Array) -> Columns:
        matrix = vocabulary.encode(batch)
        offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1)).astype(
            np.int32
        )
        return {
            "columns": pa.ListArray.from_arrays(offsets, matrix.columns),
            "values": pa.ListArray.from_arrays(offsets, matrix.values),
        }

    encoded_df = annotate_texts(
        texts, "text", "columns array<int>, values array<float>", encode_batch
    )
    table = encoded_df.withColumn("text", F.xxhash64("text")).toArrow().sort_by("text")
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return SparseFeatureMatrix(
        pc.list_parent_indices(table["values"]).to_numpy(), columns, values, len(table)
    )


def train_toxicity(
    positive: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    text_column: str = "text",
    training: Training = Training(),
) -> ToxicityModel:
    """Train a classifier on confirmed toxic (``positive``) and unlabelled texts.

    ``prior`` is the fraction of the unlabelled texts that is toxic. Null texts are treated as
    empty, and texts are deduplicated. If no feature separates the two sets, for example when
    either is empty, the model scores every text as non-toxic.
    """
    if not 0 < prior < 1:
        raise ValueError("The prior must be between 0 and 1")
    samples = []
    for docs in (positive, unlabelled):
        texts = docs.select(text_of(text_column).alias("text"))
        sample = sample_distinct(texts, "text", training.max_examples, training.seed)
        samples.append(materialize(sample))
    if not len(features := _select_features(*samples, prior, training)):
        return ToxicityModel(features, np.array([-np.inf]))
    matrices = [
        _collect_feature_matrix(texts, Vocabulary(features)) for texts in samples
    ]
    return ToxicityModel(
        features, minimize_pu_risk(*matrices, len(features), prior, training.penalty)
    )


def train_from_labels(
    docs: DataFrame, labels: DataFrame, training: Training = Training()
) -> ToxicityModel:
    """Run :func:`train_toxicity` on ``docs``, using those labelled ``toxic`` = 1 as positives.

    Labels of 0 are only used to estimate the prior, and null labels are ignored. A document with
    multiple labels is toxic if any of them is 1.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels, num_toxic, num_labelled = materialize_with_metrics(
        labels_by_doc.agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic")),
        F.count_if("toxic"),
        F.count("*"),
    )
    texts = docs.select("doc_id", "text")
    positive = texts.join(
        prepare_join_side(doc_labels.filter("toxic").select("doc_id")), "doc_id", "semi"
    )
    return train_toxicity(
        positive, texts, (num_toxic + 1) / (num_labelled + 2), training=training
    )
