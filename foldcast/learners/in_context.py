"""Scoring with a frozen attention model that uses all training rows as its context.

The model is never fitted. Each unit of a layer attends over the context with its key weights to
compute a weighted mean of the current residuals. Each row attends over the units with their query
weights, and adds those means, scaled by the unit gains, to its prediction. A layer depends on the
context only through those means, so it takes one aggregation and supports any context size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.arrays import to_matrix
from foldcast.functions.schema import feature_kinds, feature_names
from foldcast.learners.basis import model_inputs
from foldcast.learners.training_set import TrainingSet
from foldcast.operators.encoding import OrdinalEncoder

MAX_UNITS = 100_000

# Standardized features are clipped to this many standard deviations from the mean.
_CLIP_LIMIT = 3.0

# Values outside the float32 range are excluded, as they would overflow the standard deviation.
_FLOAT32_MAX = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class Layer:
    """Attention layer with per-unit keys, queries, gains and, once computed, mean residuals."""

    keys: np.ndarray
    queries: np.ndarray
    gains: np.ndarray
    readings: np.ndarray | None = None

    def correction(self, features: np.ndarray) -> np.ndarray:
        """Return this layer's additive correction to the prediction of each standardized row."""
        scores = features @ self.queries.T
        attention = np.exp(scores - scores.max(axis=1, keepdims=True))
        return attention @ (self.gains * self.readings) / attention.sum(axis=1)


def read_layers(units_df: DataFrame) -> list[Layer]:
    """Read layers from a table of ``layer``, ``key_weights``, ``query_weights`` and ``gain``."""
    columns = ["layer", "key_weights", "query_weights", "gain"]
    rows = sorted(units_df.select(columns).take(MAX_UNITS + 1))
    if not 0 < len(rows) <= MAX_UNITS:
        raise ValueError(f"An in-context model needs from 1 to {MAX_UNITS} units")
    layers = (
        [unit[1:] for unit in units]
        for _, units in groupby(rows, lambda unit: unit.layer)
    )
    return [Layer(*map(np.array, zip(*units))) for units in layers]


@dataclass(frozen=True)
class _ContextState:
    """The context's feature means and standard deviations, target mean, and encoded layers."""

    means: np.ndarray
    deviations: np.ndarray
    start: float
    layers: tuple[Layer, ...] = ()

    def standardize(self, inputs: pa.Array) -> np.ndarray:
        features = (to_matrix(inputs, len(self.means)) - self.means) / self.deviations
        return np.nan_to_num(features).clip(-_CLIP_LIMIT, _CLIP_LIMIT)

    def predict(self, features: np.ndarray) -> np.ndarray:
        corrections = (layer.correction(features) for layer in self.layers)
        return sum(corrections, np.full(len(features), self.start))


def _init_context_state(context: TrainingSet, num_features: int) -> _ContextState:
    values_df = context.rows.select(
        F.posexplode(F.array_append("inputs", F.col("target")))
    )
    grouped = values_df.filter(F.abs("col") <= _FLOAT32_MAX).groupBy("pos")
    means = np.zeros(num_features + 1)
    stddevs = np.ones(num_features + 1)
    for pos, mean, stddev in grouped.agg(F.avg("col"), F.stddev_pop("col")).collect():
        means[pos], stddevs[pos] = mean, stddev or 1
    return _ContextState(means[:-1], stddevs[:-1], means[-1])


def _encode_context_layer(
    context: TrainingSet, state: _ContextState, layer: Layer
) -> _ContextState:
    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((2, len(layer.gains)))
        for batch in batches:
            features = state.standardize(batch["inputs"])
            attention = np.exp(features @ layer.keys.T)
            residuals = batch["target"].to_numpy() - state.predict(features)
            sums += [residuals @ attention, attention.sum(axis=0)]
        return sums

    weighted_sum, total_weight = context.add_up(
        ["inputs", "target"], compute_partial_sums
    )
    return replace(
        state,
        layers=(*state.layers, replace(layer, readings=weighted_sum / total_weight)),
    )


def score_in_context(
    training_set: TrainingSet, df: DataFrame, layers: Sequence[Layer]
) -> DataFrame:
    """Return the ``prediction`` and context size (``context_rows``) for each ``row_id`` in ``df``.

    Features are taken in column order and standardized with the context's statistics. Categorical
    features are ordinal-encoded by the context's levels, and missing values are mean-imputed.
    """
    features = feature_names(training_set.rows)
    if any(layer.keys.shape[1:] != (len(features),) for layer in layers):
        raise ValueError(f"The model does not take {len(features)} features")
    encoder = OrdinalEncoder.fit(training_set.rows)
    train_df = encoder.transform(training_set.rows)
    query_df = encoder.transform(df)
    context = replace(training_set, rows=train_df).packed(feature_kinds(train_df))
    state = _init_context_state(context, len(features))
    for layer in layers:
        state = _encode_context_layer(context, state, layer)

    @F.arrow_udf("double")
    def predict_udf(values: pa.Array) -> pa.Array:
        return pa.array(state.predict(state.standardize(values)))

    context_size = F.lit(training_set.count).cast("bigint").alias("context_rows")
    inputs = model_inputs(query_df, feature_kinds(train_df))
    return query_df.select(
        "row_id", context_size, predict_udf(inputs).alias("prediction")
    )
