"""Feature preprocessing for the additive models and the attention network.

Numeric features are quantile-transformed using the training data, which limits the influence of
outliers. Categorical features get one slot (design matrix column) per frequent level. Rare levels
share a slot and get their individual effects from :mod:`foldcast.learners.levels`. Missing values
map to the last slot, so encoded rows never contain nulls. The size of a basis depends on the
features, not on the row count.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.schema import FeatureKind, feature_kinds, quote
from foldcast.functions.values import EPOCH_MICROS_SQL
from foldcast.functions.wide import TO_DOUBLE_SQL, HASH_SQL, array_of, expand_template
from foldcast.learners.bands import Band
from foldcast.learners.search import THOROUGH, Effort
from foldcast.operators.columns import find_missing_columns
from foldcast.operators.profiling import (
    has_value,
    top_k_by_count,
    aggregate_per_feature,
    value_counts,
)

_CATEGORICAL_KINDS = (FeatureKind.TEXT, FeatureKind.BOOLEAN)
_SKETCH_ACCURACY = 500


def _to_double_sql(name: str, kind: FeatureKind) -> str:
    """Return SQL that encodes a feature as a double.

    Categorical values are encoded as 53 bits of their hash, so strings never leave the JVM.
    """
    expr = quote(name)
    if kind == FeatureKind.TIMESTAMP:
        expr = EPOCH_MICROS_SQL.format(expr)
    elif kind in _CATEGORICAL_KINDS:
        expr = f"shiftright({HASH_SQL.format(f'string({expr})')}, 11)"
    return TO_DOUBLE_SQL.format(expr)


def model_inputs(df: DataFrame, kinds: Mapping[str, FeatureKind]) -> Column:
    """Assemble the features into an ``inputs`` array of doubles, zero-filling missing columns."""
    missing_cols = find_missing_columns(df, list(kinds))
    exprs = (
        "0" if name in missing_cols else _to_double_sql(name, kind)
        for name, kind in kinds.items()
    )
    return array_of(exprs, "double").alias("inputs")


@dataclass(frozen=True)
class Term:
    """A feature and its sorted ``points``: quantile knots, or the hashes of its frequent levels.

    ``rare_levels`` is the number of levels not included in ``points``.
    """

    feature: str
    kind: FeatureKind
    points: tuple[float, ...]
    rare_levels: int = 0

    @property
    def categorical(self) -> bool:
        """Whether the points are categorical levels rather than knots."""
        return self.kind in _CATEGORICAL_KINDS

    @property
    def slots(self) -> int:
        """The slot count: one per point, one for rare levels if categorical, and one for nulls."""
        return len(self.points) + self.categorical + 1

    def locate(self, values: np.ndarray) -> np.ndarray:
        """Map values to slot positions, interpolating between knots. Nulls map to the last slot."""
        points = np.array(self.points)
        num_points = len(self.points)
        if self.categorical:
            slots = np.searchsorted(points, values).clip(max=num_points - 1)
            return np.where(
                points[slots] == values, slots, num_points + np.isnan(values)
            )
        return np.where(
            np.isfinite(values),
            np.interp(values, points, np.arange(num_points)),
            num_points,
        )

    def factor(self, slots: np.ndarray, level: int) -> np.ndarray:
        """Encode slot positions as a ``level`` indicator if categorical, else scale to [-2, 2]."""
        num_points = len(self.points)
        if self.categorical:
            return slots == level
        return np.where(
            slots < num_points, (slots / max(num_points - 1, 1) - 0.5) * 4, 0
        )


class Interaction(NamedTuple):
    """An additional curve over ``term``, multiplied by a factor of the ``other`` term."""

    term: int
    other: int
    level: int


@dataclass(frozen=True)
class Basis:
    """The design matrix layout: the intercept in slot 0, followed by the slots of each curve.

    ``center`` is a typical target value. Sums are centered on it for numerical stability.
    """

    terms: tuple[Term, ...]
    center: float
    interactions: tuple[Interaction, ...] = ()

    @property
    def kinds(self) -> dict[str, FeatureKind]:
        """The kind of each input feature, in term order."""
        return {term.feature: term.kind for term in self.terms}

    @property
    def plain(self) -> Self:
        """The basis with main effects only, dropping the trailing interaction slots."""
        return replace(self, interactions=())

    @property
    def rare_terms(self) -> list[Term]:
        """The categorical terms that have rare levels."""
        return [term for term in self.terms if term.rare_levels]

    @property
    def curves(self) -> list[Term]:
        """The term of each curve: main effects in order, followed by interactions."""
        return [
            *self.terms,
            *(self.terms[interaction.term] for interaction in self.interactions),
        ]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each curve, followed by the total number of slots."""
        return np.cumsum([1, *(term.slots for term in self.curves)])

    @property
    def width(self) -> int:
        """The total number of slots."""
        return int(self.starts[-1])

    @property
    def factors(self) -> list[tuple[int, int]]:
        """The term index and level of each column of :meth:`compact`."""
        return [
            (term_idx, level)
            for term_idx, term in enumerate(self.terms)
            for level in range(len(term.points) if term.categorical else 1)
        ]

    @property
    def compact_width(self) -> int:
        """The number of columns returned by :meth:`compact`."""
        return max(1, len(self.factors))

    def locate(self, inputs: np.ndarray) -> np.ndarray:
        """Map each value of an input matrix to its slot position within its term."""
        positions = np.empty(inputs.shape, order="F")
        for col_idx, term in enumerate(self.terms):
            positions[:, col_idx] = term.locate(inputs[:, col_idx])
        return positions

    def along_curves(
        self, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray | float]]:
        """Yield the per-row slot positions and multiplier for each curve."""
        yield from ((slots, 1.0) for slots in positions.T)
        for term_idx, other_idx, level in self.interactions:
            yield positions[:, term_idx], self.terms[other_idx].factor(
                positions[:, other_idx], level
            )

    def design(self, positions: np.ndarray) -> np.ndarray:
        """Build the null-free float32 design matrix, with one column per slot.

        A value between two knots is linearly interpolated across both columns.
        """
        matrix = self._columns(positions, first_curve=0, first_slot=0)
        matrix[:, 0] = 1
        return matrix

    def interaction_design(self, positions: np.ndarray) -> np.ndarray:
        """Build only the interaction columns of :meth:`design`."""
        return self._columns(positions, len(self.terms), self.starts[len(self.terms)])

    def _columns(
        self, positions: np.ndarray, first_curve: int, first_slot: int
    ) -> np.ndarray:
        starts = self.starts - first_slot
        row_indices = np.arange(len(positions))
        matrix = np.zeros((len(positions), starts[-1]), np.float32)
        curves = zip(starts, self.along_curves(positions))
        for start, (slots, factor) in islice(curves, first_curve, None):
            lower = slots.astype(int)
            upper_weight = slots - lower
            matrix[row_indices, start + lower + (upper_weight > 0)] = (
                upper_weight * factor
            )
            matrix[row_indices, start + lower] = (1 - upper_weight) * factor
        return matrix

    def bands(self, positions: np.ndarray) -> list[Band]:
        """Return the columns of :meth:`design` as sparse bands, excluding the intercept."""
        return self._bands(positions, first_curve=0, first_slot=0)

    def interaction_bands(self, positions: np.ndarray) -> list[Band]:
        """Return the columns of :meth:`interaction_design` as sparse bands."""
        return self._bands(positions, len(self.terms), self.starts[len(self.terms)])

    def _bands(
        self, positions: np.ndarray, first_curve: int, first_slot: int
    ) -> list[Band]:
        term_indices = [
            *range(len(self.terms)),
            *(interaction.term for interaction in self.interactions),
        ]
        curves = zip(
            term_indices, self.starts - first_slot, self.along_curves(positions)
        )
        weights_by_term: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for term_idx, start, (slots, factor) in islice(curves, first_curve, None):
            upper_weight = slots - slots.astype(int)
            weights_by_term[term_idx][start] = ((1 - upper_weight) * factor).astype(
                np.float32
            )
            if upper_weight.any():
                weights_by_term[term_idx][start + 1] = (upper_weight * factor).astype(
                    np.float32
                )
        return [
            Band.of(weights, positions[:, i], self.terms[i].slots)
            for i, weights in weights_by_term.items()
        ]

    def compact_bands(self, positions: np.ndarray) -> list[Band]:
        """Return the columns of :meth:`compact` as one band per term."""
        bands = []
        for col_idx, (term_idx, level) in enumerate(self.factors):
            term = self.terms[term_idx]
            slots = positions[:, term_idx]
            if not term.categorical:
                bands.append(
                    Band.dense({col_idx: term.factor(slots, level).astype(np.float32)})
                )
            elif level == 0:
                is_frequent = (slots < len(term.points)).astype(np.float32)
                bands.append(
                    Band.of(
                        {col_idx: is_frequent}, slots * is_frequent, len(term.points)
                    )
                )
        return bands

    def compact(self, positions: np.ndarray) -> np.ndarray:
        """Build a null-free float32 matrix of centered numeric features and one-hot levels."""
        matrix = np.zeros((len(positions), self.compact_width), np.float32)
        for col_idx, (term_idx, level) in enumerate(self.factors):
            matrix[:, col_idx] = self.terms[term_idx].factor(
                positions[:, term_idx], level
            )
        return matrix

    def to_json(self) -> dict:
        """Serialize the basis to a JSON-compatible dict."""
        return {**vars(self), "terms": [vars(term) for term in self.terms]}

    @classmethod
    def from_json(cls, document: Mapping) -> Self:
        """Deserialize a basis from the output of :meth:`to_json`."""
        terms = (
            Term(
                term["feature"],
                FeatureKind(term["kind"]),
                tuple(term["points"]),
                term["rare_levels"],
            )
            for term in document["terms"]
        )
        interactions = (Interaction(*fields) for fields in document["interactions"])
        return cls(tuple(terms), document["center"], tuple(interactions))


def merge_basis_inputs(
    bases: Sequence[Basis],
) -> tuple[dict[str, FeatureKind], list[list[int]]]:
    """Return the union of the bases' input features and each basis's indices into that union."""
    kinds = {name: kind for basis in bases for name, kind in basis.kinds.items()}
    index_by_name = {name: i for i, name in enumerate(kinds)}
    return kinds, [[index_by_name[name] for name in basis.kinds] for basis in bases]


def fit_basis(train_df: DataFrame, effort: Effort = THOROUGH) -> Basis:
    """Fit a single basis on the training data."""
    return fit_bases(train_df, [], effort)[()]


def fit_bases(
    train_df: DataFrame, keys: Sequence[str], effort: Effort = THOROUGH
) -> dict[tuple, Basis]:
    """Fit one basis per model group, grouping by ``keys``. All-null features are skipped."""
    kinds = {**feature_kinds(train_df), "target": FeatureKind.FLOAT}
    categorical_kinds = {
        name: kind for name, kind in kinds.items() if kind in _CATEGORICAL_KINDS
    }
    numeric_kinds = {
        name: kind for name, kind in kinds.items() if name not in categorical_kinds
    }
    quantiles_df = _compute_quantile_knots(train_df, keys, numeric_kinds, effort.knots)
    levels_df = _find_frequent_levels(
        train_df, keys, categorical_kinds, effort.own_levels
    )

    terms_by_group: dict[tuple, dict[str, Term]] = defaultdict(dict)
    for *group, name, points, num_rare in quantiles_df.union(levels_df).collect():
        terms_by_group[tuple(group)][name] = Term(
            name, kinds[name], tuple(sorted(set(points))), num_rare
        )
    bases = {}
    for group, terms in terms_by_group.items():
        target_knots = terms.pop("target").points
        ordered_terms = tuple(terms[name] for name in kinds if name in terms)
        bases[group] = Basis(ordered_terms, center=target_knots[len(target_knots) // 2])
    return bases


def _encode_as_doubles(
    df: DataFrame, keys: Sequence[str], kinds: Mapping[str, FeatureKind]
) -> DataFrame:
    exprs = (
        f"{_to_double_sql(name, kind)} AS {quote(name)}" for name, kind in kinds.items()
    )
    return df.selectExpr(*keys, *exprs)


def _compute_quantile_knots(
    train_df: DataFrame,
    keys: Sequence[str],
    kinds: Mapping[str, FeatureKind],
    num_knots: int,
) -> DataFrame:
    """Compute each knot as the median of its per-partition quantile estimates.

    Each partition is a random sample. Sketches are never merged, so the result does not depend on
    task completion order.
    """
    percentiles = ", ".join(
        f"{percentile}D" for percentile in np.linspace(0.01, 0.99, num_knots)
    )
    finite_sql = "if(abs({0}) < double('infinity'), {0}, null)"
    sketch_sql = (
        f"percentile_approx({finite_sql}, array({percentiles}), {_SKETCH_ACCURACY})"
    )
    encoded_df = _encode_as_doubles(train_df, keys, kinds).withColumn(
        "_part", F.spark_partition_id()
    )
    return (
        aggregate_per_feature(
            encoded_df,
            [*keys, "_part"],
            list(kinds),
            {"points": expand_template(sketch_sql, kinds)},
        )
        .select(*keys, "feature", F.posexplode("points").alias("knot", "point"))
        .groupBy(*keys, "feature", "knot")
        .agg(
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY point)").alias("point")
        )
        .groupBy(*keys, "feature")
        .agg(F.collect_list("point"), F.lit(0))
    )


def _find_frequent_levels(
    train_df: DataFrame,
    keys: Sequence[str],
    kinds: Mapping[str, FeatureKind],
    max_levels: int,
) -> DataFrame:
    counts_df = value_counts(
        _encode_as_doubles(train_df, keys, kinds), keys, list(kinds)
    ).filter(has_value())
    return (
        top_k_by_count(counts_df, [*keys, "feature"], ["real"], max_levels)
        .groupBy(*keys, "feature")
        .agg(F.collect_list("real").alias("points"))
        .join(counts_df.groupBy(*keys, "feature").count(), [*keys, "feature"])
        .select(*keys, "feature", "points", F.col("count") - F.size("points"))
    )
