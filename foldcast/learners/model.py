"""Base classes and shared prediction helpers for fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.arrays import to_list_array, to_matrix
from foldcast.functions.schema import quote
from foldcast.functions.wide import array_of
from foldcast.learners.basis import Basis, model_inputs, merge_basis_inputs
from foldcast.operators.joins import join_lookups
from foldcast.operators.sizes import SizedTable
from foldcast.storage import files


class Model(ABC):
    """A fitted regressor together with its feature preprocessing."""

    kind: ClassVar[str]

    @abstractmethod
    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction to raw feature rows, batch or streaming. Rows are independent."""

    @abstractmethod
    def describe(self, spark: SparkSession, directory: str, name: str) -> dict:
        """Write any auxiliary files to ``directory`` and return the rest of the model as a dict."""

    def write(self, spark: SparkSession, directory: str, name: str = "model") -> str:
        """Save the model as ``<name>.json`` in ``directory`` and return the file name."""
        document = {"kind": self.kind, **self.describe(spark, directory, name)}
        files.write_json(spark, f"{directory}/{name}.json", document)
        return f"{name}.json"


class BasisModel(Model):
    """A small model evaluated on Arrow batches of feature values mapped to basis positions."""

    basis: Basis

    @abstractmethod
    def evaluate(self, positions: np.ndarray) -> np.ndarray:
        """Return predictions for the output of ``basis.locate``."""

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return predict_all(df, [self], output_col).withColumn(
            output_col, F.col(output_col)[0]
        )


@dataclass(frozen=True, eq=False)
class LevelEffects:
    """Lookup table from each ``level`` of ``features`` to an array of per-model ``effects``.

    The models share the table, so it is stored only once, under ``name``.
    """

    name: str
    features: tuple[str, ...]
    levels: SizedTable

    @staticmethod
    def keys(df: DataFrame, features: Sequence[str]) -> Column:
        """Return an array of each feature's ``level`` key, null for a missing value or column."""
        hash_exprs = (
            (
                f"nvl2({quote(name)}, xxhash64({i}, string({quote(name)})), null)"
                if name in df.columns
                else "null"
            )
            for i, name in enumerate(features)
        )
        return array_of(hash_exprs, "bigint")

    def add(
        self, df: DataFrame, prediction_col: str, member_indices: Column
    ) -> DataFrame:
        """Add each row's effects to its array of predictions from the ``member_indices`` models."""
        join_keys = self.keys(df, self.features)
        lookup_cols = {f"_level{i}": f"_effects{i}" for i in range(len(self.features))}
        lookups = [
            (
                SizedTable(
                    self.levels.table.toDF(level_col, effects_col), self.levels.size
                ),
                [level_col],
            )
            for level_col, effects_col in lookup_cols.items()
        ]

        def add_effects(prediction: Column, member: Column) -> Column:
            effects = (
                F.coalesce(F.get(name, member), F.lit(0.0))
                for name in lookup_cols.values()
            )
            return sum(effects, prediction)

        keyed_df = df.withColumns(
            {level_col: join_keys[i] for i, level_col in enumerate(lookup_cols)}
        )
        adjusted = F.zip_with(prediction_col, member_indices, add_effects)
        return (
            join_lookups(keyed_df, lookups)
            .withColumn(prediction_col, adjusted)
            .drop(*lookup_cols, *lookup_cols.values())
        )


@dataclass(frozen=True)
class LevelEffectsModel(Model):
    """A basis model plus the level effects at index ``member`` of its family's shared table."""

    kind = "levelled"

    base: BasisModel
    effects: LevelEffects
    member: int

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        return predict_all(df, [self], output_col).withColumn(
            output_col, F.col(output_col)[0]
        )

    def describe(self, spark: SparkSession, directory: str, name: str) -> dict:
        if not files.exists(spark, path := f"{directory}/{self.effects.name}"):
            self.effects.levels.table.write.parquet(path)
        return {
            "base": {
                "kind": self.base.kind,
                **self.base.describe(spark, directory, name),
            },
            "member": self.member,
            "effects": self.effects.name,
            "features": self.effects.features,
            "size": self.effects.levels.size,
        }


def _get_shared_effects(models: Sequence[Model]) -> LevelEffects | None:
    names = {
        model.effects.name if isinstance(model, LevelEffectsModel) else None
        for model in models
    }
    return models[0].effects if len(names) == 1 and None not in names else None


def predict_all(df: DataFrame, models: Sequence[Model], output_col: str) -> DataFrame:
    """Add an array column with every model's prediction. Basis models share one Python UDF call."""
    if effects := _get_shared_effects(models):
        df = predict_all(df, [model.base for model in models], output_col)
        return effects.add(df, output_col, F.lit([model.member for model in models]))
    if not all(isinstance(model, BasisModel) for model in models):
        temp_cols = [f"_{output_col}_{i}" for i in range(len(models))]
        for model, temp_col in zip(models, temp_cols):
            df = model.predict(df, temp_col)
        return df.withColumn(output_col, F.array(*temp_cols)).drop(*temp_cols)

    bases = list(dict.fromkeys(model.basis for model in models))
    kinds, input_indices = merge_basis_inputs(bases)
    basis_indices = [bases.index(model.basis) for model in models]

    @F.arrow_udf("array<double>")
    def predict_udf(values: pa.Array) -> pa.Array:
        inputs = to_matrix(values, len(kinds))
        positions = [
            basis.locate(inputs[:, indices])
            for basis, indices in zip(bases, input_indices)
        ]
        predictions = [
            model.evaluate(positions[i]) for model, i in zip(models, basis_indices)
        ]
        return to_list_array(np.column_stack(predictions))

    return df.withColumn(output_col, predict_udf(model_inputs(df, kinds)))


def predict_selected(
    df: DataFrame, models: Sequence[Model], model_index: Column, output_col: str
) -> DataFrame:
    """Add each row's prediction from the basis model selected by the 0-based ``model_index``.

    All models must share the same basis terms.
    """
    if effects := _get_shared_effects(models):
        df = predict_selected(
            df, [model.base for model in models], model_index, output_col
        )
        member = F.lit([model.member for model in models])[model_index]
        df = effects.add(
            df.withColumn(output_col, F.array(output_col)), output_col, F.array(member)
        )
        return df.withColumn(output_col, F.col(output_col)[0])
    basis = models[0].basis

    @F.arrow_udf("double")
    def predict_udf(values: pa.Array, model_indices: pa.Array) -> pa.Array:
        positions = basis.locate(to_matrix(values, len(basis.terms)))
        predictions = np.empty(len(positions))
        for i, model in enumerate(models):
            mask = model_indices.to_numpy() == i
            predictions[mask] = model.evaluate(positions[mask])
        return pa.array(predictions)

    return df.withColumn(
        output_col, predict_udf(model_inputs(df, basis.kinds), model_index)
    )
