"""Model persistence.

A model is stored as a JSON file, with its trees and level tables alongside as Parquet. Nothing is
pickled, so loading never executes stored code, and a model directory can be copied anywhere.
"""

import posixpath
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from foldcast.learners.additive import AdditiveModel
from foldcast.learners.attention import AttentionModel
from foldcast.learners.boosting import TreeModel
from foldcast.learners.ensembles import (
    FoldEnsemble,
    MeanEnsemble,
    Scaler,
    WeightedEnsemble,
)
from foldcast.learners.model import LevelEffects, LevelEffectsModel, Model
from foldcast.operators.sizes import SizedTable
from foldcast.sources.positional import natural_order
from foldcast.storage import editions, files

MODEL_FILE = "model.json"
SCORES_FILE = "metrics.json"

_LEVEL_EFFECTS_SCHEMA = "level bigint, effects array<float>"


def save_model(
    spark: SparkSession, model: Model, output_path: str, metrics: dict | None = None
) -> str:
    """Save a model and optional metrics as a new edition of ``output_path``."""
    with editions.new_edition(spark, output_path) as directory:
        model.write(spark, directory)
        if metrics is not None:
            files.write_json(spark, f"{directory}/{SCORES_FILE}", metrics)
    return directory


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model file or a directory's ``model.json``, else a mean ensemble of its models."""
    if path.endswith(".json"):
        return _read(spark, path)
    directory = editions.resolve_read_path(spark, path)
    if files.exists(spark, f"{directory}/{MODEL_FILE}"):
        return _read(spark, f"{directory}/{MODEL_FILE}")
    return load_mean_ensemble(spark, directory, "*.json")


def load_mean_ensemble(spark: SparkSession, path: str, pattern: str) -> MeanEnsemble:
    """Load the model files matching ``pattern`` as a mean ensemble. Raises if none match."""
    directory = editions.resolve_read_path(spark, path)
    filenames = [
        name
        for name in _list_matching_files(spark, directory, pattern)
        if name != SCORES_FILE
    ]
    if not filenames:
        raise FileNotFoundError(f"No model in {path} matches {pattern}")
    return _load_members(spark, directory, filenames)


def load_fold_ensemble(spark: SparkSession, path: str) -> FoldEnsemble:
    """Load a directory's cross-validation models. Raises unless they match its scalers 1:1."""
    directory = editions.resolve_read_path(spark, path)
    model_files = _list_matching_files(spark, directory, "member*.json")
    scaler_files = _list_matching_files(spark, directory, "scaler*.json")
    ensemble = FoldEnsemble(
        [_read(spark, f"{directory}/{name}") for name in model_files],
        [
            Scaler(**files.read_json(spark, f"{directory}/{name}"))
            for name in scaler_files
        ],
    )
    if [name.replace("member", "scaler") for name in model_files] != scaler_files:
        raise ValueError(f"The scalers in {path} belong to other folds than the models")
    return ensemble


def _list_matching_files(
    spark: SparkSession, directory: str, pattern: str
) -> list[str]:
    filenames = (
        name
        for name in files.list_children(spark, directory)
        if fnmatchcase(name, pattern)
    )
    return sorted(filenames, key=natural_order)


def _load_members(
    spark: SparkSession, directory: str, filenames: list[str]
) -> MeanEnsemble:
    return MeanEnsemble(
        {
            name.removesuffix(".json"): _read(spark, f"{directory}/{name}")
            for name in filenames
        }
    )


def _read(spark: SparkSession, path: str) -> Model:
    return _deserialize_model(spark, path, files.read_json(spark, path))


def _deserialize_model(spark: SparkSession, path: str, document: dict) -> Model:
    directory = posixpath.dirname(path) or "."
    match document.get("kind"):
        case LevelEffectsModel.kind:
            name = document["effects"]
            reader = spark.read.schema(_LEVEL_EFFECTS_SCHEMA)
            levels = SizedTable(reader.parquet(f"{directory}/{name}"), document["size"])
            effects = LevelEffects(name, tuple(document["features"]), levels)
            base = _deserialize_model(spark, path, document["base"])
            return LevelEffectsModel(base, effects, document["member"])
        case AdditiveModel.kind:
            return AdditiveModel.from_json(document)
        case AttentionModel.kind:
            return AttentionModel.from_json(document)
        case TreeModel.kind:
            return TreeModel.read(spark, directory, document)
        case MeanEnsemble.kind:
            return _load_members(spark, directory, document["members"])
        case FoldEnsemble.kind:
            return load_fold_ensemble(spark, directory)
        case WeightedEnsemble.kind:
            family_files = document["families"].items()
            families = {
                name: _read(spark, f"{directory}/{file}") for name, file in family_files
            }
            return WeightedEnsemble(families, document["weights"])
    raise ValueError(f"{path} is not a saved model")
