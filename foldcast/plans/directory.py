"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from foldcast.plans import (
    features,
    folds,
    logs,
    profiles,
    runs,
    scoring,
    streams,
    training,
)


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


BATCH_QUERIES = _discover_queries(
    folds, profiles, features, training, scoring, runs, logs
)
STREAM_QUERIES = _discover_queries(streams)
