"""Helpers for building small tables and comparing results."""

import math
import os
import statistics
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from foldcast.jobs.run import open_metric_log

NAN = math.nan
INF = math.inf


def get_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(root) / name)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables it references in ``data_dir``.

    The tables are materialized rather than registered as views: Parquet statistics exclude
    NaN, so DuckDB would wrongly infer that the data contains no NaN values.
    """
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            if path.stem in sql:
                conn.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{source}')"
                )
        return pa.table(conn.sql(sql))


def query(sql: str, data_dir: str) -> pd.DataFrame:
    """Return the result of :func:`run_duckdb_sql` as a pandas DataFrame."""
    return run_duckdb_sql(sql, data_dir).to_pandas()


def to_sorted_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by the given columns."""
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def compute_r2(target: Sequence[float], prediction: Sequence[float]) -> float:
    """Compute R^2 (1 - SSE/SST) over pairs where both target and prediction are finite."""
    target = np.asarray(target, float)
    prediction = np.asarray(prediction, float)
    is_finite = np.isfinite(target) & np.isfinite(prediction)
    return 1 - np.mean((target[is_finite] - prediction[is_finite]) ** 2) / np.var(
        target[is_finite]
    )


def prune_trials_reference(curves):
    """Apply median pruning to learning curves of (step, metric value) pairs.

    Yield each trial's state, last step, last value and number of previously completed trials.
    """
    completed_trials = []
    for curve in curves:
        outcome = ("complete", *curve[-1])
        for i, (step, metric_value) in enumerate(
            curve if len(completed_trials) >= 5 else []
        ):
            prior_values = [trial[step] for trial in completed_trials if step in trial]
            if prior_values and max(
                value for _, value in curve[: i + 1]
            ) < statistics.median(prior_values):
                outcome = ("pruned", step, metric_value)
                break
        yield (*outcome, len(completed_trials))
        if outcome[0] == "complete":
            completed_trials.append(dict(curve))


def get_latest_version_dir(output_dir: Path | str) -> Path:
    """Return the directory of an output's latest complete version."""
    return max(Path(output_dir).glob("edition=*/_COMPLETE")).parent


def read_csv_parts(directory: Path) -> pd.DataFrame:
    """Read and concatenate a directory's CSV part files in filename order."""
    paths = sorted(directory.glob("*.csv"))
    parts = [pd.read_csv(path, float_precision="round_trip") for path in paths]
    return pd.concat([part for part in parts if len(part)], ignore_index=True)


def read_logged_metrics(spark: SparkSession, output_dir: Path | str) -> dict[str, list]:
    """Return the metric values logged in an output directory, grouped by tag in write order."""
    events_pdf = to_sorted_pandas(
        open_metric_log(spark, str(output_dir)).events(), "event_id"
    )
    return events_pdf.groupby("tag")["reading"].agg(list).to_dict()


def _sort_key(row: Sequence) -> list:
    return [(value is None, 0 if value is None else value) for value in row]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows, ignoring row order."""

    def normalize_type(data_type: pa.DataType) -> object:
        return [data_type.value_type] if pa.types.is_list(data_type) else data_type

    assert [(field.name, normalize_type(field.type)) for field in actual.schema] == [
        (field.name, normalize_type(field.type)) for field in expected.schema
    ]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            map(_values_equal, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
