"""Per-run ridge meta-models that stack the predictions of the three model families.

One aggregation computes every run's covariances, and the three normal equations are solved with
column expressions, so any number of runs is fitted in a single pass.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.metrics import MODEL_FAMILIES, mse
from foldcast.operators.blending import average_by_family, get_member_values
from foldcast.operators.evaluation import join_targets
from foldcast.operators.joins import join_lookup
from foldcast.operators.sizes import SizedTable
from foldcast.storage.scratch import materialize

MIN_FIT_ROWS = 5
PARAMETER_COLUMNS = ["intercept", *(f"{family}_coef" for family in MODEL_FAMILIES)]

_VARIABLES = (*MODEL_FAMILIES, "target")


@dataclass(frozen=True)
class StackingResult:
    """The fitted ``models`` for all runs, and a ``report`` that adds their test error."""

    models: DataFrame
    report: DataFrame


def _matrix_entry_name(row: str, column: str) -> str:
    """Return the name of a normal-equation entry; column ``target`` is the right-hand side."""
    return f"{row}_by_{column}"


def _gauss_jordan_step(equations: DataFrame, pivot: str) -> DataFrame:
    """Apply one Gauss-Jordan elimination step. A positive definite matrix needs no row swaps."""
    entries = {}
    for column in _VARIABLES:
        scaled = F.try_divide(
            _matrix_entry_name(pivot, column), _matrix_entry_name(pivot, pivot)
        )
        for row in MODEL_FAMILIES:
            reduced = (
                F.col(_matrix_entry_name(row, column))
                - F.col(_matrix_entry_name(row, pivot)) * scaled
            )
            entries[_matrix_entry_name(row, column)] = (
                scaled if row == pivot else reduced
            )
    return equations.withColumns(entries)


def _is_complete(stage: str) -> Column:
    return (F.col("stage") == stage) & sum(
        map(F.col, MODEL_FAMILIES), F.col("target")
    ).isNotNull()


def meta_prediction() -> Column:
    """Return the meta-model prediction from a row's family means and ``PARAMETER_COLUMNS``."""
    return sum(
        (F.col(family) * F.col(f"{family}_coef") for family in MODEL_FAMILIES),
        F.col("intercept"),
    )


def fit_meta_models(df: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Fit each run's model on its complete validation rows. The intercept is not penalized."""
    masked_columns = {
        name: F.when(_is_complete("valid"), F.col(name)) for name in _VARIABLES
    }
    row_count = F.count("target")

    def build_scatter_entry(row: str, column: str) -> Column:
        entry = F.covar_pop(row, column) * row_count + (
            penalty if row == column else 0.0
        )
        return entry.alias(_matrix_entry_name(row, column))

    equations = (
        df.withColumns(masked_columns)
        .groupBy("run_id")
        .agg(
            row_count.alias("fit_rows"),
            *(F.avg(name).alias(f"{name}_mean") for name in _VARIABLES),
            *(
                build_scatter_entry(row, column)
                for row in MODEL_FAMILIES
                for column in _VARIABLES
            ),
        )
    )
    coefs = [F.col(_matrix_entry_name(family, "target")) for family in MODEL_FAMILIES]
    mean_offset = sum(
        coef * F.col(f"{family}_mean") for coef, family in zip(coefs, MODEL_FAMILIES)
    )
    has_enough_rows = F.col("fit_rows") >= MIN_FIT_ROWS
    params = [F.col("target_mean") - mean_offset, *coefs]
    return reduce(_gauss_jordan_step, MODEL_FAMILIES, equations).select(
        "run_id",
        "fit_rows",
        *(
            F.when(has_enough_rows, param).alias(name)
            for param, name in zip(params, PARAMETER_COLUMNS)
        ),
    )


def stack_families(
    outputs: DataFrame, members: DataFrame, targets: DataFrame, penalty: float = 1.0
) -> StackingResult:
    """Fit each run's meta-model on the validation rows and evaluate it on the test rows."""
    family_means = materialize(
        join_targets(average_by_family(get_member_values(outputs, members)), targets)
    )
    models = SizedTable.of(fit_meta_models(family_means, penalty))
    test_metrics = (
        join_lookup(family_means.filter(_is_complete("test")), models, ["run_id"])
        .withColumn("prediction", meta_prediction())
        .groupBy("run_id")
        .agg(
            F.count("*").alias("test_rows"),
            F.sqrt(mse("prediction")).alias("test_rmse"),
        )
    )
    report = models.table.join(test_metrics, "run_id", "left").fillna(0, ["test_rows"])
    return StackingResult(
        models.table,
        report.select(
            "run_id", "fit_rows", "test_rows", *PARAMETER_COLUMNS, "test_rmse"
        ),
    )
