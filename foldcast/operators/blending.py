"""Combine the raw outputs of ensemble members into one prediction per row.

``outputs`` has one row per run, family, member and predicted row, and may contain duplicates.
``members`` lists each run's models with their target scalers, and ``ensembles`` each run's scores.
"""

import logging
import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.metrics import MODEL_FAMILIES, proportional_weights
from foldcast.functions.values import clamp, finite_or_null
from foldcast.operators.joins import join_lookup
from foldcast.operators.ordering import add_row_index
from foldcast.operators.scaling import unscale_prediction
from foldcast.storage.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

MEMBER_KEY = ["run_id", "family", "member_no"]
ROW_KEY = ["run_id", "row_id"]

# Default sampling interval: spot checks keep the rows whose index is a multiple of this.
SPOT_CHECK_STEP = 100

# Maximum number of examples listed in a warning.
_MAX_WARNING_EXAMPLES = 20


def filter_outputs(outputs: DataFrame, family: str, stage: str) -> DataFrame:
    """Return the outputs of one model family for one stage (validation or test)."""
    return outputs.filter((F.col("family") == family) & (F.col("stage") == stage))


def with_unscaled_value(outputs: DataFrame, members: DataFrame) -> DataFrame:
    """Replace ``prediction`` with ``value``: unscaled for k-fold models, null if not finite."""
    scalers = members.select(*MEMBER_KEY, "target_mean", "target_scale")
    value = F.when(F.col("family") == "kfold", unscale_prediction("prediction"))
    return (
        join_lookup(outputs, scalers, MEMBER_KEY)
        .withColumn("value", finite_or_null(value.otherwise(F.col("prediction"))))
        .drop("prediction", "target_mean", "target_scale")
    )


def get_member_values(
    outputs: DataFrame, members: DataFrame | None = None
) -> DataFrame:
    """Return the deduplicated outputs with ``value`` in target units, or null if not finite.

    ``members`` is only needed for k-fold models, whose outputs are standardized.
    """
    deduplicated_df = outputs.select(
        *MEMBER_KEY, "stage", "row_id", "prediction"
    ).distinct()
    if members is not None:
        return with_unscaled_value(deduplicated_df, members)
    value = F.when(F.col("family") != "kfold", finite_or_null("prediction"))
    return deduplicated_df.withColumn("value", value).drop("prediction")


def average_by_row(member_values: DataFrame) -> DataFrame:
    """Compute the mean ``prediction`` per run and row, with ``members`` and ``skipped`` counts."""
    return member_values.groupBy(*ROW_KEY).agg(
        F.count("value").cast("int").alias("members"),
        F.count_if(F.col("value").isNull()).cast("int").alias("skipped"),
        clamp(F.avg("value"), F.min("value"), F.max("value")).alias("prediction"),
    )


def average_bagged_predictions(outputs: DataFrame) -> DataFrame:
    """Average the bagged members' test predictions. Warn about rows with no valid prediction."""
    has_no_prediction = F.col("members") == 0
    means, num_missing = materialize_with_metrics(
        average_by_row(get_member_values(filter_outputs(outputs, "bag", "test"))),
        F.count_if(has_no_prediction),
    )
    if num_missing:
        examples = [
            tuple(row)
            for row in means.filter(has_no_prediction)
            .select(*ROW_KEY)
            .take(_MAX_WARNING_EXAMPLES)
        ]
        log.warning(
            "No member could predict %d rows, among them (run, row) %s",
            num_missing,
            examples,
        )
    return means


def find_members_without_scaler(outputs: DataFrame, members: DataFrame) -> DataFrame:
    """Return the k-fold models that have outputs but no valid scaler in ``members``."""
    valid_members = members.filter(
        finite_or_null("target_mean").isNotNull()
        & finite_or_null("target_scale").isNotNull()
    )
    fold_models = (
        outputs.filter(F.col("family") == "kfold").select(*MEMBER_KEY).distinct()
    )
    return fold_models.join(valid_members, MEMBER_KEY, "left_anti")


def average_kfold_predictions(outputs: DataFrame, members: DataFrame) -> DataFrame:
    """The mean test prediction of the fold models. Warns about models without a scaler."""
    test_outputs = filter_outputs(outputs, "kfold", "test")
    if (
        skipped_members := find_members_without_scaler(test_outputs, members)
        .orderBy(*MEMBER_KEY)
        .take(_MAX_WARNING_EXAMPLES)
    ):
        examples = [(row.run_id, row.member_no) for row in skipped_members]
        log.warning(
            "Fold models without a scaler are skipped, such as (run, member) %s",
            examples,
        )
    return average_by_row(get_member_values(test_outputs, members))


def blend_tree_predictions(outputs: DataFrame) -> DataFrame:
    """Pivot each run's two tree model predictions into columns and add their mean as ``blend``."""

    def member_prediction(member_no: int):
        # Duplicate rows are identical, so taking the maximum also deduplicates them.
        return F.max(
            F.when(F.col("member_no") == member_no, finite_or_null("prediction"))
        )

    return (
        outputs.filter((F.col("family") == "tree") & F.col("member_no").isin(1, 2))
        .groupBy("run_id", "stage", "row_id")
        .agg(
            member_prediction(1).alias("first_prediction"),
            member_prediction(2).alias("second_prediction"),
        )
        .withColumn(
            "blend", 0.5 * F.col("first_prediction") + 0.5 * F.col("second_prediction")
        )
    )


def average_by_family(member_values: DataFrame) -> DataFrame:
    """Compute the mean value per run, stage and row, pivoted into one column per family."""
    means = [
        F.avg(F.when(F.col("family") == family, F.col("value")))
        for family in MODEL_FAMILIES
    ]
    return member_values.groupBy("run_id", "stage", "row_id").agg(
        *(mean.alias(family) for mean, family in zip(means, MODEL_FAMILIES))
    )


def weighted_blend(
    outputs: DataFrame, members: DataFrame, ensembles: DataFrame
) -> DataFrame:
    """Return each saved run's test predictions per family and their weighted sum, ``y_pred``.

    A family with zero weight may be missing. If any other family is missing, ``y_pred`` is null:
    weights are never renormalized.
    """
    weight_cols = proportional_weights(
        [F.col(f"{family}_score") for family in MODEL_FAMILIES]
    )
    weights = ensembles.select(
        "run_id",
        *(
            weight.alias(f"{family}_weight")
            for weight, family in zip(weight_cols, MODEL_FAMILIES)
        ),
    )
    terms = [
        F.when(
            F.col(f"{family}_weight") > 0, F.col(f"{family}_weight") * F.col(family)
        ).otherwise(0.0)
        for family in MODEL_FAMILIES
    ]
    means = average_by_family(
        get_member_values(outputs.filter(F.col("stage") == "test"), members)
    )
    joined_df = join_lookup(means, weights, ["run_id"], "inner")
    return joined_df.select(
        *ROW_KEY, *MODEL_FAMILIES, reduce(operator.add, terms).alias("y_pred")
    )


def sample_every_nth_row(
    indexed_df: DataFrame, step: int = SPOT_CHECK_STEP
) -> DataFrame:
    """Return every ``step``-th row from the first, to spot-check members against their blend."""
    return indexed_df.filter(F.col("row_index") % step == 0)


def sample_blend_rows(blend: DataFrame, step: int = SPOT_CHECK_STEP) -> DataFrame:
    """Apply :func:`sample_every_nth_row` to each run in a :func:`weighted_blend` result."""
    return sample_every_nth_row(add_row_index(materialize(blend), ["run_id"]), step)
