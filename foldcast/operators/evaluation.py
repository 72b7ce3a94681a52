"""Evaluation metrics for members, model families and ensembles, computed from recorded outputs.

``targets_df`` is any DataFrame with ``row_id`` and ``target``; non-finite targets are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.metrics import (
    MODEL_FAMILIES,
    SCORE_TOLERANCE,
    mse,
    r2,
    count_scored_rows,
)
from foldcast.functions.values import epoch_micros, is_finite
from foldcast.operators import blending
from foldcast.operators.blending import (
    MEMBER_KEY,
    ROW_KEY,
    get_member_values,
    filter_outputs,
    average_by_row,
)
from foldcast.operators.joins import join_lookup, replicate_rows
from foldcast.operators.ordering import cumulative_frame
from foldcast.operators.sizes import SizedTable
from foldcast.storage.scratch import materialize, materialize_with_metrics

HISTOGRAM_BINS = 30

# Tree candidates in tie-breaking order, mapped to their ``blend_tree_predictions`` columns.
CANDIDATES = {
    "first": "first_prediction",
    "second": "second_prediction",
    "ensemble": "blend",
}


def join_targets(df: DataFrame, targets_df: DataFrame, how: str = "left") -> DataFrame:
    """Join finite ``target`` values to ``df`` on ``row_id``."""
    return df.join(
        targets_df.filter(is_finite("target")).select("row_id", "target"), "row_id", how
    )


def with_r2(
    df: DataFrame, prediction_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add each group's R2 as a column. ``df`` is materialized so it is computed only once."""
    if not by:
        df, score = materialize_with_metrics(df, r2(prediction_col))
        return df.withColumn(output_col, F.lit(score).cast("double"))
    df = materialize(df)
    return join_lookup(
        df, df.groupBy(*by).agg(r2(prediction_col).alias(output_col)), by
    )


def compute_member_metrics(
    outputs_df: DataFrame, members_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Compute MSE, RMSE and R2 per member and stage."""
    return (
        join_targets(get_member_values(outputs_df, members_df), targets_df)
        .groupBy(*MEMBER_KEY, "stage")
        .agg(
            count_scored_rows("value").alias("scored"),
            (F.count("*") - count_scored_rows("value")).alias("skipped"),
            mse("value").alias("mse"),
            F.sqrt(mse("value")).alias("rmse"),
            r2("value").alias("r2"),
        )
    )


def summarize_kfold_r2(
    outputs_df: DataFrame, members_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Compute the mean and population standard deviation of each run's cross-validation R2."""
    return (
        compute_member_metrics(
            filter_outputs(outputs_df, "kfold", "valid"), members_df, targets_df
        )
        .filter(F.col("r2").isNotNull())
        .groupBy("run_id")
        .agg(
            F.count("*").cast("int").alias("folds"),
            F.avg("r2").alias("mean_r2"),
            F.stddev_pop("r2").alias("std_r2"),
        )
    )


def _get_finite_bag_values(outputs_df: DataFrame, stage: str) -> DataFrame:
    return get_member_values(
        filter_outputs(outputs_df, "bag", stage).filter(is_finite("prediction"))
    )


def compute_oob_predictions(outputs_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute each training row's mean out-of-bag prediction, along with the run's R2."""
    means_df = average_by_row(_get_finite_bag_values(outputs_df, "valid")).select(
        *ROW_KEY,
        F.col("members").alias("oob_members"),
        F.col("prediction").alias("oob_prediction")
    )
    scored_df = with_r2(
        join_targets(means_df, targets_df), "oob_prediction", "run_r2", ["run_id"]
    )
    return scored_df.select(*means_df.columns, "target", "run_r2")


def compute_oob_curve(outputs_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute each run's out-of-bag R2 over the ``covered_rows`` after every replicate.

    A replicate only affects the rows it predicts. These deltas are aggregated per replicate and
    then summed cumulatively, so the cost scales with the outputs rather than rows times replicates.
    """
    row_window = Window.partitionBy(*ROW_KEY).orderBy("member_no")
    error = F.avg("value").over(cumulative_frame(row_window)) - F.col("target")
    squared_error = F.col("squared")
    prev_squared_error = F.coalesce("previous", F.lit(0.0))
    newly_covered_target = F.when(F.col("previous").isNull(), F.col("target"))
    deltas_df = (
        join_targets(_get_finite_bag_values(outputs_df, "valid"), targets_df, "inner")
        .withColumn("squared", error * error)
        .withColumn("previous", F.lag("squared").over(row_window))
        .groupBy("run_id", "member_no")
        .agg(
            F.sum(squared_error - prev_squared_error).alias("sse"),
            (F.count_if(squared_error > 0) - F.count_if(prev_squared_error > 0)).alias(
                "wrong"
            ),
            F.count(newly_covered_target).alias("added"),
            F.avg(newly_covered_target).alias("mean"),
            F.var_pop(newly_covered_target).alias("variance"),
            F.min(newly_covered_target).alias("lowest"),
            F.max(newly_covered_target).alias("highest"),
        )
    )

    def cumulative(agg_expr: Column) -> Column:
        return agg_expr.over(
            cumulative_frame(Window.partitionBy("run_id").orderBy("member_no"))
        )

    # Center the means on the first replicate's mean to avoid losing precision on large targets.
    shifted_df = deltas_df.withColumn(
        "shift", F.col("mean") - cumulative(F.first("mean"))
    )
    added_rows, shift = F.col("added"), F.col("shift")
    covered_rows = cumulative(F.sum(added_rows))
    shifted_sum = cumulative(F.sum(added_rows * shift))
    sst = (
        cumulative(F.sum(added_rows * (F.col("variance") + shift * shift)))
        - shifted_sum * shifted_sum / covered_rows
    )
    is_constant_target = cumulative(F.min("lowest")) == cumulative(F.max("highest"))
    score = (
        F.when(covered_rows < 2, F.lit(None))
        .when(is_constant_target, (cumulative(F.sum("wrong")) == 0).cast("double"))
        .otherwise(1 - F.try_divide(cumulative(F.sum("sse")), sst))
    )
    return shifted_df.select(
        "run_id", "member_no", covered_rows.alias("covered_rows"), score.alias("r2")
    )


def compute_pooled_test_r2(outputs_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute the bagged mean's R2 pooled over all test rows, and its mean R2 across folds."""
    labels_df = targets_df.filter(is_finite("target")).select(
        "row_id", "fold", "target"
    )
    is_pooled = F.col("fold").isNull()
    fold_r2 = F.when(~is_pooled, F.col("r2"))
    return (
        average_by_row(_get_finite_bag_values(outputs_df, "test"))
        .join(labels_df, "row_id")
        .groupingSets([["run_id", "fold"], ["run_id"]], "run_id", "fold")
        .agg(F.count("*").alias("scored"), r2("prediction").alias("r2"))
        .groupBy("run_id")
        .agg(
            F.max("scored").alias("test_rows"),
            F.max(F.when(is_pooled, F.col("r2"))).alias("pooled_r2"),
            F.count(fold_r2).cast("int").alias("folds"),
            F.avg(fold_r2).alias("mean_fold_r2"),
        )
    )


def _aggregate_r2_scores(prediction_cols: dict[str, str], name_field: str) -> Column:
    """Build an aggregate array with the name, scored row count and R2 of each prediction column."""
    return F.array(
        *(
            F.struct(
                F.lit(name).alias(name_field),
                count_scored_rows(column).alias("scored"),
                r2(column).alias("r2"),
            )
            for name, column in prediction_cols.items()
        )
    )


def score_tree_candidates(outputs_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Compute the holdout R2 of each run's two tree models and their blend, flagging the best."""
    predictions_df = blending.blend_tree_predictions(
        outputs_df.filter(F.col("stage") == "valid")
    )
    run_window = Window.partitionBy("run_id")
    priority = F.array_position(F.lit(list(CANDIDATES)), F.col("candidate"))
    priority_if_best = F.when(
        F.col("r2") >= F.max("r2").over(run_window) - SCORE_TOLERANCE, priority
    )
    return (
        join_targets(predictions_df, targets_df, "inner")
        .groupBy("run_id")
        .agg(_aggregate_r2_scores(CANDIDATES, "candidate").alias("scores"))
        .select("run_id", F.inline("scores"))
        .filter(F.col("scored") > 0)
        .withColumn("leading", priority_if_best)
        .select(
            "run_id",
            "candidate",
            F.concat(F.lit("val_"), "candidate").alias("metric_name"),
            "scored",
            "r2",
            priority.eqNullSafe(F.min("leading").over(run_window)).alias("is_best"),
        )
    )


def build_ensemble_report(
    outputs_df: DataFrame,
    members_df: DataFrame,
    ensembles_df: DataFrame,
    targets_df: DataFrame,
) -> DataFrame:
    """Report the test R2 of each saved run's three model families and their weighted blend."""
    prediction_cols = {**{name: name for name in MODEL_FAMILIES}, "blend": "y_pred"}
    scores_df = (
        join_targets(
            blending.weighted_blend(outputs_df, members_df, ensembles_df),
            targets_df,
            "inner",
        )
        .groupBy("run_id")
        .agg(_aggregate_r2_scores(prediction_cols, "predictor").alias("scores"))
        .select("run_id", F.inline("scores"))
    )
    expected_df = ensembles_df.select(
        "run_id", F.explode(F.lit(list(prediction_cols))).alias("predictor")
    )
    return expected_df.join(scores_df, ["run_id", "predictor"], "left").fillna(
        0, ["scored"]
    )


def histogram(
    df: DataFrame, by: Sequence[str], num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count ``value`` in equal-width bins from each group's min to max, including empty bins."""
    df = materialize(df.filter(F.col("value").isNotNull()).select(*by, "value"))
    bounds = SizedTable.of(
        df.groupBy(*by).agg(
            F.min("value").alias("lowest"), F.max("value").alias("highest")
        )
    )
    min_value = F.col("lowest")
    max_value = F.col("highest")
    bin_position = F.coalesce(
        F.try_divide(num_bins * (F.col("value") - min_value), max_value - min_value),
        F.lit(0),
    )
    counts_df = (
        join_lookup(df, bounds, by)
        .groupBy(*by, F.least(F.floor(bin_position), F.lit(num_bins - 1)).alias("bin"))
        .agg(F.count("*").alias("row_count"))
    )
    return (
        replicate_rows(bounds.table, "bin", 0, num_bins - 1)
        .join(counts_df, [*by, "bin"], "left")
        .select(*by, F.col("bin").cast("int"), "lowest", "highest", "row_count")
        .fillna(0, ["row_count"])
    )


def compute_prediction_histograms(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute one histogram per ``series``: 'prediction' and 'residual' (prediction - target)."""
    residuals_df = scored_df.withColumn(
        "residual", F.col("prediction") - F.col("target")
    )
    series_df = residuals_df.unpivot(
        list(by), ["prediction", "residual"], "series", "value"
    )
    return histogram(series_df, [*by, "series"])


def compute_bagged_test_histograms(
    outputs_df: DataFrame, targets_df: DataFrame
) -> DataFrame:
    """Apply :func:`compute_prediction_histograms` to each run's bagged mean on the test set."""
    means_df = average_by_row(_get_finite_bag_values(outputs_df, "test"))
    return compute_prediction_histograms(join_targets(means_df, targets_df), ["run_id"])


def compute_throughput(outputs_df: DataFrame) -> DataFrame:
    """Compute the scoring time per run and model family, in total and per distinct output."""
    elapsed_seconds = (
        epoch_micros(F.col("last_at")) - epoch_micros(F.col("first_at"))
    ) / 1e6
    return (
        outputs_df.groupBy(*MEMBER_KEY, "row_id")
        .agg(F.count("*").alias("deliveries"), F.max("scored_at").alias("scored_at"))
        .groupBy("run_id", "family")
        .agg(
            F.count("*").alias("outputs"),
            (F.sum("deliveries") - F.count("*")).alias("redelivered"),
            F.min("scored_at").alias("first_at"),
            F.max("scored_at").alias("last_at"),
        )
        .withColumns(
            {
                "seconds": elapsed_seconds,
                "ms_per_output": 1000 * elapsed_seconds / F.col("outputs"),
            }
        )
    )
