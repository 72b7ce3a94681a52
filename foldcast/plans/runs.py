"""Queries that blend and evaluate the recorded outputs of earlier runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.folds import is_test
from foldcast.functions.metrics import MODEL_FAMILIES
from foldcast.jobs.submissions import export_files
from foldcast.operators import blending, evaluation, submissions
from foldcast.operators.ordering import add_row_index
from foldcast.operators.stacking import stack_families
from foldcast.operators.submissions import Submissions
from foldcast.sources.prediction_files import write_csv
from foldcast.sources.tables import read_table
from foldcast.storage import editions
from foldcast.storage.scratch import materialize, resolve_output_path

OUTPUTS_TABLE = "member_outputs"
MEMBERS_TABLE = "ensemble_members"
ENSEMBLES_TABLE = "saved_ensembles"
TARGETS_TABLE = "fold_targets"


def _read(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def mean_of_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the test predictions of each run's bagged members per row."""
    means = blending.average_bagged_predictions(*_read(spark, data_dir, OUTPUTS_TABLE))
    return means.select(
        "run_id", "row_id", "members", F.col("prediction").alias("y_pred")
    )


def blend_tree_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each run's two tree models with equal weights."""
    return blending.blend_tree_predictions(*_read(spark, data_dir, OUTPUTS_TABLE))


def kfold_unscaled_mean(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Average the test predictions of each run's fold models after inverting each one's scaler."""
    outputs, members = _read(spark, data_dir, OUTPUTS_TABLE, MEMBERS_TABLE)
    skipped_members = blending.find_members_without_scaler(
        outputs.filter("stage = 'test'"), members
    )
    editions.publish_version(
        skipped_members, resolve_output_path(spark, output, "members-without-scaler")
    )
    return blending.average_kfold_predictions(outputs, members)


def weighted_blend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Blend the three model families using each saved run's weights and write one CSV per run."""
    tables = _read(spark, data_dir, OUTPUTS_TABLE, MEMBERS_TABLE, ENSEMBLES_TABLE)
    blend_df = materialize(blending.weighted_blend(*tables))
    output_dir = resolve_output_path(spark, output, "blends")
    write_csv(blend_df, output_dir, ["y_pred"], order="row_id", per=["run_id"])
    return blend_df


def blend_spot_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample every hundredth test row of each run, with its per-family and blended predictions."""
    blend_df = blending.weighted_blend(
        *_read(spark, data_dir, OUTPUTS_TABLE, MEMBERS_TABLE, ENSEMBLES_TABLE)
    )
    sample_df = blending.sample_blend_rows(blend_df)
    return sample_df.select("run_id", "row_index", "row_id", *MODEL_FAMILIES, "y_pred")


def ensemble_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test R2 of each run's model families with that of their blend."""
    return evaluation.build_ensemble_report(
        *_read(
            spark,
            data_dir,
            OUTPUTS_TABLE,
            MEMBERS_TABLE,
            ENSEMBLES_TABLE,
            TARGETS_TABLE,
        )
    )


def stack_ridge_meta_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a ridge meta-model over each run's model families and report its test error."""
    stacking = stack_families(
        *_read(spark, data_dir, OUTPUTS_TABLE, MEMBERS_TABLE, TARGETS_TABLE)
    )
    editions.publish_version(
        stacking.models, resolve_output_path(spark, output, "meta-models")
    )
    return stacking.report


def member_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's R2 and squared error on the validation and test rows."""
    return evaluation.compute_member_metrics(
        *_read(spark, data_dir, OUTPUTS_TABLE, MEMBERS_TABLE, TARGETS_TABLE)
    )


def kfold_r2_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each run's cross-validation R2."""
    return evaluation.summarize_kfold_r2(
        *_read(spark, data_dir, OUTPUTS_TABLE, MEMBERS_TABLE, TARGETS_TABLE)
    )


def oob_row_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each train row's out-of-bag prediction and its run's final out-of-bag R2."""
    return evaluation.compute_oob_predictions(
        *_read(spark, data_dir, OUTPUTS_TABLE, TARGETS_TABLE)
    )


def oob_r2_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's out-of-bag R2 as a function of the number of replicates."""
    return evaluation.compute_oob_curve(
        *_read(spark, data_dir, OUTPUTS_TABLE, TARGETS_TABLE)
    )


def pooled_test_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bagged ensemble's test R2 pooled over all folds, and its mean per-fold R2."""
    return evaluation.compute_pooled_test_r2(
        *_read(spark, data_dir, OUTPUTS_TABLE, TARGETS_TABLE)
    )


def select_best_candidate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each run's tree candidates, flag the best and write the scores as JSON Lines."""
    candidates = materialize(
        evaluation.score_tree_candidates(
            *_read(spark, data_dir, OUTPUTS_TABLE, TARGETS_TABLE)
        )
    )
    metric_names = [f"val_{candidate}" for candidate in evaluation.CANDIDATES]
    scores = candidates.groupBy("run_id").pivot("metric_name", metric_names).max("r2")
    with editions.new_edition(
        spark, resolve_output_path(spark, output, "candidate-scores")
    ) as version_dir:
        scores.write.json(version_dir, ignoreNullFields=False)
    return candidates


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each bagged ensemble's test predictions and residuals."""
    return evaluation.compute_bagged_test_histograms(
        *_read(spark, data_dir, OUTPUTS_TABLE, TARGETS_TABLE)
    )


def scoring_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and per-prediction scoring time for each run and model family."""
    return evaluation.compute_throughput(*_read(spark, data_dir, OUTPUTS_TABLE))


def evaluate_prediction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the R2 of each submitted prediction file, or the reason it could not be scored.

    ``jobs.submissions.evaluate_file`` does the same for one CSV or Parquet file given by path.
    """
    lines, targets = _read(spark, data_dir, "prediction_lines", TARGETS_TABLE)
    ground_truth = add_row_index(targets.filter(is_test()), ["dataset", "fold"])
    return submissions.evaluate(Submissions.from_lines(lines), ground_truth)


def export_predictions_float32(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the submitted files as float32, rejecting any with missing predictions."""
    submitted_files = Submissions.from_lines(
        *_read(spark, data_dir, "prediction_lines")
    )
    return export_files(submitted_files, resolve_output_path(spark, output, "exports"))
