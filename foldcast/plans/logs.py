"""Queries over the metric logs of training jobs and the reports of tuning trials."""

from pyspark.sql import DataFrame, SparkSession

from foldcast.operators import logs, trials
from foldcast.operators.pruning import replay_median_pruning
from foldcast.sources.metric_log import MetricLog
from foldcast.sources.tables import read_table
from foldcast.storage.scratch import resolve_output_path


def select_logged_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the logged validation R2 events, labeled with their model component."""
    return logs.select_validation_scores(read_table(spark, data_dir, "metric_events"))


def r2_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of validation R2 for each model component."""
    return logs.compute_box_plot_stats(
        select_logged_r2(spark, data_dir), "component", "reading"
    )


def logged_r2_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ensemble weights from each job's logged validation scores."""
    return logs.compute_logged_weights(read_table(spark, data_dir, "metric_events"))


def append_metric_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append all events to a metric log in monthly batches and return each step's latest value."""
    metric_log = MetricLog(spark, resolve_output_path(spark, output, "metric-log"))
    metric_log.append_by_month(read_table(spark, data_dir, "metric_events"))
    return logs.get_latest_step_values(metric_log.events())


def best_cv_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recorded trial's mean R2 over ten folds and flag the best trial per study."""
    return trials.flag_best_trials(read_table(spark, data_dir, "trial_reports"))


def early_stopping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay early stopping to find each recorded training curve's last and best epoch."""
    return trials.replay_early_stopping(read_table(spark, data_dir, "trial_reports"))


def median_prune_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay median pruning to find which bagging trials would be pruned, and at which step."""
    return replay_median_pruning(read_table(spark, data_dir, "trial_reports"))
