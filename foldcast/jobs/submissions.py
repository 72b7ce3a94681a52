"""Evaluate prediction files and export them for submission."""

import logging

from pyspark.sql import DataFrame, SparkSession

from foldcast.operators import submissions
from foldcast.operators.submissions import FILE_KEY, Submissions
from foldcast.sources.prediction_files import read_submission, read_truth, write_float32
from foldcast.storage import editions
from foldcast.storage.scratch import materialize

log = logging.getLogger(__name__)

# Maximum number of rejected files to log a warning for.
_MAX_WARNINGS = 100


def evaluate_file(
    spark: SparkSession, prediction_path: str, truth_path: str
) -> DataFrame:
    """Return the ``status`` and ``r2`` of predictions against a target file (CSV or Parquet)."""
    ground_truth = read_truth(spark, truth_path)
    evaluation_df = submissions.evaluate(
        read_submission(spark, prediction_path), ground_truth
    )
    return evaluation_df.drop("dataset", "fold")


def export_files(submitted_files: Submissions, output: str) -> DataFrame:
    """Export the valid files as float32 and return their values.

    Each valid file gets its own directory under ``<output>/accepted``, with values in row order.
    Invalid files are only listed in ``<output>/rejected``, along with the rejection reason.
    """
    conversion = submissions.to_float32(submitted_files)
    accepted_df = materialize(conversion.values)
    write_float32(accepted_df, f"{output}/accepted", "prediction", per=FILE_KEY)
    editions.publish_version(conversion.rejected, f"{output}/rejected")
    for *file_key, reason in conversion.rejected.orderBy(*FILE_KEY).take(_MAX_WARNINGS):
        log.warning("Rejected %s: %s", "/".join(filter(None, file_key)), reason)
    return accepted_df
