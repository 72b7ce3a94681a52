"""Streaming jobs that score feature rows, join them with targets and count duplicates."""

from pyspark.sql import DataFrame

from foldcast.functions.schema import feature_names, replace_nans_with_nulls
from foldcast.learners.store import load_model
from foldcast.operators.folds import distinct_records
from foldcast.streaming.sinks import StreamJob, append_rows, upsert_changes


def score_rows(
    features: DataFrame, model_path: str, output: str, passthrough_cols: list[str]
) -> StreamJob:
    """Score a stream with a saved model, appending ``passthrough_cols`` and ``prediction``."""
    model = load_model(features.sparkSession, model_path)
    return append_rows(
        model.predict(features).select(*passthrough_cols, "prediction"), output
    )


def join_target_stream(
    features: DataFrame, targets: DataFrame, output: str
) -> StreamJob:
    """Join feature and target streams on ``row_id`` and append matches; either may arrive first."""
    joined_df = features.join(targets.select("row_id", "target"), "row_id")
    return append_rows(replace_nans_with_nulls(joined_df), output)


def track_distinct_records(
    features: DataFrame, targets: DataFrame, output: str
) -> StreamJob:
    """Upsert the stream's distinct records with their counts. ``targets`` is a static DataFrame."""
    labelled_df = replace_nans_with_nulls(
        features.join(targets.select("row_id", "target"), "row_id", "left")
    )
    return upsert_changes(
        distinct_records(labelled_df), output, [*feature_names(features), "target"]
    )
