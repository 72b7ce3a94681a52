"""Streaming jobs over ensemble member outputs, metric events and trial reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldcast.functions.metrics import mse, r2
from foldcast.functions.values import is_finite, truncate_to_hour
from foldcast.operators import logs, trials
from foldcast.operators.blending import (
    MEMBER_KEY,
    ROW_KEY,
    with_unscaled_value,
    filter_outputs,
)
from foldcast.operators.evaluation import join_targets
from foldcast.operators.joins import join_lookup
from foldcast.storage.keyed_table import KeyedTable
from foldcast.streaming.sinks import (
    StreamJob,
    append_changes,
    foreach_update_batch,
    upsert_changes,
)

_LEADERBOARD_SCHEMA = (
    "study_id bigint, trials bigint, finished bigint, best_trial int, best_r2 double"
)


def _deduplicate_outputs(outputs: DataFrame) -> DataFrame:
    return outputs.filter(is_finite("prediction")).dropDuplicates(
        [*MEMBER_KEY, "row_id"]
    )


def track_error_metrics(
    outputs: DataFrame, members: DataFrame, targets: DataFrame, output_dir: str
) -> StreamJob:
    """Upsert ``rmse`` and ``r2`` per run, family, stage and hour.

    ``outputs`` is a stream; ``members`` and ``targets`` are static DataFrames.
    """
    keys = ["run_id", "family", "stage", "hour_start"]
    predictions = with_unscaled_value(_deduplicate_outputs(outputs), members).filter(
        F.col("value").isNotNull()
    )
    hourly_metrics = (
        join_targets(predictions, targets, "inner")
        .withColumn("hour_start", truncate_to_hour(F.col("scored_at")))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("scored"),
            F.sqrt(mse("value")).alias("rmse"),
            r2("value").alias("r2"),
        )
    )
    return upsert_changes(hourly_metrics, output_dir, keys)


def emit_complete_bags(
    outputs: DataFrame, members: DataFrame, output_dir: str
) -> StreamJob:
    """Append a test row's mean prediction once every bagging member has scored it.

    Duplicates and outputs from members missing from ``members`` are dropped first, so a complete
    row is never updated again.
    """
    bag_members = members.filter(F.col("family") == "bag").select(*MEMBER_KEY)
    member_counts = bag_members.groupBy("run_id").agg(F.count("*").alias("expected"))
    test_outputs = _deduplicate_outputs(filter_outputs(outputs, "bag", "test"))
    complete_bags = (
        join_lookup(
            test_outputs, bag_members.join(member_counts, "run_id"), MEMBER_KEY, "inner"
        )
        .groupBy(*ROW_KEY, "expected")
        .agg(
            F.count("*").cast("int").alias("members"),
            F.avg("prediction").alias("y_pred"),
            F.max("scored_at").alias("completed_at"),
        )
        .filter(F.col("members") == F.col("expected"))
        .drop("expected")
    )
    return append_changes(complete_bags, output_dir)


def track_latest_metrics(events: DataFrame, output_dir: str) -> StreamJob:
    """Upsert the latest and maximum metric value per job and tag."""
    return upsert_changes(
        logs.aggregate_latest_metrics(events), output_dir, ["job_id", "tag"]
    )


def track_leaderboard(reports: DataFrame, output_dir: str) -> StreamJob:
    """Maintain a leaderboard with the best finished trial of each study.

    Trial scores are a stateful aggregation, upserted into ``<output_dir>/trials``. Each
    micro-batch then re-ranks only the studies that it updated.
    """
    spark = reports.sparkSession
    scores = trials.compute_cv_scores(reports, with_params=False)
    scores_table = KeyedTable(
        spark, f"{output_dir}/trials", scores.schema, trials.TRIAL_KEY
    )
    leaderboard_table = KeyedTable(
        spark,
        f"{output_dir}/table",
        StructType.fromDDL(_LEADERBOARD_SCHEMA),
        ["study_id"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_studies = scores_table.upsert(batch_df).select("study_id").distinct()
        current_scores = scores_table.read(
            lambda df: join_lookup(df, updated_studies, ["study_id"], "inner")
        )
        leaderboard_table.upsert(trials.build_leaderboard(current_scores))

    return foreach_update_batch(scores, output_dir, write_batch, leaderboard_table.read)
