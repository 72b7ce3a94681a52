"""Streaming queries that process all available input and return the stored results.

Rerunning a query with the same ``output`` resumes it and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from foldcast.functions.folds import is_numbered_fold, is_numbered_fold_below, is_test
from foldcast.jobs.folds import CLEAN_FOLD
from foldcast.jobs.regressor import TabularRegressor
from foldcast.learners.store import save_model
from foldcast.sources.catalog import load_dataset
from foldcast.sources.tables import read_table, stream_table
from foldcast.storage import editions
from foldcast.storage.scratch import new_scratch_dir
from foldcast.streaming import rows, runs

CAR_SCHEMA = """
    row_id bigint, fold string, split string, model_name string, color string, fuel string,
    currency string, engine_litres string, notes string, automatic boolean, doors int,
    year_built int, postcode int, mileage bigint, power_kw double, price_change double,
    recall_score double, listed_at timestamp_ntz
"""
BIKE_SCHEMA = """
    row_id bigint, fold string, split string, season string, year string, month int, hour int,
    holiday string, workingday string, weather string, temp double, feel_temp double,
    humidity double, windspeed double
"""
HOUSE_SCHEMA = """
    row_id bigint, fold string, split string, city string, area int, rooms int, bathroom int,
    parking_spaces int, animal string, furniture string, hoa_brl int, rent_amount_brl int,
    property_tax_brl int, fire_insurance_brl int
"""


def stream_score_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the stream of car test rows with a saved model, fitting one first if none exists."""
    output = output or new_scratch_dir(spark, "car-scores")
    model_path = f"{output}/model"
    if not editions.get_latest_version(spark, model_path):
        car = load_dataset(spark, data_dir, "car")
        save_model(
            spark, TabularRegressor().fit(car.labelled(car.train)).model, model_path
        )
    listings = stream_table(spark, data_dir, "car_features", CAR_SCHEMA).filter(
        is_test()
    )
    return rows.score_rows(
        listings, model_path, output, ["row_id", "listed_at"]
    ).catch_up()


def stream_pair_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the stream of house rows with the stream of their targets."""
    houses = stream_table(spark, data_dir, "house_features", HOUSE_SCHEMA).filter(
        is_numbered_fold()
    )
    targets = stream_table(spark, data_dir, "fold_targets")
    return rows.join_target_stream(
        houses, targets, output or new_scratch_dir(spark, "pairs")
    ).catch_up()


def stream_fold_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate records across the streamed bike folds, as input for a clean fold."""
    bikes = stream_table(spark, data_dir, "bike_features", BIKE_SCHEMA)
    return rows.track_distinct_records(
        bikes.filter(is_numbered_fold_below(CLEAN_FOLD)),
        read_table(spark, data_dir, "fold_targets"),
        output or new_scratch_dir(spark, "records"),
    ).catch_up()


def stream_member_r2(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track error and R2 per run, family, stage and hour from the stream of member outputs."""
    return runs.track_error_metrics(
        stream_table(spark, data_dir, "member_outputs"),
        read_table(spark, data_dir, "ensemble_members"),
        read_table(spark, data_dir, "fold_targets"),
        output or new_scratch_dir(spark, "hourly-errors"),
    ).catch_up()


def stream_bag_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each row's bagged prediction once the outputs of all members have arrived."""
    return runs.emit_complete_bags(
        stream_table(spark, data_dir, "member_outputs"),
        read_table(spark, data_dir, "ensemble_members"),
        output or new_scratch_dir(spark, "complete-bags"),
    ).catch_up()


def stream_latest_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the latest and maximum value per job and tag from the stream of metric events."""
    events = stream_table(spark, data_dir, "metric_events")
    return runs.track_latest_metrics(
        events, output or new_scratch_dir(spark, "latest")
    ).catch_up()


def stream_trial_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each tuning study's best finished trial from the stream of fold scores."""
    reports = stream_table(spark, data_dir, "trial_reports")
    return runs.track_leaderboard(
        reports, output or new_scratch_dir(spark, "leaderboard")
    ).catch_up()
