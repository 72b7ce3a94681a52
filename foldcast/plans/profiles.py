"""Queries that profile the features and targets of all datasets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldcast.functions.folds import is_numbered_fold, is_train
from foldcast.jobs.folds import deliver_folds
from foldcast.operators import cleaning, profiling
from foldcast.sources.catalog import union_dataset_reports, load_dataset, read_targets
from foldcast.sources.dataset import Dataset


def missing_value_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per dataset, split and feature."""
    return union_dataset_reports(
        spark,
        data_dir,
        lambda dataset: profiling.count_missing_values(dataset.features, ["split"]),
    )


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct train values per feature, along with the maximum count per dataset."""
    counts = union_dataset_reports(
        spark, data_dir, lambda dataset: profiling.distinct_values(dataset.train)
    )
    dataset_max = F.max("distinct_values").over(Window.partitionBy("dataset"))
    return counts.select(
        "dataset", "feature", "distinct_values", dataset_max.alias("dataset_max")
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct train values per feature, shuffling only sketches."""
    return union_dataset_reports(
        spark,
        data_dir,
        lambda dataset: profiling.approximate_distinct_values(dataset.train),
    )


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which features are categorical in each numbered fold."""
    return union_dataset_reports(
        spark,
        data_dir,
        lambda dataset: profiling.infer_column_roles(
            dataset.numbered().train, ["fold"]
        ),
    )


def all_positive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the numeric features that are all positive in a file and can be log-transformed."""
    return union_dataset_reports(
        spark,
        data_dir,
        lambda dataset: profiling.flag_positive_features(
            dataset.numbered().features, ["fold", "split"]
        ),
    )


def drop_constant_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the features dropped from each numbered fold for being constant in its train rows.

    If ``output`` is set, each fold's rows are written there without those features.
    """

    def process_dataset(dataset: Dataset) -> DataFrame:
        selection = cleaning.drop_constant_features(dataset.numbered().features)
        if output:
            deliver_folds(
                dataset.numbered().only(is_train()), selection.deliver, output
            )
        return selection.decisions

    return union_dataset_reports(spark, data_dir, process_dataset)


def route_tree_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a boosted-tree family for each numbered fold based on its column profile."""
    return union_dataset_reports(
        spark,
        data_dir,
        lambda dataset: profiling.route_tree_family(dataset.numbered().train, ["fold"]),
    )


def top_target_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent target values in each numbered fold's train file."""
    train_targets = read_targets(spark, data_dir).filter(
        is_train() & is_numbered_fold()
    )
    return profiling.top_values(train_targets, "target", ["dataset", "fold"])


def cleaning_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate medians and capping bounds for all features of the wide conductor table."""
    quantiles = {
        "q01": cleaning.LOWER_QUANTILE,
        "median": 0.5,
        "q99": cleaning.UPPER_QUANTILE,
    }
    return profiling.approximate_quantiles(
        load_dataset(spark, data_dir, "conductor").train, quantiles
    )
