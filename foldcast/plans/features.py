"""Queries that clean and encode features and scale targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.folds import is_numbered_fold, is_train
from foldcast.functions.schema import (
    NUMERIC_KINDS,
    FeatureKind,
    quoted_feature_names,
    feature_names,
    select_features,
)
from foldcast.jobs.folds import deliver_folds
from foldcast.operators import cleaning, columns, indicators, matrices, scaling
from foldcast.operators.encoding import OrdinalEncoder, TreePreprocessor
from foldcast.operators.ordering import forward_backward_fill
from foldcast.sources.catalog import load_dataset, read_targets
from foldcast.sources.tables import read_table
from foldcast.storage import editions
from foldcast.storage.scratch import resolve_output_path


def _select_features_by_kind(rows: DataFrame, *kinds: FeatureKind) -> DataFrame:
    return select_features(rows, feature_names(rows, *kinds))


def clean_train_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each house fold's train rows with the median or mode, then cap outliers."""
    train_df = load_dataset(spark, data_dir, "house").numbered().train
    return cleaning.impute_and_cap(train_df, train_df, ["fold"]).drop("split")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric car features with their exact train median."""
    car = load_dataset(spark, data_dir, "car")
    return cleaning.impute_median(
        _select_features_by_kind(car.features, *NUMERIC_KINDS), car.train
    ).drop("fold")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing non-numeric car features with their most frequent train value."""
    car = load_dataset(spark, data_dir, "car")
    df = _select_features_by_kind(
        car.features, FeatureKind.TEXT, FeatureKind.BOOLEAN, FeatureKind.TIMESTAMP
    )
    return cleaning.impute_mode(df, car.train).drop("fold")


def cap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the numeric wine features to their 1% and 99% train quantiles."""
    wine = load_dataset(spark, data_dir, "wine")
    return cleaning.cap_outliers(
        _select_features_by_kind(wine.features, *NUMERIC_KINDS), wine.train
    ).drop("fold")


def log_positive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ln(1 + x) to the numeric bike features whose train values in a fold are all positive."""
    bike = load_dataset(spark, data_dir, "bike").numbered()
    return cleaning.log_transform_positive(
        _select_features_by_kind(bike.features, *NUMERIC_KINDS), bike.train, ["fold"]
    )


def coerce_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the car text features to numbers, with null for unparseable values."""
    text_df = _select_features_by_kind(
        load_dataset(spark, data_dir, "car").features, FeatureKind.TEXT
    )
    return columns.cast_to_numeric(text_df).drop("fold", "split")


def expand_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the car timestamps into year, month, day, hour and weekday columns."""
    timestamp_df = _select_features_by_kind(
        load_dataset(spark, data_dir, "car").features, FeatureKind.TIMESTAMP
    )
    return columns.expand_timestamps(timestamp_df).drop("fold", "split")


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, missing numeric wine features within each file."""
    numeric_df = _select_features_by_kind(
        load_dataset(spark, data_dir, "wine").features, *NUMERIC_KINDS
    )
    return forward_backward_fill(numeric_df, feature_names(numeric_df)).drop("fold")


def standardize_target(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardize targets by their fold's train rows; save the scalers for inverse scaling."""
    group_cols = ["dataset", "fold"]
    targets = read_targets(spark, data_dir).filter(is_numbered_fold())
    fitted_scalers = scaling.fit_scalers(targets.filter(is_train()), group_cols)
    scalers = editions.publish_version(
        fitted_scalers, resolve_output_path(spark, output, "target-scalers")
    )
    return scaling.standardize(targets, scalers, group_cols).select(
        "row_id", *group_cols, "split", "target_mean", "target_scale", "scaled"
    )


def float32_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the mixed-type car table to a null-free float32 matrix, one-hot encoding color."""
    car = load_dataset(spark, data_dir, "car")
    return matrices.build_float32_matrix(
        car.features, car.train, one_hot=["color"]
    ).drop("fold")


def tree_feature_set(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a tree preprocessor on the car train split, then transform both splits.

    Dropped features are included as all-null columns.
    """
    car = load_dataset(spark, data_dir, "car")
    preprocessor = TreePreprocessor.fit(car.train)
    with editions.new_edition(
        spark, resolve_output_path(spark, output, "tree-preparation")
    ) as version_dir:
        preprocessor.save(version_dir)
    transformed_df = preprocessor.transform(car.features)
    expanded_df = columns.expand_timestamps(car.features)
    dropped_features = {*feature_names(expanded_df)} - {*transformed_df.columns}
    null_columns = dict.fromkeys(dropped_features, F.lit(None).cast("double"))
    return transformed_df.withColumns(null_columns).select(
        "row_id", "split", *quoted_feature_names(expanded_df)
    )


def ordinal_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ordinal-encode the categorical house features per fold and save the category levels."""
    house = load_dataset(spark, data_dir, "house").numbered()
    encoder = OrdinalEncoder.fit(house.train, ["fold"])
    with editions.new_edition(
        spark, resolve_output_path(spark, output, "fold-levels")
    ) as version_dir:
        encoder.save(version_dir)
    return columns.cast_to_numeric(encoder.transform(house.features))


def category_codes_float32(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the bike test rows as float32, fitting on all folds' train rows; nulls encode as -1."""
    bike = load_dataset(spark, data_dir, "bike").numbered()
    encoded_df = OrdinalEncoder.fit(bike.train).transform(bike.test, gap=-1)
    return columns.cast_to_numeric(encoded_df, "float").drop("split")


def align_to_model_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Align the wine test rows to each saved wine model's columns, zero-filling missing ones."""
    wine = load_dataset(spark, data_dir, "wine")
    encoded_df = OrdinalEncoder.fit(
        _select_features_by_kind(wine.train, FeatureKind.TEXT)
    ).transform(wine.test)
    models = read_table(spark, data_dir, "saved_ensembles").filter(
        F.col("dataset") == wine.name
    )
    missing_features = matrices.find_missing_model_features(encoded_df, models)
    editions.publish_version(
        missing_features, resolve_output_path(spark, output, "absent-columns")
    )
    return matrices.align_features_to_models(encoded_df, models)


def one_hot_with_missing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the car text and boolean features as indices and save the indicator list."""
    df = _select_features_by_kind(
        load_dataset(spark, data_dir, "car").features,
        FeatureKind.TEXT,
        FeatureKind.BOOLEAN,
    )
    encoded = indicators.one_hot_with_missing(df.drop("fold", "split"))
    editions.publish_version(
        encoded.indicators, resolve_output_path(spark, output, "indicators")
    )
    return encoded.rows.withColumn(
        "column_count", F.lit(encoded.column_count).cast("bigint")
    )


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the wine color, dropping the first category."""
    wine = load_dataset(spark, data_dir, "wine")
    return indicators.one_hot_drop_first(wine.features, wine.train, "wine_color").drop(
        "fold"
    )


def one_hot_feature_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of each bike fold's preprocessed train and test matrices."""
    bike = load_dataset(spark, data_dir, "bike").numbered()
    return indicators.build_one_hot_features(bike.features).cells()


def align_train_test_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the columns shared by each house fold's train and test files after alignment.

    If ``output`` is set, each fold's aligned rows are written there.
    """
    house = load_dataset(spark, data_dir, "house").numbered()
    aligned = indicators.align_indicators(house.features)
    if output:
        deliver_folds(house, aligned.deliver, output)
    return aligned.columns.drop("feature", "column_count")
