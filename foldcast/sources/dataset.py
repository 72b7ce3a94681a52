"""A regression dataset: feature rows organized into folds, and their targets."""

import logging
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.functions.folds import is_numbered_fold, is_test, is_train
from foldcast.functions.schema import select_columns
from foldcast.functions.values import finite_or_null, is_finite
from foldcast.storage import editions

log = logging.getLogger(__name__)

# Maximum number of folds to log a warning for.
_MAX_FOLDS_IN_WARNING = 100


@dataclass(frozen=True)
class Dataset:
    """Features and targets, with ``row_id`` as the join key.

    ``features`` has ``row_id``, ``fold``, ``split`` and the feature columns; ids increase with row
    order within a file. ``targets`` has ``row_id``, ``dataset``, ``fold``, ``split`` and
    ``target``, and may be shared with other datasets unless ``own_targets`` is set. Missing values
    are null in both.
    """

    name: str
    features: DataFrame
    targets: DataFrame
    own_targets: bool = False

    @property
    def spark(self) -> SparkSession:
        """The SparkSession the dataset was loaded in."""
        return self.features.sparkSession

    @property
    def train(self) -> DataFrame:
        """The training rows, without targets."""
        return self.features.filter(is_train())

    @property
    def test(self) -> DataFrame:
        """The test rows, without targets."""
        return self.features.filter(is_test())

    @cached_property
    def targets_by_id(self) -> DataFrame:
        """``row_id`` and ``target``, filtered to the features' id range to enable data skipping."""
        if self.own_targets:
            return self.targets.select("row_id", "target")
        min_id, max_id = self.features.agg(F.min("row_id"), F.max("row_id")).first()
        in_range = F.col("row_id").between(F.lit(min_id), F.lit(max_id))
        return self.targets.filter(in_range).select("row_id", "target")

    @property
    def finite_targets(self) -> DataFrame:
        """The rows of :attr:`targets_by_id` whose target is finite and so usable for training."""
        return self.targets_by_id.filter(is_finite("target"))

    def with_targets(self, df: DataFrame) -> DataFrame:
        """Left join ``target`` onto rows of this dataset, leaving it null for unmatched rows."""
        joined_df = df.join(self.targets_by_id, "row_id", "left")
        return select_columns(joined_df, [*df.columns, "target"])

    def with_finite_targets(self, df: DataFrame) -> DataFrame:
        """Like :meth:`with_targets`, but also replace infinite targets with null."""
        return self.with_targets(df).withColumn("target", finite_or_null("target"))

    def labelled(self, df: DataFrame) -> DataFrame:
        """Join ``target`` onto ``df`` and keep only the rows where it is finite."""
        return self.with_targets(df).filter(is_finite("target"))

    def only(self, condition: Column) -> Self:
        """Return a copy of the dataset with its feature rows filtered by ``condition``."""
        return replace(self, features=self.features.filter(condition))

    def numbered(self) -> Self:
        """Filter the dataset to folds with numeric names."""
        return self.only(is_numbered_fold())

    def fold(self, fold: str | None) -> Self:
        """Select one fold, or all if None. Raise ``LookupError`` if the fold does not exist."""
        if fold is None:
            return self
        fold_dataset = self.only(F.col("fold") == str(fold))
        if fold_dataset.features.isEmpty():
            raise LookupError(f"Dataset {self.name} has no fold {fold}")
        return fold_dataset

    def checked_test(self, output: str | None = None) -> DataFrame:
        """Return the test rows, warning about folds with no test file and raising if none has one.

        If ``output`` is set, all such folds are written to ``<output>/folds_without_test``.
        """
        folds_df = self.features.groupBy("fold").agg(
            F.bool_or(is_test()).alias("tested")
        )
        missing_test_df = folds_df.filter(~F.col("tested")).select("fold")
        if output:
            missing_test_df = editions.publish_version(
                missing_test_df, f"{output}/folds_without_test"
            )
        for row in missing_test_df.orderBy("fold").take(_MAX_FOLDS_IN_WARNING):
            log.warning("Fold %s of dataset %s has no test file", row.fold, self.name)
        if self.test.isEmpty():
            raise FileNotFoundError(f"Dataset {self.name} has no test file")
        return self.test
