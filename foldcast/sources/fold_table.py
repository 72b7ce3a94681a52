"""A keyed table of ingested folds that stores features and targets in the same row."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldcast.functions.schema import quoted_feature_names
from foldcast.sources.fold_folders import (
    list_folds,
    position_in_file,
    read_fold_folders,
)
from foldcast.storage import editions, files


@dataclass(frozen=True)
class FoldTable:
    """Rows keyed by ``fold``, ``split`` and ``row_index``, partitioned by dataset, fold and split.

    Each ingest writes a new version of its dataset, and each fold is read from the latest version
    that contains it.
    """

    spark: SparkSession
    root: str

    def ingest(self, dataset_dir: str, folds: Sequence[str] | None = None) -> str:
        """Ingest the given folds (default: all numbered folds) and return the dataset name.

        Re-ingesting a fold fully replaces it, dropping rows from files no longer in the source.
        """
        folds = list(folds or list_folds(self.spark, dataset_dir))
        dataset = read_fold_folders(self.spark, dataset_dir, folds)
        df = dataset.with_targets(dataset.features).select(
            position_in_file().alias("row_index"),
            *quoted_feature_names(dataset.features),
            "target",
            "fold",
            "split",
        )
        with editions.new_edition(
            self.spark, f"{self.root}/dataset={dataset.name}"
        ) as version_dir:
            df.write.partitionBy("fold", "split").parquet(version_dir)
            manifest = {"folds": folds, "schema": df.schema.jsonValue()}
            files.write_json(self.spark, f"{version_dir}/_contents.json", manifest)
        return dataset.name

    def read(self, dataset: str) -> DataFrame:
        """Read the latest version of every ingested fold of a dataset."""
        dfs, seen_folds = [], set()
        for version_dir in editions.iter_committed_versions(
            self.spark, f"{self.root}/dataset={dataset}"
        ):
            manifest = files.read_json(self.spark, f"{version_dir}/_contents.json")
            if unseen_folds := sorted({*manifest["folds"]} - seen_folds):
                reader = self.spark.read.schema(StructType.fromJson(manifest["schema"]))
                dfs.append(
                    reader.parquet(version_dir).filter(F.col("fold").isin(unseen_folds))
                )
                seen_folds.update(unseen_folds)
        if not dfs:
            raise LookupError(
                f"Dataset {dataset} has not been ingested into {self.root}"
            )
        df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
        )
        return df.select(
            "fold", "split", "row_index", *quoted_feature_names(df), "target"
        )
