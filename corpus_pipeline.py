"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and mix.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
columns. Every stage tolerates null or empty text, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcast.llm import decontamination, mixing, near_dedup, pii, toxicity
from foldcast.sources.tables import read_table
from foldcast.storage.scratch import new_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier from the labels and drop documents that score 0.5 or more.

    Duplicate rows are kept or dropped together. If no document is labelled toxic, all are kept.
    """
    return toxicity.train_from_labels(
        docs, read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster whose five-word shingles overlap by 80% or more.

    Duplicate rows collapse to one. Documents with no words or no id are never clustered, so they
    are kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item.

    Duplicate rows are kept or dropped together. Documents with no words are kept.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = pii.redact_pii(docs, pii.train_for_corpus(docs))
    return redacted_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources at the same total size, emitting one row per document occurrence.

    Adds or overwrites ``weight``, ``epoch`` and ``mix_order``. Null is treated as its own source,
    and duplicate rows are sampled equally often.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet for the next stage to read.

    Results go under ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output or new_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
