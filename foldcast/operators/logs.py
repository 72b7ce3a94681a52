"""Reports on the scalar metrics logged by training jobs.

A log file is identified by (``log_dir``, ``file_name``). Within a job, ``event_id`` defines the
write order, regardless of step or arrival time. Events may be delivered more than once.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.metrics import proportional_weights
from foldcast.functions.values import finite_or_null, nan_to_null
from foldcast.operators.joins import join_lookup
from foldcast.operators.quantiles import exact_quantiles, quantile
from foldcast.operators.sizes import SizedTable

EVENT_FILE_PREFIX = "events.out.tfevents"

# Keywords that map a log path to a component. The first matching component takes precedence.
COMPONENT_KEYWORDS = {
    "bagging": ["bagging"],
    "kfold": ["kfold"],
    "tree": ["tree", "based"],
}

# Substrings that identify validation score tags. Bagging and kfold use their entire series.
SERIES_TAGS = {"bagging": "oob_r2_iter", "kfold": "final_val_r2"}
TREE_TAGS = ["val_r2_tree_a", "val_r2_tree_b", "val_r2_ensemble"]
TREE_FALLBACK_TAG = "val_r2"

# The tag of the score that determines each model family's weight.
FAMILY_SCORE_TAGS = {
    "bag": "Bagging/final_oob_r2",
    "tree": "Tree/selected_model_r2",
    "kfold": "KFold/mean_r2",
}

# Whiskers extend at most this multiple of the interquartile range beyond the quartiles.
WHISKER_IQR_MULTIPLIER = 1.5

_FILE_KEY = ["log_dir", "file_name"]


def _contains_any(column: str, *keywords: str) -> Column:
    """Check whether a string column contains any of the keywords, ignoring ASCII case only."""
    return F.col(column).rlike("(?i)" + "|".join(map(re.escape, keywords)))


def infer_component() -> Column:
    """Infer the model component from an event's ``log_dir``, or null if none matches."""
    return F.coalesce(
        *(
            F.when(_contains_any("log_dir", *keywords), name)
            for name, keywords in COMPONENT_KEYWORDS.items()
        )
    )


def select_validation_scores(events: DataFrame) -> DataFrame:
    """Select the events that report each component's validation R2.

    For tree logs, return the latest event for each candidate tag. If a log has no candidate tags,
    return the latest event for each generic tag instead, flagged as ``fallback``.
    """
    labeled_df = events.filter(
        F.col("file_name").startswith(EVENT_FILE_PREFIX)
    ).withColumns(
        {"component": infer_component(), "reading": finite_or_null("reading")}
    )
    output_cols = ["event_id", "component", "job_id", "tag", "step", "reading"]
    in_series = F.lit(False)
    for name, keyword in SERIES_TAGS.items():
        in_series |= _contains_any("tag", keyword) & (F.col("component") == name)
    series_df = (
        labeled_df.filter(in_series)
        .select(*output_cols, F.lit(False).alias("fallback"))
        .distinct()
    )

    is_preferred = _contains_any("tag", *TREE_TAGS)
    tree_df = (
        labeled_df.filter(
            _contains_any("tag", TREE_FALLBACK_TAG) & (F.col("component") == "tree")
        )
        .groupBy(*_FILE_KEY, "component", "tag")
        .agg(*_latest_event_aggregates("job_id", "step", "reading"))
        .withColumn(
            "fallback", ~F.bool_or(is_preferred).over(Window.partitionBy(*_FILE_KEY))
        )
        .filter(is_preferred | F.col("fallback"))
    )
    return series_df.union(tree_df.select(*output_cols, "fallback"))


def _latest_event_aggregates(*columns: str) -> list[Column]:
    """Build aggregates that return the ``event_id`` and given columns of the latest event."""
    latest_values = [F.max_by(name, "event_id").alias(name) for name in columns]
    return [F.max("event_id").alias("event_id"), *latest_values]


def compute_box_plot_stats(df: DataFrame, by: str, column: str) -> DataFrame:
    """Compute the exact quartiles, whiskers and outlier count for each group."""
    counts = SizedTable.of(
        df.filter(F.col(column).isNotNull())
        .groupBy(by, F.col(column).alias("value"))
        .agg(F.count("*").alias("row_count"))
    )
    quartiles = {"q1": quantile(0.25), "median": quantile(0.5), "q3": quantile(0.75)}
    q1, q3 = F.col("q1"), F.col("q3")
    max_whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = F.col("value").between(q1 - max_whisker_length, q3 + max_whisker_length)
    return (
        join_lookup(counts.table, exact_quantiles(counts, [by], quartiles), [by])
        .groupBy(by, "n", *quartiles)
        .agg(
            F.least(q1, F.min(F.when(is_inlier, F.col("value")))).alias("whisker_low"),
            F.greatest(q3, F.max(F.when(is_inlier, F.col("value")))).alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("row_count"))).alias("outliers"),
        )
    )


def compute_logged_weights(events: DataFrame) -> DataFrame:
    """Return each job's latest ``r2`` per family, with a ``weight`` if all three scores exist."""

    def latest_reading(tag: str) -> Column:
        return finite_or_null(
            F.max_by("reading", F.when(F.col("tag") == tag, F.col("event_id")))
        )

    scores = [F.col(family) for family in FAMILY_SCORE_TAGS]
    has_all_scores = sum(scores).isNotNull()
    family_structs = [
        F.struct(
            F.lit(family).alias("family"),
            score.alias("r2"),
            F.when(has_all_scores, weight).alias("weight"),
        )
        for family, score, weight in zip(
            FAMILY_SCORE_TAGS, scores, proportional_weights(scores)
        )
    ]
    return (
        events.filter(F.col("tag").isin(*FAMILY_SCORE_TAGS.values()))
        .groupBy("job_id")
        .agg(
            *(
                latest_reading(tag).alias(family)
                for family, tag in FAMILY_SCORE_TAGS.items()
            )
        )
        .select("job_id", F.inline(F.array(*family_structs)))
    )


def get_latest_step_values(events: DataFrame) -> DataFrame:
    """Return the latest event and ``versions`` count per step. Input must be deduplicated."""
    return (
        events.groupBy(*_FILE_KEY, "tag", "step")
        .agg(
            *_latest_event_aggregates("job_id", "wall_time", "reading"),
            F.count("*").alias("versions")
        )
        .withColumn("reading", nan_to_null("reading"))
    )


def aggregate_latest_metrics(events: DataFrame) -> DataFrame:
    """Return the latest and maximum reading per job and tag. Also supports streaming input."""
    return (
        events.dropDuplicates(["job_id", "event_id"])
        .groupBy("job_id", "tag")
        .agg(
            F.count("*").alias("event_count"),
            F.max_by("step", "event_id").alias("last_step"),
            F.max_by(finite_or_null("reading"), "event_id").alias("last_reading"),
            F.max_by("wall_time", "event_id").alias("last_at"),
            F.max(finite_or_null("reading")).alias("max_reading"),
        )
    )
