"""Batch validation, scoring and conversion of prediction files.

A rejected file gets a status or rejection reason and never fails the rest of the batch.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldcast.functions.metrics import r2, count_scored_rows
from foldcast.functions.values import (
    finite_or_null,
    is_decimal,
    parse_number,
    trim_ascii,
)
from foldcast.operators.joins import join_lookup
from foldcast.operators.ordering import add_row_index
from foldcast.operators.sizes import SizedTable

FILE_KEY = ["dataset", "fold", "file_name"]

# Matches a missing value: a blank field, "nan" or "NaN".
MISSING_FIELD_PATTERN = r"\A\s*+(?:nan|NaN)?+\s*+\z"


@dataclass(frozen=True)
class Submissions:
    """Parsed prediction files, keyed by ``FILE_KEY``.

    ``headers`` has one row per file: its ``columns``, ``pred_rows``, ``known_format``, and the
    ``header_id`` after which its data lines begin. ``lines`` has the untrimmed ``fields`` of every
    non-blank line, with an increasing ``line_id``.
    """

    headers: SizedTable
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> Self:
        """Parse unquoted comma-separated ``line_text`` in ``line_id`` order, skipping blanks."""
        trimmed = lines.select(
            *FILE_KEY, "line_id", trim_ascii(F.col("line_text")).alias("line")
        )
        is_non_blank = F.col("line") != ""
        non_blank_id = F.when(is_non_blank, F.col("line_id"))
        headers = trimmed.groupBy(*FILE_KEY).agg(
            F.min(non_blank_id).alias("header_id"),
            F.transform(F.split(F.min_by("line", non_blank_id), ","), trim_ascii).alias(
                "columns"
            ),
            F.greatest(F.count(non_blank_id) - 1, F.lit(0)).alias("pred_rows"),
            F.col("file_name").endswith(".csv").alias("known_format"),
        )
        fields = F.split("line", ",").alias("fields")
        return cls(
            SizedTable.of(headers),
            trimmed.filter(is_non_blank).select(*FILE_KEY, "line_id", fields),
        )

    def records(self, *header_columns: Column) -> DataFrame:
        """Return the data lines of files in a supported format, joined with ``header_columns``."""
        supported = self.headers.table.filter("known_format").select(
            *FILE_KEY, "header_id", *header_columns
        )
        lines = join_lookup(
            self.lines, SizedTable(supported, self.headers.size), FILE_KEY, "inner"
        )
        return lines.filter(F.col("line_id") > F.col("header_id"))


def _find_column_index(column_name: str) -> Column:
    """Return the 0-based index of the first column with this name, or null if there is none."""
    return (F.nullif(F.array_position("columns", column_name), F.lit(0)) - 1).cast(
        "int"
    )


def _selected_field() -> Column:
    return F.get("fields", "place")


def evaluate(submissions: Submissions, ground_truth: DataFrame) -> DataFrame:
    """Return each file's ``status`` and, if 'ok', its ``r2`` against targets matched by position.

    ``ground_truth`` has ``dataset``, ``fold``, ``row_index`` and ``target``. Predictions are read
    from the ``y_pred`` column, falling back to the first column.
    """
    pred_index = F.coalesce(_find_column_index("y_pred"), F.lit(0)).alias("place")
    parsed = submissions.records(pred_index).select(
        *FILE_KEY, "line_id", parse_number(_selected_field()).alias("prediction")
    )
    predictions = add_row_index(parsed, FILE_KEY, "line_id")
    targets = ground_truth.select(
        "dataset", "fold", "row_index", finite_or_null("target").alias("target")
    )
    scores = (
        predictions.join(targets, ["dataset", "fold", "row_index"])
        .groupBy(*FILE_KEY)
        .agg(
            count_scored_rows("prediction").alias("scored"),
            r2("prediction").alias("r2"),
        )
    )
    target_counts = ground_truth.groupBy("dataset", "fold").agg(
        F.count("*").alias("true_rows")
    )
    status = (
        F.when(~F.col("known_format"), "bad_format")
        .when(F.col("true_rows") == 0, "no_truth")
        .when(F.col("pred_rows") != F.col("true_rows"), "length_mismatch")
        .when(F.col("scored") < F.col("true_rows"), "bad_value")
        .otherwise("ok")
    )
    return (
        submissions.headers.table.join(target_counts, ["dataset", "fold"], "left")
        .fillna(0, ["true_rows"])
        .join(scores, FILE_KEY, "left")
        .select(
            *FILE_KEY,
            "pred_rows",
            "true_rows",
            status.alias("status"),
            F.when(status == "ok", F.col("r2")).alias("r2"),
        )
    )


@dataclass(frozen=True)
class ConversionResult:
    """The ``values`` of the accepted files, and the ``rejected`` files with their ``reason``."""

    values: DataFrame
    rejected: DataFrame


def to_float32(submissions: Submissions) -> ConversionResult:
    """Cast each file's ``pred`` column to float32, falling back to its first numeric column.

    The whole file is rejected if that column is not numeric or has a missing value.
    """
    pred_index = _find_column_index("pred")
    first_index, last_index = (
        F.coalesce(pred_index, default) for default in (F.lit(0), F.size("columns") - 1)
    )
    is_missing = F.coalesce(_selected_field().rlike(MISSING_FIELD_PATTERN), F.lit(True))
    first_numeric = (
        submissions.records(first_index.alias("first"), last_index.alias("last"))
        .withColumn("place", F.explode(F.sequence("first", "last")))
        .groupBy(*FILE_KEY, "place")
        .agg(
            F.bool_and(is_missing | is_decimal(_selected_field())).alias("numeric"),
            F.bool_or(is_missing).alias("has_gaps"),
        )
        .filter("numeric")
        .groupBy(*FILE_KEY)
        .agg(
            F.min("place").alias("place"),
            F.min_by("has_gaps", "place").alias("has_gaps"),
        )
    )
    reason = (
        F.when(~F.col("known_format"), "bad_format")
        .when(F.col("pred_rows") == 0, "no_predictions")
        .when(F.col("place").isNull() & pred_index.isNull(), "no_numeric_column")
        .when(F.col("place").isNull(), "not_numeric")
        .when(F.col("has_gaps"), "missing_predictions")
    )
    validation = SizedTable.of(
        submissions.headers.table.join(first_numeric, FILE_KEY, "left").withColumn(
            "reason", reason
        )
    )
    is_valid = F.col("reason").isNull()
    accepted = Submissions(
        SizedTable(validation.table.filter(is_valid), validation.size),
        submissions.lines,
    )
    values = accepted.records(F.col("place")).select(
        *FILE_KEY,
        "line_id",
        _selected_field().try_cast("double").cast("float").alias("prediction"),
    )
    return ConversionResult(
        add_row_index(values, FILE_KEY, "line_id").select(
            *FILE_KEY, "row_index", "prediction"
        ),
        validation.table.filter(~is_valid).select(*FILE_KEY, "reason"),
    )
