"""Expressions over the ``fold`` and ``split`` columns.

A fold is named after its source directory, so fold names are strings. A fold is *numbered* if its
name contains only ASCII digits, which excludes names such as ``3_old``. Each (fold, split) pair is
referred to as a *file*.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("train", "test")


def is_train() -> Column:
    """Return whether the row is in the train split."""
    return F.col("split") == "train"


def is_test() -> Column:
    """Return whether the row is in the test split."""
    return F.col("split") == "test"


def is_numbered_fold() -> Column:
    """Return whether the row is in a numbered fold."""
    return F.col("fold").rlike(r"\A[0-9]+\z")


def is_numbered_fold_below(limit: int) -> Column:
    """Return whether the row is in a numbered fold whose number is less than ``limit``."""
    return is_numbered_fold() & (F.col("fold").try_cast("bigint") < limit)


def fold_sort_key() -> Column:
    """Return a string key that sorts numbered folds numerically without overflow, then by name."""
    digits = F.ltrim("fold", F.lit("0"))
    return F.concat(
        F.lpad(F.length(digits).cast("string"), 4, "0"), digits, F.col("fold")
    )
