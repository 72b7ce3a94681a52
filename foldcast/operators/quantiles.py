"""Exact quantiles for groups of any size.

Spark's built-in ``percentile`` collects all distinct values of a group in one task. This module
measures the size of the value counts first. If they do not fit in one task, it uses a distributed
sort and rescans only the range partitions that contain a target rank.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldcast.functions.values import is_finite
from foldcast.operators.joins import join_lookup
from foldcast.operators.ordering import cumulative_frame, sort_into_range_partitions
from foldcast.operators.sizes import SizedTable

# Maps (non-null count, null count) to a fractional 0-based rank among the non-null values.
RankFunction = Callable[[Column, Column], Column]


def quantile(share: float) -> RankFunction:
    """Define a quantile of non-null values, linearly interpolated at rank ``share * (n - 1)``."""
    return lambda non_null_count, null_count: (non_null_count - 1) * share


def quantile_after_median_fill(share: float) -> RankFunction:
    """Define a quantile of the values as they would be after median imputation.

    Imputation only inserts copies of the median in the middle of the sorted values. Every rank in
    the imputed column therefore maps to a rank in the original, which avoids a second pass.
    """

    def compute_rank(non_null_count: Column, null_count: Column) -> Column:
        def to_original_rank(imputed_rank: Column) -> Column:
            return F.least(
                imputed_rank,
                F.greatest(imputed_rank - null_count, (non_null_count - 1) / 2),
            )

        target_rank = (non_null_count + null_count - 1) * share
        lower = to_original_rank(F.floor(target_rank))
        upper = to_original_rank(F.ceil(target_rank))
        return lower + (upper - lower) * (target_rank - F.floor(target_rank))

    return compute_rank


def exact_quantiles(
    counts: DataFrame | SizedTable,
    by: Sequence[str],
    rank_funcs: Mapping[str, RankFunction],
) -> DataFrame:
    """Return ``n`` and one quantile per ``rank_funcs`` entry for each group with non-null values.

    ``counts`` has one row per group and distinct ``value`` with its ``row_count``; the row with a
    null value holds the null count.
    """
    sized_counts = SizedTable.of(counts)
    if sized_counts.fits_one_task:
        ranked_df = _assign_ranks(
            sized_counts.table.withColumns(_count_expressions()),
            by,
            "value",
            rank_funcs,
        )
    else:
        ranked_df = _assign_ranks_by_range(sized_counts.table, by, rank_funcs)
    return (
        ranked_df.filter(F.col("value").isNotNull())
        .groupBy(*by)
        .agg(
            F.max("n").alias("n"),
            *(_interpolate_at_rank(name).alias(name) for name in rank_funcs)
        )
    )


def _count_expressions() -> dict[str, Column]:
    """Build expressions that split ``row_count`` into non-null and null counts."""
    null_count = F.when(F.col("value").isNull(), F.col("row_count")).otherwise(0)
    return {"_present": F.col("row_count") - null_count, "_gaps": null_count}


def _assign_ranks(
    counts: DataFrame,
    by: Sequence[str],
    order_by: str,
    rank_funcs: Mapping[str, RankFunction],
) -> DataFrame:
    """Add each row's starting rank as ``_start``, plus its group's ``n`` and target ranks."""
    group_window = Window.partitionBy(*by)
    start_rank = F.sum("_present").over(
        cumulative_frame(group_window.orderBy(order_by))
    ) - F.col("_present")
    totals = {
        "n": F.sum("_present").over(group_window),
        "_all_gaps": F.sum("_gaps").over(group_window),
    }
    target_ranks = {
        name: rank_func(F.col("n"), F.col("_all_gaps"))
        for name, rank_func in rank_funcs.items()
    }
    return counts.withColumns({"_start": start_rank, **totals}).withColumns(
        target_ranks
    )


def _assign_ranks_by_range(
    counts: DataFrame, by: Sequence[str], rank_funcs: Mapping[str, RankFunction]
) -> DataFrame:
    """Apply :func:`_assign_ranks` to ranges, then rank the values in those with a target rank."""
    sorted_df = sort_into_range_partitions(counts, [*by, "value"])
    range_keys = [*by, "_range"]
    totals = (
        F.sum(count_expr).alias(name)
        for name, count_expr in _count_expressions().items()
    )
    # Filter after the checkpoint so that the optimizer does not inline every rank expression.
    ranges = SizedTable.of(
        _assign_ranks(
            sorted_df.groupBy(*range_keys).agg(*totals), by, "_range", rank_funcs
        )
    )
    start = F.col("_start")
    end = F.col("_start") + F.col("_present")
    has_target_rank = F.exists(
        F.array(*rank_funcs),
        lambda rank: (F.ceil(rank) >= start) & (F.floor(rank) < end),
    )
    target_ranges = SizedTable(ranges.table.filter(has_target_rank), ranges.size)
    range_window = cumulative_frame(Window.partitionBy(*range_keys).orderBy("value"))
    return join_lookup(
        sorted_df.filter(F.col("value").isNotNull()), target_ranges, range_keys, "inner"
    ).withColumn(
        "_start", start + F.sum("row_count").over(range_window) - F.col("row_count")
    )


def _interpolate_at_rank(rank_col: str) -> Column:
    """Build an aggregate that interpolates between the two values around a fractional rank."""
    lower = F.max(F.when(F.col("_start") <= F.floor(rank_col), F.col("value")))
    upper = F.max(F.when(F.col("_start") <= F.ceil(rank_col), F.col("value")))
    fraction = F.max(F.col(rank_col) - F.floor(rank_col))
    return (
        F.when(lower == upper, lower)
        .when(is_finite(upper - lower), lower + (upper - lower) * fraction)
        .otherwise(lower * (1 - fraction) + upper * fraction)
    )
