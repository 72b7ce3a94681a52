"""Row numbering, ranking and null filling for groups too large for one window partition.

Rows ordered by a unique integer are bucketed into *blocks* by that integer's high bits, which
bounds the window size, and only per-block summaries are propagated. Those summaries, and rows with
any other sort key, are split into evenly sized *range partitions* by a distributed sort. A window
over an entire group only processes one row per range partition, or data measured to fit one task.
"""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from foldcast.functions.schema import named, quote
from foldcast.functions.wide import literal_array
from foldcast.operators.joins import join_lookup
from foldcast.operators.sizes import SizedTable
from foldcast.storage.scratch import materialize

BLOCK_BITS = 14

# ``monotonically_increasing_id`` stores the row offset within a partition in this many low bits.
_PARTITION_OFFSET_BITS = 33


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _prefix_scan_blocks(
    blocks: SizedTable,
    by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    accumulate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Replace each block's ``value_cols`` with their exclusive prefix scan within the group.

    ``accumulate`` is the window aggregate, and ``combine(earlier, later)`` applies the same
    operation to two values, either of which may be null.
    """

    def scan_columns(
        partition_cols: Sequence[str], sort_cols: Sequence[str], suffix: str = ""
    ) -> list[Column]:
        window = preceding_frame(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )
        return [
            accumulate(name).over(window).alias(name + suffix) for name in value_cols
        ]

    def combine_columns(left_suffix: str, right_suffix: str) -> list[Column]:
        return [
            combine(F.col(name + left_suffix), F.col(name + right_suffix)).alias(name)
            for name in value_cols
        ]

    if blocks.fits_one_task:
        return blocks.table.select(*by, *order_by, *scan_columns(by, order_by))

    range_keys = [*by, "_range"]
    is_last = (
        F.lead("_place")
        .over(Window.partitionBy(*range_keys).orderBy("_place"))
        .isNull()
    )
    local_prefixes = sort_into_range_partitions(blocks.table, [*by, *order_by]).select(
        "*", is_last.alias("_is_last"), *scan_columns(range_keys, ["_place"], "_near")
    )
    range_totals = local_prefixes.filter("_is_last").select(
        *range_keys, *combine_columns("_near", "")
    )
    range_prefixes = range_totals.select(
        *range_keys, *scan_columns(by, ["_range"], "_far")
    )
    return join_lookup(local_prefixes, range_prefixes, range_keys).select(
        *by, *order_by, *combine_columns("_far", "_near")
    )


def add_row_index(
    df: DataFrame,
    by: Sequence[str] = (),
    order_by: str = "row_id",
    section: Column | None = None,
    output_col: str = "row_index",
) -> DataFrame:
    """Add a contiguous 0-based index per group, ordered by the unique integer ``order_by``.

    If given, ``section`` is the leading sort key: passing the fold, for example, concatenates a
    dataset's files in order. The rows are shuffled once.
    """
    section_cols = [] if section is None else ["_section"]
    block_keys = [*by, *section_cols, "_block"]
    blocked_df = df.withColumn("_block", F.shiftright(order_by, BLOCK_BITS))
    if section is not None:
        blocked_df = blocked_df.withColumn("_section", section)
    offsets = _prefix_scan_blocks(
        SizedTable.of(
            blocked_df.groupBy(*block_keys).agg(F.count("*").alias("_offset"))
        ),
        by,
        [*section_cols, "_block"],
        ["_offset"],
        accumulate=F.sum,
        combine=lambda earlier, later: F.coalesce(earlier + later, earlier, later),
    ).fillna(0, ["_offset"])
    index_in_block = (
        F.row_number().over(Window.partitionBy(*block_keys).orderBy(order_by)) - 1
    )
    passthrough_cols = [quote(column) for column in df.columns if column != output_col]
    return (
        blocked_df.withColumn("_in_block", index_in_block)
        .join(offsets, block_keys, "left")
        .select(
            *passthrough_cols, (F.col("_offset") + F.col("_in_block")).alias(output_col)
        )
    )


def forward_backward_fill(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = ("fold", "split"),
    order_by: str = "row_id",
) -> DataFrame:
    """Fill nulls in numeric features by forward fill, then backward fill, then 0.

    Values never cross group boundaries. Only leading nulls need a backward fill, and they all take
    the group's first non-null value, so a single forward pass is enough.
    """
    if not features:
        return df

    def boundary_value(agg_func: Callable, value: Column, position_col: str) -> Column:
        return agg_func(value, F.when(value.isNotNull(), F.col(position_col)))

    first_cols = {name: f"_first{index}" for index, name in enumerate(features)}
    last_cols = {name: f"_last{index}" for index, name in enumerate(features)}
    block_keys = [*by, "_block"]
    blocked_df = df.withColumn("_block", F.shiftright(order_by, BLOCK_BITS))
    block_boundaries = SizedTable.of(
        blocked_df.groupBy(*block_keys).agg(
            *(
                boundary_value(F.min_by, named(name), order_by).alias(first_cols[name])
                for name in features
            ),
            *(
                boundary_value(F.max_by, named(name), order_by).alias(last_cols[name])
                for name in features
            ),
        )
    )
    preceding_values = _prefix_scan_blocks(
        block_boundaries,
        by,
        ["_block"],
        list(last_cols.values()),
        accumulate=lambda name: F.last(name, ignorenulls=True),
        combine=lambda earlier, later: F.coalesce(later, earlier),
    )
    first_values = block_boundaries.table.groupBy(*by).agg(
        *(
            boundary_value(F.min_by, F.col(first_col), "_block").alias(first_col)
            for first_col in first_cols.values()
        )
    )
    block_window = cumulative_frame(Window.partitionBy(*block_keys).orderBy(order_by))
    forward_filled_df = blocked_df.withColumns(
        {
            name: F.last(named(name), ignorenulls=True).over(block_window)
            for name in features
        }
    )
    zeros = {name: F.lit(0).cast(df.schema[name].dataType) for name in features}
    return (
        forward_filled_df.join(
            join_lookup(preceding_values, first_values, by), block_keys, "left"
        )
        .withColumns(
            {
                name: F.coalesce(
                    named(name), last_cols[name], first_cols[name], zeros[name]
                )
                for name in features
            }
        )
        .select(*map(quote, df.columns))
    )


def sort_into_range_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort by the unique key ``order_by``, then checkpoint the result.

    Adds ``_range``, the partition ID in ascending sort order, and ``_place``, which increases by
    one per row within a partition.
    """
    return materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def to_contiguous_index(monotonic_id: Column, partition_sizes: Sequence[int]) -> Column:
    """Convert a ``monotonically_increasing_id`` to a contiguous index using the partition sizes."""
    offsets = literal_array(itertools.accumulate(partition_sizes, initial=0), "bigint")
    return (
        F.get(offsets, F.shiftright(monotonic_id, _PARTITION_OFFSET_BITS).cast("int"))
        + monotonic_id % 2**_PARTITION_OFFSET_BITS
    )


def sort_with_row_index(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by the unique key ``order_by`` and add a contiguous ``row_index``.

    The result can be written in row order without another shuffle.
    """
    # Materialize first: the sort reads its input twice, once to sample the range boundaries.
    sorted_df = sort_into_range_partitions(materialize(df), order_by)
    counts = dict(sorted_df.groupBy("_range").count().collect())
    partition_sizes = [
        counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))
    ]
    indexed_df = sorted_df.withColumn(
        "row_index", to_contiguous_index(F.col("_place"), partition_sizes)
    )
    return indexed_df.drop("_range", "_place")


def rank_rows(
    df: DataFrame | SizedTable,
    by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add a 0-based rank per group, ordered by a key of any type that is unique within the group.

    If given, ``total`` names an extra column for the group's row count. A plain window is used
    only if the measured input size fits in one task.
    """
    sized_table = SizedTable.of(df)
    group_window = Window.partitionBy(*by)
    if sized_table.fits_one_task:
        rank = F.row_number().over(group_window.orderBy(*order_by)).cast("bigint") - 1
        totals = {total: F.count("*").over(group_window)} if total else {}
        return sized_table.table.withColumns({**totals, output_col: rank})

    sorted_df = sort_into_range_partitions(sized_table.table, [*by, *order_by])
    preceding_count = F.coalesce(
        F.sum("_rows").over(preceding_frame(group_window.orderBy("_range"))), F.lit(0)
    )
    range_offsets = (
        sorted_df.groupBy(*by, "_range")
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_start"))
        .select(
            *by,
            "_range",
            (preceding_count - F.col("_start")).alias("_shift"),
            *([F.sum("_rows").over(group_window).alias(total)] if total else []),
        )
    )
    return (
        join_lookup(sorted_df, range_offsets, [*by, "_range"])
        .withColumn(output_col, F.col("_place") + F.col("_shift"))
        .drop("_range", "_place", "_shift")
    )
