"""Joins against statistics and lookup tables whose size is only known at runtime."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.schema import quote
from foldcast.operators.sizes import SizedTable
from foldcast.session import get_shuffle_partitions
from foldcast.storage.scratch import materialize


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | SizedTable,
    join_keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``lookup``, which must have at most one row per join key, to ``df``.

    The lookup table is computed once and its size measured. It is broadcast if small enough;
    otherwise the join keys are salted so that a skewed key never ends up in a single task. With no
    join keys, ``lookup`` must be a single row.
    """
    sized_lookup = SizedTable.of(lookup)
    if not join_keys:
        scalar_row = sized_lookup.table.select(F.struct("*")).scalar()
        return df.withColumn("_only", scalar_row).select("*", "_only.*").drop("_only")
    joined_df = join_lookups(df, [(sized_lookup, join_keys)], how)
    # A salted join references df twice, so without materializing, the plan doubles at every step.
    return (
        joined_df
        if sized_lookup.can_broadcast or df.isStreaming
        else materialize(joined_df)
    )


def join_lookups(
    df: DataFrame,
    lookups: Sequence[tuple[SizedTable, Sequence[str]]],
    how: str = "left",
) -> DataFrame:
    """Like :func:`join_lookup` for several tables, each on its own keys, in one lazy plan.

    The tables share one broadcast size limit, which is allocated to the smallest first.
    """
    hash_cols = ["row_id"] if "row_id" in df.columns else map(quote, df.columns)
    salt = F.expr(
        f"pmod(xxhash64({', '.join(hash_cols)}), {get_shuffle_partitions(df.sparkSession)})"
    )
    joined_df = df
    indices_by_size = sorted(range(len(lookups)), key=lambda i: lookups[i][0].size)
    cumulative_sizes = dict(
        zip(indices_by_size, accumulate(lookups[i][0].size for i in indices_by_size))
    )
    for i, (lookup, join_keys) in enumerate(lookups):
        if SizedTable(lookup.table, cumulative_sizes[i]).can_broadcast:
            joined_df = joined_df.join(F.broadcast(lookup.table), list(join_keys), how)
        elif df.isStreaming:
            # No salting needed: the micro-batch size already limits key skew.
            joined_df = joined_df.join(lookup.table.hint("merge"), list(join_keys), how)
        else:
            # Replicate each lookup row only for the salt values that occur with its key.
            salted_keys_df = df.select(*join_keys, salt.alias("_salt")).distinct()
            salted_lookup_df = salted_keys_df.join(
                lookup.table.hint("merge"), list(join_keys)
            ).hint("merge")
            salted_df = joined_df.withColumn("_salt", salt)
            joined_df = salted_df.join(
                salted_lookup_df, [*join_keys, "_salt"], how
            ).drop("_salt")
    return joined_df


def replicate_rows(df: DataFrame, index_col: str, start: int, end: int) -> DataFrame:
    """Replicate each row once per ``index_col`` value from ``start`` to ``end``, inclusive."""
    indices = F.sequence(F.lit(start).cast("bigint"), F.lit(end).cast("bigint"))
    return df.filter(F.lit(start <= end)).withColumn(index_col, F.explode(indices))
