"""Temperature mixing of sources, in SQL functions only.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources alike)
and 1 (as they come). Its weight times the budget is filled by whole passes over its documents and
then by a partial one. Every pass visits the source's *blocks* in a new seeded order, and the last
stops at the document that would exceed the budget. A source of n documents has √n blocks, so
neither the running total over blocks nor the one inside a block is large. Texts are not shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from foldcast.functions.schema import named
from foldcast.llm.frames import prepare_join_side, passthrough_columns, text_of
from foldcast.operators.ordering import cumulative_frame
from foldcast.storage.scratch import materialize, materialize_with_metrics

# One pass over the sources tries every exponent that this many halvings could reach.
_BISECTIONS_PER_PASS = 6
_BISECTION_PASSES = 4
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """What a mix should reach.

    ``entropy`` is a share of the entropy of equal weights. The sources are evened out just enough
    to reach it, but never so far that one is seen more than ``max_repeats`` times; without it, as
    far as that limit allows. ``budget`` is in tokens, and defaults to the size of the corpus.
    """

    entropy: float | None = 0.98
    max_repeats: float = 4.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 <= (self.entropy or 0) <= 1
            or self.max_repeats <= 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(f"{self} is out of range")


def word_count(text_column: str = "text") -> Column:
    """The number of runs of characters other than white space."""
    return F.size(F.array_remove(F.split(text_of(text_column), r"\s"), ""))


def _evaluate_exponents(shares: DataFrame, exponents: list[float]) -> list[Row]:
    """Per exponent: the sum of the raw weights, their entropy, and the highest boost of a share."""
    raw = F.pow("share", "exponent")
    return (
        shares.select("share", F.explode(F.lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            F.sum(raw).alias("norm"),
            (F.log(F.sum(raw)) - F.sum(raw * F.log(raw)) / F.sum(raw)).alias("entropy"),
            (F.max(raw / F.col("share")) / F.sum(raw)).alias("boost"),
        )
        .collect()
    )


def _bisect_exponent(shares: DataFrame, entropy: float, max_boost: float) -> Row:
    """The outcome at which entropy or boost reaches its bound; both fall as the exponent grows."""

    def within_limit(outcome: Row) -> bool:
        return outcome.boost <= max_boost + _TOLERANCE

    def flat_enough(outcome: Row) -> bool:
        return outcome.entropy >= entropy - _TOLERANCE or not within_limit(outcome)

    low, high, steps = 0.0, 1.0, 2**_BISECTIONS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        grid = sorted(
            _evaluate_exponents(
                shares, [low + (high - low) * n / steps for n in range(steps + 1)]
            )
        )
        if flat_enough(grid[-1]):
            return grid[-1]
        while len(grid) > 2:
            middle = len(grid) // 2
            grid = grid[middle:] if flat_enough(grid[middle]) else grid[: middle + 1]
        low, high = grid[0].exponent, grid[1].exponent
    return grid[0] if within_limit(grid[0]) else grid[1]


def temperature_weights(
    sources: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Add ``share``, ``exponent``, ``weight`` and token ``budget`` to one row per source.

    ``sources`` has a column ``tokens``. Those without any are left out.
    """
    sources, total, count = materialize_with_metrics(
        sources.filter("tokens > 0"),
        F.coalesce(F.sum("tokens"), F.lit(0)),
        F.count("*"),
    )
    shares = sources.withColumn("share", F.col("tokens") / max(total, 1))
    budget = total if target.budget is None else target.budget
    exponent, norm = 1.0, 1.0
    if count and budget:
        if budget > target.max_repeats * total:
            raise ValueError(f"{total} tokens cannot fill {target}")
        entropy = (
            math.inf if target.entropy is None else target.entropy * math.log(count)
        )
        exponent, norm, *_ = _bisect_exponent(
            shares, entropy, target.max_repeats * total / budget
        )
    weight = F.pow("share", exponent) / norm
    limit = F.floor(F.col("tokens") * target.max_repeats)
    tokens = F.least(F.round(weight * budget).cast("bigint"), limit)
    return shares.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": tokens}
    )


def _block_rank(epoch: str, seed: int) -> Column:
    """Where a document's block comes in a pass, as a random 64-bit number."""
    return F.xxhash64(F.lit(seed), "source", epoch, F.pmod("lot", "blocks"))


def _rank_to_fraction(rank: Column) -> Column:
    return rank / 2.0**64 + 0.5


def _find_budget_cutoff(rows: DataFrame, unit: str) -> DataFrame:
    """Per source, the first ``unit`` that does not fit into ``room``, and the room left for it."""
    totals = rows.groupBy("source", "room", unit).agg(F.sum("tokens").alias("tokens"))
    running = F.sum("tokens").over(
        cumulative_frame(Window.partitionBy("source").orderBy(unit))
    )
    return (
        totals.withColumn("room", F.col("room") - running + F.col("tokens"))
        .filter("room >= 0 AND room < tokens")
        .select("source", unit, "room")
    )


def _build_sampling_schedule(
    sizes: DataFrame, target: MixTarget, seed: int
) -> DataFrame:
    """Per source: its ``weight``, ``blocks``, whole ``passes``, and where the partial one stops."""
    sources = sizes.groupBy("source").agg(
        F.sum("tokens").alias("tokens"), F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    )
    plan = temperature_weights(sources, target).selectExpr(
        "source",
        "weight",
        "blocks",
        "budget div tokens AS passes",
        "budget % tokens AS room",
    )
    partial = sizes.join(
        prepare_join_side(plan.filter("room > 0")), "source"
    ).withColumn("rank", _block_rank("passes", seed))
    last_block = prepare_join_side(_find_budget_cutoff(partial, "rank"))
    inside = partial.drop("room").join(last_block, ["source", "rank"])
    stops = _find_budget_cutoff(
        inside.withColumn("stop", F.struct("rank", "lot")), "stop"
    )
    return plan.drop("room").join(stops.drop("room"), "source", "left")


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    source_column: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """One row for each time a document is in the mix; no source exceeds its budget.

    Adds the source's ``weight``, the ``epoch`` from 0, and ``mix_order`` from 0 to 1: sorting on
    it plays each source's blocks in their permuted order, with all sources evenly interleaved.
    ``tokens`` says what a document costs, by default its :func:`word_count`.

    Null is a source like any other. A null, empty or negative count costs nothing, and a source
    without any tokens is left out. Rows that share an id, or have none and share a count, all cost
    their tokens and are taken or left together.
    """
    cost = F.greatest(
        (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
    )
    identity = named(id_column), F.when(named(id_column).isNull(), cost)
    rows = docs.select(
        F.struct(*passthrough_columns(docs, ["weight", "epoch", "mix_order"])).alias(
            "doc"
        ),
        F.struct(named(source_column)).alias("source"),
        cost.alias("tokens"),
        F.xxhash64(F.lit(seed), *identity).alias("lot"),
    )
    schedule = prepare_join_side(
        _build_sampling_schedule(materialize(rows.drop("doc")), target, seed)
    )

    place = F.struct(_block_rank("passes", seed).alias("rank"), "lot")
    copies = F.col("passes") + F.when(place < F.col("stop"), 1).otherwise(0)
    length = F.col("passes") + F.coalesce(
        _rank_to_fraction(F.col("stop.rank")), F.lit(0)
    )
    progress = (F.col("epoch") + _rank_to_fraction(_block_rank("epoch", seed))) / length
    return (
        rows.join(schedule, "source")
        .withColumn(
            "epoch", F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
        )
        .select("doc.*", "weight", "epoch", progress.alias("mix_order"))
    )
