"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.llm.frames import prepare_join_side
from foldcast.storage.scratch import materialize_with_metrics

_EDGES_PER_TASK = 1_000_000


def _with_min_neighbor(
    edges_df: DataFrame, node_col: str, num_partitions: int
) -> DataFrame:
    """Add ``lowest``, the minimum neighbor of each edge's ``node_col``; null if none is smaller."""
    min_neighbors_df = edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return edges_df.join(
        prepare_join_side(min_neighbors_df.coalesce(num_partitions)), node_col, "left"
    )


def _large_star(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    return _with_min_neighbor(edges_df, "low", num_partitions).selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its other smaller neighbors to its minimum neighbor."""
    return _with_min_neighbor(edges_df, "high", num_partitions).selectExpr(
        "if(low = lowest, high, low) AS high",
        "lowest AS low",
        "moved OR low != lowest AS moved",
    )


def connected_components(links_df: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component`` (minimum reachable node), where the two differ.

    ``links_df`` has two node columns. Direction, duplicates, self-loops and null endpoints are
    ignored. The edge count never grows, and the number of iterations is logarithmic in the longest
    path. A node's neighbors are only aggregated to a minimum, never collected into a list.
    """
    pairs_df = links_df.toDF("one", "other").filter("one != other")
    edges_df, num_edges = materialize_with_metrics(
        pairs_df.selectExpr("greatest(one, other) AS high", "least(one, other) AS low"),
        F.count("*"),
    )
    num_changed = num_edges
    while num_changed:
        num_partitions = num_edges // _EDGES_PER_TASK + 1
        stars_df = _small_star(
            _large_star(edges_df.coalesce(num_partitions), num_partitions),
            num_partitions,
        )
        deduped_df = (
            stars_df.groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
            .coalesce(num_partitions)
        )
        edges_df, num_edges, num_changed = materialize_with_metrics(
            deduped_df, F.count("*"), F.count_if("moved")
        )
    return edges_df.selectExpr("high AS node", "low AS component")
