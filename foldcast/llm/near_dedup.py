"""Near-duplicate clustering with MinHash LSH, verified against full shingle sets.

Documents with identical shingle sets are first deduplicated. Documents that share a bucket are then
compared in size-bounded groups (``tile``), each returning a spanning forest of its verified edges,
so candidate pairs are never materialized as rows. Buckets with the same lowest member are merged
into a candidate group (``circle``) to avoid shuffling a text once per band. Most candidate groups
fit in one tile. Larger ones are hash-partitioned into blocks, which clusters a large set of
near-duplicates in linear time, and bucket members still in different clusters are then compared
across blocks. No bucket is capped or skipped.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldcast.functions.schema import named
from foldcast.llm.components import connected_components
from foldcast.llm.frames import Columns, annotate_texts, prepare_join_side, text_of
from foldcast.llm.minhash import MinHash
from foldcast.session import get_shuffle_partitions
from foldcast.storage.scratch import materialize, materialize_with_metrics

BLOCK_SHINGLES = 250_000

# Per-document signature overhead added to a block's load, in shingles.
_SIGNATURE_LOAD = 400


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        sets = minhash.shingle_sets(batch)
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "buckets": list(minhash.buckets(minhash.signatures(sets))),
        }

    fields = "n_shingles bigint, digest binary, buckets array<bigint>"
    return annotate_texts(texts, "text", fields, sketch_batch).drop("text")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to the lowest id with the same shingle set, as ``component``."""
    non_empty = sketches.filter("n_shingles > 0").select("digest", "node")
    groups = non_empty.groupBy("digest").agg(
        F.min("node").alias("component"), F.count("*").alias("n")
    )
    duplicate_groups = materialize(groups.filter("n > 1"))
    return (
        non_empty.join(duplicate_groups, "digest").filter("node != component").drop("n")
    )


def _contested(members: DataFrame) -> DataFrame:
    """Keep members of buckets with multiple labels, adding the lowest label as ``circle``."""
    label_ranges = members.groupBy("bucket").agg(
        F.min("label").alias("circle"), F.max("label").alias("highest")
    )
    return members.join(
        materialize(label_ranges.filter("circle < highest").drop("highest")), "bucket"
    )


def _assign_blocks(
    members: DataFrame, group_columns: list[str], block_shingles: int
) -> DataFrame:
    """Hash-partition each group's documents into as many ``blocks`` as its total load requires."""
    loads = (
        members.select(*group_columns, "node", "load")
        .distinct()
        .groupBy(*group_columns)
    )
    block_counts = loads.agg(F.ceil(F.sum("load") / block_shingles).alias("blocks"))
    joined = members.join(
        prepare_join_side(block_counts.filter("blocks > 1")), group_columns, "left"
    ).fillna(1, ["blocks"])
    return joined.withColumn(
        "block", F.pmod(F.xxhash64("circle", "node"), F.col("blocks"))
    )


def _assign_intra_block_tiles(block_members: DataFrame) -> DataFrame:
    """Assign one tile per block, replicating a candidate group's lowest member to all its tiles."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.col("node") == F.col("circle"), all_blocks).otherwise(
        F.array("block")
    )
    return block_members.withColumn("block", F.explode(blocks)).selectExpr(
        "xxhash64(circle, block) AS tile", "0L AS side", "node", "label"
    )


def _assign_cross_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign tiles so that every pair of bucket members with different labels shares a tile.

    Large clusters get dedicated blocks, which are never compared with each other.
    """
    members = materialize(_contested(members))
    loads = members.select("label", "node", "load").distinct().groupBy("label")
    large_clusters = loads.agg(F.sum("load").alias("load")).filter(
        F.col("load") > block_shingles
    )
    pools = prepare_join_side(
        large_clusters.selectExpr("label", "xxhash64(label) AS pool")
    )
    pooled = members.join(pools, "label", "left").fillna(0, ["pool"])
    block_members = _assign_blocks(
        pooled, ["circle", "pool"], block_shingles
    ).withColumn("side", F.xxhash64("circle", "pool", "block"))
    label_ranges = block_members.groupBy("bucket", F.col("side").alias("opposite")).agg(
        F.min("label").alias("lowest"), F.max("label").alias("highest")
    )
    return (
        block_members.join(prepare_join_side(label_ranges), "bucket")
        .filter("label != lowest OR label != highest")
        .withColumn(
            "tile",
            F.xxhash64(F.least("side", "opposite"), F.greatest("side", "opposite")),
        )
        .select("tile", "side", "node", "label")
    )


def _verify_candidate_pairs(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        labels = tile["label"].to_numpy()
        new_labels = minhash.unite(
            tile["text"].combine_chunks(), labels, tile["side"].to_numpy()
        )
        nodes, first_indices = np.unique(labels, return_index=True)
        changed = nodes != new_labels[first_indices]
        return pa.table(
            {"node": nodes[changed], "component": new_labels[first_indices][changed]}
        )

    # Tiles are expensive relative to their size, so fix the partition count to stop AQE coalescing.
    n_partitions = get_shuffle_partitions(assignments.sparkSession)
    tiles = (
        assignments.distinct()
        .join(texts, "node")
        .repartition(n_partitions, "tile")
        .groupBy("tile")
    )
    return tiles.applyInArrow(verify_tile, "node bigint, component bigint")


def cluster_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicate documents, returning one row per id.

    The output columns are ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.
    ``component_id`` is the lowest id in the connected component, and that document is ``kept``.

    Words are split on whitespace, with A-Z lower-cased. Null texts and texts without words match
    nothing. The ``n_rows`` rows that share an id are treated as one document, with the edges of all
    their texts and the largest shingle count. Rows with a null id and all other columns are
    ignored. Each task holds the text of about twice ``block_shingles`` shingles at a time.
    """
    texts = docs.select(
        named(id_column).cast("bigint").alias("node"),
        text_of(text_column).alias("text"),
    ).filter("node IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, minhash))
    exact_duplicates = materialize(_find_exact_duplicates(sketches))
    representatives = sketches.filter("n_shingles > 0").join(
        exact_duplicates, ["digest", "node"], "anti"
    )
    members = representatives.select(
        F.explode("buckets").alias("bucket"),
        "node",
        F.col("node").alias("label"),
        (F.col("n_shingles") + _SIGNATURE_LOAD).alias("load"),
    )
    members = materialize(_contested(members))
    texts = materialize(
        texts.join(prepare_join_side(members.select("node").distinct()), "node", "semi")
    )

    block_members = _assign_blocks(members, ["circle"], block_shingles)
    edges = _verify_candidate_pairs(
        _assign_intra_block_tiles(block_members), texts, minhash
    )
    clusters = connected_components(edges.union(exact_duplicates.drop("digest")))

    multi_block = block_members.filter("blocks > 1").join(clusters, "node", "left")
    multi_block, n_multi_block = materialize_with_metrics(
        multi_block.selectExpr(
            "bucket", "node", "coalesce(component, node) AS label", "load"
        ),
        F.count("*"),
    )
    if n_multi_block:
        edges = _verify_candidate_pairs(
            _assign_cross_block_tiles(multi_block, block_shingles), texts, minhash
        )
        clusters = connected_components(edges.union(clusters))

    doc_stats = sketches.groupBy("node").agg(
        F.max("n_shingles").alias("n"), F.count("*").alias("rows")
    )
    return doc_stats.join(clusters, "node", "left").selectExpr(
        "node AS doc_id",
        "n AS n_shingles",
        "coalesce(component, node) AS component_id",
        "component IS NULL AS kept",
        "rows AS n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, preserving the input schema.

    Keeps the row with the lowest id, breaking ties by lowest text. Rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(docs, minhash, id_column, text_column)
    affected_ids = prepare_join_side(
        clusters.filter("NOT kept OR n_rows > 1").select("doc_id", "kept")
    )
    df = docs.select(
        named(id_column).alias("doc_id"),
        text_of(text_column).alias("text"),
        F.struct("*").alias("doc"),
    )
    deduplicated = df.join(affected_ids, "doc_id", "anti").select("doc")
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        rows_by_id = df.join(duplicate_ids, "doc_id", "semi").groupBy("doc_id")
        first_row = F.min_by("doc", F.struct("text", F.col("doc").cast("string")))
        deduplicated = deduplicated.union(
            rows_by_id.agg(first_row.alias("doc")).select("doc")
        )
    return deduplicated.select("doc.*")
