"""Near-duplicate detection using bottom-k sketches, with candidates verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated into one *node*, so exact duplicates add no further work.
2. Each node is added to an inverted index under the rarest values of its sketch (prefix filtering), just enough
   that two matching nodes must share a posting list. Widely quoted passages are therefore rarely indexed.
3. A node's *cluster* is the minimum node id in its posting lists. Clusters are split into bounded-size blocks, and
   blocks of clusters that share a posting list are paired into *tiles*. Document pairs are generated only within
   a tile's task, which estimates similarity, verifies matches and returns one edge per node.
4. Multi-block clusters are first compared against their first block only. Large components found this way are
   *resolved* and skip further internal comparison, which keeps the work on a huge near-duplicate group linear.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradeledger.llm.batches import make_text_udf
from gradeledger.llm.columns import document_key, broadcast_if_small, unique_column_name
from gradeledger.llm.sketches import (
    SKETCH_SCHEMA,
    SimilarityRule,
    link_tile,
    sketch_texts,
)
from gradeledger.operators.components import connected_components
from gradeledger.sources.scratch import materialize

BLOCK_NODES = 512
# Texts with more shingles than this count as multiple nodes when sizing blocks.
_SHINGLES_PER_NODE = 1024
_TILE_KEY_COLUMNS = ("cluster", "block", "guest_cluster", "guest_block")


def _postings(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return `(node, value)` postings for each sketch's rarest values, excluding values unique to one sketch.

    Matching sketches share at least `needed` values, so the `needed - 1` most frequent can safely be skipped.
    """
    min_overlap = F.expr(
        f"int(ceil(size(sketch) * {rule.min_shared} / {rule.sketch_size}))"
    )
    sketch_values = nodes.withColumn("needed", min_overlap).select(
        "node", "needed", F.explode("sketch").alias("value")
    )
    shared_values = materialize(
        sketch_values.groupBy("value").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "value")
    ranked = sketch_values.join(shared_values, "value").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    return materialize(ranked.filter("rank >= needed").select("node", "value"))


def _find_candidates(
    documents: DataFrame, nodes: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return `(node, cluster, room, text)` for each node that shares a posting list with another node."""
    posting_lists = (
        postings.groupBy("value")
        .agg(F.min("node").alias("head"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    clusters = (
        postings.join(materialize(posting_lists), "value")
        .groupBy("node")
        .agg(F.min("head").alias("cluster"))
    )
    weight = F.ceil(F.col("n_shingles") / _SHINGLES_PER_NODE).alias("room")
    candidate_nodes = broadcast_if_small(
        clusters.join(nodes.select("node", "document", weight), "node")
    )
    texts = documents.select(document_key().alias("document"), "text").join(
        candidate_nodes, "document"
    )
    return materialize(texts.drop("document").dropDuplicates(["node"]))


def _count_blocks(members: DataFrame, block_nodes: int) -> DataFrame:
    n_blocks = F.least(F.ceil(F.sum("room") / block_nodes), F.count("*"))
    return materialize(members.groupBy("cluster").agg(n_blocks.alias("blocks")))


def _link_candidates(
    candidates: DataFrame,
    tiles: DataFrame,
    block_counts: DataFrame,
    rule: SimilarityRule,
) -> DataFrame:
    """Replicate each block to its tiles, as host or guest, and return edges between matching texts in each tile."""
    tile = F.struct(*_TILE_KEY_COLUMNS).alias("tile")
    host_blocks = tiles.select("cluster", "block", tile, F.lit(False).alias("is_guest"))
    cross_block_tiles = tiles.filter("cluster <> guest_cluster OR block <> guest_block")
    assignments = host_blocks.union(
        cross_block_tiles.select("guest_cluster", "guest_block", tile, F.lit(True))
    )
    blocks = candidates.join(block_counts, "cluster").withColumn(
        "block", F.expr("pmod(xxhash64(node), blocks)")
    )
    tile_rows = blocks.join(assignments, ["cluster", "block"]).select(
        "tile.*", "node", "is_guest", "text"
    )
    return tile_rows.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
        lambda members: link_tile(rule, members), "node long, neighbor long"
    )


def _resolve_large_clusters(
    candidates: DataFrame,
    large_clusters: DataFrame,
    rule: SimilarityRule,
    block_nodes: int,
) -> DataFrame:
    """Return `(node, neighbor)` edges for large components connected to a node in their cluster's first block."""
    tiles = large_clusters.selectExpr(
        "cluster",
        "0L AS block",
        "cluster AS guest_cluster",
        "explode(sequence(0, blocks - 1)) AS guest_block",
    )
    edges = (
        _link_candidates(candidates, tiles, large_clusters, rule)
        .groupBy("node")
        .agg(F.min("neighbor").alias("neighbor"))
    )
    edges = materialize(edges)
    large_components = (
        edges.groupBy("neighbor").count().filter(F.col("count") > block_nodes // 2)
    )
    return materialize(
        edges.join(materialize(large_components), "neighbor").select("node", "neighbor")
    )


def _build_candidate_tiles(
    members: DataFrame, postings: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Pair the blocks of clusters that share a posting list. Resolved clusters (negative ids) are not self-paired."""
    cluster_postings = (
        postings.join(members.select("node", "cluster"), "node")
        .select("value", "cluster")
        .distinct()
    )
    pairs = cluster_postings.join(
        cluster_postings.toDF("value", "guest_cluster"), "value"
    ).drop("value")
    pairs = pairs.filter(
        "cluster < guest_cluster OR (cluster = guest_cluster AND cluster >= 0)"
    ).distinct()
    pairs_with_counts = pairs.join(block_counts, "cluster").join(
        block_counts.toDF("guest_cluster", "guests"), "guest_cluster"
    )
    tiles = pairs_with_counts.withColumn(
        "block", F.expr("explode(sequence(0, blocks - 1))")
    )
    tiles = tiles.withColumn("guest_block", F.expr("explode(sequence(0, guests - 1))"))
    return materialize(
        tiles.filter("cluster <> guest_cluster OR block <= guest_block").select(
            *_TILE_KEY_COLUMNS
        )
    )


def _build_edges(
    documents: DataFrame, nodes: DataFrame, rule: SimilarityRule, block_nodes: int
) -> DataFrame:
    """Return `(node, neighbor)` edges with the same connected components as the full similarity graph."""
    postings = _postings(nodes, rule)
    candidates = _find_candidates(documents, nodes, postings)
    block_counts = _count_blocks(candidates, block_nodes)
    large_clusters = block_counts.filter("blocks > 1")
    if large_clusters.isEmpty():
        return _link_candidates(
            candidates,
            _build_candidate_tiles(candidates, postings, block_counts),
            block_counts,
            rule,
        )

    resolved = _resolve_large_clusters(candidates, large_clusters, rule, block_nodes)
    regrouped = candidates.join(resolved, "node", "left").withColumn(
        "cluster", F.expr("coalesce(~neighbor, cluster)")
    )
    block_counts = _count_blocks(regrouped, block_nodes)
    return resolved.union(
        _link_candidates(
            regrouped,
            _build_candidate_tiles(regrouped, postings, block_counts),
            block_counts,
            rule,
        )
    )


def _assign_representatives(
    documents: DataFrame, rule: SimilarityRule, block_nodes: int
) -> DataFrame:
    """Return `(document, n_shingles, leader)` per row, where `leader` is the minimum document key in its group."""
    sketch_udf = make_text_udf(partial(sketch_texts, rule), SKETCH_SCHEMA)
    sketches = documents.select(
        document_key().alias("document"), sketch_udf("text").alias("sketched")
    )
    sketches = materialize(sketches.select("document", "sketched.*"))
    non_empty = sketches.filter("n_shingles > 0")
    nodes = non_empty.groupBy("digest").agg(
        F.min("document").alias("document"),
        *(F.first(name).alias(name) for name in ("n_shingles", "sketch")),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    components = connected_components(_build_edges(documents, nodes, rule, block_nodes))
    grouped = nodes.join(components, "node", "left")
    grouped = materialize(
        grouped.select(
            "digest", "document", F.coalesce("component", "node").alias("component")
        )
    )
    representatives = materialize(
        grouped.groupBy("component").agg(F.min("document").alias("leader"))
    )
    assigned = non_empty.join(
        grouped.drop("document").join(representatives, "component"), "digest"
    )
    empty_documents = sketches.filter("n_shingles = 0").select(
        "document", "n_shingles", F.col("document").alias("leader")
    )
    return assigned.select("document", "n_shingles", "leader").union(empty_documents)


def find_near_duplicate_groups(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for each row of `documents (doc_id, text)`.

    `component_id` is the minimum id in the connected component, and `kept` is true if it equals `doc_id`.
    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle is treated as a
    single shingle, and a text that is null or has no words never matches. Each row is compared on its own text,
    even if ids are duplicated. A null id represents a group only if it has no other id. Other columns are ignored.

    `block_nodes` limits how much a task compares at once and does not affect the result.
    """
    return _assign_representatives(documents, rule, block_nodes).selectExpr(
        "document.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "document.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Keep the row with the minimum id in each group from `find_near_duplicate_groups`, with columns unchanged.

    If several rows in a group share that id, only one is kept. Rows without words are ungrouped and always kept.
    """
    key_col = unique_column_name(documents, "_document")
    is_representative_col = unique_column_name(documents, "_leads")
    assigned = _assign_representatives(documents, rule, block_nodes).filter(
        "n_shingles > 0"
    )
    key_counts = assigned.groupBy(
        F.col("document").alias(key_col),
        F.expr(f"document = leader AS {is_representative_col}"),
    ).count()
    duplicates = materialize(
        key_counts.filter(f"count > 1 OR NOT {is_representative_col}")
    )
    join_condition = document_key() == F.col(key_col)
    unique_rows = documents.join(
        broadcast_if_small(duplicates.select(key_col)), join_condition, "anti"
    )
    if duplicates.filter(is_representative_col).isEmpty():
        return unique_rows
    repeated_rows = documents.join(
        broadcast_if_small(duplicates.filter(is_representative_col).select(key_col)),
        join_condition,
        "semi",
    )
    return unique_rows.union(
        repeated_rows.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
