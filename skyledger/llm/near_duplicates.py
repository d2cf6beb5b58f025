"""Near-duplicate clustering using DartMinHash LSH, with exact verification of every edge.

1. Exact duplicates are collapsed into one node, so later stages process each distinct text once.
2. Nodes with a matching band share a bucket. Each is compared with one central node, its leader.
   This resolves most buckets in a linear number of comparisons.
3. The remaining buckets are compared exhaustively in tiles of bounded size, which emit only the
   edges needed for connectivity. The full pair list is never materialized, and no bucket is capped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import sizes_to_offsets, map_slices
from skyledger.llm.components import connected_components
from skyledger.llm.dart_minhash import (
    ShingleSets,
    compute_band_keys,
    paired_similarities,
    compute_signatures,
    similarity_matrix,
)
from skyledger.llm.documents import KEY, deduplicate_documents, fingerprint, key_columns
from skyledger.llm.expressions import text_or_empty
from skyledger.llm.tables import materialize_and_clean_up
from skyledger.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9
_MIN_BYTES_PER_TEXT = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for similarity matching and LSH candidate generation.

    Two texts match if their weighted Jaccard similarity over shingles of `shingle_words` lowercased
    words is at least `threshold`. A pair with similarity s is missed with probability
    (1 - s^rows_per_band)^bands: 1 in 20,000 at 0.8, and 1 in 2 million at 0.85. Each tile compares
    two blocks of about `block_bytes` of text; the block size does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    block_bytes: int = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each document's `doc_id`, cluster id (`class_id`) and `representative` flag.

    A cluster is a connected component of the similarity graph. Its representative is the document
    with the lowest id, which is also the cluster id. Null texts are treated as empty, and texts
    without words match only exact duplicates. Rows with the same id and text count as one document.
    Null ids sort last, and different texts with the same id are ordered by hash. Other columns are
    ignored.
    """
    return materialize_and_clean_up(lambda: _assign_clusters(docs, settings).drop(*KEY))


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the representative of each cluster from `cluster_near_duplicates`, with all columns."""
    duplicates = materialize_and_clean_up(
        lambda: _assign_clusters(docs, settings)
        .filter("NOT representative")
        .select(*KEY)
    )
    return (
        deduplicate_documents(docs).join(duplicates, KEY, "left_anti").select("row.*")
    )


def _assign_clusters(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    hashed_docs = materialize(_compute_lsh_buckets(docs, settings))
    nodes = materialize(
        hashed_docs.groupBy("content")
        .agg(
            F.min(struct(*KEY, "doc_id")).alias("first"),
            first("buckets").alias("buckets"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    roots = connected_components(_find_similarity_edges(docs, nodes, settings))
    components = materialize(
        nodes.join(roots, "node", "left").select(
            "content", "first", coalesce("root", "node").alias("root")
        )
    )
    representatives = materialize(
        components.groupBy("root").agg(F.min("first").alias("first"))
    )
    clusters = components.drop("first").join(representatives, "root")
    return (
        hashed_docs.select(*KEY, "doc_id", "content")
        .distinct()
        .join(clusters, "content")
        .select(
            *KEY,
            "doc_id",
            col("first.doc_id").alias("class_id"),
            (struct(*KEY) == col("first").dropFields("doc_id")).alias("representative"),
        )
    )


def _compute_lsh_buckets(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each row's `content` fingerprint and LSH `buckets` during the scan."""
    text, bands = text_or_empty(), settings.bands
    keyed_docs = docs.select(
        *key_columns(),
        col("doc_id").cast("long"),
        fingerprint(text).alias("content"),
        text.alias("text"),
    )

    def hash_batch(batch: pa.RecordBatch) -> list:
        sets = ShingleSets.of(batch["text"], settings.shingle_words)
        keys = compute_band_keys(
            compute_signatures(sets, bands * settings.rows_per_band), bands
        )
        has_words = sets.totals > 0
        buckets = pa.ListArray.from_arrays(
            sizes_to_offsets(has_words * bands), keys[has_words].ravel()
        )
        return [*batch.columns[:-1], buckets]

    schema = (
        "doc_key long, text_key long, doc_id long, content binary, buckets array<long>"
    )
    return map_slices(keyed_docs, hash_batch, schema)


def _find_similarity_edges(
    docs: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return enough verified edges to connect all similar nodes that share a bucket."""
    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket").count().filter("count > 1")
    )
    members = materialize(node_buckets.join(shared_buckets, "bucket"))
    centrality = materialize(
        members.groupBy("node").agg(F.sum("count").alias("centrality"))
    )
    texts = materialize(
        deduplicate_documents(docs.select("doc_id", "text"))
        .join(nodes.join(centrality, "node").select("node", "first.*"), KEY)
        .select("node", text_or_empty("row.text").alias("text"))
    )

    leaders = materialize(
        members.join(centrality, "node")
        .groupBy("bucket")
        .agg(max_by("node", struct("centrality", "node")).alias("leader"))
    )
    candidate_pairs = (
        members.join(leaders, "bucket")
        .filter("node != leader")
        .groupBy("node", "leader")
        .count()
        .groupBy("node")
        .agg(max_by("leader", struct("count", "leader")).alias("other"))
    )
    leader_edges = materialize(
        _verify_candidate_pairs(candidate_pairs, texts, settings)
    )

    cost = greatest(octet_length("text"), lit(_MIN_BYTES_PER_TEXT))
    node_costs = texts.select("node", cost.alias("cost")).join(
        leader_edges, "node", "left"
    )
    groups = node_costs.select("node", "cost", coalesce("other", "node").alias("group"))
    labelled = materialize(members.drop("count").join(groups, "node"))
    buckets = _find_unresolved_buckets(labelled, settings)
    if not (large_buckets := buckets.filter("loose_blocks > 1")).isEmpty():
        labelled = materialize(
            _prune_large_buckets(labelled, large_buckets, texts, settings)
        )
        buckets = _find_unresolved_buckets(labelled, settings)
    return leader_edges.unionByName(
        _compare_bucket_blocks(labelled.join(buckets, "bucket"), texts, settings)
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    def verify_batch(batch: pa.RecordBatch) -> list:
        sets = (
            ShingleSets.of(column, settings.shingle_words)
            for column in batch.columns[2:]
        )
        is_similar = (
            paired_similarities(*sets) >= settings.threshold - _ROUNDING_TOLERANCE
        )
        return batch.select(["node", "other"]).filter(is_similar).columns

    joined = pairs.join(texts, "node").join(texts.toDF("other", "other_text"), "other")
    text_pairs = joined.select("node", "other", "text", "other_text")
    return map_slices(text_pairs, verify_batch, "node long, other long")


def _find_unresolved_buckets(
    members: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return buckets that span multiple groups, deduplicated by membership.

    `main` is the largest group, whose members need not be compared with each other. `loose_blocks`
    is the number of blocks for the remaining members, and `blocks` also includes the main group's.
    """
    membership_hash = bit_xor("roster").alias("roster")
    loose_blocks = ceil((F.sum("cost") - F.max("cost")) / settings.block_bytes)
    return materialize(
        members.withColumn("roster", xxhash64("node"))
        .groupBy("bucket", "group")
        .agg(F.sum("cost").alias("cost"), membership_hash)
        .groupBy("bucket")
        .agg(
            max_by("group", struct("cost", "group")).alias("main"),
            loose_blocks.alias("loose_blocks"),
            (loose_blocks + ceil(F.max("cost") / settings.block_bytes)).alias("blocks"),
            membership_hash,
        )
        .filter("loose_blocks > 0")
        .groupBy("roster", "main", "loose_blocks", "blocks")
        .agg(F.min("bucket").alias("bucket"))
    )


def _prune_large_buckets(
    members: DataFrame,
    large_buckets: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Remove members of large buckets that cannot match any node in another group.

    A match requires at least a `threshold` fraction of a text's shingle weight to occur in the
    other text. Pages that share only boilerplate fail this check, so they need no pairwise
    comparisons regardless of how many there are.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        sets = ShingleSets.of(batch["text"], settings.shingle_words)
        row_ids = sets.owners
        share = sets.weights / sets.totals[row_ids]
        return [
            *batch.select(["node", "group"]).take(row_ids),
            sets.elements.view(np.int64),
            share,
        ]

    candidates = members.join(large_buckets, "bucket", "left_semi")
    shingles = map_slices(
        texts.join(candidates.select("node", "group").distinct(), "node"),
        explode_shingles,
        "node long, group long, shingle long, share double",
    )
    overlap = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("crosses")
    )
    eligible_nodes = (
        shingles.join(materialize(overlap.filter("crosses")), "shingle", "left_semi")
        .groupBy("node")
        .agg(F.sum("share").alias("share"))
        .filter(col("share") >= settings.threshold - 2 * _ROUNDING_TOLERANCE)
    )
    small_bucket_members = members.join(large_buckets, "bucket", "left_anti")
    return small_bucket_members.unionByName(
        candidates.join(eligible_nodes, "node", "left_semi")
    )


def _compare_bucket_blocks(
    members: DataFrame, texts: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Compare each block outside a bucket's main group with every block in that bucket."""
    n_loose = col("loose_blocks")
    n_blocks = col("blocks")
    block = col("block")
    in_main = col("group") == col("main")
    node_hash = xxhash64("node")
    block_id = when(in_main, n_loose + pmod(node_hash, n_blocks - n_loose)).otherwise(
        pmod(node_hash, n_loose)
    )
    target_ids = sequence(lit(0), when(in_main, n_loose).otherwise(n_blocks) - 1)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        sets = ShingleSets.of(tile["text"].combine_chunks(), settings.shingle_words)
        roots = _find_component_roots(
            similarity_matrix(sets) >= settings.threshold - _ROUNDING_TOLERANCE
        )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        nodes = tile["node"]
        return pa.table(
            {"node": nodes.take(non_roots), "other": nodes.take(roots[non_roots])}
        )

    return (
        members.join(texts, "node")
        .select(
            "bucket",
            "node",
            "text",
            block_id.alias("block"),
            explode(target_ids).alias("to"),
        )
        .withColumns({"low": least(block, "to"), "high": greatest(block, "to")})
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_tile_edges, "node long, other long")
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = root = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
