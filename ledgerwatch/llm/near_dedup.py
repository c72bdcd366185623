"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Exact duplicates are collapsed into one node before any comparison. Nodes that share a band are
candidates, and a cluster is a connected component of the candidate pairs whose exact similarity
reaches the threshold.

Buckets are never expanded into all pairs. Each node is compared with its bucket's pivot, then only
with nodes still in a different cluster. Large buckets, whether from thousands of near duplicates or
from unrelated texts sharing a passage, are first re-indexed by rare shingles so that prefix
filtering prunes most pairs. Small bitmaps then prune near misses before their shingles are fetched.
These optimisations never separate two nodes that an all-pairs comparison would link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm import probminhash
from ledgerwatch.llm.arrays import sizes_to_offsets
from ledgerwatch.llm.components import find_connected_components
from ledgerwatch.llm.tables import (
    DIGEST,
    wrap_in_struct,
    null_safe_join,
    prepare_lookup_table,
)
from ledgerwatch.llm.tasks import Batches, map_batches, map_texts
from ledgerwatch.operators.running import so_far
from ledgerwatch.settings import SettingsError, get_skew_threshold
from ledgerwatch.workspace import materialize

_DOC_KEY_EXPRS = ("doc_id", f"{DIGEST} AS digest")
# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-9
# A placeholder suffix that never prunes a candidate; see _build_prefix_index.
_UNBOUNDED_SUFFIX = "struct(1D AS total, 1L AS n, 0D AS excess) AS rest"
_SUFFIX_RATIO = "rest.total / (rest.n + rest.excess)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: the minimum probability Jaccard index of two texts' weighted shingles.
        shingle_words: the number of words per shingle.
        n_bands: the number of LSH bands. With the defaults, the false negative rate is 1 in 14,000
            for a pair at the threshold and 1 in a million for a pair at 0.85.
        band_slots: the number of signature slots per band.
        crowd: the bucket size, in nodes, at or above which prefix filtering is applied.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 24
    band_slots: int = 5
    crowd: int = 8

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.n_bands, self.band_slots
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise SettingsError(
                "the threshold must lie in (0, 1], and all sizes must be positive"
            )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, ``class_id`` and ``kept`` for each input row.

    ``class_id`` is the smallest ``doc_id`` in the cluster, and that document is the one kept. Null
    ids sort last, and ties are broken by digest. Duplicate rows get identical results. Null and
    empty texts form one cluster, and a text without words matches only its exact duplicates.
    Empty input produces empty output.
    """

    def compute_band_keys(texts: pa.StringArray) -> list:
        shingles, weights, offsets = probminhash.compute_shingles(
            texts, similarity.shingle_words
        )
        n_slots = similarity.n_bands * similarity.band_slots
        signatures = probminhash.compute_signatures(shingles, weights, offsets, n_slots)
        has_words = np.diff(offsets) > 0
        keys = probminhash.band_keys(signatures, similarity.n_bands)[has_words].ravel()
        return [
            pa.ListArray.from_arrays(
                sizes_to_offsets(has_words * similarity.n_bands), keys
            )
        ]

    sketches = materialize(
        map_texts(docs, compute_band_keys, "buckets array<long>", _DOC_KEY_EXPRS)
    )
    nodes = materialize(
        sketches.groupBy("digest")
        .agg(F.expr("min(doc_id) AS doc_id"), F.expr("first(buckets) AS buckets"))
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    roots = _find_cluster_roots(docs, nodes, similarity)

    sort_key_expr = "struct(doc_id IS NULL AS unnamed, doc_id, digest) AS own"
    clustered = _with_root(nodes, roots).selectExpr("digest", "root", sort_key_expr)
    representatives = materialize(
        clustered.groupBy("root").agg(F.expr("min(own) AS head"))
    )
    representative_by_digest = clustered.join(representatives, "root").select(
        "digest", "head"
    )
    return sketches.join(representative_by_digest, "digest").selectExpr(
        "doc_id",
        "digest",
        "head.doc_id AS class_id",
        "doc_id <=> head.doc_id AND digest = head.digest AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per cluster, breaking ties on id and text arbitrarily."""
    representatives = cluster_near_duplicates(docs, similarity).filter("kept")
    key_counts = prepare_lookup_table(
        representatives.groupBy("doc_id", "digest").count()
    )
    rows = null_safe_join(
        wrap_in_struct(docs, *_DOC_KEY_EXPRS), key_counts, ["doc_id", "digest"]
    )
    if not key_counts.filter("count > 1").isEmpty():
        deduplicated = rows.filter("count > 1").dropDuplicates(["digest"])
        rows = rows.filter("count = 1").unionByName(deduplicated)
    return rows.select("row.*")


def _find_cluster_roots(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the connected components of the graph of verified near-duplicate pairs."""
    members = materialize(
        _drop_singleton_buckets(nodes.selectExpr("node", "explode(buckets) AS bucket"))
    )
    sets = _build_shingle_sets(docs, nodes.join(members, "node", "semi"), similarity)
    small_buckets = members.filter(f"n < {similarity.crowd}").selectExpr(
        "bucket", "node", _UNBOUNDED_SUFFIX
    )
    large_bucket_sets = sets.join(
        members.filter(f"n >= {similarity.crowd}"), "node", "semi"
    )
    ratio_limit = 1 + 1 / similarity.threshold + 10 * _ROUNDING_TOLERANCE
    index = _with_pivots(
        materialize(
            small_buckets.union(_build_prefix_index(large_bucket_sets, ratio_limit))
        ),
        ratio_limit,
    )

    candidates = index.filter(
        f"node != pivot AND {_may_reach_threshold('rest', 'pivot_rest', ratio_limit)}"
    )
    roots = find_connected_components(
        _verified(candidates.selectExpr("node a", "pivot b"), sets, similarity)
    )
    remaining_pairs = materialize(
        _cross_cluster_candidates(index, sets, roots, ratio_limit)
    )
    if (
        remaining_pairs.isEmpty()
        or (edges := _verified(remaining_pairs, sets, similarity)).isEmpty()
    ):
        return roots
    return find_connected_components(edges.union(roots))


def _drop_singleton_buckets(entries: DataFrame) -> DataFrame:
    """Drop buckets with a single entry and add the bucket size as ``n``."""
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.expr("count(*) AS n")).filter("n > 1")
    )
    return entries.join(prepare_lookup_table(bucket_sizes), "bucket")


def _build_shingle_sets(
    docs: DataFrame, candidate_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Re-read the texts to compute shingles, weights and bitmaps for the candidate nodes."""

    def compute_shingle_columns(texts: pa.StringArray) -> list:
        shingles, weights, offsets = probminhash.compute_shingles(
            texts, similarity.shingle_words
        )
        bitmaps = probminhash.parity_bitmaps(shingles, offsets)
        return [
            *(
                pa.ListArray.from_arrays(offsets, values)
                for values in (shingles.view("i8"), weights)
            ),
            np.diff(offsets),
            pa.ListArray.from_arrays(
                np.arange(len(offsets)) * bitmaps.shape[1], bitmaps.ravel()
            ),
        ]

    node_lookup = prepare_lookup_table(
        candidate_nodes.select("doc_id", "digest", "node")
    )
    texts = null_safe_join(docs.select("doc_id", "text"), node_lookup, ["doc_id"])
    # Use the digest as a filter rather than a join key, so it is computed only for matching ids.
    texts = texts.filter(f"startswith(digest, {DIGEST})").dropDuplicates(["node"])
    schema = "shingles array<long>, weights array<double>, n_shingles long, bitmap array<long>"
    return materialize(map_texts(texts, compute_shingle_columns, schema, ["node"]))


def _build_prefix_index(sets: DataFrame, ratio_limit: float) -> DataFrame:
    """Index nodes by each shingle (``bucket``) that could be the rarest one a matching pair shares.

    The pair's overlap is then limited to the suffix (``rest``): that shingle and all more frequent
    ones. The suffix has ``n`` shingles with weight ``n + excess``, out of the node's ``total``.
    """
    total_expr = "aggregate(weights, 0D, (total, weight) -> total + weight) AS total"
    entries = sets.selectExpr("*", total_expr).selectExpr(
        "node", "total", "inline(arrays_zip(shingles, weights)) AS (bucket, weight)"
    )
    window = so_far(["node"], ["n DESC", "bucket"])
    suffix_expr = f"struct(total, count(*) {window} AS n, sum(weight - 1) {window} AS excess) AS rest"
    return (
        _drop_singleton_buckets(entries)
        .selectExpr("bucket", "node", suffix_expr)
        .filter(f"{_SUFFIX_RATIO} + 1 <= {ratio_limit}D")
    )


def _with_pivots(entries: DataFrame, ratio_limit: float) -> DataFrame:
    """Add each bucket's ``pivot`` and prune entries that cannot have a match.

    The pivot is the node with the largest fraction of its weight in its suffix.
    """
    bucket_stats = entries.groupBy("bucket").agg(
        F.expr(f"min(struct({_SUFFIX_RATIO} AS ratio, node, rest)) AS best"),
        F.expr("min(rest.total) AS least_total"),
        F.expr("max(rest.excess) AS most_excess"),
        F.expr("count(*) AS size"),
    )
    min_candidate_ratio = "greatest(best.ratio, least_total / (rest.n + most_excess))"
    return (
        entries.join(prepare_lookup_table(bucket_stats.filter("size > 1")), "bucket")
        .filter(f"{_SUFFIX_RATIO} + {min_candidate_ratio} <= {ratio_limit}D")
        .selectExpr(
            "bucket", "size", "node", "rest", "best.node pivot", "best.rest pivot_rest"
        )
    )


def _may_reach_threshold(
    left: str, right: str, ratio_limit: float, max_overlap: str = "NULL"
) -> str:
    """Build a SQL predicate for whether two nodes could reach the threshold at maximal suffix overlap.

    If the overlap covers fractions 1 / p and 1 / q of their weights, the probability Jaccard index
    is at most 1 / (p + q - 1).
    """
    overlap = f"least({left}.n, {right}.n, {max_overlap})"
    p, q = (
        f"{suffix}.total / ({overlap} + {suffix}.excess)" for suffix in (left, right)
    )
    return f"{p} + {q} <= {ratio_limit}D"


def _cross_cluster_candidates(
    index: DataFrame, sets: DataFrame, roots: DataFrame, ratio_limit: float
) -> DataFrame:
    """Find pairs that could still merge two clusters; each has a node outside its pivot's cluster.

    To limit skew, a bucket's members and its nodes outside the pivot's cluster are hashed into
    blocks of bounded size, and each pair of blocks gets its own join key. Only pairs that pass the
    bitmap filter are returned.
    """
    roots = prepare_lookup_table(roots)
    members = _with_root(index.filter("node != pivot").drop("pivot_rest"), roots)
    unmatched = materialize(
        members.join(roots.toDF("pivot", "pivot_root"), "pivot", "left")
        .filter("root != coalesce(pivot_root, pivot)")
        .drop("pivot", "pivot_root")
    )
    block_size = get_skew_threshold(index.sparkSession)
    block_aggs = (
        f"ceil(max(size) / {block_size}) AS a_blocks",
        f"ceil(count(*) / {block_size}) AS b_blocks",
    )
    block_counts = prepare_lookup_table(
        unmatched.groupBy("bucket").agg(*map(F.expr, block_aggs))
    )
    bitmaps = sets.select("node", "n_shingles", "bitmap")

    def salt_join_side(entries: DataFrame, side: str, other_side: str) -> DataFrame:
        enriched = entries.join(block_counts, "bucket").join(bitmaps, "node")
        return enriched.selectExpr(
            "bucket",
            f"pmod(xxhash64(node), {side}_blocks) AS {side}_block",
            f"explode(sequence(0, {other_side}_blocks - 1)) AS {other_side}_block",
            f"struct(node, root, rest, n_shingles, bitmap) AS {side}",
        )

    word_indices = range(probminhash.BITMAP_WORDS)
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in word_indices
    )
    max_overlap = f"shiftright(a.n_shingles + b.n_shingles - ({hamming_distance}), 1)"
    return (
        salt_join_side(members, "a", "b")
        .join(salt_join_side(unmatched, "b", "a"), ["bucket", "a_block", "b_block"])
        .filter(
            f"a.root != b.root AND {_may_reach_threshold('a.rest', 'b.rest', ratio_limit, max_overlap)}"
        )
        .selectExpr("greatest(a.node, b.node) AS a", "least(a.node, b.node) AS b")
        .distinct()
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct pairs ``a``, ``b`` whose exact similarity reaches the threshold."""
    set_cols = "a_shingles", "a_weights", "b_shingles", "b_weights"

    def verify(batches: Batches) -> Iterator[list]:
        for batch in batches:
            scores = [
                probminhash.probability_jaccard(
                    *(field.values.to_numpy() for field in pair)
                )
                for pair in zip(*batch.select(set_cols).columns, strict=True)
            ]
            is_match = np.array(scores) >= similarity.threshold - _ROUNDING_TOLERANCE
            yield batch.select(["a", "b"]).filter(is_match).columns

    sets = sets.select("node", "shingles", "weights")
    pairs_with_sets = pairs.distinct().join(sets.toDF("a", *set_cols[:2]), "a")
    pairs_with_sets = pairs_with_sets.join(sets.toDF("b", *set_cols[2:]), "b")
    return materialize(map_batches(pairs_with_sets, verify, "a long, b long"))


def _with_root(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
