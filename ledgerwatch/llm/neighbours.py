"""Approximate maximum inner product search (MIPS) using an LSH Forest.

See Bawa, Condie and Ganesan, "LSH Forest", 2005. Each tree is a sorted array of row hashes, with
one bit per random hyperplane, so rows that share a prefix form a contiguous range. Vectors are
augmented with an extra coordinate that equalizes their norms, which reduces MIPS to angular
nearest neighbour search (Neyshabur and Srebro, 2015).

Rows are hash-partitioned by id into shards of bounded size, each with its own forest, so duplicate
vectors cannot cause skew. Each query block searches every shard, and the results are merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import to_binary_array, flatten_binary_array, concat_ranges
from ledgerwatch.llm.tasks import ship_package
from ledgerwatch.settings import SettingsError
from ledgerwatch.sources import files
from ledgerwatch.workspace import materialize

HASH_BITS = 32

_HASH_DTYPE = np.dtype("<u4")
_ROWS_PER_MATMUL = 1024
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_IS_VALID_VECTOR = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
             AND forall(embedding, x -> abs(x) < double('inf'))"""


@dataclass(frozen=True)
class PrefixForest:
    """An LSH Forest index over rows with ``vec_id`` and ``embedding``.

    Both indexing and search skip rows whose id or vector is null, or whose vector is zero or has
    a null or non-finite component. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. A query is compared only with vectors of the same dimension.

    Attributes:
        rows: ``shard``, ``dimension``, ``vec_id``, ``embedding``, and the ``hashes`` of all trees.
    """

    rows: DataFrame
    n_shards: int
    n_trees: int
    seed: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_trees: int = 96,
        shard_rows: int = 2**15,
        seed: int = 0,
    ) -> PrefixForest:
        """Partition valid vectors into shards of about ``shard_rows`` and hash them per tree."""
        ship_package(vectors.sparkSession)
        n_shards = vectors.count() // shard_rows + 1

        def index_shard(shard: pa.Table) -> pa.Table:
            points = _to_embedding_matrix(shard)
            points = points / np.abs(points).max()
            sq_norms = np.einsum("ij,ij->i", points, points)
            hashes = _hash_points(
                points, np.sqrt(sq_norms.max() - sq_norms), n_trees, seed
            )
            offsets = np.arange(len(shard) + 1) * n_trees
            return shard.append_column(
                "hashes", to_binary_array(hashes.ravel(), offsets)
            )

        sharded = _filter_valid_vectors(vectors).selectExpr(
            f"int(pmod(xxhash64(vec_id), {n_shards})) shard", "*"
        )
        schema = sharded.selectExpr("*", "binary(NULL) AS hashes").schema
        rows = sharded.groupBy("shard", "dimension").applyInArrow(index_shard, schema)
        return cls(materialize(rows), n_shards, n_trees, seed)

    def save(self, path: str) -> None:
        """Write the index to a directory with no existing index. Settings are written last."""
        self.rows.write.parquet(f"{path}/rows")
        settings = {
            "n_shards": self.n_shards,
            "n_trees": self.n_trees,
            "seed": self.seed,
        }
        files.write_json(self.rows.sparkSession, f"{path}/forest.json", settings)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PrefixForest:
        """Load a saved index, raising FileNotFoundError if it is missing or partially written."""
        settings = files.read_json(spark, f"{path}/forest.json")
        return cls(spark.read.parquet(f"{path}/rows"), **settings)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        n_samples: int = 48,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query, excluding its own id.

        A query with no candidates produces no rows. Ties are broken by the smaller id.

        Args:
            recall: target recall. The number of candidates needed depends on the data, so each
                task increases it until the target is met, measured against brute-force search
                on ``n_samples`` of its queries.
            block_rows: approximate number of queries per task.

        Returns:
            ``query_id``, 1-based ``rank``, ``vec_id``, and ``score``, the exact inner product.
        """
        if k < 1 or n_samples < 1 or not 0 < recall <= 1:
            raise SettingsError(
                "k and n_trials must be positive, and recall must lie in (0, 1]"
            )
        n_blocks = queries.count() // block_rows + 1
        n_trees = self.n_trees
        seed = self.seed

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            if not len(block) or not len(shard):
                return _NEIGHBOURS_SCHEMA.empty_table()
            searcher = _ShardSearch(
                block.sort_by("vec_id"), shard.sort_by("vec_id"), n_trees, seed, k
            )
            return searcher.answers(searcher.calibrate(recall, n_samples))

        blocks = _filter_valid_vectors(queries).selectExpr(
            f"explode(sequence(0, {self.n_shards - 1})) AS shard",
            f"int(pmod(xxhash64(vec_id), {n_blocks})) AS block",
            "*",
        )
        shards = self.rows.selectExpr(
            f"explode(sequence(0, {n_blocks - 1})) AS block", "*"
        )
        group_keys = "shard", "block", "dimension"
        cogrouped = blocks.groupBy(*group_keys).cogroup(shards.groupBy(*group_keys))
        candidates = cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("query_id", rank, "vec_id", "score").filter(
            f"rank <= {k}"
        )


class _ShardSearch:
    """Search one shard's forest for a block of queries."""

    def __init__(
        self, block: pa.Table, shard: pa.Table, n_trees: int, seed: int, k: int
    ) -> None:
        self._ids = shard["vec_id"].to_numpy()
        self._points = _to_embedding_matrix(shard)
        self._query_ids = block["vec_id"].to_numpy()
        self._queries = _to_embedding_matrix(block)
        self._k = k
        # Prefix each hash with its tree index, so each tree is a range of a single sorted array.
        tree_prefixes = np.arange(n_trees) << HASH_BITS
        hashes = flatten_binary_array(
            shard["hashes"].cast(pa.binary()).combine_chunks(), _HASH_DTYPE
        )[0]
        hashes = np.ascontiguousarray(hashes.reshape(-1, n_trees).T)
        self._leaves = np.argsort(hashes, axis=1).astype(np.int32).ravel()
        self._keys = (np.sort(hashes, axis=1) + tree_prefixes[:, None]).ravel()
        directions = self._queries / np.abs(self._queries).max(axis=1, keepdims=True)
        self._paths = (
            _hash_points(directions, np.zeros(len(block)), n_trees, seed)
            + tree_prefixes
        )

    def calibrate(self, recall: float, n_samples: int) -> int:
        """Return the leaves per query needed to meet the target recall on a sample of queries."""
        sample = np.random.default_rng(0).permutation(len(self._queries))[:n_samples]
        all_rows = np.arange(len(self._ids))
        ground_truth = [self._nearest(query_idx, all_rows)[0] for query_idx in sample]
        n_leaves = 8 * self._k
        while n_leaves < len(self._keys):
            ranges = zip(*self._ascend(sample, n_leaves), ground_truth, strict=True)
            n_hits = sum(
                self._reached(low, high)[expected].sum()
                for low, high, expected in ranges
            )
            if n_hits >= recall * sum(map(len, ground_truth)):
                break
            n_leaves += n_leaves // 2
        return n_leaves

    def answers(self, n_leaves: int) -> pa.Table:
        """Rank each query's candidates by exact score, widening the search if there are too few."""
        results = []
        pending = np.arange(len(self._queries))
        while len(pending):
            to_retry = []
            for query_idx, low, high in zip(
                pending, *self._ascend(pending, n_leaves), strict=True
            ):
                candidates = np.flatnonzero(self._reached(low, high))
                if len(candidates) < min(self._k + 1, len(self._ids)):
                    to_retry.append(query_idx)
                    continue
                rows, scores = self._nearest(query_idx, candidates)
                results.append(
                    (
                        np.full(len(rows), self._query_ids[query_idx]),
                        self._ids[rows],
                        scores,
                    )
                )
            pending = np.array(to_retry, int)
            n_leaves = 2 * n_leaves
        return pa.table(
            [np.concatenate(chunks) for chunks in zip(*results, strict=True)],
            schema=_NEIGHBOURS_SCHEMA,
        )

    def _ascend(
        self, query_indices: np.ndarray, n_leaves: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's range in each tree, at the longest prefix with enough leaves."""
        paths = self._paths[query_indices]
        # Descent phase: the longest prefix match is adjacent to the path's insertion point.
        insert_pos = np.searchsorted(self._keys, paths)
        bit_diffs = (
            self._keys.take(pos, mode="clip") ^ paths
            for pos in (insert_pos - 1, insert_pos)
        )
        dropped_bits = np.frexp(np.minimum(*bit_diffs).min(axis=1, keepdims=True))[
            1
        ].astype(np.int64)
        low = np.empty_like(paths)
        high = np.empty_like(paths)
        active = np.arange(len(paths))
        while len(active):
            # Shorten the prefix by one bit in all trees; those with no match yield empty ranges.
            bits = dropped_bits[active]
            prefix = paths[active] >> bits << bits
            low[active] = np.searchsorted(self._keys, prefix.T).T
            high[active] = np.searchsorted(self._keys, (prefix + (1 << bits)).T).T
            n_matched = (high[active] - low[active]).sum(axis=1)
            active = active[(n_matched < n_leaves) & (bits[:, 0] < HASH_BITS)]
            dropped_bits[active] += 1
        return low, high

    def _reached(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        is_candidate = np.zeros(len(self._ids), bool)
        is_candidate[self._leaves[concat_ranges(low, high - low)]] = True
        return is_candidate

    def _nearest(
        self, query_idx: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[self._ids[rows] != self._query_ids[query_idx]]
        # Unlike matmul, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum(
            "ij,j->i", self._points.take(rows, axis=0), self._queries[query_idx]
        )
        if len(rows) > self._k:
            top_with_ties = np.flatnonzero(
                scores >= np.partition(scores, -self._k)[-self._k]
            )
            rows = rows[top_with_ties]
            scores = scores[top_with_ties]
        top_k = np.argsort(-scores, kind="stable")[: self._k]
        return rows[top_k], scores[top_k]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.select("vec_id", "embedding").filter(_IS_VALID_VECTOR)
    deduped = valid.groupBy("vec_id").agg(F.expr("min(embedding) AS embedding"))
    return deduped.selectExpr(
        "size(embedding) dimension", "bigint(vec_id) vec_id", "embedding"
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return components.astype(float).reshape(len(table), -1)


def _hash_points(
    points: np.ndarray, extra_coord: np.ndarray, n_trees: int, seed: int
) -> np.ndarray:
    """Append ``extra_coord`` to the points and return their random-hyperplane hashes per tree."""
    augmented = np.column_stack([points, extra_coord]).astype(np.float32)
    shape = augmented.shape[1], n_trees * HASH_BITS
    planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
    chunks = np.split(
        augmented, range(_ROWS_PER_MATMUL, len(augmented), _ROWS_PER_MATMUL)
    )
    return np.concatenate(
        [np.packbits(chunk @ planes > 0, axis=1) for chunk in chunks]
    ).view(_HASH_DTYPE)
