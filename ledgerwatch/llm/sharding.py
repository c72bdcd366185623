"""Partition a corpus into shards, minimising the size of the largest shard.

Identical texts form a group, which is never split. Groups are ordered by their minimum ``doc_id``,
and each shard is a contiguous range of groups. Rows are processed only with DataFrame operations.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import (
    DIGEST,
    TEXT,
    wrap_in_struct,
    literal_element_at,
    null_safe_join,
    prepare_lookup_table,
    with_prefix_sums,
)
from ledgerwatch.settings import SettingsError
from ledgerwatch.workspace import materialize

_RANGES_PER_JOB = 32


def assign_shards(docs: DataFrame, n_shards: int, probes: int = 512) -> DataFrame:
    """Assign documents to shards and return a manifest with one row per document.

    A document's size is its UTF-8 byte length plus one, so null and empty texts have size 1; they
    form one group. Duplicate rows each get a slot, null ids sort first, and empty input gives an
    empty manifest. A group larger than the average shard would leave other shards empty, so it is
    sorted first and gets its own shard. Shards stay empty only if using them could not reduce the
    maximum shard size.

    Args:
        probes: number of groups the search samples per range at a time. Does not affect the result.

    Returns:
        ``doc_id``, ``size``, ``digest`` and ``crc32`` of the text, ``shard``, and 0-based ``slot``.
    """
    if n_shards < 1:
        raise SettingsError("there must be at least one shard")
    stat_exprs = f"bigint(octet_length({TEXT})) + 1 AS size", f"crc32({TEXT}) AS crc32"
    doc_stats = materialize(
        docs.selectExpr("doc_id", f"{DIGEST} AS digest", *stat_exprs)
    )
    total_bytes = doc_stats.agg(F.sum("size")).first()[0] or 0
    groups = doc_stats.groupBy("digest").agg(
        F.expr("min(doc_id) first_id"), F.expr("sum(size) weight")
    )
    oversized_first = f"if(weight > {total_bytes // n_shards}L, -weight, 0)"
    sort_keys = [oversized_first, "first_id", "digest", "doc_id"]
    # Materialize the groups so the join uses a plain shuffle, whose skewed partitions Spark splits.
    grouped = doc_stats.join(materialize(groups), "digest")
    doc_offsets = materialize(
        with_prefix_sums(grouped, sort_keys, first_byte="size", row_no="1")
    )

    search = _ShardBoundarySearch(doc_offsets, total_bytes, probes)
    starts = search.shard_starts(n_shards)
    shard_first_row = literal_element_at(
        [search.rows_before(start) for start in starts], "shard"
    )
    return doc_offsets.withColumn(
        "shard", F.expr(_shard_lookup_sql(starts, 0, len(starts)))
    ).select(
        "doc_id",
        "size",
        "digest",
        "crc32",
        "shard",
        (F.col("row_no") - shard_first_row).alias("slot"),
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write the documents in slot order to new ``path/shard=N`` partitions.

    A shard may span multiple files. An existing ``shard`` column in ``docs`` is replaced.
    """
    assignments = manifest.groupBy("doc_id", "digest", "shard").agg(
        F.expr("min(slot) AS slot")
    )
    keyed = wrap_in_struct(docs.drop("shard"), "doc_id", f"{DIGEST} AS digest")
    assigned_docs = null_safe_join(
        keyed, prepare_lookup_table(assignments), ["doc_id", "digest"]
    )
    sorted_docs = assigned_docs.orderBy("shard", "slot").select("row.*", "shard")
    sorted_docs.write.parquet(path, partitionBy="shard")


class _ShardBoundarySearch:
    """Finds shard boundaries by byte offset, collecting only the groups near candidate boundaries.

    The ranges between collected groups are unexplored. A capacity is infeasible if it fails with
    boundaries allowed anywhere in those ranges, and feasible if it succeeds with none allowed in
    them. Otherwise the ranges that contain a boundary are sampled at evenly spaced offsets, which
    shrinks them by a factor of ``probes``.
    """

    def __init__(self, doc_offsets: DataFrame, total_bytes: int, probes: int) -> None:
        agg_exprs = (
            "min(first_byte) AS low",
            "max(first_byte + size) AS high",
            "min(row_no) AS row_no",
        )
        groups = (
            doc_offsets.groupBy("digest").agg(*map(F.expr, agg_exprs)).drop("digest")
        )
        # Sort by offset so that probes can skip most of the table using Parquet statistics.
        self._groups = materialize(groups.orderBy("low"))
        self._total, self._probes = total_bytes, probes
        self._known = [(0, 0, 0), (total_bytes, total_bytes, 0)]

    def shard_starts(self, n_shards: int) -> list[int]:
        """Return the starting byte offset of each shard."""
        starts = [0]
        while (n_remaining := n_shards - len(starts) + 1) > 1 and (
            start := starts[-1]
        ) < self._total:
            capacity = self._smallest_capacity(start, n_remaining)
            if self._group_at(start)[1] == start + capacity:
                starts.append(start + capacity)
                continue
            while unexplored_ranges := self._greedy(start, n_remaining, capacity, True)[
                1
            ]:
                self._explore(unexplored_ranges)
            starts += self._greedy(start, n_remaining, capacity, True)[0]
        return [start for start in starts if start < self._total] or [0]

    def rows_before(self, boundary: int) -> int:
        """Return the number of documents before a shard boundary."""
        return self._group_at(boundary)[2] if boundary else 0

    def _smallest_capacity(self, start: int, n_shards: int) -> int:
        def is_feasible(capacity: int) -> bool:
            while self._greedy(start, n_shards, capacity, False)[0][-1] < self._total:
                boundaries, unexplored_ranges = self._greedy(
                    start, n_shards, capacity, True
                )
                if boundaries[-1] < self._total:
                    return False
                self._explore(unexplored_ranges)
            return True

        bytes_left = self._total - start
        return bisect_left(
            range(bytes_left), True, lo=bytes_left // n_shards, key=is_feasible
        )

    def _greedy(
        self, start: int, n_shards: int, capacity: int, optimistic: bool
    ) -> tuple[list[int], list[tuple[int, int]]]:
        """Fill shards greedily; return the boundaries and the unexplored ranges encountered."""
        boundaries, unexplored_ranges = [], []
        for _ in range(n_shards):
            max_end = start + capacity
            if max_end >= self._total:
                return [*boundaries, self._total], unexplored_ranges
            (start, high, _), (next_low, _, _) = self._around(max_end)
            if max_end > high:
                unexplored_ranges.append((high, next_low))
            if max_end >= high:
                start = max_end if optimistic else high
            boundaries.append(start)
        return boundaries, unexplored_ranges

    def _group_at(self, offset: int) -> tuple[int, int, int]:
        while (neighbours := self._around(offset))[0][1] <= offset:
            self._explore([(neighbours[0][1], neighbours[1][0])])
        return neighbours[0]

    def _around(self, offset: int) -> list[tuple[int, int, int]]:
        """Return the last collected group starting at or before ``offset``, and the next one."""
        next_index = bisect_right(self._known, offset, key=lambda group: group[0])
        return self._known[next_index - 1 : next_index + 1]

    def _explore(self, ranges: list[tuple[int, int]]) -> None:
        """Collect the groups at evenly spaced offsets in up to ``_RANGES_PER_JOB`` ranges."""
        conditions = []
        for start, end in islice(dict.fromkeys(ranges), _RANGES_PER_JOB):
            step = -((start - end) // self._probes)
            contains_probe = f"pmod({start}L - low, {step}L) < high - low"
            conditions.append(
                f"(low >= {start}L AND low < {end}L AND {contains_probe})"
            )
        sampled_groups = self._groups.filter(" OR ".join(conditions)).collect()
        self._known = sorted([*self._known, *map(tuple, sampled_groups)])


def _shard_lookup_sql(starts: list[int], low: int, high: int) -> str:
    """Build nested SQL conditionals that binary-search the shard offsets for ``first_byte``."""
    if high - low == 1:
        return str(low)
    middle = (low + high) // 2
    left = _shard_lookup_sql(starts, low, middle)
    right = _shard_lookup_sql(starts, middle, high)
    return f"if(first_byte < {starts[middle]}L, {left}, {right})"
