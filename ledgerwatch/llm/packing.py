"""Bin-pack documents into fixed-capacity sequences: exact fits first, then best-fit decreasing.

Pieces of equal length are interchangeable, so packing is planned on the length histogram, which
has at most ``capacity`` entries for any corpus. Pieces are then assigned to its slots by rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.llm.arrays import to_binary_array, concat_ranges
from ledgerwatch.llm.tables import TEXT, wrap_in_struct, with_prefix_sums
from ledgerwatch.llm.tasks import Batches, slice_batches, map_batches
from ledgerwatch.llm.tokenizing import TEXT_BYTES, Encoder
from ledgerwatch.operators.running import so_far
from ledgerwatch.settings import SettingsError, get_shuffle_partitions
from ledgerwatch.workspace import materialize

# The piece lengths in one sequence, and the number of sequences that use that combination.
Pattern = tuple[tuple[int, ...], int]

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity``.

    Null or empty text produces one piece containing only the end id. Duplicate rows and rows with
    null ids each produce their own pieces.

    Returns:
        ``doc_id``, 0-based ``piece``, ``start`` in the document, ``length``, ``ids`` as
        little-endian unsigned 32-bit integers, and the per-document expressions ``extra_cols``.
    """
    if capacity < 1:
        raise SettingsError("a sequence must hold at least one token")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path, end_id))

    def tokenize_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, n_bytes=TEXT_BYTES):
            ids, offsets = encoder.value.encode(batch["text"])
            n_pieces = -(-np.diff(offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            start = piece_idx * capacity
            bounds = np.append(offsets[doc_idx] + start, len(ids))
            doc_id, *extras = batch.drop_columns("text").take(doc_idx).columns
            yield [
                doc_id,
                piece_idx,
                start,
                np.diff(bounds),
                to_binary_array(ids, bounds),
                *extras,
            ]

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text", *extra_cols)
    return map_batches(
        texts,
        tokenize_batches,
        StructType([*StructType.fromDDL(_PIECE_SCHEMA), *texts.schema[2:]]),
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row, including duplicates, gets its own slot; empty input produces no sequences. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and other columns pass through. A length
    that is null or outside 1 to ``capacity`` raises an error.
    """
    spark = pieces.sparkSession
    # Most pieces may have the same length, so salt the window key to avoid skew when ranking.
    salt_expr = (
        f"pmod(xxhash64(doc_id, piece), {get_shuffle_partitions(spark)}) AS queue"
    )
    payload = pieces.drop("sequence_id", "offset")
    salted = materialize(
        payload.selectExpr("struct(*) AS row", "bigint(length) AS length", salt_expr)
    )
    length_counts = salted.groupBy("length").count().limit(capacity + 1).collect()
    placements = spark.createDataFrame(
        _build_placements(plan_patterns(dict(length_counts), capacity))
    )

    offset_expr = (
        f"coalesce(sum(count(*)) {so_far(['length'], ['queue'], include_row=False)}, 0)"
    )
    bucket_offsets = salted.groupBy("length", "queue").agg(
        F.expr(f"{offset_expr} AS ahead")
    )
    rank_in_bucket = (
        "row_number() OVER (PARTITION BY length, queue ORDER BY row.doc_id, row.piece)"
    )
    return (
        salted.join(bucket_offsets, ["length", "queue"])
        .selectExpr("row", "length", f"ahead + {rank_in_bucket} - 1 AS rank")
        # Safe to broadcast: the placement table is bounded by the capacity, not the corpus size.
        .join(F.broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def reorder_sequences(packed: DataFrame, order_by: str) -> DataFrame:
    """Reassign packed pieces so that sequences 0, 1, 2, ... follow the expression ``order_by``.

    Sequences are renumbered by the sort key of their first piece. Pieces of each length then fill
    that length's slots in sort order, which preserves each sequence's size. If the length
    distribution is stable across the ordering, each of n equal-length pieces is displaced by about
    1 / sqrt(n) of the dataset.

    Nulls sort first, and ties are broken by ``doc_id`` and ``piece``. Empty input returns no rows.
    """
    packed = materialize(packed)
    sort_key = f"struct({order_by} AS key, doc_id, piece)"
    sequence_key = f"min_by({sort_key}, offset) OVER (PARTITION BY sequence_id) AS due"
    # Count the first piece last, so that all slots in a sequence get the same sequence number.
    renumbered = with_prefix_sums(
        packed.selectExpr("sequence_id", "offset", "length", sequence_key),
        ["due", "sequence_id", "-offset"],
        number="int(offset = 0)",
    ).selectExpr("length", "number AS sequence_id", "offset")
    slots = with_prefix_sums(renumbered, renumbered.columns, rank="1").drop("length")

    pieces = wrap_in_struct(
        packed, "length", f"{sort_key} AS turn", "sequence_id", "offset"
    )
    ranked = with_prefix_sums(pieces, pieces.columns[1:], rank="1")
    payload = ranked.select(
        F.col("row").dropFields("sequence_id", "offset").alias("row"), "rank"
    )
    return payload.join(slots, "rank").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Plan packing patterns for a length histogram, repeating each as often as the counts allow.

    The longest remaining piece starts a sequence, and up to three others fill the gap exactly. If
    the gap is too large for that, more long pieces are added first. Pieces with no exact fit fall
    back to best-fit decreasing. Exact fits can consume short pieces needed elsewhere, so plain
    best-fit decreasing is used in the rare case that it needs fewer sequences.
    """
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise SettingsError(f"the lengths of pieces must lie between 1 and {capacity}")
    inventory = _LengthInventory(histogram, capacity)
    patterns: list[Pattern] = []
    residuals = {}
    while longest := inventory.longest(capacity):
        lengths = [longest]
        while (
            complement := inventory.complement(capacity - sum(lengths), lengths)
        ) is None:
            if not (
                next_length := inventory.longest(
                    (capacity - sum(lengths)) // 3, lengths
                )
            ):
                break
            lengths.append(next_length)
        if complement is None:
            residuals[longest] = inventory.consume((longest,))
        else:
            patterns.append(
                ((*lengths, *complement), inventory.consume((*lengths, *complement)))
            )
    plans = patterns + _best_fit_decreasing(residuals, capacity), _best_fit_decreasing(
        histogram, capacity
    )
    return min(plans, key=lambda plan: sum(n_sequences for _, n_sequences in plan))


class _LengthInventory:
    """Remaining piece counts by length, with an index of the sums that available lengths can form.

    ``_ways[k][s]`` counts the tuples of ``k + 1`` available lengths that sum to ``s``. The arrays
    are indexed directly by sum, so checking whether a gap can be filled is a single lookup.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(histogram)] = list(histogram.values())
        singles = np.sign(self._counts)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._ways = singles, pairs, np.convolve(pairs, singles)[: capacity + 1]

    def longest(self, limit: int, reserved: list[int] | None = None) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(
            np.flatnonzero(self._left_after(reserved or [])[: limit + 1]).max(initial=0)
        )

    def complement(self, gap: int, reserved: list[int]) -> tuple[int, ...] | None:
        """Find the fewest lengths (at most three) that sum to ``gap``, preferring frequent ones."""
        remaining = self._left_after(reserved)
        if gap == 0 or remaining[gap]:
            return (gap,) if gap else ()
        if pair := self._pair(gap, remaining):
            return pair
        _, pairs, triples = self._ways
        if triples[gap]:
            candidates = np.flatnonzero(remaining[:gap] * np.sign(pairs[gap:0:-1]))
            for first in candidates[
                np.argsort(-remaining[candidates] * candidates, kind="stable")
            ].tolist():
                if pair := self._pair(
                    gap - first, self._left_after([*reserved, first])
                ):
                    return first, *pair
        return None

    def consume(self, lengths: tuple[int, ...]) -> int:
        """Remove the combination as many times as possible and return the number of repeats."""
        required = Counter(lengths)
        n_repeats = int(
            min(self._counts[length] // count for length, count in required.items())
        )
        for length, count in required.items():
            self._counts[length] -= n_repeats * count
            if not self._counts[length]:
                self._unindex(length)
        return n_repeats

    def _pair(self, gap: int, remaining: np.ndarray) -> tuple[int, int] | None:
        if not self._ways[1][gap]:
            return None
        shorter = np.arange(gap // 2, 0, -1)
        pair_counts = np.minimum(remaining[shorter], remaining[gap - shorter]) // (
            1 + (2 * shorter == gap)
        )
        best = int(shorter[pair_counts.argmax()])
        return (gap - best, best) if pair_counts.any() else None

    def _left_after(self, reserved: list[int]) -> np.ndarray:
        return self._counts - np.bincount(
            np.array(reserved, int), minlength=len(self._counts)
        )

    def _unindex(self, length: int) -> None:
        """Remove tuples that contain ``length`` once, twice or three times from the sum index."""
        singles, pairs, triples = self._ways
        singles[length] = 0
        identity = np.ones(1, np.int64)
        for counts, shift, other_counts, n_orderings in (
            (pairs, length, singles, 2),
            (pairs, 2 * length, identity, 1),
            (triples, length, pairs, 3),
            (triples, 2 * length, singles, 3),
            (triples, 3 * length, identity, 1),
        ):
            affected = counts[shift : shift + len(other_counts)]
            affected -= n_orderings * other_counts[: len(affected)]


def _best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the fullest sequences that fit, batching equal lengths."""
    bins_by_gap = [(capacity, (), sum(histogram.values()))]
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            gap, contents, n_open = bins_by_gap.pop(bisect_left(bins_by_gap, (length,)))
            per_sequence = min(gap // length, n_remaining)
            n_used = min(n_open, n_remaining // per_sequence)
            insort(
                bins_by_gap,
                (
                    gap - per_sequence * length,
                    contents + (length,) * per_sequence,
                    n_used,
                ),
            )
            if n_used < n_open:
                insort(bins_by_gap, (gap, contents, n_open - n_used))
            n_remaining -= per_sequence * n_used
    return [
        (contents, n_sequences) for _, contents, n_sequences in bins_by_gap if contents
    ]


def _build_placements(patterns: list[Pattern]) -> pa.Table:
    """Map ranges of piece ranks to sequences and offsets, with one row per pattern and length."""
    rows, n_placed, first_sequence = [], Counter(), 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            n_pieces = per_sequence * n_sequences
            rows.append(
                (
                    length,
                    n_placed[length],
                    n_pieces,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            n_placed[length] += n_pieces
            offset += per_sequence * length
        first_sequence += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(list(columns), names=_PLACEMENT_COLUMNS)
