"""Deterministic uniform sampling by seed and row id, independent of partitioning and row order."""

from __future__ import annotations

import math


def sample_key(row_id: str, seed: int | str) -> str:
    """Return a SQL expression that hashes the row id into a pseudo-random sort key."""
    return f"xxhash64(bigint({seed}), {row_id})"


def sample_prefilter(key_expr: str, sample_size: int, n_rows: int | str) -> str:
    """Return a SQL predicate keeping the ``sample_size`` lowest of ``n_rows`` keys, plus a margin.

    Prefiltering avoids sorting the whole table to draw a sample. The margin exceeds ten standard
    deviations, so the probability of keeping too few rows is below 1e-20.
    """
    expected_rows = math.ceil(sample_size + 10 * math.sqrt(sample_size) + 100)
    return f"(({key_expr} / pow(2, 64) + 0.5D) * {n_rows} <= {expected_rows})"
