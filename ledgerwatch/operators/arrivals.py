"""Executor-side array computation of seven-day rolling sums as of each row's arrival."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WEEK = np.timedelta64(7, "D")


def rolling_sums_as_of_arrival(
    group: np.ndarray,
    seq_no: np.ndarray,
    time: np.ndarray,
    values: np.ndarray,
    is_query: np.ndarray,
) -> np.ndarray:
    """For each query row, sum over its group's earlier arrivals in (time - 7 days, time].

    Runs one pass per bit of the sequence number; each pair of rows is handled at the highest bit
    where their numbers differ. Cumulative sums restart for each block (an earlier and a later half),
    so values from different groups are never mixed.

    Args:
        group: 0-based group index of each row.
        seq_no: arrival sequence number within the group; tied rows exclude each other.
        values: one column per value to sum.
        is_query: boolean mask of the rows to return sums for.
    """
    unique_times = np.unique(time)
    rank, cutoff_rank = (
        np.searchsorted(unique_times, ts, side="right") for ts in (time, time - _WEEK)
    )
    group_max = pd.Series(seq_no).groupby(group).max().to_numpy()
    first_block = (np.cumsum(group_max + 1) - group_max - 1)[group]
    max_seq_no = group_max[group]
    sums = np.zeros(values.shape)
    for level in range(int(group_max.max()).bit_length()):
        block_key = (first_block + (seq_no >> (level + 1))) * (len(unique_times) + 1)
        is_later = (seq_no >> level) & 1 == 1
        earlier = np.flatnonzero(~is_later & (max_seq_no >> level > 0))
        earlier = earlier[np.argsort(block_key[earlier] + rank[earlier], kind="stable")]
        sorted_keys, later = block_key[earlier] + rank[earlier], np.flatnonzero(
            is_later & is_query
        )
        start = np.searchsorted(
            sorted_keys, block_key[later] + cutoff_rank[later], side="right"
        )
        end = np.searchsorted(sorted_keys, block_key[later] + rank[later], side="right")
        later, start, end = (indices[start < end] for indices in (later, start, end))
        totals = (
            pd.DataFrame(values[earlier])
            .groupby(block_key[earlier], sort=False)
            .cumsum()
            .to_numpy()
        )
        sums[later] += totals[end - 1] - (totals[start] - values[earlier[start]])
    return sums[is_query]
