"""Exact, linearly interpolated quantiles in bounded memory.

Spark's ``percentile`` collects all distinct values of a column in one task. These operators compute
the same results from table-wide histograms, or from ranks within groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.running import with_position

# The initial log-scale histogram needs no data statistics: doubles span about 2,100 powers of two
# on either side of zero, which bounds its size. Later passes split a bin into equal-width sub-bins.
_BANDS_PER_DOUBLING = 128
_PARTS_PER_CELL = 16_384
_BAND = f"if(value = 0, 0, sign(value) * floor({_BANDS_PER_DOUBLING} * (log2(abs(value)) + 1100)))"


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to ``column_no`` and ``value`` so one aggregation covers them all."""
    doubles = ", ".join(f"double({name})" for name in columns)
    return rows.selectExpr(*keep, f"posexplode(array({doubles})) AS (column_no, value)")


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute quantiles of each column's finite values; ``None`` for a column without any.

    Each pass counts the values per bin and refines only the bins that contain a target rank.
    Millions of rows take two passes and a trillion about four; no pass shuffles the input rows.
    """
    values = unpivot_columns(rows, columns).where("abs(value) < double('inf')")
    values = values.selectExpr("*", f"int({_BAND}) AS band")
    bins = _count_cells(values)
    histograms = [
        _Histogram(bins[bins.column_no == i], probabilities)
        for i in range(len(columns))
    ]
    while not (
        coarse_bins := pd.concat([hist.coarse_cells() for hist in histograms])
    ).empty:
        bins = _count_parts(values, coarse_bins)
        for i, histogram in enumerate(histograms):
            histogram.refine(bins[bins.column_no == i])
    return {
        name: hist.quantiles() for name, hist in zip(columns, histograms, strict=True)
    }


def exact_quantile(rows: DataFrame, column: str, probability: float) -> float | None:
    """Compute a single exact quantile of a column."""
    return exact_quantiles(rows, [column], [probability])[column][0]


def grouped_quantile(
    rows: DataFrame, groups: Grouping, value_col: str, probability: float, alias: str
) -> DataFrame:
    """Return one row per group with a quantile of its values, which must not be null."""
    ranked = with_position(
        rows, groups, [value_col, groups.row_id], "value_rank", "n_values"
    )
    return quantile_of_ranked(ranked, groups.keys, value_col, probability, alias)


def quantile_of_ranked(
    ranked: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probability: float | str,
    alias: str,
) -> DataFrame:
    """Compute a quantile per group from precomputed ``value_rank`` and ``n_values`` columns.

    Only the two rows adjacent to the quantile are needed. Its position uses decimal arithmetic, so
    0.07 * 100 is exactly 7.
    """
    position = (
        f"CAST({probability} AS decimal(18, 17)) * CAST(n_values - 1 AS decimal(18, 0))"
    )
    neighbours = ranked.where(
        f"abs(value_rank - 1 - double({probability}) * (n_values - 1)) < 2"
    )
    neighbours = neighbours.where(f"abs(value_rank - 1 - {position}) < 1")
    lower = f"min({value_col})"
    upper = f"max({value_col})"
    interpolated = f"{lower} + ({upper} - {lower}) * double(min({position}) % 1)"
    return neighbours.groupBy(*keys).agg(F.expr(f"{interpolated} AS {alias}"))


class _Histogram:
    """Disjoint bins (cells) of one column's values, each with its observed min, max and count."""

    def __init__(self, bins: pd.DataFrame, probabilities: Sequence[float]) -> None:
        self._cells = bins.sort_values("low", ignore_index=True)
        last_rank = int(bins.n.sum()) - 1
        self._positions = [Fraction(str(p)) * last_rank for p in probabilities]
        ranks = {
            round_fn(pos)
            for pos in self._positions
            for round_fn in (math.floor, math.ceil)
        }
        self._ranks = np.array(sorted(ranks) if len(bins) else [], dtype=np.int64)

    def coarse_cells(self) -> pd.DataFrame:
        """Return the bins that contain a target rank whose value is still unknown."""
        bin_idx, values = self._locate()
        return self._cells.iloc[np.unique(bin_idx[np.isnan(values)])]

    def refine(self, sub_bins: pd.DataFrame) -> None:
        """Replace the coarse bins with their sub-bins."""
        unchanged_bins = self._cells.drop(self.coarse_cells().index)
        self._cells = pd.concat([unchanged_bins, sub_bins]).sort_values(
            "low", ignore_index=True
        )

    def quantiles(self) -> list[float | None]:
        """Return the requested quantiles. Call only once no coarse bins remain."""
        if self._cells.empty:
            return [None] * len(self._positions)
        _, values = self._locate()
        value_at = dict(zip(self._ranks.tolist(), map(Fraction, values), strict=True))
        return [
            float(
                value_at[math.floor(pos)] * (1 - pos % 1)
                + value_at[math.ceil(pos)] * (pos % 1)
            )
            for pos in self._positions
        ]

    def _locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each target rank's bin index and value (NaN unless it is the bin's min or max)."""
        cumulative_counts = self._cells.n.cumsum().to_numpy()
        bin_idx = np.searchsorted(cumulative_counts, self._ranks, side="right")
        low, high, n = (
            self._cells[name].to_numpy()[bin_idx] for name in ("low", "high", "n")
        )
        offset_from_end = cumulative_counts[bin_idx] - self._ranks
        is_low = (low == high) | (offset_from_end == n)
        is_high = offset_from_end == 1
        return bin_idx, np.select([is_low, is_high], [low, high], np.nan)


def _count_cells(values: DataFrame, *extra_keys: str) -> pd.DataFrame:
    agg_exprs = ("min(value) AS low", "max(value) AS high", "count(*) AS n")
    bins = values.groupBy("column_no", "band", *extra_keys).agg(*map(F.expr, agg_exprs))
    return bins.drop(*extra_keys).toArrow().to_pandas()


def _count_parts(values: DataFrame, coarse_bins: pd.DataFrame) -> pd.DataFrame:
    """Split coarse bins (at most two per quantile) by equal width, or by value if small."""
    bounds = coarse_bins.rename(columns={"low": "bottom", "high": "top", "n": "size"})
    lookup = values.sparkSession.createDataFrame(
        pa.Table.from_pandas(bounds, preserve_index=False)
    )
    sub_bin_expr = f"floor((value - bottom) / (top - bottom) * {_PARTS_PER_CELL})"
    binned = (
        values.join(F.broadcast(lookup), ["column_no", "band"])
        .where("value BETWEEN bottom AND top")
        .selectExpr(
            "*", f"if(size <= {_PARTS_PER_CELL}, value, {sub_bin_expr}) AS part"
        )
    )
    return _count_cells(binned, "bottom", "part")
