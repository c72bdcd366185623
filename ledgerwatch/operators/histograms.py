"""Equal-width histograms of the amounts in detection results, including empty bins.

Each bin includes its lower edge and excludes its upper edge, except the last, which includes both.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numbers import literal
from ledgerwatch.functions.risk import count_flag
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.quantiles import exact_quantiles
from ledgerwatch.schema import get_row_id_column
from ledgerwatch.settings import TOLERANCE
from ledgerwatch.workspace import LookupTable, materialize

log = logging.getLogger(__name__)


def amount_range(results: DataFrame) -> list[float | None]:
    """Return the minimum and the 99th percentile of the amounts."""
    return exact_quantiles(results, ["transactionamount"], [0, 0.99])[
        "transactionamount"
    ]


def amount_histogram(
    results: DataFrame,
    n_edges: int = 50,
    known_range: Sequence[float | None] | None = None,
) -> DataFrame:
    """Bin normal and flagged amounts over :func:`amount_range`, or a precomputed ``known_range``.

    Amounts above the range are excluded and their count is logged.
    """
    n_bins = n_edges - 1
    low, high = known_range or amount_range(results)
    bounds = f"{literal(low)} AS low", f"{literal(high)} AS high"
    bin_no = f"if(transactionamount > high + {TOLERANCE}D, NULL, {_bin_no(n_bins)}) AS bin_no"
    counts = materialize(
        results.selectExpr("transactionamount", "zscore_flag", "combined_flag", *bounds)
        .groupBy(F.expr(bin_no))
        .agg(
            F.expr("count(*) AS n_total"),
            count_flag("zscore_flag", "n_zscore_flagged"),
            F.expr("count_if(combined_flag = 0) AS n_normal"),
            count_flag("combined_flag", "n_flagged"),
        )
    )
    overflow = counts.filter("bin_no IS NULL").first()
    log.info(
        "%d amounts lie above the last edge, %s",
        overflow.n_total if overflow else 0,
        high,
    )

    bin_ids = results.sparkSession.range(0 if low is None else n_bins, numPartitions=1)
    bins = bin_ids.selectExpr("int(id) AS bin_no", *bounds)
    return _with_bin_edges(bins, n_bins).join(counts, "bin_no", "left").fillna(0)


def amount_histogram_by_risk(
    results: DataFrame, scope: Sequence[str] = (), n_bins: int = 40
) -> DataFrame:
    """Build a histogram for each risk level, from that level's minimum to its maximum amount."""
    levels = Grouping(results, [*scope, "risk_level"], get_row_id_column(results))
    amounts = results.selectExpr(*levels.keys, levels.row_id, "transactionamount")
    bounds = LookupTable.store(
        amounts.groupBy(*levels.keys).agg(
            F.expr("min(transactionamount) AS low"),
            F.expr("max(transactionamount) AS high"),
        )
    )
    counts = (
        levels.join(amounts, bounds, "inner")
        .groupBy(*levels.keys, F.expr(f"{_bin_no(n_bins)} AS bin_no"))
        .agg(F.expr("count(*) AS n_transactions"))
    )
    bins = bounds.rows.selectExpr("*", f"explode(sequence(0, {n_bins - 1})) AS bin_no")
    joined = _with_bin_edges(bins, n_bins).join(
        counts, [*levels.keys, "bin_no"], "left"
    )
    return joined.fillna(0, ["n_transactions"])


def _bin_edge(edge_no: str, n_bins: int) -> str:
    return (
        f"if({edge_no} = {n_bins}, high, low + ({edge_no}) * ((high - low) / {n_bins}))"
    )


def _bin_no(n_bins: int) -> str:
    """Build SQL for an amount's bin index: find the nearest edge, then compare to pick the side."""
    nearest = f"int(least(rint((transactionamount - low) / (high - low) * {n_bins}), {n_bins}))"
    is_below_edge = f"transactionamount < {_bin_edge(nearest, n_bins)} - {TOLERANCE}D"
    is_at_upper_bound = f"transactionamount >= high - {TOLERANCE}D"
    return f"if({is_at_upper_bound}, {n_bins - 1}, {nearest} - int({is_below_edge}))"


def _with_bin_edges(bins: DataFrame, n_bins: int) -> DataFrame:
    return bins.selectExpr(
        "* EXCEPT (low, high)",
        f"{_bin_edge('bin_no', n_bins)} AS lower_edge",
        f"{_bin_edge('bin_no + 1', n_bins)} AS upper_edge",
    )
