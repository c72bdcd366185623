"""Summary metrics for detection results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.risk import (
    RISK_LEVELS,
    count_flag,
    risk_level_counts,
    percent,
)


def compute_kpi_summary(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute total and per-risk-level counts, high and medium risk rates, and the mean amount."""
    counts = results.groupBy(*scope).agg(
        F.expr("count(*) AS n_transactions"),
        count_flag("zscore_flag", "n_zscore_flagged"),
        *risk_level_counts(),
        F.expr("avg(transactionamount) AS avg_amount"),
    )
    return counts.select(
        *counts.columns[:-1],
        percent("n_high", "n_transactions").alias("high_pct"),
        percent("n_medium", "n_transactions").alias("medium_pct"),
        "avg_amount",
    )


def risk_breakdown(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the count, percentage and rank of each risk level present in the results."""
    level_structs = ", ".join(
        f"(-n_{name.lower()} AS minus_n, '{name}' AS name)" for name in RISK_LEVELS
    )
    return (
        results.groupBy(*scope)
        .agg(F.expr("count(*) AS n_all"), *risk_level_counts())
        .selectExpr(
            "*", f"posexplode(sort_array(array({level_structs}))) AS (place, level)"
        )
        .filter("level.minus_n < 0")
        .selectExpr(
            *scope,
            "level.name AS risk_level",
            "-level.minus_n AS n_transactions",
            "-100D * level.minus_n / n_all AS share_pct",
            "place + 1 AS rank_no",
        )
    )


def compute_detector_agreement(results: DataFrame) -> DataFrame:
    """Return one row counting the transactions flagged by each detector, by both and by either."""
    counts = results.agg(
        F.expr("count(*) AS n_transactions"),
        count_flag("if_flag", "n_if_flagged"),
        count_flag("zscore_flag", "n_zscore_flagged"),
        F.expr("count_if(if_flag = 1 AND zscore_flag = 1) AS n_both"),
        count_flag("combined_flag", "n_either"),
    )
    return counts.withColumns(
        {
            "if_pct": percent("n_if_flagged", "n_transactions"),
            "zscore_pct": percent("n_zscore_flagged", "n_transactions"),
        }
    )
