"""Derive risk levels from the isolation forest and z-score flags, and aggregate their counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.moments import exceeds_threshold

FLAGGED_LEVELS = ("High", "Medium")
RISK_LEVELS = (*FLAGGED_LEVELS, "Normal")


def risk_columns(cutoff: str, zscore_threshold: float | str) -> dict[str, Column]:
    """Derive flags and risk level from ``raw_score`` and ``amount_zscore``, given SQL thresholds.

    A transaction is High when both detectors flag it, Medium when one does, otherwise Normal.
    """
    forest_flag = f"(raw_score < {cutoff})"
    zscore_flag = exceeds_threshold("amount_zscore", zscore_threshold)
    return {
        "if_score": F.expr(f"raw_score - {cutoff}"),
        "if_flag": F.expr(f"int({forest_flag})"),
        "zscore_flag": F.expr(f"int({zscore_flag})"),
        "combined_flag": F.expr(f"int({forest_flag} OR {zscore_flag})"),
        "risk_level": F.expr(f"""
            CASE WHEN {forest_flag} AND {zscore_flag} THEN 'High'
                 WHEN {forest_flag} OR {zscore_flag} THEN 'Medium'
                 ELSE 'Normal'
            END"""),
    }


def risk_level_counts() -> list[Column]:
    """Return the ``n_high``, ``n_medium`` and ``n_normal`` count aggregates."""
    return [
        F.expr(f"count_if(risk_level = '{level}') AS n_{level.lower()}")
        for level in RISK_LEVELS
    ]


def count_flag(flag: str, alias: str) -> Column:
    """Count the rows whose 0/1 flag is set, naming the result ``alias``."""
    return F.expr(f"count_if({flag} = 1) AS {alias}")


def percent(numerator: str, denominator: str) -> Column:
    """Return one column as a percentage of another, or null if the denominator is zero."""
    return F.expr(f"try_divide(100D * {numerator}, {denominator})")
