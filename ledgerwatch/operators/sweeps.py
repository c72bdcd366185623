"""Parameter sweeps for both detectors, computed in a single pass over the scores.

Flags are monotonic: a row flagged by a strict threshold is also flagged by any looser one. Each row
can therefore be bucketed by how many z-score thresholds it exceeds and how many score cutoffs it
meets or exceeds. Only the few per-bucket counts are then expanded across the parameter grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.moments import exceeds_threshold
from ledgerwatch.functions.numbers import literal
from ledgerwatch.operators.quantiles import exact_quantiles
from ledgerwatch.settings import CONTAMINATION_PERCENTS, ZSCORE_THRESHOLDS

N_PARAM_COMBINATIONS = len(CONTAMINATION_PERCENTS) * len(ZSCORE_THRESHOLDS)


def count_thresholds_exceeded() -> Column:
    """Return ``z_level``, the number of supported thresholds that ``amount_zscore`` exceeds."""
    indicators = (
        f"int({exceeds_threshold('amount_zscore', threshold)})"
        for threshold in ZSCORE_THRESHOLDS
    )
    return F.expr(f"{' + '.join(indicators)} AS z_level")


def aggregate_by_threshold(counts: DataFrame, agg_template: str) -> DataFrame:
    """Aggregate rows with a ``z_level`` into one row per supported threshold, even on empty input.

    Args:
        agg_template: aliased SQL aggregates, with ``{flagged}`` as a placeholder for each
            threshold's flag condition.
    """
    structs = (
        f"struct({threshold}D AS zscore_threshold, {agg_template.format(flagged=f'(z_level > {i})')})"
        for i, threshold in enumerate(ZSCORE_THRESHOLDS)
    )
    return counts.selectExpr(f"array({', '.join(structs)}) AS sweep").select(
        F.inline("sweep")
    )


def sweep_zscore_thresholds(scored_df: DataFrame) -> DataFrame:
    """Compute the transaction count, account count and amount flagged at each z-score threshold."""
    account_totals = scored_df.groupBy("accountid", count_thresholds_exceeded()).agg(
        F.expr("count(*) AS n"), F.expr("sum(transactionamount) AS amount")
    )
    is_highest = F.expr("z_level = max(z_level) OVER (PARTITION BY accountid)")
    return aggregate_by_threshold(
        account_totals.withColumn("is_highest", is_highest),
        """coalesce(sum(if({flagged}, n, 0)), 0) AS n_flagged,
           count_if({flagged} AND is_highest) AS n_accounts,
           coalesce(sum(if({flagged}, amount, 0D)), 0D) AS flagged_amount,
           100D * sum(if({flagged}, n, 0)) / sum(n) AS flagged_pct""",
    )


def compute_score_cutoffs(scored_df: DataFrame) -> list[float | None]:
    """Compute the exact ``raw_score`` cutoff for each supported contamination rate."""
    probabilities = [percent / 100 for percent in CONTAMINATION_PERCENTS]
    return exact_quantiles(scored_df, ["raw_score"], probabilities)["raw_score"]


def count_flags_by_params(
    scored_df: DataFrame,
    cutoffs: Sequence[float | None],
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return row counts ``n`` with ``by_forest`` and ``by_rule`` flags per parameter combination.

    Every combination appears at least once, with a count of 0 if the input is empty.
    """
    if_level = " + ".join(f"int(raw_score >= {literal(cutoff)})" for cutoff in cutoffs)
    grouped = scored_df.groupBy(
        F.expr(f"{if_level} AS if_level"), count_thresholds_exceeded(), *extra_keys
    )
    placeholder_df = scored_df.sparkSession.sql(
        "SELECT 0 AS if_level, 0 AS z_level, 0L AS n"
    )
    contamination_structs = ", ".join(
        f"""struct({percent} AS contamination_pct, {literal(cutoffs[i])} AS score_cutoff,
                   if_level <= {i} AS by_forest)"""
        for i, percent in enumerate(CONTAMINATION_PERCENTS)
    )
    threshold_structs = ", ".join(
        f"struct({threshold}D AS zscore_threshold, z_level > {i} AS by_rule)"
        for i, threshold in enumerate(ZSCORE_THRESHOLDS)
    )
    return (
        grouped.agg(F.expr("count(*) AS n"))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .selectExpr("*", f"inline(array({contamination_structs}))")
        .selectExpr("*", f"inline(array({threshold_structs}))")
    )


def compute_sensitivity_sweep(scored_df: DataFrame) -> DataFrame:
    """Count flags and risk levels across the dashboard's parameter grid; empty for empty input."""
    conditions = {
        "n_if_flagged": "by_forest",
        "n_zscore_flagged": "by_rule",
        "n_high": "by_forest AND by_rule",
        "n_medium": "by_forest != by_rule",
        "n_normal": "NOT (by_forest OR by_rule)",
    }
    return (
        count_flags_by_params(scored_df, compute_score_cutoffs(scored_df))
        .filter("n > 0")
        .groupBy("contamination_pct", "zscore_threshold", "score_cutoff")
        .agg(
            *(
                F.expr(f"sum(if({cond}, n, 0)) AS {name}")
                for name, cond in conditions.items()
            )
        )
    )
