"""Approximate aggregates from mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numbers import finite_or_null, literal
from ledgerwatch.schema import NUMERIC_COLUMNS
from ledgerwatch.settings import CONTAMINATION_PERCENTS

# Approximate quantiles have a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 2_500
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14
# Enough counters to keep the error in a frequent item's count below 0.04% of the row count.
_COUNTERS = 10_000


def approx_quantiles(
    transactions: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    percentiles: Sequence[int] = (25, 50, 75, 99),
) -> DataFrame:
    """Estimate quantiles of each column's finite values in a single pass."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    sketch_structs = ", ".join(
        f"""struct('{name}' AS column_name, count({name}) AS n_values,
                   percentile_approx({name}, array({probabilities}), {_ACCURACY}) AS estimates)"""
        for name in columns
    )
    return (
        transactions.selectExpr(
            *(f"{finite_or_null(name)} AS {name}" for name in columns)
        )
        .selectExpr(f"array({sketch_structs}) AS sketches")
        .select(F.inline("sketches"))
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("no", "quantile_pct"))
        .selectExpr(
            "column_name", "quantile_pct", "n_values", "estimates[no] AS estimate"
        )
    )


def approx_score_cutoffs(scored_df: DataFrame) -> DataFrame:
    """Estimate the score cutoff for each supported contamination rate, with exact flag counts."""
    probabilities = [percent / 100 for percent in CONTAMINATION_PERCENTS]
    estimates = scored_df.agg(
        F.percentile_approx("raw_score", probabilities, _ACCURACY)
    ).first()[0]
    cutoffs = map(literal, estimates or [None] * len(probabilities))
    cutoff_structs = ", ".join(
        f"""struct({percent} AS contamination_pct, count(*) AS n_transactions,
                   {cutoff} AS score_cutoff, count_if(raw_score < {cutoff}) AS n_below,
                   count_if(raw_score <= {cutoff}) AS n_at_or_below)"""
        for percent, cutoff in zip(CONTAMINATION_PERCENTS, cutoffs, strict=True)
    )
    counts = scored_df.selectExpr(f"array({cutoff_structs}) AS outcomes").select(
        F.inline("outcomes")
    )
    return counts.filter("n_transactions > 0")


def approx_frequent_locations(
    transactions: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Find all locations with relative frequency >= ``min_support``, and none below 80% of it."""
    freq_threshold = 0.9 * min_support
    n_counters = max(_COUNTERS, math.ceil(50 / min_support))
    top_k_sql = f"approx_top_k(location, {math.ceil(1.25 / min_support)}, {n_counters})"
    return (
        transactions.filter("location IS NOT NULL")
        .selectExpr("count(*) AS n", f"{top_k_sql} AS frequent")
        .selectExpr("n", "inline(frequent) AS (location, estimated_count)")
        .selectExpr(
            "location", "estimated_count", "estimated_count / n AS estimated_freq"
        )
        .filter(F.col("estimated_freq") >= freq_threshold)
    )


def approx_flagged_accounts(flagged_df: DataFrame) -> DataFrame:
    """Estimate distinct active and flagged accounts per day, per month and overall.

    The input must have a ``zscore_flag`` column. Sketches are built once, by day, and merged to
    get the monthly and overall counts.
    """
    daily_sketches = flagged_df.groupBy(F.expr("date(transactiondate) AS day")).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(zscore_flag) AS n_flags"),
        F.expr(f"hll_sketch_agg(accountid, {_HLL_BITS}) AS active"),
        F.expr(
            f"hll_sketch_agg(if(zscore_flag = 1, accountid, NULL), {_HLL_BITS}) AS flagged"
        ),
    )
    periods_sql = (
        "explode(array(string(day), substring_index(string(day), '-', 2), 'all'))"
    )
    return (
        daily_sketches.withColumn("period", F.expr(periods_sql))
        .groupBy("period")
        .agg(
            F.expr("sum(n_rows) AS n_transactions"),
            F.expr("sum(n_flags) AS n_flagged"),
            F.expr("hll_sketch_estimate(hll_union_agg(active)) AS active_accounts"),
            F.expr("hll_sketch_estimate(hll_union_agg(flagged)) AS flagged_accounts"),
        )
    )
