"""Per-account amount baselines and transaction z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerwatch.functions.moments import (
    build_moments,
    baseline_from_moments,
    moment_aggregates,
    aggregate_moments,
    zscore,
)
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.velocity import with_velocity
from ledgerwatch.workspace import LookupTable


def compute_account_moments(
    transactions: DataFrame,
    output_column: str = "moments",
    keys: Sequence[str] = ("accountid",),
) -> DataFrame:
    """Aggregate transaction amounts into mergeable moments, one row per account."""
    return transactions.groupBy(*keys).agg(aggregate_moments().alias(output_column))


def fit_baselines(
    transactions: DataFrame, keys: Sequence[str] = ("accountid",)
) -> DataFrame:
    """Compute each account's mean (``acct_mean``) and sample standard deviation (``acct_std``)."""
    moments_df = compute_account_moments(transactions, keys=keys)
    return moments_df.withColumns(baseline_from_moments("moments")).drop("moments")


def with_baselines(
    df: DataFrame, account_grouping: Grouping, baselines: LookupTable
) -> DataFrame:
    """Join stored baselines and add ``amount_zscore``, which is 0 for accounts with no baseline."""
    return account_grouping.join(df, baselines).withColumn("amount_zscore", zscore())


def with_zscores(
    transactions: DataFrame, account_grouping: Grouping | None = None
) -> DataFrame:
    """Add each transaction's z-score relative to all amounts in its account, including its own."""
    account_grouping = account_grouping or Grouping.of_accounts(transactions)
    baselines = LookupTable.store(fit_baselines(transactions, account_grouping.keys))
    return with_baselines(transactions, account_grouping, baselines)


def with_zscores_and_velocity(
    transactions: DataFrame, account_grouping: Grouping
) -> DataFrame:
    """Add per-account baselines, z-scores and velocity features in a single shuffle."""
    moment_exprs = {
        f"_amount_{name}": expr for name, expr in moment_aggregates().items()
    }
    return (
        with_velocity(transactions, account_grouping, moment_exprs)
        .withColumn("_moments", build_moments(*moment_exprs))
        .withColumns(baseline_from_moments("_moments"))
        .withColumn("amount_zscore", zscore())
        .drop("_moments", *moment_exprs)
    )
