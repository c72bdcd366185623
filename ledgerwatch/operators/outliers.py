"""Explainable, model-free detection of outlier amounts using the z-score rule and its variants.

Every function expects valid transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import calendar_fields
from ledgerwatch.functions.moments import (
    baseline_from_moments,
    exceeds_threshold,
    merge_moments,
    aggregate_moments,
    ratio_to_mean,
    constant_moments,
    zscore,
)
from ledgerwatch.functions.numbers import scale_down, scale_up
from ledgerwatch.operators.baselines import compute_account_moments, with_zscores
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.running import with_running_moments
from ledgerwatch.schema import CORE_COLUMNS
from ledgerwatch.settings import DEFAULTS, Settings
from ledgerwatch.workspace import LookupTable

_AMOUNT_COLUMNS = ("transactionid", "accountid", "transactionamount")


def zscore_outliers(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the transactions flagged by the z-score rule, with their account baselines."""
    scored = with_zscores(transactions.selectExpr(*CORE_COLUMNS))
    flagged = scored.filter(
        exceeds_threshold("amount_zscore", settings.zscore_threshold)
    )
    return flagged.withColumn("amount_to_mean_ratio", ratio_to_mean())


def account_baselines(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each account's baseline, its flag count, and whether it can be flagged at all.

    Each amount is included in its own baseline, so no z-score of n amounts exceeds (n - 1) / sqrt(n).
    """
    threshold = settings.zscore_threshold
    can_exceed_threshold = exceeds_threshold(
        "(count(*) - 1) / sqrt(count(*))", threshold
    )
    return (
        with_zscores(transactions)
        .groupBy("accountid")
        .agg(
            F.expr("count(*) AS n_transactions"),
            F.expr("max(acct_mean) AS acct_mean"),
            F.expr("max(acct_std) AS acct_std"),
            F.expr("max(abs(amount_zscore)) AS max_abs_zscore"),
            F.expr(
                f"count_if({exceeds_threshold('amount_zscore', threshold)}) AS n_flagged"
            ),
            F.expr(f"{can_exceed_threshold} AND max(acct_std) > 0 AS can_be_flagged"),
        )
    )


def suspicious_time_activity(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each account's night and weekend activity, including night-time outliers."""
    is_outlier = exceeds_threshold("amount_zscore", settings.zscore_threshold)
    return (
        with_zscores(transactions)
        .withColumns(calendar_fields(settings.night_hours))
        .groupBy("accountid")
        .agg(
            F.expr("count(*) AS n_transactions"),
            F.expr("sum(is_night) AS n_night"),
            F.expr("sum(is_weekend) AS n_weekend"),
            F.expr("avg(is_night) AS night_share"),
            F.expr("sum(if(is_night = 1, transactionamount, 0D)) AS night_spend"),
            F.expr(f"count_if(is_night = 1 AND {is_outlier}) AS n_night_outliers"),
        )
    )


def prior_history_zscores(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each transaction against only its account's earlier ones, avoiding look-ahead bias."""
    accounts = Grouping.of_accounts(transactions)
    order = ["transactiondate", "transactionid"]
    rows = transactions.selectExpr(*CORE_COLUMNS)
    return (
        with_running_moments(rows, accounts, order, "prior", include_row=False)
        .withColumns(baseline_from_moments("prior", "prior"))
        .withColumn("prior_zscore", zscore("prior"))
        .selectExpr(
            "transactionid",
            "accountid",
            "prior.n AS n_prior",
            "prior_mean",
            "prior_std",
            "prior_zscore",
            f"int({exceeds_threshold('prior_zscore', settings.zscore_threshold)}) AS zscore_flag",
        )
    )


def leave_one_out_outliers(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the transactions that are outliers against their account's leave-one-out baseline.

    Subtracting a dominant amount from the account's variance causes catastrophic cancellation.
    Only the minimum and the maximum amount can dominate, so their baselines are computed directly,
    and subtraction is used for the amounts in between.
    """
    rows = transactions.selectExpr(*_AMOUNT_COLUMNS)
    accounts = Grouping.of_accounts(transactions)
    threshold = settings.zscore_threshold
    delta = "(transactionamount - acct_mean)"
    loo_std = scale_up(
        f"sqrt((m2 - pow({scale_down(delta)}, 2) * n / (n - 1)) / (n - 2))"
    )
    loo_baseline = {
        "others_mean": F.expr(f"""
            CASE transactionamount WHEN low THEN no_low_mean WHEN high THEN no_high_mean
            ELSE acct_mean - {delta} / (n - 1) END"""),
        "others_std": F.expr(f"""
            CASE transactionamount WHEN low THEN no_low_std WHEN high THEN no_high_std
            ELSE {loo_std} END"""),
    }
    return (
        accounts.join(
            rows,
            LookupTable.store(_baselines_without_extremes(rows, accounts)),
            "inner",
        )
        .withColumns(loo_baseline)
        .withColumns({"loo_zscore": zscore("others"), "amount_zscore": zscore()})
        .filter(exceeds_threshold("loo_zscore", threshold))
        .selectExpr(
            *_AMOUNT_COLUMNS,
            "n - 1 AS n_others",
            *loo_baseline,
            "loo_zscore",
            f"NOT {exceeds_threshold('amount_zscore', threshold)} AS missed_by_rule",
        )
    )


def flag_changes(
    posted: DataFrame, new_rows: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the posted transactions whose flag changes when new rows update their baseline."""
    baselines = (
        compute_account_moments(posted, "old")
        .join(compute_account_moments(new_rows, "added"), "accountid")
        .withColumn("new", merge_moments("old", "added"))
        .withColumns(
            baseline_from_moments("old", "old") | baseline_from_moments("new", "new")
        )
        .drop("old", "added", "new")
    )
    scores = {"old_zscore": zscore("old"), "new_zscore": zscore("new")}
    was_flagged, is_flagged = (
        exceeds_threshold(score, settings.zscore_threshold) for score in scores
    )
    return (
        Grouping.of_accounts(posted)
        .join(posted, LookupTable.store(baselines), "inner")
        .withColumns(scores)
        .filter(f"{was_flagged} != {is_flagged}")
        .selectExpr(
            *_AMOUNT_COLUMNS,
            *scores,
            f"if({is_flagged}, 'raised', 'withdrawn') AS alert_change",
        )
    )


def _baselines_without_extremes(rows: DataFrame, accounts: Grouping) -> DataFrame:
    """Compute each account's moments and its baselines excluding one minimum or one maximum.

    Accounts with constant amounts or fewer than three transactions are omitted.
    """
    extremes = rows.groupBy("accountid").agg(
        F.expr("min(transactionamount) AS low"),
        F.expr("max(transactionamount) AS high"),
    )
    baselines = {
        **baseline_from_moments("whole"),
        **baseline_from_moments("no_low", "no_low"),
        **baseline_from_moments("no_high", "no_high"),
    }
    return (
        accounts.join(rows, LookupTable.store(extremes))
        .groupBy("accountid")
        .agg(
            aggregate_moments().alias("whole"),
            aggregate_moments("nullif(transactionamount, low)").alias("above"),
            aggregate_moments("nullif(transactionamount, high)").alias("below"),
        )
        .filter("whole.n > 2 AND whole.low < whole.high")
        .withColumn(
            "other_lows", constant_moments("whole.low", "whole.n - above.n - 1")
        )
        .withColumn(
            "other_highs", constant_moments("whole.high", "whole.n - below.n - 1")
        )
        .withColumn("no_low", merge_moments("above", "other_lows"))
        .withColumn("no_high", merge_moments("below", "other_highs"))
        .withColumns(baselines)
        .selectExpr("accountid", "whole.*", *baselines)
    )
