"""Isolation forest diagnostics: seed stability, monthly backtests, per-account models and refits.

Every public function takes a materialized feature table keyed by ``transactionid``.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.dates import month_start
from ledgerwatch.functions.numbers import literal
from ledgerwatch.operators.forest import Forest, fit_forests, score_within_groups
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.quantiles import (
    exact_quantile,
    exact_quantiles,
    grouped_quantile,
)
from ledgerwatch.schema import FEATURES
from ledgerwatch.settings import DEFAULTS, Settings
from ledgerwatch.workspace import LookupTable, materialize, materialize_compressed

log = logging.getLogger(__name__)


def seed_stability(
    features: DataFrame, settings: Settings = DEFAULTS, n_seeds: int = 5
) -> DataFrame:
    """Count how many forests, each with its own seed and cutoff, flag each transaction."""
    seeds = range(settings.seed, settings.seed + n_seeds)
    forests = fit_forests(features, seeds, settings)
    scores = {f"score_{i}": forest.raw_score() for i, forest in enumerate(forests)}
    scored = materialize(
        features.withColumns(scores).selectExpr("transactionid", *scores)
    )
    cutoffs = exact_quantiles(scored, list(scores), [settings.contamination])
    votes = " + ".join(
        f"int({name} < {literal(cutoff)})" for name, (cutoff,) in cutoffs.items()
    )
    score_array = f"array({', '.join(scores)})"
    low = f"array_min({score_array})"
    high = f"array_max({score_array})"
    return scored.selectExpr(
        "transactionid",
        f"{votes} AS n_votes",
        f"least(greatest(({' + '.join(scores)}) / {n_seeds}, {low}), {high}) AS mean_raw_score",
        f"{low} AS min_raw_score",
        f"{high} AS max_raw_score",
    )


def monthly_backtest(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit a forest on each month and measure its flag rate on the following month."""
    folds = (
        features.withColumn("own_month", month_start())
        .selectExpr("*", "explode(array(true, false)) AS trains")
        .selectExpr("*", "add_months(own_month, int(trains)) AS month_start")
        .selectExpr("transactionid", "month_start", "trains", *FEATURES)
    )
    sizes = LookupTable.store(
        folds.groupBy("month_start")
        .agg(
            F.expr("count_if(trains) AS n_train"),
            F.expr("count_if(NOT trains) AS n_scored"),
        )
        .filter("n_train >= 2 AND n_scored > 0")
    )
    eligible = Grouping(folds, ["month_start"], "transactionid").join(
        folds, sizes, "inner"
    )
    scored = score_within_groups(
        eligible,
        ["month_start"],
        "n_train",
        settings,
        trains="trains",
        n_rows="n_train + n_scored",
    )
    scored = materialize(scored.drop(*FEATURES))

    train_df = scored.filter("trains")
    test_df = scored.filter("NOT trains")
    cutoffs = _compute_cutoffs(
        train_df, Grouping(train_df, ["month_start"], "transactionid"), settings
    )
    return (
        Grouping(test_df, ["month_start"], "transactionid")
        .join(test_df, cutoffs, "inner")
        .groupBy("month_start", "n_train", "n_scored", "score_cutoff")
        .agg(
            F.expr("count_if(raw_score < score_cutoff) AS n_flagged"),
            F.expr(
                "100D * count_if(raw_score < score_cutoff) / n_scored AS flagged_pct"
            ),
            F.expr("avg(raw_score) AS mean_raw_score"),
        )
    )


def per_account_forests(
    features: DataFrame, settings: Settings = DEFAULTS, min_rows: int = 100
) -> DataFrame:
    """Score each account with at least ``min_rows`` rows using its own forest and cutoff."""
    rows = features.selectExpr("transactionid", "accountid", *FEATURES)
    accounts = Grouping.of_accounts(rows)
    sizes = rows.groupBy("accountid").agg(F.expr("count(*) AS n_account_rows"))
    eligible = accounts.join(
        rows, LookupTable.store(sizes.filter(f"n_account_rows >= {min_rows}")), "inner"
    )
    scored = score_within_groups(eligible, accounts.keys, "n_account_rows", settings)
    scored = materialize(scored.drop(*FEATURES))
    return accounts.join(
        scored, _compute_cutoffs(scored, accounts, settings), "inner"
    ).selectExpr(
        "transactionid",
        "accountid",
        "n_account_rows",
        "raw_score",
        "raw_score - score_cutoff AS if_score",
        "int(raw_score < score_cutoff) AS if_flag",
    )


def iterative_refit(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Refit the forest without flagged rows until two consecutive fits flag the same set.

    Anomalies in a tree's sample widen its feature ranges and mask milder anomalies. A row flagged
    by any fit is excluded from all later fits. The trees otherwise keep their samples and random
    choices, so the samples only shrink and the fits are guaranteed to converge.

    The features are materialized once, with the initial scores. Each later fit materializes only
    its own scores and the list of rows flagged so far.

    Returns each transaction's first and final raw score, its final ``if_score`` and ``if_flag``,
    the fit that flagged it first, and the number of fits.
    """
    first_scores = Forest.fit(features, settings).raw_score().alias("first_raw_score")
    # Transaction IDs may repeat, so add a surrogate key and materialize it to keep it stable.
    row_id = F.monotonically_increasing_id().alias("_serial")
    rows = materialize_compressed(
        features.select(row_id, "transactionid", *FEATURES, first_scores)
    )
    scores = rows.selectExpr("_serial", "first_raw_score AS raw_score")
    flag_history, prev_n_flagged = None, 0
    for fit_no in count(1):
        cutoff = literal(exact_quantile(scores, "raw_score", settings.contamination))
        flag_history = _accumulate_flags(
            flag_history, scores.filter(f"raw_score < {cutoff}"), fit_no
        )
        flagged = flag_history.filter(f"_last_flagged_by = {fit_no}")
        n_flagged, n_new = flagged.selectExpr(
            "count(*)", "count_if(NOT _was_flagged)"
        ).first()
        log.info(
            "fit %d flags %d transactions, %d of them newly", fit_no, n_flagged, n_new
        )
        if n_new == 0 and n_flagged == prev_n_flagged:
            break
        prev_n_flagged = n_flagged
        raw_score = Forest.fit(
            rows, settings, "first_flagged_by IS NULL", flag_history
        ).raw_score()
        scores = materialize_compressed(
            rows.select("_serial", raw_score.alias("raw_score"))
        )
    scored = rows.join(scores, "_serial").join(flag_history, "_serial", "left")
    return scored.selectExpr(
        "transactionid",
        "first_raw_score",
        "raw_score",
        f"raw_score - {cutoff} AS if_score",
        f"int(raw_score < {cutoff}) AS if_flag",
        "first_flagged_by",
        f"{fit_no} AS n_fits",
    )


def _accumulate_flags(
    history: DataFrame | None, flagged: DataFrame, fit_no: int
) -> DataFrame:
    """Merge a fit's flags into the history; ``_was_flagged`` refers to the previous fit."""
    fit_exprs = (f"{fit_no} AS first_flagged_by", f"{fit_no} AS _last_flagged_by")
    latest = flagged.selectExpr("_serial", *fit_exprs)
    combined = (
        latest
        if history is None
        else latest.unionByName(history.select(latest.columns))
    )
    return materialize(
        combined.groupBy("_serial").agg(
            F.expr("min(first_flagged_by) AS first_flagged_by"),
            F.expr("max(_last_flagged_by) AS _last_flagged_by"),
            F.expr(f"bool_or(_last_flagged_by = {fit_no - 1}) AS _was_flagged"),
        )
    )


def _compute_cutoffs(
    scored: DataFrame, groups: Grouping, settings: Settings
) -> LookupTable:
    cutoffs = grouped_quantile(
        scored, groups, "raw_score", settings.contamination, "score_cutoff"
    )
    return LookupTable.store(cutoffs)
