"""Rankings of detection results by review priority."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.risk import FLAGGED_LEVELS, count_flag, risk_level_counts
from ledgerwatch.operators.running import with_global_rank
from ledgerwatch.schema import REVIEW_COLUMNS, get_row_id_column
from ledgerwatch.settings import SettingsError

TOP_ANOMALY_COLUMNS = (
    "transactionid",
    "rank_no",
    "accountid",
    "transactionamount",
    "transactiondate",
    "location",
    "risk_level",
    "amount_zscore",
    "if_score",
)


def top_n(rows: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first n rows in ascending order of the SQL expressions, with their ``rank_no``.

    Each task emits only its local top n; the global top n are then ranked in a single-row array.
    """
    ranking = f"sort_array(collect_list(struct({', '.join(order)}, struct(*) AS row))) AS ranking"
    return (
        rows.orderBy(*map(F.expr, order))
        .limit(n)
        .selectExpr(ranking)
        .selectExpr("posexplode(ranking) AS (place, entry)")
        .selectExpr("entry.row.*", "place + 1 AS rank_no")
    )


def top_anomalies(results: DataFrame, n: int = 10) -> DataFrame:
    """Return the n flagged transactions with the lowest isolation forest scores."""
    row_id = get_row_id_column(results)
    cols = [name for name in results.columns if name in (row_id, *TOP_ANOMALY_COLUMNS)]
    ranked = top_n(
        results.filter("combined_flag = 1").selectExpr(*cols), ["if_score", row_id], n
    )
    return ranked.selectExpr(
        *(name for name in TOP_ANOMALY_COLUMNS if name in ranked.columns)
    )


def review_list(
    results: DataFrame, levels: Sequence[str] = FLAGGED_LEVELS
) -> DataFrame:
    """Rank all transactions with the given risk levels, most anomalous first."""
    unknown = sorted(set(levels) - set(FLAGGED_LEVELS))
    if unknown:
        raise SettingsError(
            f"risk levels must be among {FLAGGED_LEVELS}, got {unknown}"
        )
    row_id = get_row_id_column(results)
    cols = [
        name for name in REVIEW_COLUMNS if name in results.columns and name != row_id
    ]
    filtered = results.filter(F.col("risk_level").isin(*levels)).selectExpr(
        row_id, *cols, "if_score"
    )
    ranked = with_global_rank(filtered, ["if_score", row_id], "rank_no")
    return ranked.selectExpr(row_id, "rank_no", *cols, "if_score")


def account_risk_ranking(results: DataFrame) -> DataFrame:
    """Rank all accounts by their number of High-risk, then Medium-risk transactions."""
    accounts = results.groupBy("accountid").agg(
        F.expr("count(*) AS n_transactions"),
        F.expr("sum(transactionamount) AS total_amount"),
        count_flag("zscore_flag", "n_zscore_flagged"),
        *risk_level_counts(),
        F.expr("sum(if(combined_flag = 1, transactionamount, 0D)) AS flagged_amount"),
        F.expr("min(if_score) AS min_if_score"),
    )
    order = [F.desc("n_high"), F.desc("n_medium"), "accountid"]
    return with_global_rank(accounts.drop("n_normal"), order, "rank_no")
