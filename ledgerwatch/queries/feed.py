"""Queries that update ``posted_transactions`` and its metrics from ``transaction_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.deliveries import find_new_transactions
from ledgerwatch.operators.outliers import flag_changes
from ledgerwatch.plans import features, incremental, scoring
from ledgerwatch.queries import inputs, sql
from ledgerwatch.queries.inputs import feed_path, ledger_path
from ledgerwatch.schema import ARRIVAL_ORDER, CORE_COLUMNS, PREDICTION_COLUMNS
from ledgerwatch.sources.tables import read_feed
from ledgerwatch.workspace import scratch_path

_VALUES_SQL = """
    accountid, transactionamount, transactiondate, transactiontype, location, transactionduration,
    loginattempts, CASE WHEN isfinite(accountbalance) THEN accountbalance END AS accountbalance,
    ip_address"""

_CORRECTED_CTE = f"""{sql.POSTED_CTE}, {sql.DELIVERED_CTE},
corrected AS (
    SELECT * FROM (SELECT * FROM posted UNION ALL BY NAME SELECT * FROM delivered)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transactionid ORDER BY received_at DESC NULLS LAST, delivery_no DESC))"""


def _run_backfill(job_type: type, spark: SparkSession, data_dir: str) -> DataFrame:
    job = job_type(spark, scratch_path(spark, "incremental"), ledger_path(data_dir))
    return job.backfill(feed_path(data_dir))


def merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored ledger, keeping the first version of each transaction."""
    return _run_backfill(incremental.MergeFeed, spark, data_dir)


MERGED_LEDGER_SQL = f"""
WITH {sql.POSTED_CTE}, {sql.NEW_ROWS_CTE}
SELECT transactionid, if(delivery_no IS NULL, 'posted', 'feed') AS origin, delivery_no,
       {_VALUES_SQL}
FROM together"""


def upsert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored ledger, keeping each transaction's latest valid delivery."""
    return _run_backfill(incremental.UpsertCorrections, spark, data_dir)


CORRECTED_LEDGER_SQL = f"""
WITH {_CORRECTED_CTE},
earlier AS (
    SELECT transactionid, accountid AS previous_account, transactionamount AS previous_amount,
           transactiondate AS previous_date
    FROM posted)
SELECT transactionid,
       CASE WHEN delivery_no IS NULL THEN 'untouched' WHEN previous_amount IS NULL THEN 'inserted'
            WHEN accountid = previous_account AND transactionamount = previous_amount
             AND transactiondate = previous_date THEN 'resent' ELSE 'updated' END AS outcome,
       delivery_no, previous_amount, {_VALUES_SQL}
FROM corrected LEFT JOIN earlier USING (transactionid)"""


def update_account_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored account baselines with new transactions from the feed."""
    return _run_backfill(incremental.UpdateBaselines, spark, data_dir)


UPDATED_BASELINES_SQL = f"""
WITH {sql.POSTED_CTE}, {sql.NEW_ROWS_CTE}
SELECT accountid, count(*) AS n_transactions, count(delivery_no) AS n_new,
       avg(transactionamount) AS acct_mean,
       if(count(DISTINCT transactionamount) > 1, stddev_samp(transactionamount), 0) AS acct_std,
       avg(transactionamount) FILTER (delivery_no IS NULL) AS previous_mean
FROM together GROUP BY accountid"""


def refresh_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored daily totals before and after applying new, late and corrected transactions."""
    return _run_backfill(incremental.RefreshDailySpend, spark, data_dir)


RESTATED_DAILY_SPEND_SQL = f"""
WITH {_CORRECTED_CTE}
SELECT transactiondate::DATE AS spend_date,
       count(*) FILTER (was) AS old_count, sum(if(was, transactionamount, 0)) AS old_total,
       count(*) FILTER (NOT was) AS n_transactions,
       sum(if(was, 0, transactionamount)) AS total_amount
FROM (SELECT *, true AS was FROM posted UNION ALL BY NAME SELECT *, false AS was FROM corrected)
GROUP BY spend_date"""


def repair_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day metrics for new transactions and the posted ones they affect."""
    return _run_backfill(incremental.RepairVelocity, spark, data_dir)


REPAIRED_VELOCITY_SQL = f"""
WITH {sql.POSTED_CTE}, {sql.NEW_ROWS_CTE}
SELECT transactionid, repaired.accountid, repaired.transactiondate,
       stored.rolling_tx_count_7d AS old_count_7d, stored.rolling_spend_7d AS old_spend_7d,
       repaired.rolling_tx_count_7d, repaired.rolling_spend_7d
FROM ({sql.VELOCITY_SQL.format(rows="together")}) AS repaired
LEFT JOIN ({sql.VELOCITY_SQL.format(rows="posted")}) AS stored USING (transactionid)
WHERE repaired.rolling_tx_count_7d IS DISTINCT FROM stored.rolling_tx_count_7d"""


def zscore_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posted transactions whose z-score flag changes after adding new feed transactions."""
    posted_df = inputs.load_posted(spark, data_dir)
    feed_df = read_feed(spark, feed_path(data_dir)).select(
        *CORE_COLUMNS, *ARRIVAL_ORDER
    )
    return flag_changes(posted_df, find_new_transactions(feed_df, posted_df))


FLAG_CHANGES_SQL = f"""
WITH {sql.SCORED_CTE}, {sql.NEW_ROWS_CTE},
rescored AS (SELECT *, {sql.BASELINE_SQL} FROM together WINDOW w AS (PARTITION BY accountid))
SELECT transactionid, scored.accountid, scored.transactionamount,
       scored.amount_zscore AS old_zscore, rescored.amount_zscore AS new_zscore,
       if(abs(new_zscore) > 3 + 1e-9, 'raised', 'withdrawn') AS alert_change
FROM scored JOIN rescored USING (transactionid)
WHERE (abs(old_zscore) > 3 + 1e-9) != (abs(new_zscore) > 3 + 1e-9)"""


def scale_feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of new transactions using the ledger's saved statistics."""
    model_dir = scratch_path(spark, "model")
    features.run(
        spark, ledger_path(data_dir), scratch_path(spark, "features"), model_dir
    )
    return scoring.scale_feed(
        spark, feed_path(data_dir), ledger_path(data_dir), model_dir
    )


SCALED_FEED_FEATURES_SQL = f"""
WITH {sql.SCALER_CTE}, {sql.NEW_ROWS_CTE},
feed_features AS (
    WITH timed AS ({sql.VELOCITY_SQL.format(rows="together")} QUALIFY delivery_no IS NOT NULL)
    {sql.FEATURE_SELECT_SQL}),
feed_values AS (
    UNPIVOT (SELECT transactionid, COLUMNS(* EXCLUDE transactionid)::DOUBLE FROM feed_features)
    ON COLUMNS(* EXCLUDE transactionid) INTO NAME feature VALUE value)
SELECT transactionid, {sql.SCALED_COLUMNS_SQL}
FROM feed_values JOIN scaler USING (feature) GROUP BY transactionid"""


def score_feed_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score new transactions using the ledger's saved forest, threshold and baselines."""
    model_dir = inputs.get_saved_model_path(spark, data_dir)
    results_path = scratch_path(spark, "feed-results")
    scored_df = scoring.score_feed(
        spark, feed_path(data_dir), ledger_path(data_dir), model_dir, results_path
    )
    input_columns = ("transactionid", "accountid", "transactionamount")
    return scored_df.selectExpr(*input_columns, "amount_zscore", *PREDICTION_COLUMNS)
