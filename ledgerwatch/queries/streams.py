"""Queries that replay ``transaction_feed`` through a streaming job and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.queries import inputs, sql
from ledgerwatch.queries.inputs import ledger_path
from ledgerwatch.schema import VELOCITY_COLUMNS, PREDICTION_COLUMNS
from ledgerwatch.streaming import alerts, monitors, scoring
from ledgerwatch.workspace import scratch_path

_SCORED_COLUMNS = (
    "transactionid",
    "accountid",
    "amount_zscore",
    *VELOCITY_COLUMNS,
    *PREDICTION_COLUMNS,
)


def _replay_stream(
    job_type: type, spark: SparkSession, data_dir: str, *paths: str
) -> DataFrame:
    job = job_type(spark, scratch_path(spark, "stream"), *paths)
    return job.replay(inputs.feed_path(data_dir))


def stream_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and clean the feed's transactions, then add calendar fields."""
    return _replay_stream(
        monitors.CleanTransactions, spark, data_dir, ledger_path(data_dir)
    )


CLEANED_FEED_SQL = f"""
WITH {sql.POSTED_CTE}, {sql.ACCEPTED_CTE}
SELECT * EXCLUDE (day_name, month) FROM (
    SELECT transactionid, delivery_no, accountid, transactionamount, transactiondate,
           {sql.STANDARD_TYPE_SQL} AS transactiontype, location, {sql.IMPUTED_COLUMNS_SQL},
           ip_address, {sql.CALENDAR_SQL}
    FROM accepted)"""


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, duplicate, late and future-dated deliveries by arrival date."""
    return _replay_stream(monitors.FeedQuality, spark, data_dir)


FEED_QUALITY_SQL = f"""
WITH judged AS (
    SELECT *, {sql.IS_VALID_SQL} AS is_valid,
           is_valid AND 1 = row_number() OVER (
               PARTITION BY transactionid, is_valid ORDER BY received_at, delivery_no) AS is_first
    FROM transaction_feed)
SELECT received_at::DATE AS arrival_date, count(*) AS n_rows,
       count(*) FILTER (NOT is_valid) AS n_invalid,
       count(*) FILTER (is_valid AND NOT is_first) AS n_repeats,
       count(*) FILTER (is_first) AS n_accepted,
       count(*) FILTER (is_first AND received_at > transactiondate + INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (is_first AND transactiondate > received_at) AS n_future
FROM judged GROUP BY arrival_date"""


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily spend from the feed, counting transactions over a week late separately."""
    return _replay_stream(monitors.DailySpend, spark, data_dir)


FEED_DAILY_SPEND_SQL = f"""
WITH {sql.ACCEPTED_CTE}
SELECT transactiondate::DATE AS spend_date, count(*) FILTER (NOT late) AS n_transactions,
       sum(if(late, 0, transactionamount)) AS total_amount, count(*) FILTER (late) AS n_late,
       sum(if(late, transactionamount, 0)) AS late_amount
FROM accepted GROUP BY spend_date"""


def stream_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries more than three standard deviations from their account's running mean."""
    return _replay_stream(alerts.ZscoreAlerts, spark, data_dir, ledger_path(data_dir))


RUNNING_ALERTS_SQL = f"""
WITH {sql.POSTED_CTE}, {sql.NEW_ROWS_CTE}
SELECT transactionid, delivery_no, accountid, transactionamount, count(*) OVER w AS n_history,
       {sql.BASELINE_SQL}
FROM together
WINDOW w AS (PARTITION BY accountid ORDER BY received_at NULLS FIRST, delivery_no)
QUALIFY delivery_no IS NOT NULL AND abs(amount_zscore) > 3 + 1e-9"""


def stream_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return on-time transactions with their account's seven-day count and spend as of arrival."""
    return _replay_stream(monitors.Velocity, spark, data_dir)


ARRIVAL_VELOCITY_SQL = f"""
WITH {sql.ACCEPTED_CTE}, timely AS (SELECT * FROM accepted WHERE NOT late)
SELECT t.transactionid, t.accountid, t.transactiondate, count(*) AS rolling_tx_count_7d,
       sum(seen.transactionamount) AS rolling_spend_7d
FROM timely t JOIN timely seen
  ON seen.accountid = t.accountid
 AND (seen.received_at, seen.delivery_no) <= (t.received_at, t.delivery_no)
 AND seen.transactiondate > t.transactiondate - INTERVAL 7 DAY
 AND seen.transactiondate <= t.transactiondate
GROUP BY ALL"""


def stream_burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sliding seven-day windows in which an account has five or more transactions."""
    return _replay_stream(monitors.BurstWindows, spark, data_dir)


BURST_WINDOWS_SQL = f"""
WITH {sql.ACCEPTED_CTE}
SELECT accountid, period_start, count(*) AS n_transactions, sum(transactionamount) AS total_amount,
       max(transactionamount) AS max_amount
FROM (SELECT *, transactiondate::DATE - unnest(range(7))::INT AS period_start
      FROM accepted WHERE NOT late)
GROUP BY accountid, period_start HAVING count(*) >= 5"""


def stream_baseline_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's outliers by three-hour bin and day of week, using stored baselines."""
    return _replay_stream(
        alerts.BaselineHeatmap, spark, data_dir, ledger_path(data_dir)
    )


BASELINE_HEATMAP_SQL = f"""
WITH {sql.BASELINES_CTE}, {sql.ACCEPTED_CTE}
SELECT (hour(transactiondate) // 3 * 3)::INT AS hour_bin,
       (isodow(transactiondate) - 1)::INT AS day_of_week, count(*) AS n_transactions,
       count(*) FILTER (acct_std > 0 AND abs(transactionamount - acct_mean) / acct_std > 3 + 1e-9)
           AS n_flagged,
       count(*) FILTER (coalesce(acct_std, 0) = 0) AS n_no_baseline
FROM accepted LEFT JOIN baselines USING (accountid) GROUP BY hour_bin, day_of_week"""


def stream_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each new transaction a risk level on arrival using the ledger's saved model."""
    paths = ledger_path(data_dir), inputs.get_saved_model_path(spark, data_dir)
    return _replay_stream(scoring.ForestScoring, spark, data_dir, *paths).select(
        *_SCORED_COLUMNS
    )


def stream_forest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new transaction with the latest forest, retraining as the stream runs."""
    paths = ledger_path(data_dir), inputs.get_saved_model_path(spark, data_dir)
    scored_df = _replay_stream(scoring.ForestRefresh, spark, data_dir, *paths)
    return scored_df.select(*_SCORED_COLUMNS, "received_at", "model_version")
