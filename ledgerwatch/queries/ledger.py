"""Queries on ``posted_transactions`` that need no model: totals, baselines and the z-score rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.parsing import MISSING_MARKERS
from ledgerwatch.operators import audit, charts, outliers, sweeps, velocity
from ledgerwatch.operators.baselines import with_zscores
from ledgerwatch.operators.clipping import clip_outliers
from ledgerwatch.operators.features import location_shares
from ledgerwatch.queries import inputs, sql
from ledgerwatch.queries.inputs import load_posted
from ledgerwatch.sources.csv_files import read_csv, write_csv
from ledgerwatch.sources.tables import read_ledger
from ledgerwatch.workspace import scratch_path


def csv_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full ledger to CSV and read it back with the same schema."""
    ledger_df = read_ledger(spark, inputs.ledger_path(data_dir))
    csv_dir = scratch_path(spark, "handover")
    write_csv(ledger_df, csv_dir)
    return read_csv(spark, csv_dir, ledger_df.schema)


HANDED_OVER_LEDGER_SQL = f"""
SELECT * REPLACE (
    CASE WHEN isfinite(transactionamount) THEN transactionamount END AS transactionamount,
    CASE WHEN isfinite(accountbalance) THEN accountbalance END AS accountbalance,
    CASE WHEN transactiontype NOT IN {MISSING_MARKERS} THEN transactiontype END AS transactiontype,
    CASE WHEN location NOT IN {MISSING_MARKERS} THEN location END AS location,
    CASE WHEN ip_address NOT IN {MISSING_MARKERS} THEN ip_address END AS ip_address)
FROM posted_transactions"""


def transaction_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each standardised transaction type with its spelling count and debit flag."""
    return audit.type_variants(load_posted(spark, data_dir))


TYPE_VARIANTS_SQL = f"""
WITH {sql.POSTED_CTE}
SELECT standard AS transactiontype, count(*) AS n_transactions,
       count(DISTINCT spelling) AS n_spellings, sum(transactionamount) AS total_amount,
       coalesce(standard = 'Debit', false)::INT AS is_debit
FROM (SELECT transactiontype AS spelling, {sql.STANDARD_TYPE_SQL} AS standard, transactionamount
      FROM posted)
GROUP BY standard"""


def location_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's relative frequency, the lookup table for ``location_freq``."""
    return location_shares(load_posted(spark, data_dir))


LOCATION_FREQUENCIES_SQL = f"""
WITH {sql.POSTED_CTE}
SELECT location, count(*) AS n_transactions, count(*) / sum(count(*)) OVER () AS location_freq
FROM posted WHERE location IS NOT NULL GROUP BY location"""


def daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend per day: the line of the spending chart."""
    return charts.daily_spend(load_posted(spark, data_dir))


DAILY_SPEND_SQL = f"""
WITH {sql.POSTED_CTE}
SELECT transactiondate::DATE AS spend_date, sum(transactionamount) AS total_amount,
       count(*) AS n_transactions
FROM posted GROUP BY spend_date"""


def account_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's baseline and whether it has enough history for a z-score alert."""
    return outliers.account_baselines(load_posted(spark, data_dir))


ACCOUNT_BASELINES_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT accountid, count(*) AS n_transactions, max(acct_mean) AS acct_mean,
       max(acct_std) AS acct_std, max(abs(amount_zscore)) AS max_abs_zscore,
       count(*) FILTER (abs(amount_zscore) > 3 + 1e-9) AS n_flagged,
       count(*) >= 11 AND max(acct_std) > 0 AS can_be_flagged
FROM scored GROUP BY accountid"""


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions more than three standard deviations from their account's mean."""
    return outliers.zscore_outliers(load_posted(spark, data_dir))


ZSCORE_OUTLIERS_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT transactionid, accountid, transactiondate, transactionamount, acct_mean, acct_std,
       amount_zscore, if(acct_mean > 0, transactionamount / acct_mean, 1) AS amount_to_mean_ratio
FROM scored WHERE abs(amount_zscore) > 3 + 1e-9"""


def zscore_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume at each z-score threshold."""
    return sweeps.sweep_zscore_thresholds(with_zscores(load_posted(spark, data_dir)))


THRESHOLD_SWEEP_SQL = f"""
WITH {sql.SCORED_CTE}, {sql.THRESHOLDS_CTE}
SELECT zscore_threshold, count(transactionid) AS n_flagged, count(DISTINCT accountid) AS n_accounts,
       coalesce(sum(transactionamount), 0) AS flagged_amount,
       100 * n_flagged / (SELECT nullif(count(*), 0) FROM posted) AS flagged_pct
FROM thresholds LEFT JOIN scored ON abs(amount_zscore) > zscore_threshold + 1e-9
GROUP BY zscore_threshold"""


def spending_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's peak seven-day transaction count and highest seven-day spend."""
    return velocity.find_spending_bursts(load_posted(spark, data_dir))


SPENDING_BURSTS_SQL = f"""
WITH {sql.POSTED_CTE}
SELECT accountid, count(*) OVER w AS n_transactions, rolling_tx_count_7d AS peak_count,
       transactionid AS peak_transactionid, transactiondate AS peak_time,
       rolling_spend_7d AS spend_at_peak, max(rolling_spend_7d) OVER w AS max_spend_7d,
       avg(rolling_tx_count_7d) OVER w AS mean_count_7d
FROM ({sql.VELOCITY_SQL.format(rows="posted")})
WINDOW w AS (PARTITION BY accountid)
QUALIFY row_number() OVER (w ORDER BY peak_count DESC, transactiondate, transactionid) = 1"""


def suspicious_time_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's night and weekend activity, including night-time outliers."""
    return outliers.suspicious_time_activity(load_posted(spark, data_dir))


SUSPICIOUS_TIMES_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT accountid, count(*) AS n_transactions, sum(is_night)::BIGINT AS n_night,
       sum(is_weekend)::BIGINT AS n_weekend, avg(is_night) AS night_share,
       sum(is_night * transactionamount) AS night_spend,
       count(*) FILTER (is_night = 1 AND abs(amount_zscore) > 3 + 1e-9) AS n_night_outliers
FROM (SELECT *, {sql.CALENDAR_SQL} FROM scored) GROUP BY accountid"""


def prior_history_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's z-score using only its account's earlier transactions."""
    return outliers.prior_history_zscores(load_posted(spark, data_dir))


PRIOR_HISTORY_SQL = f"""
WITH {sql.POSTED_CTE}
SELECT transactionid, accountid, n_prior, acct_mean AS prior_mean, acct_std AS prior_std,
       amount_zscore AS prior_zscore, (abs(amount_zscore) > 3 + 1e-9)::INT AS zscore_flag
FROM (SELECT *, count(*) OVER w AS n_prior, {sql.BASELINE_SQL}
      FROM posted
      WINDOW w AS (PARTITION BY accountid ORDER BY transactiondate, transactionid
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def leave_one_out_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers by excluding each transaction from its own baseline."""
    return outliers.leave_one_out_outliers(load_posted(spark, data_dir))


LEAVE_ONE_OUT_SQL = f"""
WITH {sql.SCORED_CTE},
others AS (
    SELECT *, count(*) OVER w AS n_others, {sql.BASELINE_SQL}
    FROM posted
    WINDOW w AS (PARTITION BY accountid
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
SELECT transactionid, o.accountid, o.transactionamount, n_others, o.acct_mean AS others_mean,
       o.acct_std AS others_std, o.amount_zscore AS loo_zscore,
       abs(scored.amount_zscore) <= 3 + 1e-9 AS missed_by_rule
FROM others o JOIN scored USING (transactionid) WHERE abs(o.amount_zscore) > 3 + 1e-9"""


def iterative_zscore_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers by sigma clipping, reapplying the z-score rule to the remaining rows."""
    return clip_outliers(load_posted(spark, data_dir))


CLIPPED_OUTLIERS_SQL = f"""
WITH RECURSIVE {sql.POSTED_CTE},
passes AS (
    SELECT transactionid, accountid, transactionamount, 1 AS round_no,
           count(*) OVER w AS n_remaining, {sql.BASELINE_SQL}
    FROM posted WINDOW w AS (PARTITION BY accountid)
    UNION ALL
    SELECT *, count(*) OVER w, {sql.BASELINE_SQL}
    FROM (SELECT transactionid, accountid, transactionamount, round_no + 1 FROM passes
          QUALIFY abs(amount_zscore) <= 3 + 1e-9
              AND max(abs(amount_zscore)) OVER (PARTITION BY accountid) > 3 + 1e-9)
    WINDOW w AS (PARTITION BY accountid))
SELECT * FROM passes WHERE abs(amount_zscore) > 3 + 1e-9"""
