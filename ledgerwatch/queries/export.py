"""Queries on ``raw_transactions``, the CSV export read as string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.dates import calendar_fields
from ledgerwatch.functions.parsing import MISSING_MARKERS
from ledgerwatch.functions.validity import IS_VALID
from ledgerwatch.operators import audit
from ledgerwatch.operators.baselines import with_zscores
from ledgerwatch.operators.cleaning import fit_medians
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.statistics import describe
from ledgerwatch.plans import phases, prepare
from ledgerwatch.queries import inputs, sql
from ledgerwatch.schema import (
    CORE_COLUMNS,
    IMPUTED_COLUMNS,
    NUMERIC_COLUMNS,
    VELOCITY_COLUMNS,
    PREDICTION_COLUMNS,
)
from ledgerwatch.sources.exports import Export
from ledgerwatch.sources.tables import read_output
from ledgerwatch.workspace import materialize, scratch_path

_IDENTITY_COLUMNS = (
    "transactionid",
    "accountid",
    "transactionamount",
    "transactiondate",
)

_NUMBER_SQL = r"""CASE
    WHEN regexp_full_match({0}, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
     AND isfinite(TRY_CAST({0} AS DOUBLE))
    THEN TRY_CAST({0} AS DOUBLE) END"""
_TIMESTAMP_SQL = """CASE
    WHEN strftime(try_strptime({0}, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = {0}
     AND {0} NOT LIKE '0000%'
    THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"""

_PARSED_CTE = f"""
unmarked AS (
    SELECT row_no, CASE WHEN COLUMNS(* EXCLUDE row_no) NOT IN {MISSING_MARKERS}
                        THEN COLUMNS(* EXCLUDE row_no) END
    FROM raw_transactions),
parsed AS (
    SELECT * REPLACE (
        {", ".join(f"{_NUMBER_SQL.format(name)} AS {name}" for name in NUMERIC_COLUMNS)},
        {_TIMESTAMP_SQL.format("transactiondate")} AS transactiondate)
    FROM unmarked),
posted AS (SELECT * FROM parsed WHERE {sql.IS_VALID_SQL})"""


def _get_export(data_dir: str) -> Export:
    return Export(inputs.table_path(data_dir, "raw_transactions"))


def _read_parsed_export(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return (
        _get_export(data_dir)
        .read_parsed(spark)
        .selectExpr("row_no", *CORE_COLUMNS, *columns)
    )


def prepare_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, clean and deduplicate the export, then add calendar fields and baselines."""
    return prepare.run(
        spark, _get_export(data_dir), scratch_path(spark, "prepared")
    ).table


PREPARED_TRANSACTIONS_SQL = f"""
WITH {_PARSED_CTE},
survivors AS (
    SELECT * REPLACE ({sql.IMPUTED_COLUMNS_SQL}, {sql.STANDARD_TYPE_SQL} AS transactiontype)
    FROM posted QUALIFY row_no = min(row_no) OVER (PARTITION BY transactionid))
SELECT *, {sql.CALENDAR_SQL}, {sql.BASELINE_SQL}
FROM survivors WINDOW w AS (PARTITION BY accountid)"""


def run_all_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the export and return transactions with features and risk levels."""
    output_dir = scratch_path(spark, "phases")
    phases.run(spark, _get_export(data_dir), output_dir)
    feature_columns = (
        "amount_zscore",
        "amount_to_mean_ratio",
        *VELOCITY_COLUMNS,
        "location_freq",
    )
    results_df = read_output(spark, f"{output_dir}/results")
    return results_df.selectExpr(
        "row_no", *_IDENTITY_COLUMNS, *feature_columns, *PREDICTION_COLUMNS
    )


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, numeric, timestamp and other text values in each raw column."""
    return prepare.profile_export(spark, _get_export(data_dir))


RAW_COLUMN_PROFILE_SQL = f"""
WITH cells AS (
    SELECT column_name, coalesce(text, '') IN {MISSING_MARKERS} AS missing,
           {_NUMBER_SQL.format("text")} AS number, {_TIMESTAMP_SQL.format("text")} AS time
    FROM raw_transactions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE row_no)))),
positions AS (
    SELECT column_name, (row_number() OVER ())::INT AS column_no
    FROM (DESCRIBE SELECT * EXCLUDE row_no FROM raw_transactions))
SELECT column_name, column_no, count(missing) AS n_rows, count(*) FILTER (missing) AS n_missing,
       count(number) AS n_number, count(time) AS n_timestamp,
       n_rows - n_missing - n_number - n_timestamp AS n_text
FROM positions LEFT JOIN cells USING (column_name) GROUP BY column_name, column_no"""


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row report that reconciles row counts and lists medians and imputed counts."""
    parsed_df = materialize(
        _read_parsed_export(spark, data_dir, *IMPUTED_COLUMNS).drop("row_no")
    )
    return audit.cleaning_report(parsed_df, fit_medians(parsed_df.filter(IS_VALID)))


CLEANING_REPORT_SQL = f"""
WITH {_PARSED_CTE},
ids AS (SELECT DISTINCT transactionid FROM posted)
SELECT (SELECT count(*) FROM parsed) AS raw_rows,
       (SELECT count(*) FROM parsed) - count(*) AS dropped_core,
       count(*) - (SELECT count(*) FROM ids) AS duplicates_removed,
       (SELECT count(*) FROM ids) AS clean_rows,
       median(transactionduration) AS median_duration,
       median(loginattempts) AS median_logins,
       median(accountbalance) AS median_balance,
       if(median_duration IS NULL, 0, count(*) - count(transactionduration)) AS filled_duration,
       if(median_logins IS NULL, 0, count(*) - count(loginattempts)) AS filled_logins,
       if(median_balance IS NULL, 0, count(*) - count(accountbalance)) AS filled_balance
FROM posted"""


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows rejected by cleaning and return them with the reason and raw core fields."""
    rejected_df = prepare.quarantine(
        spark, _get_export(data_dir), scratch_path(spark, "quarantine")
    )
    return rejected_df.select("row_no", "reason", "kept_row_no", *_IDENTITY_COLUMNS)


REJECTED_ROWS_SQL = f"""
WITH {_PARSED_CTE},
verdicts AS (
    SELECT row_no, 'repeated_id' AS reason,
           min(row_no) OVER (PARTITION BY transactionid) AS kept_row_no
    FROM posted QUALIFY row_no > kept_row_no
    UNION ALL
    SELECT row_no, CASE WHEN transactiondate IS NULL THEN 'no_date'
                        WHEN transactionamount IS NULL THEN 'no_amount' ELSE 'no_account' END, NULL
    FROM parsed ANTI JOIN posted USING (row_no))
SELECT verdicts.*, transactionid, accountid, transactionamount, transactiondate
FROM verdicts JOIN raw_transactions USING (row_no)"""


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transaction IDs whose rows differ in amount, date or account."""
    return audit.conflicting_duplicates(_read_parsed_export(spark, data_dir))


CONFLICTING_DUPLICATES_SQL = f"""
WITH {_PARSED_CTE}
SELECT transactionid, count(*) AS n_rows,
       count(DISTINCT (accountid, transactiondate, transactionamount)) AS n_versions,
       min(row_no) AS kept_row_no, arg_min(transactionamount, row_no) AS kept_amount,
       min(transactionamount) AS min_amount, max(transactionamount) AS max_amount
FROM posted WHERE transactionid IS NOT NULL GROUP BY transactionid HAVING n_versions > 1"""


def describe_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the prepared export's amount, baseline and time columns."""
    deduped_df = materialize(
        prepare.deduplicate_valid_rows(_read_parsed_export(spark, data_dir)).drop(
            "transactionid"
        )
    )
    scored_df = with_zscores(deduped_df, Grouping.of_accounts(deduped_df, "row_no"))
    prepared_df = scored_df.withColumns(calendar_fields()).selectExpr(
        *prepare.DESCRIBED_COLUMNS
    )
    return describe(materialize(prepared_df), prepare.DESCRIBED_COLUMNS)


PREPARED_STATISTICS_SQL = f"""
WITH prepared AS ({PREPARED_TRANSACTIONS_SQL}),
cells AS (
    UNPIVOT (SELECT COLUMNS({list(prepare.DESCRIBED_COLUMNS)})::DOUBLE FROM prepared)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
SELECT column_name, {sql.DESCRIBE_SQL}
FROM (SELECT unnest({list(prepare.DESCRIBED_COLUMNS)}) AS column_name)
LEFT JOIN cells USING (column_name) GROUP BY column_name"""
