"""Shared SQL fragments for the DuckDB reference queries.

The reference queries produce the same results as the Spark code but share no logic with it, and
favour simplicity over scalability. Each ``*_CTE`` constant is a list of common table expressions.
"""

from ledgerwatch.schema import FEATURES

IS_VALID_SQL = """coalesce(
    accountid IS NOT NULL AND transactiondate IS NOT NULL AND isfinite(transactionamount), false)"""

STANDARD_TYPE_SQL = r"""array_to_string(list_transform(
    regexp_extract_all(
        regexp_replace(transactiontype, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '\pL+|\PL+'),
    lambda run: upper(run[1]) || lower(run[2:])), '')"""

CALENDAR_SQL = """
    hour(transactiondate)::INT AS hour,
    (isodow(transactiondate) - 1)::INT AS day_of_week,
    dayname(transactiondate) AS day_name,
    month(transactiondate)::INT AS month,
    (isodow(transactiondate) >= 6)::INT AS is_weekend,
    (hour(transactiondate) NOT BETWEEN 7 AND 21)::INT AS is_night"""

# Amount mean, standard deviation and z-score. Requires a window named `w`.
BASELINE_SQL = """
    avg(transactionamount) OVER w AS acct_mean,
    CASE WHEN min(transactionamount) OVER w < max(transactionamount) OVER w
         THEN stddev_samp(transactionamount) OVER w ELSE 0 END AS acct_std,
    CASE WHEN acct_std > 0 THEN (transactionamount - acct_mean) / acct_std ELSE 0 END
        AS amount_zscore"""

POSTED_CTE = f"posted AS (SELECT * FROM posted_transactions WHERE {IS_VALID_SQL})"

SCORED_CTE = f"""{POSTED_CTE},
scored AS (SELECT *, {BASELINE_SQL} FROM posted WINDOW w AS (PARTITION BY accountid))"""

BASELINES_CTE = f"""{SCORED_CTE},
baselines AS (
    SELECT accountid, max(acct_mean) AS acct_mean, max(acct_std) AS acct_std
    FROM scored GROUP BY accountid)"""

IMPUTED_COLUMNS_SQL = ", ".join(
    f"""coalesce(CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END,
        (SELECT median({name}::DOUBLE) FROM posted WHERE isfinite({name}::DOUBLE))) AS {name}"""
    for name in ("transactionduration", "loginattempts", "accountbalance")
)

DELIVERED_CTE = f"delivered AS (SELECT * FROM transaction_feed WHERE {IS_VALID_SQL})"

ACCEPTED_CTE = f"""{DELIVERED_CTE},
accepted AS (
    SELECT *, received_at > transactiondate + INTERVAL 7 DAY AS late FROM delivered
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY received_at, delivery_no) = 1)"""

# Must follow POSTED_CTE in the WITH clause.
NEW_ROWS_CTE = f"""{ACCEPTED_CTE},
new_rows AS (SELECT * FROM accepted ANTI JOIN posted USING (transactionid)),
together AS (SELECT * FROM posted UNION ALL BY NAME SELECT * FROM new_rows)"""

# Adds the rolling seven-day count and spend to the table named by {rows}.
VELOCITY_SQL = """
    SELECT *, count(*) OVER earlier + count(*) OVER tied AS rolling_tx_count_7d,
           coalesce(sum(transactionamount) OVER earlier, 0) + sum(transactionamount) OVER tied
               AS rolling_spend_7d
    FROM {rows}
    WINDOW earlier AS (PARTITION BY accountid ORDER BY epoch_us(transactiondate)
                       RANGE BETWEEN 604799999999 PRECEDING AND 1 PRECEDING),
           tied AS (PARTITION BY accountid, transactiondate ORDER BY transactionid)"""

# Computes features for the `timed` table using statistics from `posted`. Must follow BASELINES_CTE.
FEATURE_SELECT_SQL = f"""
    SELECT transactionid, transactionamount, transactionduration, loginattempts, accountbalance,
           hour, day_of_week, is_weekend, is_night,
           CASE WHEN acct_std > 0 THEN (transactionamount - acct_mean) / acct_std ELSE 0 END
               AS amount_zscore,
           CASE WHEN acct_mean > 0 THEN transactionamount / acct_mean ELSE 1 END
               AS amount_to_mean_ratio,
           rolling_tx_count_7d, rolling_spend_7d,
           coalesce({STANDARD_TYPE_SQL} = 'Debit', false)::INT AS is_debit,
           coalesce(n_there / (SELECT count(location) FROM posted), 0) AS location_freq
    FROM (SELECT * REPLACE ({IMPUTED_COLUMNS_SQL}), {CALENDAR_SQL} FROM timed)
    LEFT JOIN baselines USING (accountid)
    LEFT JOIN (SELECT location, count(*) AS n_there FROM posted GROUP BY 1) USING (location)
    WHERE transactionduration + loginattempts + accountbalance IS NOT NULL"""

FEATURES_CTE = f"""{BASELINES_CTE},
features AS (WITH timed AS ({VELOCITY_SQL.format(rows="posted")}) {FEATURE_SELECT_SQL}),
feature_values AS (
    UNPIVOT (SELECT transactionid, COLUMNS(* EXCLUDE transactionid)::DOUBLE FROM features)
    ON COLUMNS(* EXCLUDE transactionid) INTO NAME feature VALUE value)"""

SCALER_CTE = f"""{FEATURES_CTE},
scaler AS (
    SELECT feature, (list_position({list(FEATURES)}, feature) - 1)::INT AS feature_no,
           count(*) AS n_rows, avg(value) AS mean_value,
           CASE WHEN min(value) < max(value) THEN stddev_pop(value) ELSE 1 END AS scale_value
    FROM feature_values GROUP BY feature)"""

# Pivots (feature, value) rows joined with `scaler` into one standardised column per feature.
SCALED_COLUMNS_SQL = ", ".join(
    f"max((value - mean_value) / scale_value) FILTER (feature = '{name}') AS {name}"
    for name in FEATURES
)

DESCRIBE_SQL = """
    count(value) AS n_values, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max_value"""

THRESHOLDS_CTE = (
    "thresholds AS (SELECT range / 2 AS zscore_threshold FROM range(2, 11))"
)
