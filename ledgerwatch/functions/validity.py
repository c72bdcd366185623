"""Validation rules that typed transactions must pass before statistics and anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.numbers import finite_or_null

# A valid row has an account, a date and a finite amount. This form allows Parquet predicate pushdown.
IS_VALID = """(
    accountid IS NOT NULL AND transactiondate IS NOT NULL AND transactionamount IS NOT NULL
    AND transactionamount > double('-inf') AND transactionamount < double('inf'))"""


def rejection_reason() -> Column:
    """Return the first validation failure for a typed row, or null if the row is valid."""
    return F.expr(f"""
        CASE WHEN transactiondate IS NULL THEN 'no_date'
             WHEN {finite_or_null("transactionamount")} IS NULL THEN 'no_amount'
             WHEN accountid IS NULL THEN 'no_account'
        END""")


def filter_valid_transactions(df: DataFrame) -> DataFrame:
    """Cast amounts to double and keep only valid transactions."""
    return df.withColumn(
        "transactionamount", F.expr("double(transactionamount)")
    ).filter(IS_VALID)
