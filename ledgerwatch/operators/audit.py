"""Data quality reports on an export and on the effects of cleaning it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import parsing
from ledgerwatch.functions.numbers import literal
from ledgerwatch.functions.text import debit_indicator, standardise_transaction_type
from ledgerwatch.functions.validity import IS_VALID, rejection_reason
from ledgerwatch.operators.cleaning import Medians, parse_fields
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.schema import CORE_COLUMNS, IMPUTED_COLUMNS, quoted
from ledgerwatch.workspace import LookupTable, materialize


def profile_columns(export: DataFrame) -> DataFrame:
    """Count the missing, numeric, timestamp and other text values in each raw column."""
    names = [name for name in export.columns if name != "row_no"]
    stack_args = ", ".join(
        f"{i}, string({quoted(name)})" for i, name in enumerate(names, 1)
    )
    counts = (
        export.selectExpr(f"stack({len(names)}, {stack_args}) AS (column_no, text)")
        .groupBy("column_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(parsing.parse_text("text")).alias("n_present"),
            F.count(parsing.parse_number("text")).alias("n_number"),
            F.count(parsing.parse_timestamp("text")).alias("n_timestamp"),
        )
    )
    all_columns = export.sparkSession.range(1, len(names) + 1, numPartitions=1).select(
        F.expr("int(id) AS column_no"),
        F.lit(names)[F.expr("id - 1")].alias("column_name"),
    )
    return (
        all_columns.join(counts, "column_no", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "column_no",
            "n_rows",
            "n_rows - n_present AS n_missing",
            "n_number",
            "n_timestamp",
            "n_present - n_number - n_timestamp AS n_text",
        )
    )


def cleaning_counts(parsed: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count raw, invalid, duplicate and clean rows, and nulls in valid rows (``gaps_*``).

    Args:
        group_cols: columns that identify datasets to count separately, such as uploaded files.
    """
    null_cols = {f"gaps_{suffix}": name for name, suffix in IMPUTED_COLUMNS.items()}
    per_id = parsed.groupBy(*group_cols, "transactionid").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count_if({IS_VALID}) AS n_valid"),
        *(
            F.expr(f"count_if({IS_VALID} AND {col} IS NULL) AS {alias}")
            for alias, col in null_cols.items()
        ),
    )

    def sum_or_zero(expr: str, alias: str) -> Column:
        return F.expr(f"coalesce(sum({expr}), 0) AS {alias}")

    return per_id.groupBy(*group_cols).agg(
        sum_or_zero("n_rows", "raw_rows"),
        sum_or_zero("n_rows - n_valid", "dropped_core"),
        sum_or_zero("greatest(n_valid - 1, 0)", "duplicates_removed"),
        sum_or_zero("least(n_valid, 1)", "clean_rows"),
        *(sum_or_zero(alias, alias) for alias in null_cols),
    )


def cleaning_report(parsed: DataFrame, medians: Medians) -> DataFrame:
    """Return a one-row summary of rows dropped, duplicates removed, medians and values imputed."""
    literals = {
        suffix: literal(medians[name]) for name, suffix in IMPUTED_COLUMNS.items()
    }
    return cleaning_counts(parsed).selectExpr(
        "raw_rows",
        "dropped_core",
        "duplicates_removed",
        "clean_rows",
        *(f"{median} AS median_{suffix}" for suffix, median in literals.items()),
        *(
            f"if({literals[suffix]} IS NULL, 0, gaps_{suffix}) AS filled_{suffix}"
            for suffix in literals
        ),
    )


def rejected_rows(export: DataFrame, timestamp_pattern: str | None = None) -> DataFrame:
    """Return the full raw rows rejected by cleaning, with ``reason`` and ``kept_row_no``."""
    core = export.selectExpr("row_no", *CORE_COLUMNS)
    # Empty strings parse as null, so the sentinel for missing ids cannot collide with a real id.
    validated = materialize(
        parse_fields(core, timestamp_pattern=timestamp_pattern)
        .withColumn("reason", rejection_reason())
        .selectExpr("row_no", "coalesce(transactionid, '') AS id", "reason")
    )
    valid = validated.filter("reason IS NULL")
    duplicate_ids = (
        valid.groupBy("id")
        .agg(F.expr("min(row_no) AS kept_row_no"), F.expr("count(*) AS n_rows"))
        .filter("n_rows > 1")
    )
    duplicates = (
        Grouping(valid, ["id"], "row_no")
        .join(valid, LookupTable.store(duplicate_ids), "inner")
        .filter("row_no > kept_row_no")
        .selectExpr("row_no", "'repeated_id' AS reason", "kept_row_no")
    )
    invalid = validated.filter("reason IS NOT NULL").drop("id")
    rejections = materialize(duplicates.unionByName(invalid, allowMissingColumns=True))
    return rejections.join(export, "row_no")


def conflicting_duplicates(parsed: DataFrame) -> DataFrame:
    """Return the transaction ids whose valid rows differ in account, time or amount."""
    versions = (
        parsed.filter(f"{IS_VALID} AND transactionid IS NOT NULL")
        .groupBy(*CORE_COLUMNS)
        .agg(F.expr("count(*) AS n_copies"), F.expr("min(row_no) AS first_row"))
    )
    per_id = versions.groupBy("transactionid").agg(
        F.expr("sum(n_copies) AS n_rows"),
        F.expr("count(*) AS n_versions"),
        F.expr("min(first_row) AS kept_row_no"),
        F.expr("min_by(transactionamount, first_row) AS kept_amount"),
        F.expr("min(transactionamount) AS min_amount"),
        F.expr("max(transactionamount) AS max_amount"),
    )
    return per_id.filter("n_versions > 1")


def type_variants(transactions: DataFrame) -> DataFrame:
    """Return each standardised transaction type with its number of spellings and total amount."""
    spellings = transactions.groupBy(F.expr("transactiontype AS spelling")).agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(transactionamount) AS amount")
    )
    types = spellings.groupBy(
        F.expr(f"{standardise_transaction_type('spelling')} AS transactiontype")
    ).agg(
        F.expr("sum(n_rows) AS n_transactions"),
        F.expr("count(spelling) AS n_spellings"),
        F.expr("sum(amount) AS total_amount"),
    )
    return types.selectExpr("*", f"{debit_indicator('transactiontype')} AS is_debit")
