"""Prepare phase: clean the raw export and write the prepared table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.dates import calendar_fields
from ledgerwatch.functions.validity import IS_VALID
from ledgerwatch.operators import audit
from ledgerwatch.operators.baselines import with_zscores
from ledgerwatch.operators.cleaning import (
    Medians,
    fit_medians,
    deduplicate_keep_first,
    with_clean_values,
)
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.settings import DEFAULTS, Settings
from ledgerwatch.sources.exports import Export
from ledgerwatch.sources.tables import write_table
from ledgerwatch.workspace import run_concurrently, materialize

log = logging.getLogger(__name__)

# Columns included in the prepared table's summary statistics.
DESCRIBED_COLUMNS = (
    "transactionamount",
    "acct_mean",
    "acct_std",
    "amount_zscore",
    "hour",
    "is_weekend",
)


@dataclass(frozen=True)
class PrepareResult:
    """The prepared table and its data cleaning metrics."""

    table: DataFrame
    raw_rows: int
    dropped_core: int
    duplicates_removed: int
    medians: Medians


def run(
    spark: SparkSession,
    export: Export,
    prepared_path: str,
    settings: Settings = DEFAULTS,
) -> PrepareResult:
    """Clean the export, add calendar fields and account baselines, and overwrite the table."""
    parsed_df = materialize(export.read_parsed(spark))

    def compute_counts_and_medians() -> tuple[int, int, Medians]:
        collect_counts = parsed_df.selectExpr("count(*)", f"count_if({IS_VALID})").first
        (n_raw, n_valid), medians = run_concurrently(
            spark, collect_counts, lambda: fit_medians(parsed_df.filter(IS_VALID))
        )
        return n_raw, n_valid, medians

    def deduplicate_and_enrich() -> tuple[DataFrame, int]:
        deduplicated_df = materialize(deduplicate_valid_rows(parsed_df))
        with_calendar_df = deduplicated_df.withColumns(
            calendar_fields(settings.night_hours)
        )
        return (
            with_zscores(
                with_calendar_df, Grouping.of_accounts(deduplicated_df, "row_no")
            ),
            deduplicated_df.count(),
        )

    (n_raw, n_valid, medians), (enriched_df, n_unique) = run_concurrently(
        spark, compute_counts_and_medians, deduplicate_and_enrich
    )
    prepared_df = write_table(with_clean_values(enriched_df, medians), prepared_path)
    result = PrepareResult(
        prepared_df, n_raw, n_raw - n_valid, n_valid - n_unique, medians
    )
    log.info(
        "prepared %d of %d rows: %d lacked a date, amount or account, %d were repeats; medians %s",
        n_unique,
        n_raw,
        result.dropped_core,
        result.duplicates_removed,
        medians,
    )
    return result


def deduplicate_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the first valid row for each transaction id in a parsed export."""
    return deduplicate_keep_first(
        parsed_df.filter(IS_VALID), ["transactionid"], ["row_no"]
    )


def profile_export(spark: SparkSession, export: Export) -> DataFrame:
    """Log the export's first three rows and return its column profile."""
    raw_df = export.read(spark)
    for row in raw_df.orderBy("row_no").head(3):
        log.info("%s", row.asDict())
    return audit.profile_columns(raw_df)


def quarantine(spark: SparkSession, export: Export, quarantine_path: str) -> DataFrame:
    """Write the rows rejected by cleaning, unmodified and partitioned by rejection reason."""
    rejected_df = audit.rejected_rows(export.read(spark), export.timestamp_pattern)
    return write_table(rejected_df, quarantine_path, partition_by=["reason"])
