"""Analyse CSV files from external systems, each with its own date format and columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.risk import risk_columns
from ledgerwatch.functions.validity import IS_VALID
from ledgerwatch.operators import uploads
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.quantiles import quantile_of_ranked
from ledgerwatch.operators.requests import score_records
from ledgerwatch.settings import DEFAULTS, Settings
from ledgerwatch.sources.tables import write_table
from ledgerwatch.sources.uploads import read_uploads
from ledgerwatch.workspace import LookupTable, materialize, scratch_scope

_KEY = "upload_id"


@dataclass(frozen=True)
class AnalysisResult:
    """Output tables of a run.

    Attributes:
        results: one row per scored record, with its ``extra_names`` and ``extra_values``.
        files: one row per file, with its ``status``, ``date_form`` and dropped row counts.
    """

    results: DataFrame
    files: DataFrame


def run(
    spark: SparkSession,
    csv_path: str,
    output: str,
    settings: Settings = DEFAULTS,
    timestamp_pattern: str | None = None,
) -> AnalysisResult:
    """Analyse a CSV file, each file in a folder, or a table of uploads."""
    return analyse(read_uploads(spark, csv_path), output, settings, timestamp_pattern)


def analyse(
    uploads_df: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
    timestamp_pattern: str | None = None,
) -> AnalysisResult:
    """Clean and score each file independently, and overwrite the output tables.

    An invalid file does not prevent the others from being processed.

    Args:
        timestamp_pattern: the Spark datetime pattern for all files. If omitted, each file's format
            is inferred from its first date in a supported format.
    """
    with scratch_scope(uploads_df.sparkSession):
        file_statuses = materialize(uploads.inspect_files(uploads_df).drop("csv_text"))
        raw_fields = uploads.extract_raw_fields(
            uploads_df, file_statuses.filter("status = 'ok'").select(_KEY, "header")
        )
        records = materialize(
            uploads.parse_with_file_date_format(raw_fields, _KEY, timestamp_pattern)
        )
        by_file = Grouping(records, [_KEY], "record_no")
        scored = materialize(score_records(records, by_file, settings))
        ranked = scored.selectExpr(
            "*", "score_rank AS value_rank", "n_scored AS n_values"
        )
        cutoffs = quantile_of_ranked(
            ranked, [_KEY], "raw_score", settings.contamination, "cutoff"
        )
        classified = (
            by_file.join(scored, LookupTable.store(cutoffs))
            .withColumns(risk_columns("cutoff", settings.zscore_threshold))
            .drop("cutoff", "score_rank", "n_scored")
        )
        results = write_table(
            classified.sortWithinPartitions(_KEY, "record_no"), f"{output}/results"
        )
        return AnalysisResult(
            results,
            write_table(
                _build_file_report(file_statuses, records, results), f"{output}/files"
            ),
        )


def _build_file_report(
    file_statuses: DataFrame, records: DataFrame, results: DataFrame
) -> DataFrame:
    input_stats = records.groupBy(_KEY).agg(
        F.expr("max(date_form) AS date_form"),
        F.expr("count(*) AS raw_rows"),
        F.expr(f"count_if(NOT {IS_VALID}) AS dropped_core"),
    )
    scored_counts = results.groupBy(_KEY).agg(F.expr("count(*) AS scored_rows"))
    return (
        file_statuses.drop("header")
        .join(input_stats, _KEY, "left")
        .join(scored_counts, _KEY, "left")
        .fillna(0, ["raw_rows", "dropped_core", "scored_rows"])
        .selectExpr("*", "raw_rows - scored_rows AS dropped_rows")
    )
