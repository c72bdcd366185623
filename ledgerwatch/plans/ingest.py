"""Ingest uploaded CSV files with differing headers into a single typed table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators.uploads import (
    parse_file_records,
    get_rejected_files,
    validate_files,
)
from ledgerwatch.sources.batch_tables import AppendTable
from ledgerwatch.sources.uploads import read_uploads
from ledgerwatch.workspace import run_concurrently, materialize, scratch_scope

log = logging.getLogger(__name__)


def run(spark: SparkSession, uploads_path: str, output: str) -> DataFrame:
    """Append new files to ``records``, or to ``quarantine`` if they fail validation.

    The ``files`` table tracks ingested files and is written last, so an interrupted run is
    overwritten on retry. Returns all records ingested so far.
    """
    files_table, records_table, quarantine_table = (
        AppendTable(spark, f"{output}/{name}")
        for name in ("files", "records", "quarantine")
    )
    batch_id = files_table.next_batch_id()
    uploads_df = read_uploads(spark, uploads_path)
    if (ingested_df := files_table.read()) is not None:
        uploads_df = uploads_df.join(
            ingested_df.select("upload_id"), "upload_id", "anti"
        )

    def validate_and_quarantine() -> DataFrame:
        validated_df = materialize(validate_files(uploads_df).drop("csv_text"))
        rejected_df = quarantine_table.write(
            batch_id, get_rejected_files(uploads_df, validated_df)
        )
        log.info("%d files were set aside", rejected_df.count())
        return validated_df

    with scratch_scope(spark):
        validated_df, _ = run_concurrently(
            spark,
            validate_and_quarantine,
            lambda: records_table.write(batch_id, parse_file_records(uploads_df)),
        )
        files_table.write(batch_id, validated_df)
    return records_table.read()
