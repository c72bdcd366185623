"""Queries on the ``csv_uploads`` table and its associated ``detection_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import uploads
from ledgerwatch.plans import dashboard, ingest
from ledgerwatch.queries.inputs import table_path
from ledgerwatch.schema import VELOCITY_COLUMNS, PREDICTION_COLUMNS
from ledgerwatch.sources.uploads import read_uploads
from ledgerwatch.streaming.intake import UploadIngestion
from ledgerwatch.workspace import scratch_path


def _uploads_path(data_dir: str) -> str:
    return table_path(data_dir, "csv_uploads")


def _run_analysis(spark: SparkSession, data_dir: str) -> dashboard.AnalysisResult:
    requests_path = table_path(data_dir, "detection_requests")
    output_path = scratch_path(spark, "dashboard")
    return dashboard.run(spark, _uploads_path(data_dir), requests_path, output_path)


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's validation status and any missing required columns."""
    validated_df = uploads.validate_files(read_uploads(spark, _uploads_path(data_dir)))
    return validated_df.select("upload_id", *uploads.VALIDATION_COLUMNS)


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records of all valid uploads into one typed table."""
    return ingest.run(spark, _uploads_path(data_dir), scratch_path(spark, "ingest"))


def upload_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning report for each valid upload."""
    return uploads.build_upload_cleaning_report(
        read_uploads(spark, _uploads_path(data_dir))
    )


def analyse_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the uploaded records for each valid request, using that request's settings."""
    return _run_analysis(spark, data_dir).results.select(
        "request_id",
        "upload_id",
        "record_no",
        "transactionid",
        "accountid",
        "transactionamount",
        "amount_zscore",
        *VELOCITY_COLUMNS,
        "location_freq",
        *PREDICTION_COLUMNS,
    )


def upload_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each request's charts and return its status and KPIs."""
    return _run_analysis(spark, data_dir).publish_charts()


def export_flagged_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each request's CSV download and return its rows, most anomalous first."""
    return _run_analysis(spark, data_dir).export_downloads()


def stream_upload_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all uploads as a stream and return each one's status, earliest copy and counts."""
    return UploadIngestion(spark, scratch_path(spark, "intake")).replay(
        _uploads_path(data_dir)
    )
