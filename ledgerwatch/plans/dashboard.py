"""Dashboard jobs: process analysis requests and write their charts and downloads."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import charts
from ledgerwatch.operators.cleaning import deduplicate_keep_first, parse_fields
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.histograms import amount_histogram_by_risk
from ledgerwatch.operators.requests import (
    build_request_results,
    build_download_rows,
    request_kpis,
    score_records,
    with_request_status,
)
from ledgerwatch.operators.summaries import risk_breakdown
from ledgerwatch.operators.uploads import (
    extract_raw_fields,
    inspect_files,
    with_content_hash,
)
from ledgerwatch.schema import REVIEW_COLUMNS, require_columns
from ledgerwatch.sources.batch_tables import AppendTable
from ledgerwatch.sources.csv_files import write_downloads
from ledgerwatch.sources.tables import read_input, write_table
from ledgerwatch.sources.uploads import read_uploads
from ledgerwatch.workspace import (
    LookupTable,
    run_concurrently,
    materialize,
    scratch_scope,
)

_REQUEST_COLUMNS = (
    "request_id",
    "upload_id",
    "contamination",
    "zscore_threshold",
    "risk_filter",
)

_CHARTS = {
    "daily_spend": charts.daily_spend,
    "flagged_points": charts.anomaly_overlay_points,
    "risk_shares": risk_breakdown,
    "amount_histogram": amount_histogram_by_risk,
    "heatmap": charts.anomaly_heatmap,
}


@dataclass(frozen=True)
class AnalysisResult:
    """Output tables of a run: requests with ``status`` and ``reason``, and risk-labelled rows."""

    output: str
    requests: DataFrame
    results: DataFrame

    def publish_charts(self) -> DataFrame:
        """Write the five chart tables and the KPIs for every request, and return the KPIs."""

        def write_chart(name: str) -> None:
            chart = _CHARTS[name](self.results, scope=["request_id"])
            write_table(chart, f"{self.output}/charts/{name}")

        kpis, *_ = run_concurrently(
            self.results.sparkSession,
            lambda: write_table(
                request_kpis(self.requests, self.results), f"{self.output}/kpis"
            ),
            *(partial(write_chart, name) for name in _CHARTS),
        )
        return kpis

    def export_downloads(self) -> DataFrame:
        """Write each request's CSV download and return the exported rows.

        A failed request gets a header-only file, which overwrites any output from an earlier run.
        """
        download_rows = materialize(build_download_rows(self.requests, self.results))
        write_downloads(
            download_rows, self.requests, REVIEW_COLUMNS, f"{self.output}/downloads"
        )
        return download_rows


def run(
    spark: SparkSession,
    uploads_path: str,
    requests_path: str,
    output: str,
    timestamp_pattern: str | None = None,
) -> AnalysisResult:
    """Process a table of requests. Invalid files or requests get a reason and don't fail the job."""
    requests = require_columns(read_input(spark, requests_path), _REQUEST_COLUMNS)
    return analyse(
        read_uploads(spark, uploads_path), requests, output, timestamp_pattern
    )


def run_on_files(
    spark: SparkSession,
    csv_path: str,
    output: str,
    contamination: float | None = None,
    zscore_threshold: float | None = None,
    timestamp_pattern: str | None = None,
) -> AnalysisResult:
    """Analyse a CSV file, or each file in a folder, with the same detection settings."""
    uploads = read_uploads(spark, csv_path)
    requests = uploads.select(
        F.col("upload_id").alias("request_id"),
        "upload_id",
        "file_name",
        F.lit(contamination).cast("double").alias("contamination"),
        F.lit(zscore_threshold).cast("double").alias("zscore_threshold"),
        F.lit(None).cast("array<string>").alias("risk_filter"),
    )
    return analyse(uploads, requests, output, timestamp_pattern)


def analyse(
    uploads: DataFrame,
    requests: DataFrame,
    output: str,
    timestamp_pattern: str | None = None,
) -> AnalysisResult:
    """Process the requests and overwrite ``requests`` and ``results`` in the output folder.

    The folder's ``scores`` table is a cache that persists across runs. Content already scored with
    the same timestamp pattern is not rescored, regardless of file name or requested settings.

    Args:
        timestamp_pattern: a Spark datetime pattern, if timestamps are not ``yyyy-MM-dd HH:mm:ss``.
    """
    with scratch_scope(uploads.sparkSession):
        requested_ids = LookupTable.store(requests.select("upload_id").distinct())
        requested_uploads = Grouping(
            requested_ids.rows, ["upload_id"], "upload_id"
        ).join(uploads, requested_ids, "semi")
        file_statuses = materialize(
            inspect_files(
                with_content_hash(requested_uploads, timestamp_pattern)
            ).selectExpr(
                "upload_id",
                "content_hash",
                "status AS file_status",
                "missing_names",
                "header",
            )
        )
        scores = _get_or_compute_scores(
            uploads, file_statuses, f"{output}/scores", timestamp_pattern
        )
        by_content = Grouping(file_statuses, ["content_hash"], "upload_id")
        files_with_counts = by_content.join(
            file_statuses.drop("header"),
            LookupTable.store(_get_scored_hashes(scores.rows)),
        )
        requests = write_table(
            with_request_status(requests, files_with_counts), f"{output}/requests"
        )
        # Sort by request so that reads for a single request can skip nearly all other rows.
        sorted_results = build_request_results(requests, scores).sortWithinPartitions(
            "request_id", "record_no"
        )
        results = write_table(sorted_results, f"{output}/results")
    return AnalysisResult(str(output), requests, results)


def _get_or_compute_scores(
    uploads: DataFrame,
    file_statuses: DataFrame,
    path: str,
    timestamp_pattern: str | None,
) -> LookupTable:
    """Return scores for the valid files, scoring and caching one upload per new content hash."""
    score_cache = AppendTable(uploads.sparkSession, path)
    valid_files = file_statuses.filter("file_status = 'ok'").select(
        "content_hash", "upload_id", "header"
    )
    files_to_score = deduplicate_keep_first(
        valid_files, ["content_hash"], ["upload_id"]
    )
    if (cached_scores := score_cache.read()) is not None:
        files_to_score = materialize(
            files_to_score.join(
                _get_scored_hashes(cached_scores), "content_hash", "anti"
            )
        )
    if cached_scores is None or not files_to_score.isEmpty():
        raw_fields = extract_raw_fields(uploads, files_to_score, "content_hash")
        records = materialize(
            parse_fields(raw_fields, ["content_hash"], timestamp_pattern)
        )
        by_content = Grouping(records, ["content_hash"], "record_no")
        score_cache.write(
            score_cache.next_batch_id(), score_records(records, by_content)
        )
    scores = score_cache.read()
    if cached_scores is not None:
        hashes = LookupTable.store(valid_files.select("content_hash").distinct())
        scores = Grouping(scores, ["content_hash"], "record_no").join(
            scores, hashes, "semi"
        )
    return LookupTable.store(scores)


def _get_scored_hashes(scores: DataFrame) -> DataFrame:
    return scores.filter("score_rank = 1").select("content_hash", "n_scored")
