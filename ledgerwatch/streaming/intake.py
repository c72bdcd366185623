"""Validate and clean uploaded files as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions.moments import exceeds_threshold
from ledgerwatch.operators import uploads
from ledgerwatch.operators.baselines import with_zscores
from ledgerwatch.operators.cleaning import deduplicate_keep_first
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.schema import UPLOAD_ORDER, UPLOAD_SCHEMA
from ledgerwatch.settings import DEFAULTS, Settings
from ledgerwatch.streaming.job import StreamJob
from ledgerwatch.workspace import LookupTable, run_concurrently, materialize

_COUNT_COLUMNS = ("clean_rows", "n_accounts", "n_zscore_flagged")
_IDENTITY_COLUMNS = ("content_hash", *UPLOAD_ORDER)


class UploadIngestion(StreamJob):
    """Append cleaned records from valid files, quarantine invalid files and detect duplicates."""

    input_schema = UPLOAD_SCHEMA
    arrival_order = UPLOAD_ORDER

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        super().__init__(spark, folder)
        self._threshold = settings.zscore_threshold
        self.uploads = self.append_table("uploads")
        self.records = self.append_table("records")
        self.quarantine = self.append_table("quarantine")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        status_df, counts_df = run_concurrently(
            self.spark,
            lambda: self._sort_files(batch_df, batch_id),
            lambda: self._clean(batch_df, batch_id),
        )
        summary_df = status_df.join(counts_df, "upload_id", "left").selectExpr(
            "upload_id",
            "status",
            "first_upload_id",
            *(
                f"if(status = 'ok', coalesce({name}, 0), NULL) AS {name}"
                for name in _COUNT_COLUMNS
            ),
            "uploaded_at",
            "content_hash",
        )
        self.uploads.write(batch_id, summary_df)

    def result(self) -> DataFrame | None:
        df = self.uploads.read()
        return None if df is None else df.drop("uploaded_at", "content_hash")

    def _sort_files(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Quarantine invalid files; return each file's status and the first upload of its content."""
        validated_df = uploads.validate_files(uploads.with_content_hash(batch_df))
        validated_df = materialize(
            validated_df.selectExpr(*_IDENTITY_COLUMNS, "status", "missing_names")
        )
        self.quarantine.write(
            batch_id, uploads.get_rejected_files(batch_df, validated_df)
        )

        candidates_df = validated_df.selectExpr(*_IDENTITY_COLUMNS)
        if (previous_df := self.uploads.read(batch_id)) is not None:
            originals_df = previous_df.filter("upload_id = first_upload_id").selectExpr(
                *_IDENTITY_COLUMNS
            )
            batch_hashes_df = validated_df.select("content_hash").distinct()
            candidates_df = candidates_df.unionByName(
                originals_df.join(batch_hashes_df, "content_hash", "semi")
            )
        first_uploads = deduplicate_keep_first(
            candidates_df, ["content_hash"], UPLOAD_ORDER
        )
        first_uploads = LookupTable.store(
            first_uploads.selectExpr("content_hash", "upload_id AS first_upload_id")
        )
        return Grouping(validated_df, ["content_hash"], "upload_id").join(
            validated_df, first_uploads
        )

    def _clean(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the cleaned records and return summary counts for each file that has any."""
        records_df = materialize(uploads.parse_file_records(batch_df))
        by_upload = Grouping(records_df, ["upload_id"], "record_no")
        cleaned_df = self.records.write(
            batch_id, uploads.clean_records(records_df, by_upload)
        )
        by_account = by_upload.refined(cleaned_df, "accountid")
        is_outlier = exceeds_threshold("amount_zscore", self._threshold)
        return (
            with_zscores(cleaned_df, by_account)
            .groupBy(*by_account.keys)
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr(f"count_if({is_outlier}) AS n_flagged"),
            )
            .groupBy("upload_id")
            .agg(
                F.expr("sum(n_rows) AS clean_rows"),
                F.expr("count(*) AS n_accounts"),
                F.expr("sum(n_flagged) AS n_zscore_flagged"),
            )
        )
