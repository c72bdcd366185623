"""Read files uploaded by dashboard users. Each file is a separate dataset with its own header."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.schema import require_columns
from ledgerwatch.sources import files


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """Read uploads, one row per file, from a Parquet table, a CSV file or a folder of CSV files.

    A file's ``upload_id`` is a hash of its name and content, so it is stable across reloads.
    """
    path = str(path)
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no uploads at {path}")
    if not files.contains_csv(spark, path):
        return require_columns(
            spark.read.parquet(path), ["upload_id", "file_name", "csv_text"]
        )

    binary_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", files.CSV_GLOB)
        .load(path)
    )
    text_df = binary_df.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "CAST(modificationTime AS timestamp_ntz) AS uploaded_at",
        "make_valid_utf8(string(content)) AS csv_text",
    )
    # The scan skips zero-byte files. Add them back so that their uploaders still get a response.
    file_names = [unquote(uri.rsplit("/", 1)[1]) for uri in binary_df.inputFiles()]
    file_names_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    empty_files_df = file_names_df.join(text_df, "file_name", "anti").selectExpr(
        "*", "'' AS csv_text"
    )
    return text_df.unionByName(empty_files_df, allowMissingColumns=True).selectExpr(
        "shiftrightunsigned(xxhash64(file_name, csv_text), 1) AS upload_id",
        "uploaded_at",
        "file_name",
        "csv_text",
    )
