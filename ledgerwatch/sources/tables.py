"""Read and write the Parquet tables used as job inputs and outputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.functions.validity import filter_valid_transactions
from ledgerwatch.schema import ARRIVAL_ORDER, require_ledger_schema
from ledgerwatch.sources import files

# Complete output is detected by its _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Tables are mostly doubles, which Spark's default codec compresses poorly.
_WRITE_OPTIONS = {
    **SUCCESS_MARKER_OPTIONS,
    "partitionOverwriteMode": "static",
    "compression": "zstd",
}


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    files.require_replaceable(rows.sparkSession, path, partition_by)
    writer = rows.write.options(**_WRITE_OPTIONS).options(**(options or {}))
    writer.parquet(str(path), mode="overwrite", partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(path))


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read an upstream job's output, raising if it is missing or incomplete."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(
            f"no finished table at {path}; run the job that writes it first"
        )
    return spark.read.parquet(str(path))


def read_input(spark: SparkSession, path: str) -> DataFrame:
    """Read an externally produced table."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    return spark.read.parquet(str(path))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read typed transactions and validate their schema."""
    return require_ledger_schema(read_input(spark, path))


def read_posted(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger's valid transactions."""
    return filter_valid_transactions(read_ledger(spark, path))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read live feed deliveries and validate their schema."""
    return require_ledger_schema(read_input(spark, path), also=ARRIVAL_ORDER)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a Spark job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
