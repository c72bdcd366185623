"""Split a stored input table into batches to backfill an incremental or streaming job."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.schema import require_columns
from ledgerwatch.settings import get_shuffle_partitions
from ledgerwatch.sources import files
from ledgerwatch.sources.tables import read_input, write_table

# Each batch gets one file per shuffle partition, adjusted to keep file sizes within these bounds.
_SMALLEST_FILE, _LARGEST_FILE = 2**20, 128 * 2**20


def split_into_batches(
    spark: SparkSession,
    path: str,
    order_by: Sequence[str],
    n_batches: int,
    output_dir: str,
) -> list[str]:
    """Split a table into batches of similar size, skipping the write if it already completed.

    Returns the names of the batches currently in ``output_dir``, earliest first.
    """
    if not files.is_complete(spark, output_dir):
        df = require_columns(read_input(spark, path), order_by)
        batch_bytes = files.size_in_bytes(spark, path) / n_batches
        target_files = min(get_shuffle_partitions(spark), batch_bytes / _SMALLEST_FILE)
        files_per_batch = math.ceil(max(target_files, batch_bytes / _LARGEST_FILE))
        write_table(
            _with_batch_assignment(df, order_by, n_batches, files_per_batch),
            output_dir,
            ["cut"],
        )
        if not files.list_entry_names(spark, output_dir):
            write_table(df, f"{output_dir}/cut=0")
    return files.list_entry_names(spark, output_dir)


def _with_batch_assignment(
    df: DataFrame, order_by: Sequence[str], n_batches: int, n_files: int
) -> DataFrame:
    """Range-partition the rows and add their batch number as the ``cut`` column.

    The source partition ID breaks ties, so duplicates of one delivery are also spread out.
    """
    return (
        df.selectExpr("*", "spark_partition_id() AS _split")
        .repartitionByRange(n_batches * n_files, *order_by, "_split")
        .drop("_split")
        .selectExpr("*", f"lpad(spark_partition_id() DIV {n_files}, 9, '0') AS cut")
    )
