"""CSV I/O for data exchange with other tools and for dashboard downloads."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.functions.numbers import finite_or_null
from ledgerwatch.functions.parsing import parse_text
from ledgerwatch.schema import quoted
from ledgerwatch.settings import get_shuffle_partitions
from ledgerwatch.sources import files
from ledgerwatch.sources.tables import SUCCESS_MARKER_OPTIONS
from ledgerwatch.workspace import materialize, scratch_scope

# RFC 4180 quoting. By default Spark escapes with backslashes and trims whitespace on write.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_WRITE_OPTIONS = {
    **DIALECT,
    **SUCCESS_MARKER_OPTIONS,
    "lineSep": "\n",
    "emptyValue": "",
}
_READ_OPTIONS = {
    **DIALECT,
    "lineSep": "\n",
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_DOWNLOAD_NAME = "part-00000.csv"


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files with a header, preserving row order and overwriting previous output."""
    files.require_replaceable(rows.sparkSession, path)
    writer = rows.withColumns(_format_csv_columns(rows)).write.options(**_WRITE_OPTIONS)
    writer.csv(str(path), mode="overwrite", header=True)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on any schema mismatch."""
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"no finished CSV files at {path}")
    df = spark.read.schema(schema).options(**_READ_OPTIONS).csv(str(path), header=True)
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: parse_text(name) for name in string_columns})


def write_downloads(
    rows: DataFrame, request_ids_df: DataFrame, columns: Sequence[str], path: str
) -> None:
    """Write one CSV file per request, in ``rank_no`` order, preserving other requests' files.

    The header is written as a row with rank 0, so a request with no rows still gets a file, which
    overwrites any output from a previous run.

    Spark's writer takes milliseconds to open each file, and the driver commits directories
    sequentially. To avoid this overhead on a mounted file system, tasks write the files directly.
    """
    header_exprs = (f"'{name}' AS {name}" for name in columns)
    cast_exprs = (f"string({name}) AS {name}" for name in columns)
    headers_df = request_ids_df.selectExpr("request_id", "0L AS rank_no", *header_exprs)
    lines_df = (
        rows.withColumns(_format_csv_columns(rows))
        .selectExpr("request_id", "rank_no", *cast_exprs)
        .unionByName(headers_df)
    )
    spark = rows.sparkSession
    if (local_dir := files.mounted_path(spark, path)) is None:
        _overwrite_partitions(lines_df, path)
        return
    with scratch_scope(spark):
        skipped_df = _replace_files_atomically(lines_df, columns, local_dir)
        if not skipped_df.isEmpty():
            _overwrite_partitions(
                lines_df.join(skipped_df, F.expr("request_id <=> _skipped"), "semi"),
                path,
            )


def _sort_for_write(lines_df: DataFrame) -> DataFrame:
    repartitioned_df = lines_df.repartition(
        get_shuffle_partitions(lines_df.sparkSession), "request_id"
    )
    return repartitioned_df.sortWithinPartitions("request_id", "rank_no").drop(
        "rank_no"
    )


def _overwrite_partitions(lines_df: DataFrame, path: str) -> None:
    writer = _sort_for_write(lines_df).write.options(
        **_WRITE_OPTIONS, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy("request_id").csv(str(path), mode="overwrite")


def _replace_files_atomically(
    lines_df: DataFrame, columns: Sequence[str], output_dir: str
) -> DataFrame:
    """Write each download to a hidden temp file and rename it, so partial files are never visible.

    Returns, as ``_skipped``, the requests that must fall back to Spark's writer: those whose
    directory contains other files, and those with non-integer IDs that may need path escaping.
    """

    def try_write_file(request_id: object, lines: Iterator[bytes]) -> bool:
        if type(request_id) is not int:
            return False
        request_dir = Path(output_dir, f"request_id={request_id}")
        request_dir.mkdir(parents=True, exist_ok=True)
        if any(entry.name != _DOWNLOAD_NAME for entry in request_dir.glob("[!.]*")):
            return False
        temp_path = request_dir / f".{uuid.uuid4().hex}.draft"
        with temp_path.open("xb") as file:
            file.writelines(filter(None, lines))
        temp_path.replace(request_dir / _DOWNLOAD_NAME)
        return True

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for request_id, request_rows in groupby(rows, itemgetter(0)):
            if not try_write_file(request_id, map(itemgetter(1), request_rows)):
                yield pa.record_batch([[request_id]], schema=arrow_schema)

    line_col = F.concat(F.to_csv(F.struct(*columns), _WRITE_OPTIONS), F.lit("\n")).cast(
        "binary"
    )
    schema = lines_df.selectExpr("request_id AS _skipped").schema
    arrow_schema = to_arrow_schema(schema)
    encoded_df = _sort_for_write(lines_df).select("request_id", line_col.alias("line"))
    return materialize(encoded_df.mapInArrow(write_partition, schema))


def _format_csv_columns(rows: DataFrame) -> dict[str, Column]:
    """Return expressions that pad fractional seconds to six digits and null non-finite doubles."""
    columns = {}
    for name, dtype in rows.dtypes:
        if dtype == "timestamp_ntz":
            cast_expr = f"string({quoted(name)})"
            columns[name] = F.expr(
                f"if(contains({cast_expr}, '.'), rpad({cast_expr}, 26, '0'), {cast_expr})"
            )
        elif dtype == "double":
            columns[name] = F.expr(finite_or_null(quoted(name)))
    return columns
