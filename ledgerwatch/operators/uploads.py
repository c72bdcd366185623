"""Validate and parse uploaded CSV files, stored one per row in the ``csv_text`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions import csv_text, parsing
from ledgerwatch.functions.validity import IS_VALID
from ledgerwatch.operators.audit import cleaning_counts
from ledgerwatch.operators.cleaning import (
    deduplicate_keep_first,
    medians_by_scope,
    parse_fields,
    with_clean_values,
)
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.schema import CORE_COLUMNS, IMPUTED_COLUMNS, TRANSACTION_COLUMNS
from ledgerwatch.settings import get_shuffle_partitions
from ledgerwatch.workspace import LookupTable, run_concurrently, materialize

RECORD_COLUMNS = (*TRANSACTION_COLUMNS, "ip_address", "memo")
VALIDATION_COLUMNS = ("status", "missing_names", "n_columns", "n_records")

_RECORDS_PER_CHUNK = 1000
_TEXT_WITHOUT_BOM = csv_text.strip_byte_order_mark("csv_text")
_IS_READABLE = "status NOT IN ('empty', 'malformed')"


def with_content_hash(
    uploads: DataFrame, timestamp_pattern: str | None = None
) -> DataFrame:
    """Add ``content_hash``, a hash of the CSV text and timestamp pattern; null for null text."""
    digest = F.sha2("csv_text", 256)
    if timestamp_pattern:
        digest = F.sha2(F.concat(digest, F.lit(timestamp_pattern)), 256)
    return uploads.withColumn("content_hash", digest.substr(1, 32))


def inspect_files(uploads: DataFrame) -> DataFrame:
    """Add each file's ``header``, validation ``status`` and missing required columns.

    The status is the first match among empty, malformed, duplicate_header, missing_columns and
    ok. ``missing_names`` is null for empty and malformed files.
    """
    missing_columns = f"array_except(array{tuple(sorted(TRANSACTION_COLUMNS))}, header)"
    status = f"""
        CASE WHEN NOT {csv_text.has_records(_TEXT_WITHOUT_BOM)} THEN 'empty'
             WHEN NOT {csv_text.is_well_formed(_TEXT_WITHOUT_BOM, "size(header)")} THEN 'malformed'
             WHEN size(array_distinct(header)) < size(header) THEN 'duplicate_header'
             WHEN size({missing_columns}) > 0 THEN 'missing_columns'
             ELSE 'ok'
        END"""
    return (
        uploads.selectExpr(
            "*",
            f"{csv_text.parse_column_names(csv_text.first_record(_TEXT_WITHOUT_BOM))} AS header",
        )
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "*",
            f"if({_IS_READABLE}, array_join({missing_columns}, ','), NULL) AS missing_names",
        )
    )


def validate_files(uploads: DataFrame) -> DataFrame:
    """Like :func:`inspect_files`, but replace the header with column and record counts.

    The counts are null for unreadable files.
    """
    return inspect_files(uploads).selectExpr(
        "* EXCEPT (header)",
        f"if({_IS_READABLE}, size(header), NULL) AS n_columns",
        f"if({_IS_READABLE}, size({csv_text.records(_TEXT_WITHOUT_BOM)}) - 1L, NULL) AS n_records",
    )


def get_rejected_files(uploads: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the invalid uploads in full, with their rejection ``reason`` and missing columns."""
    invalid_files = file_statuses.filter("status != 'ok'")
    reasons = invalid_files.selectExpr("upload_id", "status AS reason", "missing_names")
    return uploads.join(reasons, "upload_id")


def parse_file_records(uploads: DataFrame) -> DataFrame:
    """Parse valid files into typed records, with ``record_no`` starting at 1 in each file."""
    records = _split_into_records(inspect_files(uploads), "upload_id", RECORD_COLUMNS)
    return parse_fields(records.select("upload_id", "record_no", *RECORD_COLUMNS))


def extract_raw_fields(
    uploads: DataFrame, valid_files: DataFrame, key: str = "upload_id"
) -> DataFrame:
    """Extract records from already inspected files as strings, including any extra columns.

    Extra columns vary by file, so they are returned as the arrays ``extra_names`` and
    ``extra_values``.

    Args:
        valid_files: the ``upload_id``, ``header`` and key of the files to read. If it is small
            enough to broadcast, whole files are never shuffled.
    """
    selected_uploads = Grouping(valid_files, ["upload_id"], key).join(
        uploads, LookupTable.store(valid_files), "inner"
    )
    is_extra = f"header[place] NOT IN {TRANSACTION_COLUMNS}"
    files = selected_uploads.selectExpr(
        "*",
        "'ok' AS status",
        f"array_except(header, array{TRANSACTION_COLUMNS}) AS extra_names",
        f"filter(sequence(0, size(header) - 1), place -> {is_extra}) AS _extras",
    )
    unquoted_extras = (
        f"transform(_extras, place -> {csv_text.unquote_field('get(_fields, place)')})"
    )
    extra_values = f"transform({unquoted_extras}, text -> {parsing.null_if_missing('text')}) AS extra_values"
    records = _split_into_records(
        files, key, TRANSACTION_COLUMNS, carry=["extra_names", "_extras"]
    )
    return records.selectExpr(
        key, "record_no", *TRANSACTION_COLUMNS, "extra_names", extra_values
    )


def parse_with_file_date_format(
    raw_fields: DataFrame, key: str, timestamp_pattern: str | None = None
) -> DataFrame:
    """Parse records using each file's date format (``date_form``); other formats become null.

    Unless a pattern is given, the format is inferred from the file's first valid date in a
    supported format.
    """
    if timestamp_pattern:
        format_index = {
            date_format: index for index, date_format in enumerate(parsing.DATE_FORMATS)
        }.get(timestamp_pattern)
        return parse_fields(raw_fields, [key], timestamp_pattern).withColumn(
            "date_form", F.lit(format_index).cast("int")
        )
    normalised = raw_fields.selectExpr(
        "*", f"{parsing.normalise_date_format('transactiondate')} AS _date"
    )
    date_columns = {
        "transactiondate": F.col("_date.text"),
        "_form": F.col("_date.form"),
    }
    records = materialize(
        parse_fields(normalised.withColumns(date_columns).drop("_date"), [key])
    )
    dated_records = records.filter("transactiondate IS NOT NULL")
    date_formats = LookupTable.store(
        dated_records.groupBy(key).agg(F.expr("min_by(_form, record_no) AS date_form"))
    )
    validated_date = F.expr("if(_form = date_form, transactiondate, NULL)")
    joined = Grouping(records, [key], "record_no").join(records, date_formats)
    return joined.withColumn("transactiondate", validated_date).drop("_form")


def clean_records(records: DataFrame, by_file: Grouping) -> DataFrame:
    """Clean each file's materialized records independently, imputing with per-file medians.

    Unless a file is a hot key, the result is partitioned by file, so downstream per-file
    operations need no shuffle.
    """
    valid_records = records.filter(IS_VALID)
    medians = LookupTable.store(medians_by_scope(valid_records, by_file))
    if not by_file.hot:
        valid_records = valid_records.repartition(
            get_shuffle_partitions(records.sparkSession), *by_file.keys
        )
    deduplicated = deduplicate_keep_first(
        valid_records, [*by_file.keys, "transactionid"], ["record_no"]
    )
    return with_clean_values(by_file.join(deduplicated, medians)).selectExpr(
        *records.columns
    )


def build_upload_cleaning_report(uploads: DataFrame) -> DataFrame:
    """Report rows dropped, duplicates removed, values imputed and medians used per valid file."""
    required_columns = ("upload_id", "record_no", *CORE_COLUMNS, *IMPUTED_COLUMNS)
    records, file_statuses = run_concurrently(
        uploads.sparkSession,
        lambda: materialize(parse_file_records(uploads).selectExpr(*required_columns)),
        lambda: materialize(validate_files(uploads).select("upload_id", "status")),
    )
    by_file = Grouping(records, ["upload_id"], "record_no")
    counts = cleaning_counts(records, by_file.keys)
    suffixes = IMPUTED_COLUMNS.values()
    n_filled = " + ".join(
        f"if(median_{suffix} IS NULL, 0, gaps_{suffix})" for suffix in suffixes
    )
    return (
        file_statuses.filter("status = 'ok'")
        .join(counts, "upload_id", "left")
        .fillna(0, counts.columns[1:])
        .join(medians_by_scope(records.filter(IS_VALID), by_file), "upload_id", "left")
        .selectExpr(
            "upload_id",
            "raw_rows",
            "dropped_core",
            "duplicates_removed",
            "clean_rows",
            f"{n_filled} AS n_filled",
            *(f"median_{suffix}" for suffix in suffixes),
        )
    )


def _split_into_records(
    files: DataFrame, key: str, columns: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Explode valid files into one row per record, with ``_fields`` and ``columns`` as strings.

    Records are repartitioned before their fields are parsed, so only the initial split of a very
    large file runs in a single task.
    """
    column_indices = ", ".join(
        f"int(array_position(header, '{name}')) - 1" for name in columns
    )
    records_expr = f"if(status = 'ok', {csv_text.records(_TEXT_WITHOUT_BOM)}, NULL)"
    chunk_id = F.expr(f"record_no DIV {_RECORDS_PER_CHUNK}")
    return (
        files.selectExpr("*", f"array({column_indices}) AS _places")
        .selectExpr(
            key,
            *carry,
            "_places",
            f"posexplode({records_expr}) AS (record_no, _record)",
        )
        .filter("record_no > 0")
        .repartition(get_shuffle_partitions(files.sparkSession), key, chunk_id)
        .selectExpr("*", f"{csv_text.split_fields('_record')} AS _fields")
        .selectExpr(
            key,
            *carry,
            "bigint(record_no) AS record_no",
            "_fields",
            *(
                f"get(_fields, _places[{index}]) AS {name}"
                for index, name in enumerate(columns)
            ),
        )
        .withColumns({name: F.expr(csv_text.unquote_field(name)) for name in columns})
    )
