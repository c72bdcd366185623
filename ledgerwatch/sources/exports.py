"""Reader for the bank's raw export: string columns stored as CSV files or a Parquet table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import csv_text
from ledgerwatch.operators.cleaning import parse_fields
from ledgerwatch.schema import (
    TRANSACTION_COLUMNS,
    SchemaError,
    normalise_column_names,
    quoted,
    require_columns,
    require_column_names,
)
from ledgerwatch.sources import files
from ledgerwatch.sources.csv_files import DIALECT
from ledgerwatch.sources.csv_records import read_records


@dataclass(frozen=True)
class Export:
    """The location and format of a raw export.

    Attributes:
        path: a Parquet table with each record's position in ``row_no``, a CSV file, or a directory
            of CSV files with matching headers. CSV records are numbered by file name and position,
            and an existing ``row_no`` column in a CSV is renamed to ``exported_row_no``.
        timestamp_pattern: a Spark datetime pattern, if timestamps are not ``yyyy-MM-dd HH:mm:ss``.
    """

    path: str
    timestamp_pattern: str | None = None

    def check(self, spark: SparkSession) -> None:
        """Validate that all required columns are present, reading only the header or schema."""
        open_export = self._header if self._is_csv(spark) else self._table
        open_export(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the records as string columns with normalised names, plus ``row_no``.

        Missing trailing CSV fields become null. Malformed quoting, extra fields or a mismatched
        header raise an error with the location, so data is never silently truncated or repaired.
        """
        if not self._is_csv(spark):
            return self._table(spark)
        header = self._header(spark)
        records_df = read_records(spark, str(self.path))
        _require_well_formed_records(records_df, header)
        names = normalise_column_names(
            "exported_row_no" if name == "row_no" else name for name in header
        )
        field_exprs = (
            csv_text.unquote_field(f"get(fields, {i})") for i in range(len(names))
        )
        return (
            records_df.filter("record_no > 0")
            .selectExpr("row_no", f"{csv_text.split_fields('record')} AS fields")
            .selectExpr("row_no", *field_exprs)
            .toDF("row_no", *names)
            .withColumns(
                {name: F.expr(f"nullif({quoted(name)}, '')") for name in names}
            )
        )

    def read_parsed(self, spark: SparkSession) -> DataFrame:
        """Read the records as typed columns, with nulls for missing or unparseable values."""
        return parse_fields(self.read(spark), timestamp_pattern=self.timestamp_pattern)

    def _is_csv(self, spark: SparkSession) -> bool:
        if not files.exists(spark, self.path):
            raise FileNotFoundError(f"no export at {self.path}")
        return files.contains_csv(spark, self.path)

    def _table(self, spark: SparkSession) -> DataFrame:
        df = spark.read.parquet(str(self.path))
        df = df.toDF(*normalise_column_names(df.columns))
        string_casts = {name: F.expr(f"string({name})") for name in TRANSACTION_COLUMNS}
        return require_columns(df, ["row_no", *TRANSACTION_COLUMNS]).withColumns(
            string_casts
        )

    def _header(self, spark: SparkSession) -> list[str]:
        header_row = (
            spark.read.options(**DIALECT, multiLine=True).csv(str(self.path)).first()
        )
        names = normalise_column_names(name or "" for name in header_row or ())
        require_column_names(names, TRANSACTION_COLUMNS)
        return names


def _require_well_formed_records(records_df: DataFrame, header: list[str]) -> None:
    header_matches = F.expr(csv_text.parse_column_names("record")) == F.lit(header)
    is_well_formed = F.expr(csv_text.is_one_record("record", len(header)))
    invalid_df = records_df.filter(
        ~F.when(F.expr("record_no = 0"), header_matches).otherwise(is_well_formed)
    )
    n_invalid, first_invalid = invalid_df.selectExpr(
        "count(*)", "min(struct(file, record_no))"
    ).first()
    if n_invalid and first_invalid.record_no == 0:
        raise SchemaError(
            f"the header of {first_invalid.file} is not {', '.join(header)}"
        )
    if n_invalid:
        raise SchemaError(
            f"record {first_invalid.record_no} of {first_invalid.file} has broken quoting or more than "
            f"{len(header)} fields ({n_invalid} such records in all)"
        )
