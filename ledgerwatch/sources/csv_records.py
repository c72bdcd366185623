"""Parallel record reader for CSV files of any size, including files with multiline fields.

Spark's CSV reader processes a multiline file in a single task and silently truncates or drops
malformed records. This module reads files as lines in input splits instead. A first pass finds the
splits that start inside a quoted field, so each split can assemble its lines into records. Only one
row per split is collected to the driver, no more than Spark already holds to plan the scan.
"""

from __future__ import annotations

from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.functions import csv_text
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.operators.running import so_far
from ledgerwatch.schema import SchemaError
from ledgerwatch.workspace import LookupTable, materialize

_SPLIT_KEYS = ["file", "split_start"]
_SPLIT_FIELDS = {"file": pa.string(), "split_start": pa.int64()}
_IS_NON_EMPTY = r"line NOT IN ('', '\r')"
# Whether a line ends inside quotes when it starts outside or inside. Most lines preserve the state.
_OPENS, _STAYS_OPEN = (
    csv_text.ends_inside_quotes("line", inside) for inside in (False, True)
)
_QUOTE_TRANSITIONS = f"struct(int({_OPENS}) AS outside, int({_STAYS_OPEN}) AS inside)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``record`` with its ``file``, per-file ``record_no`` and global ``row_no``.

    A file's header is record 0. Data records are numbered from 1 by file name and position, and
    empty lines are skipped. Raises ``SchemaError`` if a file ends inside a quoted field.
    """
    separator = _detect_line_separator(spark, path)
    lines_df = spark.read.text(path, lineSep=separator).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
    )
    is_multiline = not lines_df.filter(_OPENS).isEmpty()
    if is_multiline:
        # Splits depend on the executor count, so materialize to give both passes the same splits.
        lines_df = materialize(
            lines_df.selectExpr("*", f"{_QUOTE_TRANSITIONS} AS turn")
        )
        fragments_df = _number_record_fragments(
            _join_splits(lines_df, _compute_initial_quote_states(lines_df))
        )
    else:
        fragments_df = lines_df.filter(_IS_NON_EMPTY).selectExpr(
            "*",
            "monotonically_increasing_id() AS serial",
            "true AS starts",
            "true AS whole",
        )
    fragments_df = materialize(fragments_df)
    numbered_df = _join_splits(
        fragments_df, _compute_split_offsets(fragments_df)
    ).selectExpr("*", "serial + in_file AS record_no", "serial + in_all AS row_no")
    record_keys = "file", "record_no", "row_no"
    records_df = numbered_df.filter("whole").select(*record_keys, "line")
    if is_multiline:
        sorted_lines = F.expr(
            "sort_array(collect_list(struct(split_start, line_no, line))).line"
        )
        grouped_fragments = numbered_df.filter("NOT whole").groupBy(*record_keys)
        records_df = records_df.union(
            grouped_fragments.agg(F.array_join(sorted_lines, separator))
        )
    return records_df.selectExpr(*record_keys, r"rtrim('\r', line) AS record")


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return CR if bare carriage returns separate records before the first LF, otherwise LF."""
    record_counts_df = spark.read.text(path, lineSep="\n").selectExpr(
        f"size({csv_text.records('value')})"
    )
    return "\r" if (record_counts_df.first() or [0])[0] > 1 else "\n"


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add ``flips`` and ``settled``; a line ends inside quotes if their sum is odd.

    Each line toggles the quote state, preserves it, or resets it to a fixed value. Before the first
    reset in a split, ``settled`` is null and the split's initial state is used instead.
    """
    window_sql = so_far(_SPLIT_KEYS, ["line_no"])
    reset_expr = "if(turn.outside = turn.inside, turn.outside + flips, NULL)"
    toggle_counts_df = lines_df.selectExpr(
        "*", f"count_if(turn.outside > turn.inside) {window_sql} AS flips"
    )
    return toggle_counts_df.selectExpr(
        "*", f"last({reset_expr}, true) {window_sql} AS settled"
    )


def _compute_initial_quote_states(lines_df: DataFrame) -> pa.Table:
    """Return each split's initial quote state: 1 if it starts inside quotes, otherwise 0."""
    # Collapse all state-preserving lines into one row per split before the shuffle.
    collapsed_line_no = "if(turn.outside < turn.inside, -1, line_no) AS line_no"
    transitions_df = _with_quote_state(
        lines_df.selectExpr(*_SPLIT_KEYS, collapsed_line_no, "turn").distinct()
    )
    end_states_df = transitions_df.groupBy(*_SPLIT_KEYS).agg(
        F.expr("max_by(struct(flips, settled), line_no)")
    )
    initial_states = []
    for file, file_splits in groupby(
        sorted(end_states_df.collect()), attrgetter("file")
    ):
        state = 0
        for _, split_start, (n_toggles, reset_state) in file_splits:
            initial_states.append(
                {"file": file, "split_start": split_start, "entry": state}
            )
            state = ((state if reset_state is None else reset_state) + n_toggles) % 2
        if state:
            raise SchemaError(
                f"{file} ends inside a quoted field; a quote was left open"
            )
    return pa.Table.from_pylist(initial_states)


def _number_record_fragments(lines_df: DataFrame) -> DataFrame:
    """Number the records within each split; lines continuing an earlier split's record get 0."""
    window_sql = f"OVER (PARTITION BY {', '.join(_SPLIT_KEYS)} ORDER BY line_no)"
    return (
        _with_quote_state(lines_df)
        .selectExpr("*", "(coalesce(settled, entry) + flips) % 2 AS after")
        .selectExpr("*", f"coalesce(lag(after) {window_sql}, entry) = 0 AS starts")
        .filter(f"NOT starts OR {_IS_NON_EMPTY}")
        .selectExpr(
            *_SPLIT_KEYS,
            "line_no",
            "line",
            f"count_if(starts) {so_far(_SPLIT_KEYS, ['line_no'])} AS serial",
            "starts",
            "starts AND after = 0 AS whole",
        )
    )


def _compute_split_offsets(fragments_df: DataFrame) -> pa.Table:
    """Compute offsets mapping each split's consecutive serials to per-file and global numbers."""
    split_stats = (
        fragments_df.groupBy(*_SPLIT_KEYS)
        .agg(F.expr("count_if(starts)"), F.max("serial"))
        .collect()
    )
    split_offsets, file_offset = [], 0
    for file, file_splits in groupby(sorted(split_stats), attrgetter("file")):
        last_record_no = -1
        for _, split_start, n_records, last_serial in file_splits:
            last_record_no += n_records
            offsets = {
                "in_file": last_record_no - last_serial,
                "in_all": file_offset + last_record_no - last_serial,
            }
            split_offsets.append({"file": file, "split_start": split_start, **offsets})
        file_offset += last_record_no
    fields = {**_SPLIT_FIELDS, "in_file": pa.int64(), "in_all": pa.int64()}
    return pa.Table.from_pylist(split_offsets, pa.schema(fields))


def _join_splits(lines_df: DataFrame, split_metadata: pa.Table) -> DataFrame:
    lookup = LookupTable(
        lines_df.sparkSession.createDataFrame(split_metadata), split_metadata.nbytes
    )
    return Grouping(lines_df, _SPLIT_KEYS, "line_no").join(lines_df, lookup, "inner")
