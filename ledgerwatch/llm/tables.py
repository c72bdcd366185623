"""Expressions, joins and prefix sums shared by the operators; all run in the JVM."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.operators.running import so_far
from ledgerwatch.workspace import LookupTable, materialize

TEXT = "coalesce(make_valid_utf8(string(text)), '')"
WORD = r"r'[^\x20\x09-\x0D]+'"
# Texts are treated as identical if their 128-bit digests match.
DIGEST = f"substr(unhex(sha2({TEXT}, 256)), 1, 16)"


def wrap_in_struct(docs: DataFrame, *keys: str) -> DataFrame:
    """Select the keys, nesting all input columns in a ``row`` struct to avoid name collisions."""
    return docs.selectExpr("struct(*) AS row", *keys)


def row_order(df: DataFrame) -> str:
    """Return a SQL sort key: write order for a stored table, current row order otherwise.

    Spark scans the largest files first, so write order is recovered from the file name numbering.
    """
    pattern = r"r'/part-(\d+)-[^/]*[-.]c(\d+)\.[^/]*$'"
    captures = (
        f"regexp_extract(input_file_name(), {pattern}, {group})" for group in (1, 2)
    )
    file_key = ", ".join(f"try_cast({capture} AS bigint)" for capture in captures)
    sort_key = (
        f"array({file_key}, input_file_block_start(), monotonically_increasing_id())"
    )
    try:
        df.selectExpr(sort_key)
    except AnalysisException:
        # Input file metadata is unavailable for rows joined from multiple tables.
        return "array(monotonically_increasing_id())"
    return sort_key


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a table with one row per key, for a join whose keys may be skewed.

    The table is broadcast if its measured size allows. Otherwise both sides get a plain shuffle,
    whose skewed partitions Spark can split. It could not split them if the table were still an
    unmaterialized aggregate on the join key.
    """
    lookup = LookupTable.store(df)
    return F.broadcast(lookup.rows) if lookup.fits_broadcast else lookup.rows


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the given keys using null-safe equality."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def literal_element_at(values: Sequence[int | float], index: str) -> Column:
    """Look up a 0-based index in a small literal array of numbers, such as one per partition."""
    return F.expr(f"array({', '.join(map(number, values))})[{index}]")


def number(value: int | float) -> str:
    """Format a finite number as a SQL bigint or double literal."""
    return f"{value}L" if isinstance(value, int) else f"{float(value)!r}D"


def nth_largest(df: DataFrame, column: str, n: int) -> int | float | None:
    """Return the n-th largest value, or ``None``; only distinct values are collected."""
    counts = df.groupBy(column).count().orderBy(F.desc(column)).limit(n).collect()
    cumulative = accumulate(row["count"] for row in counts)
    return next(
        (row[0] for row, n_rows in zip(counts, cumulative, strict=True) if n_rows >= n),
        None,
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], **value_exprs: str
) -> DataFrame:
    """Add a column with the exclusive prefix sum of each named expression, in the given order.

    Range partitioning keeps partitions evenly sized even if the leading sort columns are skewed.
    Each partition is summed independently; only the partition totals are collected.
    """
    partitioned = df.repartitionByRange(*map(F.expr, order_by))
    # Range boundaries vary between evaluations, so materialize the partition assignment.
    materialized = materialize(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice")
    )
    sums = [F.expr(f"sum({expr}) AS {name}") for name, expr in value_exprs.items()]
    totals = {
        row["_slice"]: row
        for row in materialized.groupBy("_slice").agg(*sums).collect()
    }
    n_partitions = max(totals, default=0) + 1
    window = so_far(["_slice"], order_by, include_row=False)

    def build_prefix_sum(name: str) -> Column:
        subtotals = (
            totals[part][name] if part in totals else 0 for part in range(n_partitions)
        )
        partition_offset = literal_element_at(
            list(accumulate(subtotals, initial=0)), "_slice"
        )
        return (
            F.expr(f"coalesce(sum({value_exprs[name]}) {window}, 0)") + partition_offset
        )

    repartitioned = materialized.repartitionById(n_partitions, "_slice")
    return repartitioned.withColumns(
        {name: build_prefix_sum(name) for name in value_exprs}
    ).drop("_slice")
