"""Skew-tolerant running sums, row numbers and moments within ordered groups.

A window function processes each group in a single task. To handle skew, hot groups are first
range-partitioned into consecutive slices, which works even when all rows share one timestamp.
The window runs within each slice, and the totals of the other slices are merged in afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.functions.moments import (
    build_moments,
    merge_moments,
    aggregate_moments,
)
from ledgerwatch.functions.numbers import scale_down
from ledgerwatch.operators.grouping import Grouping
from ledgerwatch.workspace import materialize


def so_far(
    partition_by: Sequence[str], order_by: Sequence[str], include_row: bool = True
) -> str:
    """Build an ``OVER`` clause with an expanding frame, which Spark evaluates incrementally."""
    frame_end = "CURRENT ROW" if include_row else "1 PRECEDING"
    return f"""OVER (PARTITION BY {", ".join(partition_by)} ORDER BY {", ".join(order_by)}
                     ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"""


class Slices:
    """Ordered groups, with each hot group split into consecutive slices that fit in one task.

    Range boundaries are non-deterministic, so the slices are materialised before use.

    Args:
        order_by: columns that uniquely order the rows within a group.
        eligible: a SQL predicate; groups that do not satisfy it are not sliced.

    Attributes:
        rows: all input rows, with a ``_slice`` column if any group is hot.
        partition: the partition columns for windows over these rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        grouping: Grouping,
        order_by: Sequence[str],
        eligible: str = "true",
    ) -> None:
        self.rows, self.partition = rows, grouping.keys
        self._keys = grouping.keys
        self._hot_rows: DataFrame | None = None
        if grouping.hot:
            regular_df, hot_df = grouping.split(rows, eligible)
            n_slices = grouping.tasks_for(sum(grouping.hot.values()))
            sliced_df = hot_df.repartitionByRange(n_slices, *grouping.keys, *order_by)
            self._hot_rows = materialize(
                sliced_df.selectExpr("*", "spark_partition_id() AS _slice")
            )
            self.rows = regular_df.selectExpr("*", "-1 AS _slice").unionByName(
                self._hot_rows
            )
            self.partition = [*grouping.keys, "_slice"]

    def carry_sums(
        self, rows: DataFrame, earlier: Mapping[str, str], later: Mapping[str, str]
    ) -> DataFrame:
        """Add the totals of the group's other slices to per-slice partial sums.

        Args:
            earlier: maps a column of ``rows`` to the expression to sum over preceding slices.
            later: the same mapping for following slices.
        """
        if self._hot_rows is None:
            return rows
        terms: dict[str, list[str]] = {name: [] for name in (*earlier, *later)}
        for exprs, direction in ((earlier, "ASC"), (later, "DESC")):
            window = so_far(self._keys, [f"_slice {direction}"], include_row=False)
            for name, expr in exprs.items():
                terms[name].append(f"coalesce(sum(sum({expr})) {window}, 0)")
        fields = ", ".join(
            f"{' + '.join(parts)} AS {name}" for name, parts in terms.items()
        )
        totals = self._hot_rows.groupBy(self.partition).agg(
            F.expr(f"struct({fields}) AS _carried")
        )
        merged_cols = {
            name: F.expr(f"{name} + coalesce(_carried.{name}, 0)") for name in terms
        }
        return self._carry(rows, totals, merged_cols)

    def carry_moments(self, rows: DataFrame, moments_col: str) -> DataFrame:
        """Merge the moments of the amounts in preceding slices into ``moments_col``."""
        if self._hot_rows is None:
            return rows
        # Centre the slice means on the first one to avoid losing precision on large amounts.
        totals = (
            self._hot_rows.groupBy(*self.partition)
            .agg(aggregate_moments().alias("own"))
            .selectExpr(
                "*", f"first(own.mean) {so_far(self._keys, ['_slice'])} AS anchor"
            )
            .selectExpr("*", "own.mean - anchor AS gap")
        )
        window = so_far(self._keys, ["_slice"], include_row=False)
        n = f"sum(own.n) {window}"
        mean_offset = f"sum(own.n * gap) {window} / {n}"
        sum_squares = f"sum(own.m2 + own.n * pow({scale_down('gap')}, 2)) {window}"
        variance = f"{sum_squares} / {n} - pow({scale_down(mean_offset)}, 2)"
        low = f"min(own.low) {window}"
        high = f"max(own.high) {window}"
        prior_moments = build_moments(
            f"coalesce({n}, 0)", f"anchor + {mean_offset}", variance, low, high
        )
        totals = totals.select(*self.partition, prior_moments.alias("_carried"))
        return self._carry(
            rows, totals, {moments_col: merge_moments("_carried", moments_col)}
        )

    def _carry(
        self, rows: DataFrame, totals: DataFrame, merged_cols: dict[str, Column]
    ) -> DataFrame:
        """Broadcast and merge ``totals``: at most one row per hot group plus one per partition."""
        joined_df = rows.join(F.broadcast(totals), self.partition, "left")
        return joined_df.withColumns(merged_cols).drop("_carried")


def with_position(
    rows: DataFrame,
    grouping: Grouping,
    order_by: Sequence[str],
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group.

    Args:
        order_by: columns that uniquely order the rows within a group.
        size: name of an optional output column for the group's row count.
    """
    slices = Slices(rows, grouping, order_by)
    window_spec = (
        f"PARTITION BY {', '.join(slices.partition)} ORDER BY {', '.join(order_by)}"
    )
    count_exprs = [f"bigint(row_number() OVER ({window_spec})) AS {output_col}"]
    if size:
        unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        count_exprs.append(f"count(*) OVER ({window_spec} {unbounded_frame}) AS {size}")
    size_exprs = {size: "1"} if size else {}
    numbered_df = slices.rows.selectExpr("*", *count_exprs)
    return slices.carry_sums(
        numbered_df, {output_col: "1", **size_exprs}, size_exprs
    ).drop("_slice")


def with_running_moments(
    rows: DataFrame,
    grouping: Grouping,
    order_by: Sequence[str],
    output_col: str,
    include_row: bool,
) -> DataFrame:
    """Add the running moments of each group's amounts, optionally including the current row."""
    slices = Slices(rows, grouping, order_by)
    slice_moments = aggregate_moments(
        over=so_far(slices.partition, order_by, include_row)
    )
    return slices.carry_moments(
        slices.rows.withColumn(output_col, slice_moments), output_col
    ).drop("_slice")


def with_global_rank(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number via a distributed sort, collecting only partition stats."""
    position_exprs = (
        "spark_partition_id() AS _part",
        "monotonically_increasing_id() AS _serial",
    )
    sorted_df = materialize(rows.orderBy(*order_by).selectExpr("*", *position_exprs))
    partitions = sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partitions[-1][0] + 1 if partitions else 1)
    first_ranks = accumulate((size for _, _, size in partitions), initial=1)
    for (partition_id, first_row_id, _), first_rank in zip(
        partitions, first_ranks, strict=False
    ):
        offsets[partition_id] = first_rank - first_row_id
    offset = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    return sorted_df.selectExpr("*", f"_serial + {offset} AS {output_col}").drop(
        "_part", "_serial"
    )
