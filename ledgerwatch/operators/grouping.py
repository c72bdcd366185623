"""Skew-aware joins and aggregations for tables with hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.schema import quoted
from ledgerwatch.settings import get_skew_threshold, get_shuffle_partitions
from ledgerwatch.sources.tables import estimate_size_bytes
from ledgerwatch.workspace import LookupTable

# Only the largest groups get skew handling. Any others above the skew threshold are processed
# unsplit like regular groups; each of them holds less than 1 / MAX_HOT_GROUPS of the table.
MAX_HOT_GROUPS = 100_000

# Expected number of sampled rows for a group at the skew threshold during hot key detection.
_PROBES_AT_LIMIT = 200
# Assumed row size. Skip hot key detection if the implied row count is within the skew threshold.
_BYTES_PER_ROW = 24
_TASKS_PER_PARTITION = 4
_ALWAYS_HOT_FACTOR = 20


class Grouping:
    """A table grouped by ``keys``, with detection of hot groups too large for one task.

    Hot groups are detected lazily and cached. They affect only partitioning, never results, so a
    grouping built on a cheap scan can be reused for any DataFrame derived from that scan.

    Args:
        rows: the table to group.
        keys: the grouping columns.
        row_id: a column that identifies rows within a group. Salts are hashed from it, so a
            retried task sends each row to the same partition.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], row_id: str) -> None:
        self.keys = list(keys)
        self.row_id = row_id
        self._rows = rows
        self._spark = rows.sparkSession

    @classmethod
    def of_accounts(cls, rows: DataFrame, row_id: str = "transactionid") -> Grouping:
        """Group transactions by account."""
        return cls(rows, ["accountid"], row_id)

    @cached_property
    def hot(self) -> dict[int, int]:
        """Estimated row count of each hot group, keyed by the 64-bit hash of its key.

        A group above the skew threshold is hot if it exceeds a quarter of an average partition or
        twenty times the threshold. Hashing keeps the mapping small regardless of key length; a
        collision only causes a regular group to be treated as hot.
        """
        skew_threshold = get_skew_threshold(self._spark)
        if estimate_size_bytes(self._rows) <= skew_threshold * _BYTES_PER_ROW:
            return {}
        fraction = min(1.0, _PROBES_AT_LIMIT / skew_threshold)
        largest = (
            self._rows.selectExpr(*self.keys)
            .sample(fraction, seed=0)
            .selectExpr(f"{self._key_hash} AS key_hash")
            .rollup("key_hash")
            .count()
            .filter(f"count > {skew_threshold * fraction}")
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_GROUPS)
        )
        sizes = {
            key_hash: int(n_sampled / fraction)
            for key_hash, n_sampled in largest.collect()
        }
        rows_per_task = sizes.pop(None, 0) / self._most_tasks
        hot_threshold = min(rows_per_task, _ALWAYS_HOT_FACTOR * skew_threshold)
        return {
            key_hash: size for key_hash, size in sizes.items() if size > hot_threshold
        }

    def refined(self, rows: DataFrame, *extra_keys: str) -> Grouping:
        """Return a grouping with extra keys, skipping detection if no parent group is hot."""
        subgroups = Grouping(rows, [*self.keys, *extra_keys], self.row_id)
        if not self.hot:
            subgroups.hot = {}
        return subgroups

    def oversized(self, tolerated: float = math.inf) -> Grouping:
        """Return a copy where only groups above ``tolerated`` or 20x the skew threshold stay hot."""
        max_size = min(tolerated, _ALWAYS_HOT_FACTOR * self._part_rows)
        groups = Grouping(self._rows, self.keys, self.row_id)
        groups.hot = {
            key_hash: size for key_hash, size in self.hot.items() if size > max_size
        }
        return groups

    def tasks_for(self, n_rows: int) -> int:
        """Return the task count for hot rows, capped at enough to fill all shuffle partitions."""
        return min(math.ceil(n_rows / self._part_rows), self._most_tasks)

    def with_parts(self, rows: DataFrame) -> DataFrame:
        """Add ``_parts``, the number of tasks for the row's group; null for regular groups."""
        hashed = rows.selectExpr("*", f"{self._key_hash} AS _key_hash")
        return hashed.join(F.broadcast(self._hot_parts), "_key_hash", "left").drop(
            "_key_hash"
        )

    def split(
        self, rows: DataFrame, eligible: str = "true"
    ) -> tuple[DataFrame, DataFrame]:
        """Split into (regular, hot) rows; hot rows are in a hot group and match ``eligible``."""
        marked = self.with_parts(rows)
        is_hot = f"(_parts IS NOT NULL AND {eligible})"
        return marked.filter(f"NOT {is_hot}").drop("_parts"), marked.filter(
            is_hot
        ).drop("_parts")

    def join(
        self,
        rows: DataFrame,
        lookup: LookupTable,
        how: str = "left",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join rows with a lookup table on the keys (left, inner, semi or anti).

        A small lookup is broadcast. Otherwise both sides are shuffled, with each hot key salted
        and its lookup rows replicated for every salt value.
        """
        join_keys = [*self.keys, *also_on]
        if lookup.fits_broadcast:
            joined = rows.join(F.broadcast(lookup.rows), join_keys, how)
        elif not self.hot:
            joined = rows.join(lookup.rows, join_keys, how)
        else:
            salt_expr = "explode(sequence(0, coalesce(_parts, 1) - 1)) AS _salt"
            replicated = (
                self.with_parts(lookup.rows).selectExpr("*", salt_expr).drop("_parts")
            )
            joined = (
                self._salted(rows)
                .join(replicated, [*join_keys, "_salt"], how)
                .drop("_salt")
            )
        return _restore_column_order(rows, joined)

    def with_aggregates(
        self,
        rows: DataFrame,
        aggregates: Mapping[str, str],
        partition_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Add group-level aggregates to every row of the table, using one shuffle.

        Regular groups use a window aggregation. Hot groups stay spread across partitions; their
        aggregates, at most ``MAX_HOT_GROUPS`` rows, are computed separately and broadcast.

        Args:
            aggregates: SQL aggregate expressions by output column name. Undefined for null keys.
            partition_keys: the keys plus the columns that distribute hot groups, if the rows are
                already partitioned by them. This avoids the shuffle.
        """
        distributed = rows
        if self.hot and not partition_keys:
            distributed = self._salted(rows)
            partition_keys = [*self.keys, "_salt"]
        over = f"OVER (PARTITION BY {', '.join(partition_keys or self.keys)})"
        window_exprs = (f"{expr} {over} AS {name}" for name, expr in aggregates.items())
        windowed = distributed.selectExpr("*", *window_exprs)
        if not self.hot:
            return windowed

        agg_exprs = ", ".join(f"{expr} AS {name}" for name, expr in aggregates.items())
        _, hot_rows = self.split(self._rows)
        hot_aggs = hot_rows.groupBy(*self.keys).agg(
            F.expr(f"struct({agg_exprs}) AS _whole")
        )
        merged = {
            name: F.expr(f"if(_whole IS NULL, {name}, _whole.{name})")
            for name in aggregates
        }
        joined = windowed.join(F.broadcast(hot_aggs), self.keys, "left").withColumns(
            merged
        )
        return _restore_column_order(rows, joined.drop("_whole", "_salt"))

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(self.keys)})"

    @cached_property
    def _part_rows(self) -> int:
        return get_skew_threshold(self._spark)

    @cached_property
    def _most_tasks(self) -> int:
        return _TASKS_PER_PARTITION * get_shuffle_partitions(self._spark)

    @cached_property
    def _hot_parts(self) -> DataFrame:
        task_counts = {
            "_key_hash": pa.array(self.hot.keys(), pa.int64()),
            "_parts": pa.array(map(self.tasks_for, self.hot.values()), pa.int64()),
        }
        return self._spark.createDataFrame(pa.table(task_counts))

    def _salted(self, rows: DataFrame) -> DataFrame:
        salt_expr = f"pmod(xxhash64({self.row_id}), coalesce(_parts, 1)) AS _salt"
        return self.with_parts(rows).selectExpr("*", salt_expr).drop("_parts")


def _restore_column_order(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """Restore the original column order after a join on column names."""
    return joined.selectExpr(
        *map(quoted, dict.fromkeys([*rows.columns, *joined.columns]))
    )
