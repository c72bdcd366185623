"""Incremental Parquet tables with one directory per batch.

Batches are idempotent: each writes only its own directory and reads only those of earlier batches.
Readers skip incomplete writes. This is enough for the incremental and streaming jobs to recover
from an interruption at any point.

Large tables are also partitioned by week or ID range. A batch reads only the partitions that its
rows reference, regardless of their age, so its cost does not grow with the table's history.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwatch.operators.cleaning import deduplicate_keep_last
from ledgerwatch.sources import files
from ledgerwatch.sources.tables import write_table

IDS_PER_RANGE = 2**20

# ID ranges are assigned round-robin to this many partitions, capping the count for sparse IDs.
_ID_PARTITIONS = 1024
_PARTITION_COLUMN = "partition_no"
_METADATA_FILE = "_table.json"


def id_partition_expr(column: str = "transactionid") -> str:
    """Return the SQL expression for an ID's partition. Non-integer IDs share one partition."""
    return f"pmod(coalesce(try_cast({column} AS bigint), 0) DIV {IDS_PER_RANGE}, {_ID_PARTITIONS})"


class AppendTable:
    """An append-only table written in batches numbered from 1.

    Reads start from the latest snapshot: the initial load, or the result of :meth:`compact`.

    Args:
        partition: optional SQL expression for a row's partition number. Must not evaluate to null.
    """

    keys: Sequence[str] = ()

    def __init__(
        self, spark: SparkSession, path: str, partition: str | None = None
    ) -> None:
        self.path = str(path)
        self._spark = spark
        self._partition = partition

    def is_initialised(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return self._last("snapshot") is not None

    def initialise(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table is already initialised."""
        if not self.is_initialised():
            self._write("snapshot", 0, df)

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch and return the stored rows."""
        return self._write("batch", batch_id, df)

    def read(
        self, before: float = math.inf, partitions: Collection[int] | None = None
    ) -> DataFrame | None:
        """Read the table, or selected partitions, up to but excluding batch ``before``.

        Returns ``None`` if nothing was written.
        """
        versions_df = self.versions(before, partitions)
        return None if versions_df is None else versions_df.drop("_version")

    def versions(
        self, before: float = math.inf, partitions: Collection[int] | None = None
    ) -> DataFrame | None:
        """Scan the stored rows without deduplicating, with their batch ID as ``_version``."""
        snapshot_and_changes = self._snapshot_and_changes(before, partitions)
        dfs = [df for df in snapshot_and_changes if df is not None]
        return reduce(DataFrame.unionByName, dfs) if dfs else None

    def partitions_of(
        self, df: DataFrame, offsets: Sequence[int] = (0,)
    ) -> set[int] | None:
        """Return the partitions of ``df`` shifted by each offset, or ``None`` if unpartitioned."""
        if not self._partition:
            return None
        partition_rows = df.selectExpr(self._partition).dropna().distinct().collect()
        return {
            partition_no + offset
            for (partition_no,) in partition_rows
            for offset in offsets
        }

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch."""
        return (self._last("batch") or 0) + 1

    def compact(self, before: float | None = None) -> int | None:
        """Compact batches into a snapshot, excluding the latest batch, which may still be retried.

        Returns the snapshot version. Readers no longer need older snapshots or batches up to that
        version; deleting those directories is left to the table's owner.
        """
        stable_batch_id = self._last(
            "batch", self.next_batch_id() - 1 if before is None else before
        )
        if stable_batch_id and stable_batch_id > (self._last("snapshot") or 0):
            self._write("snapshot", stable_batch_id, self.read(stable_batch_id + 1))
        return self._last("snapshot")

    @cached_property
    def _schema(self) -> StructType:
        metadata = files.read_json(self._spark, f"{self.path}/{_METADATA_FILE}")
        return StructType.fromJson(metadata["schema"])

    def _write(self, kind: str, version: int, df: DataFrame) -> DataFrame:
        if not files.exists(
            self._spark, metadata_path := f"{self.path}/{_METADATA_FILE}"
        ):
            layout = {"keys": list(self.keys), "partition": self._partition}
            temp_path = f"{metadata_path}.draft"
            files.write_json(
                self._spark, temp_path, {**layout, "schema": df.schema.jsonValue()}
            )
            files.move(self._spark, temp_path, metadata_path)
        output_path = f"{self.path}/{kind}={version}"
        if not self._partition:
            return write_table(df, output_path)
        partitioned_df = df.withColumn(_PARTITION_COLUMN, F.expr(self._partition)).hint(
            "rebalance", _PARTITION_COLUMN
        )
        return write_table(partitioned_df, output_path, [_PARTITION_COLUMN]).drop(
            _PARTITION_COLUMN
        )

    def _numbers(self, kind: str, before: float) -> list[int]:
        name_parts = (
            name.partition("=")
            for name in files.list_entry_names(self._spark, self.path)
        )
        return sorted(
            int(version)
            for prefix, _, version in name_parts
            if prefix == kind and int(version) < before
        )

    def _is_finished(self, kind: str, version: int) -> bool:
        return files.is_complete(self._spark, f"{self.path}/{kind}={version}")

    def _last(self, kind: str, before: float = math.inf) -> int | None:
        versions_desc = reversed(self._numbers(kind, before))
        return next(
            (version for version in versions_desc if self._is_finished(kind, version)),
            None,
        )

    def _snapshot_and_changes(
        self, before: float, partitions: Collection[int] | None
    ) -> tuple[DataFrame | None, DataFrame | None]:
        snapshot_version = self._last("snapshot", before)
        batch_ids = (
            batch_id
            for batch_id in self._numbers("batch", before)
            if batch_id > (snapshot_version or 0)
        )
        committed_ids = [
            batch_id for batch_id in batch_ids if self._is_finished("batch", batch_id)
        ]
        snapshot_df = (
            None
            if snapshot_version is None
            else self._scan("snapshot", [snapshot_version], partitions)
        )
        return snapshot_df, (
            self._scan("batch", committed_ids, partitions) if committed_ids else None
        )

    def _scan(
        self, kind: str, versions: list[int], partitions: Collection[int] | None
    ) -> DataFrame:
        """Scan the given versions, pruning partitions by path to avoid listing unneeded files."""
        scan_paths = [f"{self.path}/{kind}={version}" for version in versions]
        if partitions is not None:
            partition_dirs = [
                f"{_PARTITION_COLUMN}={partition_no}" for partition_no in partitions
            ]
            existing_paths = (
                files.present(self._spark, path, partition_dirs) for path in scan_paths
            )
            scan_paths = [path for paths in existing_paths for path in paths]
        reader = self._spark.read.schema(self._schema).option("basePath", self.path)
        df = reader.parquet(*scan_paths).drop(_PARTITION_COLUMN)
        # With no files, partition discovery cannot infer the batch or snapshot column.
        version_col = F.col(kind) if kind in df.columns else F.lit(0)
        return df.withColumn("_version", version_col).drop(kind)


class UpsertTable(AppendTable):
    """A merge-on-read table in which each batch writes only the rows it upserts.

    Args:
        compact_every: number of batches between snapshots. Omit for large tables and schedule
            their compaction separately.
        partition: must evaluate to the same value for all versions of a key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int | None = None,
        partition: str | None = None,
    ) -> None:
        super().__init__(spark, path, partition)
        self.keys = list(keys)
        self._compact_every = compact_every

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert a batch with at most one row per key and return the stored rows."""
        stored_df = super().write(batch_id, df)
        if self._compact_every and batch_id % self._compact_every == 0:
            self.compact(before=batch_id)
        return stored_df

    def read(
        self, before: float = math.inf, partitions: Collection[int] | None = None
    ) -> DataFrame | None:
        """Read the latest row per key, using an anti join to avoid aggregating the snapshot."""
        snapshot_df, changes_df = self._snapshot_and_changes(before, partitions)
        if changes_df is None:
            return None if snapshot_df is None else snapshot_df.drop("_version")
        if snapshot_df is None:
            return self.latest(changes_df)
        unchanged_df = snapshot_df.join(changes_df, self.keys, "anti").drop("_version")
        return self.latest(changes_df).unionByName(unchanged_df)

    def latest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest version."""
        return deduplicate_keep_last(versions_df, self.keys, ["_version"]).drop(
            "_version"
        )

    def find(
        self, keys_df: DataFrame, before: float = math.inf, columns: Sequence[str] = ()
    ) -> DataFrame | None:
        """Look up the latest row for each key in ``keys_df``, optionally selecting ``columns``."""
        versions_df = self.versions(before, self.partitions_of(keys_df))
        if versions_df is None:
            return None
        if columns:
            versions_df = versions_df.selectExpr(*self.keys, *columns, "_version")
        return self.latest(
            versions_df.join(keys_df.select(*self.keys).distinct(), self.keys, "semi")
        )

    def accumulate(
        self,
        batch_id: int,
        increments_df: DataFrame,
        agg_overrides: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Merge increments into the stored aggregates for the same keys.

        Args:
            agg_overrides: SQL aggregate expressions by column. Other non-key columns are summed.
        """
        stored_df = self.find(increments_df, before=batch_id)
        combined_df = (
            increments_df if stored_df is None else increments_df.unionByName(stored_df)
        )
        agg_exprs = {
            name: f"sum({name})"
            for name in increments_df.columns
            if name not in self.keys
        }
        agg_exprs.update(agg_overrides or {})
        agg_cols = (F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        return self.write(batch_id, combined_df.groupBy(*self.keys).agg(*agg_cols))


def open_tables(spark: SparkSession, root_dir: str) -> list[AppendTable]:
    """Open the batch tables at ``root_dir`` or in its immediate subdirectories."""
    tables: list[AppendTable] = []
    for path in (
        root_dir,
        *(f"{root_dir}/{name}" for name in files.list_entry_names(spark, root_dir)),
    ):
        if files.exists(spark, f"{path}/{_METADATA_FILE}"):
            metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
            if keys := metadata["keys"]:
                tables.append(
                    UpsertTable(spark, path, keys, partition=metadata["partition"])
                )
            else:
                tables.append(AppendTable(spark, path, metadata["partition"]))
    if not tables:
        raise FileNotFoundError(f"no tables that grow by batch at {root_dir}")
    return tables
