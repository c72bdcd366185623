"""Base classes for jobs that update tables incrementally and load batches of deliveries."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.schema import ARRIVAL_ORDER
from ledgerwatch.sources import files
from ledgerwatch.sources.batch_tables import AppendTable, UpsertTable, id_partition_expr
from ledgerwatch.sources.journal import Journal
from ledgerwatch.sources.replay import split_into_batches
from ledgerwatch.sources.tables import read_feed
from ledgerwatch.workspace import run_concurrently, scratch_path, scratch_scope

log = logging.getLogger(__name__)

_COMPACT_EVERY = 32


class TableJob(ABC):
    """A job that applies numbered batches to the tables in its folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch, reading only state from earlier batches so that reruns are idempotent."""

    @abstractmethod
    def result(self) -> DataFrame | None:
        """Return the job's current main table, or ``None`` if nothing has been written yet."""

    def append_table(self, name: str, partition: str | None = None) -> AppendTable:
        """Return an append-only table in the job's folder."""
        return AppendTable(self.spark, f"{self.folder}/{name}", partition)

    def id_table(self, name: str, posted_transactions: DataFrame) -> AppendTable:
        """Return a range-partitioned table of transaction ids, seeded with the posted ids."""
        table = self.append_table(name, id_partition_expr())
        table.initialise(posted_transactions.select("transactionid"))
        return table

    def summary_table(self, name: str, *keys: str) -> UpsertTable:
        """Return an upsert table of daily or chart aggregates, small enough to compact inline."""
        return UpsertTable(self.spark, f"{self.folder}/{name}", keys, _COMPACT_EVERY)

    def large_table(
        self, name: str, *keys: str, partition: str | None = None
    ) -> UpsertTable:
        """Return an upsert table with one row per transaction or account.

        By default, the table is range-partitioned on its first key.
        """
        path = f"{self.folder}/{name}"
        return UpsertTable(
            self.spark, path, keys, partition=partition or id_partition_expr(keys[0])
        )


class IncrementalJob(TableJob):
    """A scheduled job that loads Parquet batches of deliveries and records each in a journal."""

    def load(self, batch_paths: Iterable[str]) -> DataFrame | None:
        """Apply the batches in the given order, skipping any that are already loaded."""
        journal = Journal(self.spark, f"{self.folder}/journal")
        for path in batch_paths:
            self._load_one(str(path), journal)
        return self.result()

    def backfill(self, table_path: str, n_batches: int = 3) -> DataFrame | None:
        """Split a stored table of deliveries into batches and apply them in arrival order.

        Safe to rerun after an interruption: deliveries that were already applied have no effect.
        """
        with scratch_scope(self.spark):
            folder = scratch_path(self.spark, "batches")
            batch_names = split_into_batches(
                self.spark, table_path, ARRIVAL_ORDER, n_batches, folder
            )
            return self.load(f"{folder}/{name}" for name in batch_names)

    def _load_one(self, path: str, journal: Journal) -> None:
        spark = self.spark
        batch, fingerprint = run_concurrently(
            spark,
            lambda: read_feed(spark, path),
            lambda: files.fingerprint(spark, path),
        )
        if fingerprint in journal.entries.values():
            log.info("%s is loaded already", path)
            return
        with scratch_scope(spark):
            self.apply(batch, journal.next_number)
        journal.add(fingerprint, {"path": path})
