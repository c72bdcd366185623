"""Versioned multi-table output that is published atomically."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ledgerwatch.sources.journal import Journal


class VersionStore:
    """Write-once version folders for one kind of output, visible once committed to the journal.

    Versions are never overwritten, so an interrupted run leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, folder: str, kind: str) -> None:
        self._spark = spark
        self._folder = folder
        self._kind = kind

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the path of a new version and publish it if the block exits without an error."""
        version_name = f"{self._kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self._folder}/{version_name}"
        self._journal().add(version_name)

    def exist(self) -> bool:
        """Return whether any version has been published."""
        return self._journal().last_number(self._kind) > 0

    def latest(self) -> str:
        """Return the path of the latest published version."""
        journal = self._journal()
        if not (entry_number := journal.last_number(self._kind)):
            raise FileNotFoundError(f"no published {self._kind} at {self._folder}")
        return f"{self._folder}/{journal.entries[entry_number]}"

    def _journal(self) -> Journal:
        return Journal(self._spark, f"{self._folder}/published")
