"""A commit log of completed steps, used to resume an interrupted job."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from ledgerwatch.sources import files


class Journal:
    """A directory of numbered entries. State is encoded in file names, so commits are atomic."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        file_names = files.list_entry_names(spark, folder)
        name_parts = (name.removesuffix(".json").partition("-") for name in file_names)
        self.entries = {int(entry_no): label for entry_no, _, label in name_parts}

    @property
    def next_number(self) -> int:
        """The next entry number, starting from 1."""
        return max(self.entries, default=0) + 1

    def last_number(self, starting_with: str) -> int:
        """Return the latest entry number with the given label prefix, or 0 if there is none."""
        matching_numbers = (
            entry_no
            for entry_no, label in self.entries.items()
            if label.startswith(starting_with)
        )
        return max(matching_numbers, default=0)

    def add(self, label: str, details: dict[str, Any] | None = None) -> int:
        """Record a step and return its entry number. ``details`` is informational only."""
        entry_no = self.next_number
        files.write_json(
            self._spark, f"{self._folder}/{entry_no:09d}-{label}.json", details or {}
        )
        self.entries[entry_no] = label
        return entry_no
