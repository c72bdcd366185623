"""Materialize intermediate tables in the shared checkpoint directory and run jobs concurrently.

Reused results are written as Parquet rather than cached: they survive executor loss, downstream
steps benefit from column pruning, and the planner knows their actual size.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.session import get_checkpoint_dir
from ledgerwatch.settings import get_broadcast_threshold
from ledgerwatch.sources import files
from ledgerwatch.sources.tables import read_output, write_table

# For short-lived tables, dictionary encoding and heavy compression cost more than they save.
# Both also make the file size understate the in-memory size.
_PLAIN_ENCODING = {"parquet.enable.dictionary": "false", "compression": "snappy"}

_run_folders: dict[str, str] = {}
_run_folders_lock = threading.Lock()
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that lasts as long as the application or the enclosing scratch scope."""
    return f"{_step_folder.get() or get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so long-running jobs don't accumulate them."""
    with files.temporary_folder(spark, get_run_folder(spark)) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` or a scratch folder and read it back, truncating its lineage."""
    path = path or scratch_path(df.sparkSession, "table")
    return write_table(df, path, options=_PLAIN_ENCODING)


def materialize_compressed(df: DataFrame, path: str | None = None) -> DataFrame:
    """Like :func:`materialize`, but with stronger compression for ledger-sized tables."""
    return write_table(df, path or scratch_path(df.sparkSession, "table"))


@dataclass(frozen=True)
class LookupTable:
    """A materialized table and its size on disk, which determines the join strategy."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def store(cls, df: DataFrame, path: str | None = None) -> LookupTable:
        """Write ``df`` to ``path``, or to a scratch folder if no path is given."""
        spark = df.sparkSession
        path = path or scratch_path(spark, "lookup")
        return cls(materialize(df, path), files.size_in_bytes(spark, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LookupTable:
        """Load a table stored by an earlier run."""
        return cls(read_output(spark, path), files.size_in_bytes(spark, path))

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table size is within the broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def compute_once[T](compute: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``compute`` across threads: the first caller runs it while the others block."""
    lock, cached = threading.Lock(), cache(compute)

    def get_value() -> T:
        with lock:
            return cached()

    return get_value


def get_run_folder(spark: SparkSession) -> str:
    """Get or create this application's temporary folder in the shared checkpoint directory."""
    with _run_folders_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        if checkpoint_dir not in _run_folders:
            _run_folders[checkpoint_dir] = files.create_app_temp_folder(
                spark, checkpoint_dir
            )
        return _run_folders[checkpoint_dir]
