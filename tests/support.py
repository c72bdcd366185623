"""Test helpers for running queries and comparing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.queries.catalogue import Query
from ledgerwatch.schema import FEED_SCHEMA, LEDGER_SCHEMA
from tests import sample_tables


class Answers:
    """Cache query results for one directory of tables so that each query runs only once.

    Small Spark jobs spend most of their time waiting, so prefetched queries run concurrently.
    """

    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.folder = folder
        self._spark = spark
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._started: dict[Query, Future] = {}
        self._results: dict[Query, pd.DataFrame] = {}

    def __enter__(self) -> Answers:
        return self

    def __exit__(self, *_: object) -> None:
        self._pool.shutdown(cancel_futures=True)

    def __call__(self, query: Query) -> pd.DataFrame:
        if query not in self._results:
            future = self._started.get(query)
            has_started = future is not None and not future.cancel()
            self._results[query] = (
                future.result() if has_started else self._compute(query)
            )
        return self._results[query].copy()

    def start(self, queries: Iterable[Query]) -> None:
        """Prefetch the results of the given queries in the background."""
        for query in queries:
            if query not in self._started and query not in self._results:
                self._started[query] = self._pool.submit(self._compute, query)

    def _compute(self, query: Query) -> pd.DataFrame:
        return to_pandas(query(self._spark, str(self.folder)))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_sql(statement: str, folder: Path) -> pd.DataFrame:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in `folder`."""
    with duckdb.connect() as connection:
        for table_path in folder.glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_frames_equal(
    actual: pd.DataFrame, expected: pd.DataFrame, key: Sequence[str] = ()
) -> None:
    """Assert that two DataFrames are equal within floating-point tolerance, ignoring row order."""
    assert sorted(actual.columns) == sorted(expected.columns)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = [
        name
        for name in actual
        if "f" in actual[name].dtype.kind + expected[name].dtype.kind
    ]
    key = list(key) or [*actual.columns.drop(float_columns), *float_columns]
    actual, expected = (
        df.sort_values(key, ignore_index=True) for df in (actual, expected)
    )
    for name in actual:
        actual_col = actual[name]
        expected_col = expected[name]
        if name in float_columns:
            actual_col = actual_col.astype(float)
            expected_col = expected_col.astype(float)
            matches = np.isclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-7, equal_nan=True
            )
        else:
            matches = (actual_col == expected_col) | (
                actual_col.isna() & expected_col.isna()
            )
        assert (
            matches.all()
        ), f"{name} differs:\n{actual[~matches].head().T}\n{expected[~matches].head().T}"


def create_transactions_df(
    spark: SparkSession, rows: list[sample_tables.Row]
) -> DataFrame:
    """Create a DataFrame from ledger or feed rows, using the matching schema."""
    if rows and "delivery_no" in rows[0]:
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, sample_tables.FEED_ARROW_SCHEMA), FEED_SCHEMA
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, sample_tables.LEDGER_ARROW_SCHEMA), LEDGER_SCHEMA
    )


def collect_values(df: DataFrame, *columns: str, by: str = "transactionid") -> list:
    """Collect one column's values, or tuples for multiple columns, sorted on the `by` column."""
    sorted_rows = sorted(df.collect(), key=itemgetter(by))
    return list(map(itemgetter(*columns), sorted_rows))


def with_failure_before_commit(job_type: type) -> type:
    """Return a job subclass that fails after writing a batch's tables but before committing."""

    class FailingJob(job_type):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise InterruptedError("stopped on purpose")

    return FailingJob
