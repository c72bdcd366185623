"""Shared fixtures for Spark sessions, test data directories and cached query results."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerwatch.session import create_local_session
from ledgerwatch.settings import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY
from tests import sample_tables
from tests.support import Answers


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Use a time zone with DST to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # On tables this small, the JVM's optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = create_local_session(config=config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table plans: low hot-key threshold, no broadcast joins."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_KEY, "12")
    session.conf.set(BROADCAST_BYTES_KEY, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "cramped"])
def either(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the ``spark`` and ``cramped`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def generated_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of generated tables")
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.001"


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return sample_tables.write_sample_tables(tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def ledger_path(sample_dir: Path) -> str:
    return str(sample_dir / "posted_transactions.parquet")


@pytest.fixture(scope="session")
def answers(spark: SparkSession, sample_dir: Path) -> Iterator[Answers]:
    """Yield cached results of the built-in queries on the sample tables."""
    with Answers(spark, sample_dir) as cache:
        yield cache


@pytest.fixture(scope="session")
def cramped_answers(cramped: SparkSession, sample_dir: Path) -> Iterator[Answers]:
    """Like ``answers``, but computed with the plans for skewed keys and non-broadcast joins."""
    with Answers(cramped, sample_dir) as cache:
        yield cache
