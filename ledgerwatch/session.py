"""SparkSession setup for the CLI and local mode."""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

from ledgerwatch.settings import SettingsError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_COMMON_CONFIG = {
    # Recording the call site of every column expression takes longer than most small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has more distinct stages than the default codegen cache holds, and streaming jobs
    # repeat all of their stages in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.shuffle.partitions": "8",
}


def get_cli_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, or a local one under plain Python."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return create_local_session()
    return (
        SparkSession.builder.appName("ledgerwatch")
        .config(map=_COMMON_CONFIG)
        .getOrCreate()
    )


def create_local_session(
    cores: int | str = "*", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session with optional Spark config overrides."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("ledgerwatch")
    return builder.config(
        map={**_COMMON_CONFIG, **_LOCAL_CONFIG, **(config or {})}
    ).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory without modifying the session config.

    It must be configured on a cluster. Local mode falls back to the system temp directory, which
    every task can access.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise SettingsError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
