"""Hadoop FileSystem utilities for local disks, HDFS and object stores."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CSV_GLOB = "*.[cC][sS][vV]"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or ``None`` for other file systems (HDFS, object stores, etc.)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def require_replaceable(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Raise if overwriting the path would delete anything other than an existing table."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return
    table_globs = [
        "part-*",
        "_*",
        ".*.crc",
        ".spark-staging-*",
        *(f"{name}=*" for name in partition_by),
    ]
    _, pattern = _resolve_hadoop_path(spark, f"{path}/{{{','.join(table_globs)}}}")
    if len(fs.globStatus(pattern) or ()) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(f"{path} holds more than a table; refusing to replace it")


def present(spark: SparkSession, folder: str, names: Sequence[str]) -> list[str]:
    """Return the paths of the named entries that exist in the directory."""
    if not names:
        return []
    fs, pattern = _resolve_hadoop_path(spark, f"{folder}/{{{','.join(names)}}}")
    return [status.getPath().toString() for status in fs.globStatus(pattern) or ()]


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return sorted non-hidden entry names, or an empty list if the directory does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def contains_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a directory with CSV files, compressed or not."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).isFile():
        return ".csv" in hadoop_path.getName().lower()
    _, pattern = _resolve_hadoop_path(spark, f"{path}/{CSV_GLOB}*")
    return len(fs.globStatus(pattern)) > 0


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash file paths, sizes and modification times under a path without reading file contents."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    summary_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(repr(tuple(summary_df.first())).encode()).hexdigest()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Write a small JSON document, such as model settings."""
    write_bytes(spark, path, json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a document written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_app_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique temporary directory that is deleted when the Spark application exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique temporary directory that is deleted when the context exits."""
    fs, hadoop_path = _create_unique_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _create_unique_folder(
    spark: SparkSession, parent: str
) -> tuple[JavaObject, JavaObject]:
    fs, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/ledgerwatch-{uuid.uuid4().hex}"
    )
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{hadoop_path.toString()} exists already")
    fs.mkdirs(hadoop_path)
    return fs, fs.makeQualified(hadoop_path)
