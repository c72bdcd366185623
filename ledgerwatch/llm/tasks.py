"""Run NumPy code on executors, over Arrow batches of bounded size."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerwatch.llm.tables import TEXT
from ledgerwatch.sources import files
from ledgerwatch.workspace import get_run_folder

# Intermediate arrays are tens of times larger than the input text.
BATCH_BYTES = 2 * 2**20

_PACKAGE = __name__.partition(".")[0]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's batches; it must yield columns in schema order."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], Sequence],
    schema: str,
    passthrough: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document: the ``passthrough`` expressions, then ``func``'s columns."""
    texts = docs.selectExpr(*passthrough, f"{TEXT} AS text")

    def process_partition(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            yield [*batch.columns[:-1], *func(batch["text"].cast(pa.string()))]

    return map_batches(
        texts,
        process_partition,
        StructType([*texts.schema[:-1], *StructType.fromDDL(schema)]),
    )


def slice_batches(
    batches: Batches, column: str = "text", n_bytes: int = BATCH_BYTES
) -> Batches:
    """Split batches at row boundaries so each holds at most ``n_bytes`` of text plus one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // n_bytes, prepend=-1)
        )
        for start, n_rows in zip(
            starts, np.diff(starts, append=len(sizes)), strict=True
        ):
            yield batch.slice(start, n_rows)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(name, source)
        path = f"{get_run_folder(spark)}/{_PACKAGE}-source.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_app_ids.add(context.applicationId)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
