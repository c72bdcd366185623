"""Store token ids on disk in ascending ``doc_id`` order, as Re-Pair-compressed shards.

A store is a directory. ``shards`` holds Parquet files with one row per shard: its document ids and
lengths, and the arrays of its :class:`~ledgerwatch.llm.grammar.Grammar`. ``manifest.json`` records
each partition's start offset in the token stream; it is written last and acts as the commit marker.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import to_binary_array, sizes_to_offsets, run_starts
from ledgerwatch.llm.grammar import Grammar
from ledgerwatch.llm.tables import TEXT, literal_element_at
from ledgerwatch.llm.tasks import Batches, slice_batches, map_batches
from ledgerwatch.llm.tokenizing import TEXT_BYTES, Encoder
from ledgerwatch.sources import files

_GRAMMAR_COLUMNS = ("alphabet", "rules", "expansion_lengths", "sequence")
_SHARD_SCHEMA = (
    "offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_COLUMNS)
)
# Readers load a whole row group, and by default the writer checks its size only every 100 rows.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


class TokenStore:
    """A committed token store. Opening a missing or incomplete store raises FileNotFoundError."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        starts = files.read_json(spark, f"{path}/manifest.json")["part_starts"]
        shards = _read_shards(spark, path)
        self._shards = shards.withColumn(
            "start", shards["offset"] + literal_element_at(starts, "part")
        )
        self._part_starts: list[int] = starts
        self.n_tokens: int = starts[-1]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = 2**18,
    ) -> TokenStore:
        """Tokenize each full text, append ``end_id``, and write a store that must not exist yet.

        A null or empty text encodes to just ``end_id``. Null ids sort first, rows with duplicate
        ids are ordered by the CRC-32 of their text, and empty input produces an empty store.

        Args:
            shard_tokens: approximate number of tokens per shard grammar. Documents are never split.
        """
        spark = docs.sparkSession
        encoder = spark.sparkContext.broadcast(Encoder(tokenizer_path, end_id))

        def compress(batches: Batches) -> Iterator[list]:
            n_written = 0
            for batch in slice_batches(batches, n_bytes=TEXT_BYTES):
                ids, offsets = encoder.value.encode(batch["text"])
                starts = run_starts(offsets[:-1] // shard_tokens)
                for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
                    tokens = ids[offsets[start] : offsets[end]]
                    doc_index = (
                        batch["doc_id"][start:end].to_pylist(),
                        np.diff(offsets)[start:end],
                    )
                    shard = (
                        n_written,
                        len(tokens),
                        *doc_index,
                        *Grammar.compress(tokens).to_bytes(),
                    )
                    yield [[value] for value in shard]
                    n_written += len(tokens)

        texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
        # Break ties by input partition id to spread heavily duplicated rows across partitions.
        ordered = (
            texts.select(
                "*", F.crc32("text").alias("crc"), F.spark_partition_id().alias("split")
            )
            .repartitionByRange("doc_id", "crc", "split")
            .sortWithinPartitions("doc_id", "crc", "text")
        )
        shards = map_batches(ordered, compress, _SHARD_SCHEMA).selectExpr(
            "spark_partition_id() part", "*"
        )
        shards.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(f"{path}/shards")

        sizes = dict(
            _read_shards(spark, path).groupBy("part").sum("n_tokens").collect()
        )
        ordered_sizes = (
            sizes.get(part, 0) for part in range(max(sizes, default=0) + 1)
        )
        manifest = {
            "end_id": end_id,
            "part_starts": list(accumulate(ordered_sizes, initial=0)),
        }
        files.write_json(spark, f"{path}/manifest.json", manifest)
        return cls(spark, path)

    def documents(self) -> DataFrame:
        """Decode all documents into ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers.
        """

        def decode(batches: Batches) -> Iterator[list]:
            for shard, grammar in _iter_grammars(batches):
                lengths = shard["doc_lengths"].values
                offsets = sizes_to_offsets(lengths.to_numpy())
                starts = shard["start"].as_py() + offsets[:-1]
                ids = to_binary_array(grammar.decode(), offsets)
                yield [shard["doc_ids"].values, starts, lengths, ids]

        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(self._shards, decode, schema)

    def window(self, start: int, stop: int) -> DataFrame:
        """Decode only tokens in ``[start, stop)``, as ``start`` and ``ids`` per overlapping shard."""

        def decode(batches: Batches) -> Iterator[list]:
            for shard, grammar in _iter_grammars(batches):
                offset = shard["start"].as_py()
                overlap_start = max(start, offset)
                yield [
                    [overlap_start],
                    [grammar.decode(overlap_start - offset, stop - offset).tobytes()],
                ]

        # Filter on the stored part column so Parquet statistics skip other partitions' files.
        part_range = (
            bisect_right(self._part_starts, start) - 1,
            bisect_left(self._part_starts, stop) - 1,
        )
        candidates = self._shards.filter(F.col("part").between(*part_range))
        overlapping = candidates.filter(
            f"greatest(start, {start}) < least(start + n_tokens, {stop})"
        )
        return map_batches(overlapping, decode, "start long, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"part int, {_SHARD_SCHEMA}").parquet(f"{path}/shards")


def _iter_grammars(batches: Batches) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            yield shard, Grammar.from_bytes(
                *(shard[name].as_py() for name in _GRAMMAR_COLUMNS)
            )
