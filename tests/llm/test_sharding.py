"""Test shard assignment against the optimal contiguous partitioning."""

import zlib
from functools import cache
from random import Random

import pyarrow.parquet as pq
import pytest

from ledgerwatch.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_numbered_docs,
    make_edge_case_docs,
)
from tests.support import to_pandas


def min_shard_capacity(sizes, n_shards):
    @cache
    def min_capacity(start, n):
        if n == 1:
            return sum(sizes[start:])
        ends = range(start, len(sizes) + 1)
        return min(max(sum(sizes[start:end]), min_capacity(end, n - 1)) for end in ends)

    return min_capacity(0, n_shards)


def assert_valid_manifest(manifest):
    assert set(manifest.groupby("digest").shard.nunique()) == {1}
    for _, slots in manifest.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize(("n_shards", "probes"), [(1, 4), (3, 2), (7, 4), (7, 512)])
def test_minimizes_largest_shard_size(spark, n_shards, probes):
    rng = Random(n_shards)
    texts = ["é" * rng.randrange(100) for _ in range(90)]
    manifest = to_pandas(
        assign_shards(make_numbered_docs(spark, texts), n_shards, probes)
    )
    assert_valid_manifest(manifest)
    groups = manifest.sort_values("doc_id").groupby("digest", sort=False)
    assert groups.shard.first().is_monotonic_increasing
    max_shard_size = manifest.groupby("shard")["size"].sum().max()
    assert max_shard_size == min_shard_capacity(tuple(groups["size"].sum()), n_shards)


def test_isolates_skewed_group_and_balances_remaining_shards(either):
    texts = ["same text" if i % 3 == 1 else f"text {i:04}" for i in range(420)]
    manifest = to_pandas(assign_shards(make_numbered_docs(either, texts), 8))
    assert_valid_manifest(manifest)
    assert list(manifest.groupby("shard").size()) == [140] + [40] * 7


def test_edge_case_docs_match_manifest_and_are_written_in_slot_order(spark, tmp_path):
    docs = documents(spark, make_edge_case_docs())
    manifest = assign_shards(docs, 4)
    contents = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in make_edge_case_docs()
    ]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert to_sorted_tuples(
        manifest.select("doc_id", "size", "crc32")
    ) == to_sorted_tuples(expected)
    assert_valid_manifest(to_pandas(manifest))

    write_shards(docs, manifest, str(tmp_path / "out"))
    for shard, rows in to_pandas(manifest).sort_values("slot").groupby("shard"):
        written = pq.read_table(tmp_path / f"out/shard={shard}").to_pylist()
        assert [zlib.crc32((row["text"] or "").encode()) for row in written] == list(
            rows.crc32
        )
        assert {row["slot"] for row in written} == {"theirs"}


@pytest.mark.parametrize("texts", [[], [None], ["a", "b", "a"]])
def test_fewer_groups_than_shards(spark, texts):
    manifest = to_pandas(assign_shards(make_numbered_docs(spark, texts), 8))
    assert len(manifest) == len(texts) and manifest.shard.nunique() == len(set(texts))
