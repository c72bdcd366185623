"""Test that token IDs round-trip losslessly through grammar compression and the token store."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from ledgerwatch.llm.grammar import Grammar
from ledgerwatch.llm.queries import tokenizer_file
from ledgerwatch.llm.token_store import TokenStore
from tests.llm.corpus import (
    token_ids_to_bytes,
    documents,
    make_edge_case_docs,
    reference_token_ids,
    prose,
)
from tests.support import collect_values

TOKENIZER = "byte_bpe_50k.json"


def write(spark, docs, path):
    return TokenStore.write(
        documents(spark, docs), path, tokenizer_file(TOKENIZER), 2, 500
    )


def place_of(doc):
    doc_id, text, _ = doc
    return doc_id is not None, doc_id, zlib.crc32((text or "").encode())


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 1, 70_000]), min_size=1, max_size=300), st.data()
)
def test_grammar_round_trips_and_decodes_any_range(ids, data):
    serialized = Grammar.compress(np.array(ids, np.uint32), min_uses=2).to_bytes()
    grammar = Grammar.from_bytes(*serialized)
    start, stop = (data.draw(st.integers(0, len(ids) + 2)) for _ in range(2))
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_replaces_most_frequent_overlapping_pair_first():
    grammar = Grammar.compress(np.array([0, 1, 2, 3, 0, 1, 2, 4, 1, 2]), min_uses=2)
    assert grammar.rules.tolist() == [[1, 2], [0, 5]]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [6, 3, 6, 4, 5]


def test_compresses_repetitive_sequences():
    assert len(Grammar.compress(np.zeros(2**16, np.uint32)).sequence) < 10
    ids = np.array(reference_token_ids(TOKENIZER, prose(0, 20_000), 2))
    assert sum(map(len, Grammar.compress(ids).to_bytes())) < 1.2 * len(ids)


def test_edge_case_docs_round_trip_in_order_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write(session, make_edge_case_docs(), tmp_path)
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 3

    sorted_docs = sorted(make_edge_case_docs(), key=place_of)
    ids = [reference_token_ids(TOKENIZER, text, 2) for _, text, _ in sorted_docs]
    offsets = accumulate(map(len, ids), initial=0)
    expected = [
        (doc[0], start, len(doc_tokens), token_ids_to_bytes(doc_tokens))
        for doc, doc_tokens, start in zip(sorted_docs, ids, offsets, strict=False)
    ]
    store = TokenStore(spark, tmp_path)
    stream = sum(ids, [])
    assert sorted(store.documents().collect(), key=lambda row: row.start) == expected
    assert store.n_tokens == len(stream)
    for start, stop in [
        (0, 1),
        (333, 9000),
        (40_000, 40_003),
        (len(stream) - 2, 10**12),
        (7, 7),
    ]:
        parts = collect_values(store.window(start, stop), "ids", by="start")
        assert b"".join(parts) == token_ids_to_bytes(stream[start:stop])


def test_store_allows_empty_input_but_rejects_missing_manifest_and_overwrite(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="manifest"):
        TokenStore(spark, tmp_path)
    store = write(spark, [], tmp_path)
    assert store.n_tokens == 0 and store.documents().isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write(spark, [], tmp_path)
