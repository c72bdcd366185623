"""Test the built-in queries on generated tables against Python or SQL reference implementations."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ledgerwatch.llm import queries
from tests.llm.brute_force import (
    assert_contiguous_packing,
    score_by_word_counts,
    cluster_by_all_pairs,
    license_words,
    compute_recall,
    allocate_capped_budget,
    tokenize_words,
)
from tests.llm.corpus import token_ids_to_bytes, reference_token_ids
from tests.support import Answers, assert_frames_equal, run_sql

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


@pytest.fixture(scope="module")
def folder(generated_dir):
    return generated_dir.with_name("sf0.01")


@pytest.fixture(scope="module")
def results(spark, folder):
    with Answers(spark, folder) as cache:
        yield cache


@pytest.fixture(scope="module")
def docs(folder):
    return index_by_doc_id(pd.read_parquet(folder / "documents.parquet"))


def index_by_doc_id(df):
    return df.set_index("doc_id").sort_index()


def assign_folds(df):
    return np.array([zlib.crc32(str(doc_id).encode()) % 5 for doc_id in df.index])


def test_packed_pieces_use_minimum_sequence_count(results, docs):
    chunks = results(queries.packed_pieces)
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(chunk := ids[start : start + 2048]),
            zlib.crc32(token_ids_to_bytes(chunk)),
        )
        for doc_id, text in docs.text.items()
        for ids in [reference_token_ids("word_bpe_49k.json", text, 0)]
        for start in range(0, len(ids), 2048)
    ]
    assert_frames_equal(
        chunks.iloc[:, :5], pd.DataFrame(expected, columns=chunks.columns[:5])
    )
    assert_contiguous_packing(chunks, 2048)
    assert chunks.sequence_id.nunique() == -(-chunks.length.sum() // 2048)


def test_balanced_shards(results, docs):
    shards = index_by_doc_id(results(queries.balanced_shards))
    sizes = shards.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.03 * sizes.mean()
    assert list(shards.text_crc32) == [zlib.crc32(text.encode()) for text in docs.text]
    assert set(shards.groupby(docs.text).shard.nunique()) == {1}


def test_near_duplicates(results, docs):
    clusters = index_by_doc_id(results(queries.near_duplicates))
    assert list(clusters.class_id) == list(
        docs.index[cluster_by_all_pairs(list(docs.text))]
    )


def test_curriculum_mix(results, docs):
    mix = index_by_doc_id(results(queries.curriculum_mix))
    targets = allocate_capped_budget(docs[["text", "source"]].itertuples())
    np.testing.assert_allclose(mix.target, docs.source.map(targets))
    sources = mix.groupby("source")
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
    assert (mix.source_size == sources["size"].transform("sum")).all()
    assert set(mix.taken / mix["size"]) <= {0, 1, 2, 3}


def test_quality_verdicts(results, folder):
    actual = results(queries.quality_verdicts)
    assert_frames_equal(actual, run_sql(queries.QUALITY_VERDICTS_SQL, folder))
    labelled = actual[~actual.base_failed].merge(
        pd.read_parquet(folder / "labels.parquet")
    )
    assert (labelled.kept == labelled.quality).mean() > 0.99


def test_license_notices(results, docs):
    actual = results(queries.license_notices)
    expected = []
    for doc_id, words in docs.text.map(license_words).items():
        matches = {
            offset: label
            for offset in range(len(words))
            for phrase, label in LICENSE_PHRASES.items()
            if " ".join(words[offset : offset + phrase.count(" ") + 1]) == phrase
        }
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted({*matches.values()})),
            )
        )
    assert_frames_equal(
        actual.iloc[:, :6], pd.DataFrame(expected, columns=actual.columns[:6])
    )
    labels = index_by_doc_id(actual).labels
    for label, notice in {
        "mit": "MIT License",
        "apache": "Apache License",
        "gpl": "GNU Gen",
    }.items():
        assert labels.str.contains(label).equals(docs.text.str.contains(notice))


def test_stored_tokens(results, docs):
    stored = index_by_doc_id(results(queries.stored_tokens))
    ids = [reference_token_ids("byte_bpe_50k.json", text, 2) for text in docs.text]
    assert list(stored.ids_crc32) == [
        zlib.crc32(token_ids_to_bytes(doc_tokens)) for doc_tokens in ids
    ]
    assert list(stored.start + stored.n_tokens) == list(np.cumsum(list(map(len, ids))))


def test_lattice_scores(results, docs):
    scores = index_by_doc_id(results(queries.lattice_scores))
    held_out = assign_folds(docs) == 1
    counts = Counter(
        token for text in docs.text[~held_out] for token in tokenize_words(text)
    )
    expected = [score_by_word_counts(text, counts) for text in docs.text]
    np.testing.assert_allclose(
        scores[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-10
    )
    assert (scores.held_out == held_out).all() and set(scores.train_tokens) == {
        counts.total()
    }
    assert (scores.score < 0).all()


def test_toxicity_scores(results, folder):
    labels = pd.read_parquet(folder / "labels.parquet")
    scores = index_by_doc_id(results(queries.toxicity_scores).merge(labels))
    assert (scores.held_out == (assign_folds(scores) == 0)).all()
    assert (scores.predicted == scores.toxic)[scores.held_out].mean() > 0.95


def test_nearest_neighbours(results, folder):
    embeddings = pd.read_parquet(folder / "embeddings.parquet")
    vectors = np.stack(embeddings.sort_values("vec_id").embedding)
    neighbours = results(queries.nearest_neighbours)
    assert sorted(set(neighbours.query_id)) == list(range(0, len(vectors), 20))
    assert compute_recall(neighbours, vectors, 20) >= 0.9
