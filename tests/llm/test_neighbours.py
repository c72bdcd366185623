"""Test ``PrefixForest`` approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm.neighbours import PrefixForest
from tests.llm.brute_force import compute_recall
from tests.llm.corpus import EMBEDDING_SCHEMA, to_sorted_tuples
from tests.support import to_pandas


def make_embeddings_df(spark, rows):
    table = pa.Table.from_pylist(
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows],
        EMBEDDING_SCHEMA,
    )
    extra_columns = (
        f"'theirs' AS {name}"
        for name in ("shard", "block", "score", "hashes", "dimension")
    )
    return spark.createDataFrame(table).selectExpr("*", *extra_columns)


@pytest.mark.parametrize("shape", ["even", "clustered", "unequal lengths"])
def test_recall_across_shards_and_blocks(spark, shape):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 32))
    if shape == "clustered":
        points += 3 * rng.normal(size=(40, 32))[rng.integers(40, size=6000)]
    if shape == "unequal lengths":
        points *= rng.lognormal(size=(6000, 1))
    points = points.astype(np.float32)
    df = make_embeddings_df(spark, enumerate(points))
    forest = PrefixForest.build(df, shard_rows=2500)
    neighbours_pdf = to_pandas(
        forest.search(df.filter("vec_id % 10 = 0"), 10, block_rows=400)
    )
    assert (
        neighbours_pdf.query_id.nunique() == 600
        and compute_recall(neighbours_pdf, points, 10) >= 0.9
    )


def test_heavily_duplicated_vector_breaks_ties_by_id(spark):
    points = np.random.default_rng(0).normal(size=(900, 8))
    points[::3] = 9.1
    df = make_embeddings_df(spark, enumerate(points))
    neighbours_df = PrefixForest.build(df, shard_rows=400).search(
        df.filter("vec_id = 6"), 4
    )
    assert to_sorted_tuples(neighbours_df.select("rank", "vec_id")) == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    valid_rows = [
        (1, [1, 0]),
        (2, [-2, 0]),
        (2, [-2, 0]),
        (2, [5, 5]),
        (3, [1e30, 1]),
        (4, [1, 1, 1]),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 5), (None, [1, 1])]
    )
    neighbours_df = PrefixForest.build(df).search(df.filter("vec_id NOT IN (2, 3)"), 20)
    assert to_sorted_tuples(neighbours_df) == [
        (1, 1, 3, float(np.float32(1e30))),
        (1, 2, 2, -2.0),
    ]


def test_index_round_trips_and_load_raises_if_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        PrefixForest.load(spark, tmp_path)
    df = make_embeddings_df(
        spark, enumerate(np.random.default_rng(0).normal(size=(500, 8)))
    )
    forest = PrefixForest.build(df, n_trees=16, shard_rows=200, seed=5)
    forest.save(tmp_path)
    assert to_sorted_tuples(
        PrefixForest.load(spark, tmp_path).search(df, 3)
    ) == to_sorted_tuples(forest.search(df, 3))


def test_search_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    for indexed_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert PrefixForest.build(indexed_df).search(queries_df, 3).isEmpty()
