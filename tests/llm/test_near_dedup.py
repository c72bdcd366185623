"""Test clusters against all-pairs comparison, and signatures against exact probability Jaccard."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm import near_dedup, probminhash
from ledgerwatch.llm.components import find_connected_components
from ledgerwatch.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.brute_force import reference_estimate, cluster_by_all_pairs, weighted
from tests.llm.corpus import (
    to_sorted_tuples,
    replace_words,
    documents,
    make_numbered_docs,
    make_edge_case_docs,
    prose,
)
from tests.support import collect_values


def make_near_duplicate_texts():
    """Build copies above and below the threshold, a chain of edits, and texts sharing a passage."""
    rng, chain = Random(0), [prose(2, 150)]
    for step in range(25):
        chain.append(replace_words(chain[-1], rng.sample(range(150), 2), step))
    copies = [
        replace_words(prose(1, 150), rng.sample(range(150), 1 + i % 4), i)
        for i in range(70)
    ]
    overlapping = [f"{prose(3, 100)} {prose(100 + i, 8 + i)}" for i in range(40)]
    texts = [
        *chain,
        *copies,
        *overlapping,
        *[prose(4)] * 30,
        *map(prose, range(5, 25)),
        "A b",
        "a  B",
    ]
    rng.shuffle(texts)
    return texts


def test_signatures_estimate_probability_jaccard_of_weighted_shingles():
    texts = [prose(1, 60) + " a b c d e" * 9, prose(1, 50) + " a b c d e" * 2]
    shingles, weights, offsets = probminhash.compute_shingles(pa.array(texts), 5)
    jaccard_args = (
        array[start:end]
        for start, end in pairwise(offsets)
        for array in (shingles, weights)
    )
    exact_jaccard = reference_estimate(*map(weighted, texts))
    assert probminhash.probability_jaccard(*jaccard_args) == pytest.approx(
        exact_jaccard
    )
    signature_a, signature_b = probminhash.compute_signatures(
        shingles, weights, offsets, 20_000
    )
    assert (signature_a == signature_b).mean() == pytest.approx(exact_jaccard, abs=0.01)
    selection_rates = [
        (signature_a == shingle).mean() for shingle in shingles[: offsets[1]]
    ]
    weights_a = weights[: offsets[1]]
    np.testing.assert_allclose(selection_rates, weights_a / weights_a.sum(), atol=0.005)


def test_signatures_are_independent_of_early_stopping_and_batching(monkeypatch):
    def compute_text_signatures(texts):
        return probminhash.compute_signatures(
            *probminhash.compute_shingles(pa.array(texts), 5), 64
        )

    texts = ["one", prose(1, 9), "", prose(2, 300)]
    unbatched = np.concatenate([compute_text_signatures([text]) for text in texts])
    monkeypatch.setattr(probminhash, "_ARRIVALS_PER_STEP", 1)
    assert np.array_equal(compute_text_signatures(texts), unbatched)


def test_bitmap_hamming_distance_is_lower_bound_on_symmetric_difference():
    texts = ["", "one", prose(9, 5000), *make_near_duplicate_texts()]
    shingles, _, offsets = probminhash.compute_shingles(pa.array(texts), 5)
    bitmaps = probminhash.parity_bitmaps(shingles, offsets)
    shingles_with_bitmaps = zip(map(weighted, texts), bitmaps, strict=True)
    for (x, x_bits), (y, y_bits) in combinations(shingles_with_bitmaps, 2):
        assert np.bitwise_count((x_bits ^ y_bits).view("u8")).sum() <= len(
            x.keys() ^ y.keys()
        )


@pytest.mark.parametrize(
    ("session", "crowd"), [("spark", 8), ("cramped", 2), ("spark", 1000)]
)
def test_clusters_match_all_pairs_reference(request, session, crowd):
    texts = make_near_duplicate_texts()
    docs_df = make_numbered_docs(request.getfixturevalue(session), texts)
    clusters_df = cluster_near_duplicates(docs_df, SimilarityConfig(crowd=crowd))
    expected = [
        (cluster_id, cluster_id == doc_id)
        for doc_id, cluster_id in enumerate(cluster_by_all_pairs(texts))
    ]
    assert collect_values(clusters_df, "class_id", "kept", by="doc_id") == expected


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs passed to each exact verification."""
    pair_counts = []
    original_verify = near_dedup._verified

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_verified", verify_spy)
    return pair_counts


def test_large_buckets_need_few_comparisons_per_document(spark, compared):
    copies = [replace_words(prose(1), [i % 120], i) for i in range(1000)]
    overlapping = [f"{prose(2, 100)} {prose(100 + i, 25)}" for i in range(1000)]
    clusters_df = cluster_near_duplicates(
        make_numbered_docs(spark, copies + overlapping)
    )
    assert collect_values(clusters_df, "class_id", by="doc_id") == [0] * 1000 + list(
        range(1000, 2000)
    )
    assert sum(compared) < 5000


def test_variants_just_below_threshold_avoid_all_pairs_comparison(spark, compared):
    """The template is excluded, so only variants edited at the same positions are near-duplicates."""
    edit_positions = [sorted(Random(i).sample(range(5, 145, 5), 3)) for i in range(600)]
    variants = [
        replace_words(prose(1, 150), positions, i)
        for i, positions in enumerate(edit_positions)
    ]
    clusters_df = cluster_near_duplicates(make_numbered_docs(spark, variants))
    assert collect_values(clusters_df, "class_id", by="doc_id") == list(
        map(edit_positions.index, edit_positions)
    )
    assert sum(compared) < 3000


def test_keeps_one_unmodified_row_per_cluster_for_edge_case_docs(spark):
    originals = {None: prose(27), 50: prose(23, 30_000)}
    near_duplicates = [
        (doc_id, replace_words(text, [5], 0), None)
        for doc_id, text in originals.items()
    ]
    docs_df = documents(spark, make_edge_case_docs() + near_duplicates)
    dropped = {(21, ""), (None, None), (26, prose(3, 111))}
    expected = [
        doc for doc in dict.fromkeys(make_edge_case_docs()) if doc[:2] not in dropped
    ]
    assert to_sorted_tuples(drop_near_duplicates(docs_df)) == to_sorted_tuples(
        documents(spark, expected)
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_long_path_forms_single_connected_component(spark):
    path = Random(0).sample(range(1, 121), 120)
    edges = [*pairwise(path), (300, 200), (200, 300), (7, 7)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    assert dict(find_connected_components(edges_df).collect()) == dict.fromkeys(
        range(2, 121), 1
    ) | {300: 200}
