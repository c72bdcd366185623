"""Test the lattice against exhaustive segmentation, and word counts against a reference."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from ledgerwatch.llm.language_model import LanguageModel
from ledgerwatch.llm.lattice import Lattice, Vocabulary
from ledgerwatch.llm.queries import tokenizer_file
from tests.llm.brute_force import score_by_word_counts, tokenize_words
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_numbered_docs,
    make_edge_case_docs,
    prose,
)
from tests.support import collect_values

TOY_VOCAB_SCORES = {bytes([byte]): -6.0 for byte in range(256)}
TOY_VOCAB_SCORES |= {
    b"a": -1.0,
    b"ab": -1.5,
    b" a": -2.0,
    b"bab": -2.5,
    b" abab": -3.0,
    "é".encode(): -2.0,
}
WORDS = [
    "".join(letters) for size in range(1, 6) for letters in product("abé", repeat=size)
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))


def enumerate_segmentations(text):
    prefixes = [
        text[:size]
        for size in range(1, len(text) + 1)
        if text[:size] in TOY_VOCAB_SCORES
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in enumerate_segmentations(text[len(prefix) :])
    ] or [[]]


def score_by_forward_algorithm(text, scores, eos_log_prob):
    """Compute the log10 likelihood with a byte-level forward pass over the whole text."""
    joined = b"".join(b" " + word for word in tokenize_words(text)[:-1])
    log_alpha = [0.0]
    for stop in range(1, len(joined) + 1):
        starts = [
            start
            for start in range(max(stop - 20, 0), stop)
            if joined[start:stop] in scores
        ]
        log_alpha.append(
            np.logaddexp.reduce([log_alpha[i] + scores[joined[i:stop]] for i in starts])
        )
    return (log_alpha[-1] + eos_log_prob) / math.log(10)


def test_lattice_sums_over_all_segmentations():
    log_likelihoods, expected_counts = [], Counter()
    for frequency, word in enumerate(WORDS):
        segmentations = enumerate_segmentations(b" " + word.encode())
        probs = np.exp(
            [sum(map(TOY_VOCAB_SCORES.get, pieces)) for pieces in segmentations]
        )
        log_likelihoods.append(math.log(probs.sum()))
        for pieces, posterior in zip(segmentations, probs / probs.sum(), strict=True):
            for piece in pieces:
                expected_counts[piece] += frequency * posterior
    toy_vocab = Vocabulary(TOY_VOCAB_SCORES)
    lattice = Lattice(toy_vocab, pa.array(WORDS))
    np.testing.assert_allclose(
        lattice.log_likelihoods(toy_vocab.log_probs), log_likelihoods
    )
    actual = lattice.expected_counts(toy_vocab.log_probs, np.arange(len(WORDS)))
    np.testing.assert_allclose(
        actual, [expected_counts[piece] for piece in TOY_VOCAB_SCORES]
    )


def test_edge_case_scores_match_reference_for_any_broadcast_size(spark, vocabulary):
    train_docs = make_edge_case_docs()[::3]
    model = LanguageModel.fit(documents(spark, train_docs), vocabulary)
    counts = Counter(
        token for _, text, _ in train_docs for token in tokenize_words(text)
    )
    assert model.n_tokens == counts.total() and np.exp(
        model.log_probs
    ).sum() == pytest.approx(1)

    *piece_log_probs, eos_log_prob = model.log_probs
    scores = dict(zip(vocabulary.pieces, piece_log_probs, strict=True))
    expected = sorted(
        (
            doc_id or 0,
            *score_by_word_counts(text, counts),
            score_by_forward_algorithm(text, scores, eos_log_prob),
        )
        for doc_id, text, _ in make_edge_case_docs()
    )
    for n_common in (0, 20, 10_000):
        scored_df = model.score(
            documents(spark, make_edge_case_docs()), n_common
        ).fillna(0, ["doc_id"])
        np.testing.assert_allclose(sorted(scored_df.collect()), expected, rtol=1e-9)


def test_training_raises_held_out_prose_score_and_lowers_noise_score(spark, vocabulary):
    train_df = make_numbered_docs(spark, [prose(0, 30_000)])
    held_out_df = make_numbered_docs(spark, [prose(1), "qz7 " * 120])
    (prose_before, noise_before), (prose_after, noise_after) = (
        collect_values(
            LanguageModel.fit(train_df, vocabulary, n).score(held_out_df),
            "score",
            by="doc_id",
        )
        for n in (0, 2)
    )
    assert noise_after < noise_before and prose_after > max(
        prose_before / 2, noise_after
    )


def test_model_round_trips_and_load_raises_if_missing(spark, vocabulary, tmp_path):
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, tmp_path)
    model = LanguageModel.fit(
        make_numbered_docs(spark, [prose(0), "naïve 日本語", None]), vocabulary
    )
    model.save(tmp_path)
    held_out_df = make_numbered_docs(spark, [prose(1), "日本語 qz7", None])
    assert to_sorted_tuples(
        LanguageModel.load(spark, tmp_path).score(held_out_df)
    ) == to_sorted_tuples(model.score(held_out_df))


def test_fit_and_score_handle_empty_input(spark, vocabulary):
    model = LanguageModel.fit(make_numbered_docs(spark, []), vocabulary)
    assert model.score(make_numbered_docs(spark, [])).isEmpty()
    (row,) = model.score(make_numbered_docs(spark, ["two words"])).collect()
    assert row[1:4] == (3, 0, 0) and -20 < row.score < 0
