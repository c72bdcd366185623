"""Score documents by their probability under a subword lattice model and a word-level baseline.

The model is initialised from the pieces and scores of an existing vocabulary, then adapted to the
corpus by a few expectation maximisation (EM) passes over the training word counts.
Texts are ASCII-lowercased and tokenized into words followed by one end-of-sequence (EOS) token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import TokenizedTexts, sizes_to_offsets
from ledgerwatch.llm.lattice import Lattice, Vocabulary
from ledgerwatch.llm.tables import TEXT, nth_largest, number
from ledgerwatch.llm.tasks import Batches, slice_batches, map_batches, map_texts
from ledgerwatch.sources import files
from ledgerwatch.workspace import materialize

# Additive smoothing applied to every count to avoid zero probabilities.
_SMOOTHING = 0.5
_LATTICE_BYTES = 2**17
_COMMON_WORD_BYTES = 32


@dataclass(frozen=True)
class LanguageModel:
    """A unigram language model fitted to the training documents.

    Attributes:
        vocabulary: the broadcast subword vocabulary.
        log_probs: the natural log probability of each piece, followed by that of the EOS token.
        word_counts: every training ``word`` with its count ``n``.
        n_documents: the number of training documents, which is also the number of EOS tokens.
        n_words: the total number of training words.
        n_distinct: the number of distinct training words.
    """

    vocabulary: Broadcast
    log_probs: np.ndarray
    word_counts: DataFrame
    n_documents: int
    n_words: int
    n_distinct: int

    @classmethod
    def fit(
        cls, docs: DataFrame, vocabulary: Vocabulary, n_passes: int = 2
    ) -> LanguageModel:
        """Fit on all rows, including duplicates. With no words or passes, keep the initial scores."""
        vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
        partial_counts = map_batches(
            docs.selectExpr(f"{TEXT} AS text"), _count_words, "word string, n long"
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(F.expr("sum(n) AS n"))
        )
        n_words, n_distinct = word_counts.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        n_documents = docs.count()
        eos_prob = (n_documents + _SMOOTHING) / (n_words + n_documents + 2 * _SMOOTHING)
        log_probs = np.append(
            vocabulary.log_probs + math.log1p(-eos_prob), math.log(eos_prob)
        )
        for _ in range(n_passes if n_words else 0):
            counts = (
                np.append(
                    _expected_piece_counts(word_counts, vocabulary_bc, log_probs),
                    n_documents,
                )
                + _SMOOTHING
            )
            log_probs = np.log(counts / counts.sum())
        return cls(
            vocabulary_bc, log_probs, word_counts, n_documents, n_words, n_distinct
        )

    def save(self, path: str) -> None:
        """Save to a directory that contains no model yet. ``model.json`` is written last."""
        self.word_counts.write.parquet(f"{path}/word_counts")
        model_data = {
            "pieces": [piece.hex() for piece in self.vocabulary.value.pieces],
            "given_log_probs": self.vocabulary.value.log_probs.tolist(),
            "log_probs": self.log_probs.tolist(),
            "totals": [self.n_documents, self.n_words, self.n_distinct],
        }
        files.write_json(
            self.word_counts.sparkSession, f"{path}/model.json", model_data
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model. Raise FileNotFoundError if it is missing or partially written."""
        model_data = files.read_json(spark, f"{path}/model.json")
        initial_scores = zip(
            map(bytes.fromhex, model_data["pieces"]),
            model_data["given_log_probs"],
            strict=True,
        )
        vocabulary_bc = spark.sparkContext.broadcast(Vocabulary(dict(initial_scores)))
        word_counts = spark.read.parquet(f"{path}/word_counts")
        return cls(
            vocabulary_bc,
            np.array(model_data["log_probs"]),
            word_counts,
            *model_data["totals"],
        )

    @property
    def n_tokens(self) -> int:
        """The number of training words and EOS tokens."""
        return self.n_words + self.n_documents

    def score(self, docs: DataFrame, n_common: int = 2**18) -> DataFrame:
        """Score full texts, one row per input row. A null or empty text has only the EOS token.

        Args:
            n_common: the maximum number of frequent short words to broadcast with their counts.
                All other words are looked up by a join, so this does not affect the results.

        Returns:
            ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training;
            ``word_score``, the log10 probability from smoothed word counts; and ``score``, the
            log10 probability under the lattice model.
        """
        common_words = self._common_words(n_common)
        scorer = _Scorer(self.vocabulary.value, self.log_probs, common_words)
        scorer_bc = docs.sparkSession.sparkContext.broadcast(scorer)
        schema = "n_words long, score double, gain double, rare array<string>"
        scored = map_texts(docs, lambda texts: scorer_bc.value.score(texts), schema)
        scored = materialize(
            scored.selectExpr("*", "monotonically_increasing_id() AS serial")
        )

        # A token's gain is its log10 probability minus that of an out-of-vocabulary token.
        rare_word_stats = (
            scored.selectExpr("serial", "explode(rare) AS word")
            .join(self.word_counts, "word")
            .groupBy("serial")
            .agg(
                F.expr("count(*) n_found"),
                F.expr(f"sum(log10(1 + n / {_SMOOTHING}D)) more_gain"),
            )
        )
        eos_known = int(self.n_documents > 0)
        vocab_size = self.n_distinct + eos_known + 1
        oov_log_prob = math.log10(
            _SMOOTHING / (self.n_tokens + _SMOOTHING * vocab_size)
        )
        eos_gain = math.log10(1 + self.n_documents / _SMOOTHING)
        gain_expr = f"gain + coalesce(more_gain, 0) + {number(eos_gain)}"
        return scored.join(rare_word_stats, "serial", "left").selectExpr(
            "doc_id",
            "n_words + 1 AS n_tokens",
            f"n_words - size(rare) + coalesce(n_found, 0) + {eos_known} AS n_known",
            f"{gain_expr} + (n_words + 1) * {number(oov_log_prob)} AS word_score",
            "score",
        )

    def _common_words(self, limit: int) -> pa.Table:
        """Collect up to ``limit`` of the most frequent short words, dropping ties across the cutoff."""
        short_words = self.word_counts.filter(
            f"octet_length(word) <= {_COMMON_WORD_BYTES}"
        )
        return short_words.filter(
            F.col("n") > (nth_largest(short_words, "n", limit + 1) or 0)
        ).toArrow()


class _Scorer:
    """Scores texts within a task, caching the log likelihoods of common words per worker."""

    def __init__(
        self, vocabulary: Vocabulary, log_probs: np.ndarray, common_words: pa.Table
    ) -> None:
        self._vocabulary = vocabulary
        self._log_probs = log_probs
        self._common = common_words["word"].cast(pa.string()).combine_chunks()
        # The last entry (index -1) is a sentinel for words outside the common set.
        self._gains = np.append(
            np.log10(1 + common_words["n"].to_numpy() / _SMOOTHING), 0
        )
        self._likelihoods = np.full(len(self._gains), np.nan)

    def score(self, texts: pa.StringArray) -> list:
        """Return each text's word count, lattice score, common-word gain and rare words."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        cache_idx = (
            pc.index_in(words.distinct, value_set=self._common).fill_null(-1).to_numpy()
        )
        log_likelihoods = self._likelihoods[cache_idx]
        missing_idx = np.flatnonzero(np.isnan(log_likelihoods))
        uncached = pa.record_batch(
            {"word": words.distinct.take(missing_idx), "place": missing_idx}
        )
        for batch in slice_batches([uncached], "word", _LATTICE_BYTES):
            lattice = Lattice(self._vocabulary, batch["word"])
            log_likelihoods[batch["place"].to_numpy()] = lattice.log_likelihoods(
                self._log_probs
            )
        self._likelihoods[cache_idx[cache_idx >= 0]] = log_likelihoods[cache_idx >= 0]

        rare_idx = np.flatnonzero((cache_idx < 0)[words.codes])
        offsets = sizes_to_offsets(
            np.bincount(words.texts[rare_idx], minlength=len(texts))
        )
        return [
            words.counts,
            (words.sum_by_text(log_likelihoods) + self._log_probs[-1]) / math.log(10),
            words.sum_by_text(self._gains[cache_idx]),
            pa.ListArray.from_arrays(
                offsets, words.distinct.take(words.codes[rare_idx])
            ),
        ]


def _count_words(batches: Batches) -> Iterator[list]:
    for batch in slice_batches(batches):
        counts = pc.ascii_split_whitespace(
            pc.ascii_lower(batch["text"])
        ).values.value_counts()
        yield counts.filter(pc.not_equal(counts.field("values"), "")).flatten()


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary_bc: Broadcast, log_probs: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over the corpus (E-step), collecting one row per piece."""

    def compute_partial_counts(batches: Batches) -> Iterator[list]:
        piece_counts = np.zeros(len(log_probs))
        for batch in slice_batches(batches, "word", _LATTICE_BYTES):
            lattice = Lattice(vocabulary_bc.value, batch["word"])
            piece_counts += lattice.expected_counts(log_probs, batch["n"].to_numpy())
        yield [np.flatnonzero(piece_counts), piece_counts[piece_counts > 0]]

    partial_counts = map_batches(
        word_counts, compute_partial_counts, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.expr("sum(uses) AS uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_probs) - 1
    )
