"""Classify toxic text using character n-grams scaled by naive Bayes log-count ratios.

See Wang and Manning, "Baselines and bigrams", 2012. Each feature is an n-gram's binary presence
times its ratio, and the classifier is a logistic regression. Features are not length-normalised, so
an insult counts the same at the end of a long text as in a short one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.arrays import run_starts
from ledgerwatch.llm.tables import TEXT, nth_largest
from ledgerwatch.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    map_texts,
    ship_package,
)
from ledgerwatch.sources import files
from ledgerwatch.workspace import materialize

NGRAM_SIZES = range(3, 7)

# Map all ASCII punctuation and whitespace to a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFILTER_SHIFT = 14


def hash_ngrams(text: str) -> np.ndarray:
    """Return a 32-bit hash of every n-gram in the lowercased, space-padded text."""
    normalised = f" {text.lower()} ".encode().translate(_NORMALISATION_TABLE).decode()
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    hashes = code_points * _HASH_MULTIPLIER
    hashes_by_size = []
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            hashes_by_size.append(hashes)
    return np.concatenate(hashes_by_size)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model: sorted n-gram hashes, their log-odds weights, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        max_features: int = 2048,
        penalty: float = 0.3,
    ) -> ToxicityModel:
        """Train a model on the labelled documents.

        Null labels and null ids are ignored, and a document with both labels counts as toxic. For
        duplicate ids, the lexicographically greatest text is used. Unless both classes are present,
        no features are selected and every text scores the smoothed fraction of toxic examples,
        which is 1/3 for an empty training set.

        Args:
            labels: ``doc_id`` and ``toxic``, 0 or 1.
            max_examples: maximum number of labelled documents to use, sampled by hash.
            max_features: maximum number of n-grams; the most discriminative are selected.
            penalty: regularisation strength, applied to the L1 norm plus half the squared L2 norm.
        """
        examples = _select_training_examples(docs, labels, max_examples)
        n_toxic, n_clean = examples.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        grams, ratios = _log_count_ratios(examples, n_toxic, n_clean, max_features)
        nb_model = cls(grams, ratios, math.log((n_toxic + 0.5) / (n_clean + 1)))
        if not len(grams):
            return nb_model

        def extract_features(texts: pa.StringArray) -> list:
            return [[nb_model.features(text) for text in texts.to_pylist()]]

        table = map_texts(
            examples, extract_features, "present array<int>", ["doc_id", "toxic"]
        ).toArrow()
        table = table.sort_by("doc_id")
        feature_indices = table["present"].combine_chunks()
        targets = table["toxic"].to_numpy()
        coefficients, intercept = _fit_logistic_regression(
            feature_indices, ratios, targets, penalty
        )
        return cls(grams, coefficients * ratios, intercept)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability that its full text is toxic.

        Scores depend only on the text, so duplicate rows score the same. Null or empty texts are
        scored from the intercept alone.
        """
        return docs.select("doc_id", self._column(docs.sparkSession).alias("score"))

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, unchanged and without a shuffle."""
        return docs.filter(self._column(docs.sparkSession) < threshold)

    def features(self, text: str) -> np.ndarray:
        """Return the indices into ``grams`` of the n-grams present in the text."""
        hashes = hash_ngrams(text)
        candidates = _sorted_unique(
            hashes[self._sieve.take(hashes >> _PREFILTER_SHIFT)]
        )
        indices = np.searchsorted(self.grams, candidates, "right") - 1
        return indices[self.grams[indices] == candidates].astype(np.int32)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file."""
        content = {"grams": self.grams.tolist(), "weights": self.weights.tolist()}
        files.write_json(spark, path, {**content, "intercept": self.intercept})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Read a saved model."""
        saved = files.read_json(spark, path)
        grams = np.array(saved["grams"], np.uint32)
        return cls(grams, np.array(saved["weights"], float), saved["intercept"])

    @cached_property
    def _sieve(self) -> np.ndarray:
        """A prefilter that rejects most n-grams by hash prefix and fits in the CPU cache."""
        prefilter = np.zeros(2 ** (32 - _PREFILTER_SHIFT), bool)
        prefilter[self.grams >> _PREFILTER_SHIFT] = True
        return prefilter

    def _column(self, spark: SparkSession) -> Column:
        ship_package(spark)

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            weight_sums = [
                self.weights[self.features(text.as_py())].sum() for text in texts
            ]
            return pa.array(_sigmoid(np.array(weight_sums) + self.intercept))

        return toxicity(F.expr(TEXT))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled texts, broadcasting the ids to avoid shuffling the corpus."""
    valid_labels = labels.filter("toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.expr("max(boolean(toxic)) AS toxic")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    texts = docs.selectExpr("doc_id", f"{TEXT} AS text").join(
        F.broadcast(sample), "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "toxic").agg(F.expr("max(text) AS text"))
    )


def _log_count_ratios(
    examples: DataFrame, n_toxic: int, n_clean: int, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top n-grams by likelihood-ratio test; return sorted hashes and their ratios."""
    if not n_toxic or not n_clean:
        return np.empty(0, np.uint32), np.empty(0)

    def count_ngrams(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches):
            doc_grams = [
                _sorted_unique(hash_ngrams(text)) for text in batch["text"].to_pylist()
            ]
            grams = np.concatenate(doc_grams)
            is_toxic = np.repeat(batch["toxic"].to_pylist(), list(map(len, doc_grams)))
            for toxic in (True, False):
                unique_grams, counts = np.unique(
                    grams[is_toxic == toxic], return_counts=True
                )
                yield [unique_grams, counts * toxic, counts * (not toxic)]

    def log_likelihood_sql(hits: str, n: int) -> str:
        terms = (
            f"coalesce(({k}) * ln(({k}) / {n}), 0)" for k in (hits, f"{n} - ({hits})")
        )
        return f"({' + '.join(terms)})"

    per_class_loglik = (
        f"{log_likelihood_sql('p', n_toxic)} + {log_likelihood_sql('q', n_clean)}"
    )
    gain = f"{per_class_loglik} - {log_likelihood_sql('p + q', n_toxic + n_clean)}"
    # Smooth each class in proportion to its size, so rare n-grams are not biased towards either.
    prior = 2 / (n_toxic + n_clean)
    ratio = f"ln((p / {n_toxic} + {prior}D) / (q / {n_clean} + {prior}D))"
    scored = materialize(
        map_batches(examples, count_ngrams, "gram long, p long, q long")
        .groupBy("gram")
        .agg(F.expr("sum(p) AS p"), F.expr("sum(q) AS q"))
        .selectExpr("gram", f"{ratio} AS ratio", f"{gain} AS gain")
    )
    candidates = scored.filter(
        F.col("gain") >= (nth_largest(scored, "gain", limit) or 0)
    )
    selected = (
        candidates.orderBy(F.desc("gain"), "gram")
        .limit(limit)
        .toArrow()
        .sort_by("gram")
    )
    return selected["gram"].to_numpy().astype(np.uint32), selected["ratio"].to_numpy()


def _fit_logistic_regression(
    feature_indices: pa.ListArray,
    ratios: np.ndarray,
    targets: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative coefficients by coordinate descent with an elastic-net penalty.

    The L1 term drives most coefficients to 0. Without it, the small weights of many harmless
    n-grams would add up to false positives on long texts.
    """
    columns = feature_indices.flatten().to_numpy()
    rows = feature_indices.value_parent_indices().to_numpy()[
        np.argsort(columns, kind="stable")
    ]
    rows_by_feature = np.split(
        rows, np.cumsum(np.bincount(columns, minlength=len(ratios)))[:-1]
    )
    coefficients = np.zeros(len(ratios))
    intercept = math.log(targets.mean() / (1 - targets.mean()))
    weight_sums = np.zeros(len(targets))
    update_order = np.argsort(-np.abs(ratios), kind="stable")
    for iteration in range(50):
        for j in update_order[(coefficients[update_order] > 0) | (iteration % 10 == 0)]:
            row_ids, ratio = rows_by_feature[j], ratios[j]
            probs = _sigmoid(weight_sums[row_ids] + intercept)
            gradient = ratio * (probs - targets[row_ids]).sum() + penalty * (
                1 + coefficients[j]
            )
            hessian = ratio**2 * (probs * (1 - probs)).sum() + penalty
            # Clip the Newton step so that no log odds change by more than 1.
            step = max(
                -gradient / max(hessian, abs(gradient * ratio)), -coefficients[j]
            )
            coefficients[j] += step
            weight_sums[row_ids] += step * ratio
        probs = _sigmoid(weight_sums + intercept)
        gradient = (probs - targets).sum()
        intercept -= gradient / max((probs * (1 - probs)).sum(), abs(gradient))
    return coefficients, float(intercept)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[run_starts(ordered)]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
