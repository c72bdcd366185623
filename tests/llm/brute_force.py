"""Brute-force reference implementations of the LLM operators."""

import math
import re
from collections import Counter
from itertools import accumulate, combinations

import numpy as np

from tests.llm.corpus import split_words


def tokenize_words(text):
    return [*(text or "").encode().lower().split(), None]


def score_by_word_counts(text, counts):
    tokens = tokenize_words(text)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    score = sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), score


def license_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def allocate_capped_budget(docs):
    """Weight sources 1, 2, 3 in name order, cap each at three epochs and reallocate the excess."""
    sizes = Counter()
    for _, text, source in docs:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {name: i % 3 + 1 for i, name in enumerate(sources)}, {}
    while True:
        scale = (sizes.total() - sum(targets.values())) / sum(weights.values())
        caps = {name: 3 * sizes[name] for name in weights}
        capped = {
            name: cap for name, cap in caps.items() if scale * weights[name] > cap
        }
        if not capped:
            return targets | {name: scale * weight for name, weight in weights.items()}
        targets |= capped
        weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }


def weighted(text):
    words = split_words(text.lower())
    counts = Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )
    return Counter({shingle: 1 + math.log(n) for shingle, n in counts.items()})


def reference_estimate(x, y):
    weight_pair_counts = Counter(
        (x[shingle], y[shingle]) for shingle in x.keys() | y.keys()
    )
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weight_pair_counts.items())
        for (xi, yi), n in weight_pair_counts.items()
        if xi and yi
    )


def cluster_by_all_pairs(texts):
    shingles, cluster_ids = list(map(weighted, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = not shingles[a].keys().isdisjoint(shingles[b])
        if texts[a] == texts[b] or (
            overlap and reference_estimate(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def compute_recall(results, points, k):
    """Return mean recall@k, asserting that each query's k results are exactly scored and sorted."""
    recalls = []
    for query_id, rows in results.sort_values("rank").groupby("query_id"):
        scores = points.astype(float) @ points[query_id].astype(float)
        scores[query_id] = -np.inf
        assert (
            list(rows["rank"]) == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        recalls.append(np.isin(np.argsort(-scores)[:k], rows.vec_id).mean())
    return np.mean(recalls)


def assert_contiguous_packing(packed, capacity):
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        *offsets, total_length = accumulate(rows.length, initial=0)
        assert list(rows.offset) == offsets and total_length <= capacity
