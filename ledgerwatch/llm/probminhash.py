"""Weighted word shingles, ProbMinHash signatures, and the probability Jaccard index they estimate.

See Ertl, "ProbMinHash", 2020, and Moulton and Jiang, "Maximally consistent sampling and the Jaccard
index of probability distributions", 2018. If no shingle repeats, this equals standard Jaccard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerwatch.llm.arrays import TokenizedTexts, sizes_to_offsets, run_starts

BITMAP_WORDS = 16

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_ARRIVALS_PER_STEP = 2**15


def compute_shingles(
    texts: pa.StringArray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted hashes, weights and offsets for each lowercased text's distinct shingles.

    A shingle that occurs n times has weight 1 + ln n, so one repeated line cannot dominate its
    text. A text with fewer than ``size`` words yields one shingle; one with no words yields none.
    """
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    multipliers = _odd_numbers(size)
    shingles, counts = [], []
    for word_hashes in np.split(hashes, sizes_to_offsets(words.counts)[1:-1]):
        sorted_shingles = (
            np.sort(np.correlate(word_hashes, multipliers[: len(word_hashes)]))
            if len(word_hashes)
            else word_hashes
        )
        starts = run_starts(sorted_shingles)
        shingles.append(sorted_shingles[starts])
        counts.append(np.diff(starts, append=len(sorted_shingles)))
    weights = 1 + np.log(np.concatenate(counts))
    return np.concatenate(shingles), weights, sizes_to_offsets(list(map(len, shingles)))


def compute_signatures(
    shingles: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return each text's ProbMinHash signature: the shingle with the earliest arrival per slot.

    Each shingle seeds a Poisson process with its weight as the rate, and each arrival is assigned
    to a random slot. Sampling stops for a shingle once its arrival time exceeds every slot minimum
    of its text, so a text costs about one arrival per shingle plus ``n_slots * ln(n_slots)``.
    """
    n_texts = len(offsets) - 1
    min_times = np.full((n_texts, n_slots), np.inf)
    signatures = np.zeros((n_texts, n_slots), np.uint64)
    text_idx = np.repeat(np.arange(n_texts), np.diff(offsets))
    last_times, n_drawn = np.zeros(len(shingles)), 0
    while len(shingles):
        # With few shingles, draw many arrivals per step; extra arrivals do not affect the result.
        batch_size = int(np.clip(_ARRIVALS_PER_STEP // len(shingles), 1, n_slots))
        counters = np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)
        random_bits = _mix(shingles + counters[:, None] * _GOLDEN_GAMMA).view(np.int64)
        times = -np.log(((random_bits & (2**40 - 1)) + 0.5) / 2**40) / weights
        times[0] += last_times
        for i in range(1, batch_size):
            times[i] += times[i - 1]
        slot_idx = (
            text_idx * n_slots + ((random_bits >> 40 & (2**24 - 1)) * n_slots >> 24)
        ).ravel()
        np.minimum.at(min_times.ravel(), slot_idx, times.ravel())
        earliest = np.flatnonzero(min_times.ravel()[slot_idx] == times.ravel())
        signatures.ravel()[slot_idx[earliest]] = shingles[earliest % len(shingles)]

        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
        shingles = shingles[active]
        weights = weights[active]
        text_idx = text_idx[active]
        last_times = times[-1][active]
        n_drawn = n_drawn + batch_size
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per text and LSH band. Keys of different bands collide only by chance."""
    terms = signatures * _odd_numbers(signatures.shape[1])
    return _mix(terms.reshape(len(signatures), n_bands, -1).sum(axis=2)).view(np.int64)


def parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a bitmap of ``BITMAP_WORDS`` 64-bit words per text, toggling one bit per shingle.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    number of differing shingles. See Sandes, Teodoro and Melo, "Bitmap filter", 2020.
    """
    bitmaps = np.zeros((len(offsets) - 1, BITMAP_WORDS), np.int64)
    text_idx = np.repeat(np.arange(len(bitmaps)), np.diff(offsets))
    bits = _mix(shingles.copy()).view(np.int64) % (64 * BITMAP_WORDS)
    np.bitwise_xor.at(
        bitmaps.ravel(), text_idx * BITMAP_WORDS + bits // 64, 1 << bits % 64
    )
    return bitmaps


def probability_jaccard(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    """Return the exact index: the sum over shared i of 1 / sum_j max(xj / xi, yj / yi).

    Sorted by x / y, the maximum is the y term up to i and the x term after, so prefix sums suffice.
    """
    _, idx, other_idx = np.intersect1d(
        shingles, other_shingles, assume_unique=True, return_indices=True
    )
    order = np.argsort(weights[idx] / other_weights[other_idx], kind="stable")
    x = weights[idx[order]]
    y = other_weights[other_idx[order]]
    x_mass = weights.sum() - np.cumsum(x)
    y_mass = other_weights.sum() - y.sum() + np.cumsum(y)
    return float((1 / (x_mass / x + y_mass / y)).sum())


def _odd_numbers(n: int) -> np.ndarray:
    return _mix(np.arange(1, n + 1, dtype=np.uint64) * _GOLDEN_GAMMA) | np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to the values in place."""
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values
