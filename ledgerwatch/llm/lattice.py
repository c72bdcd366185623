"""Compute word probabilities under a unigram subword model, summed over all segmentations.

See Kudo, "Subword regularization", 2018. Pieces are byte strings, and a leading space marks the
start of a word. Pieces never cross word boundaries, so a text's lattice is the concatenation of
its word lattices.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from ledgerwatch.llm.arrays import flatten_binary_array, run_starts, concat_ranges


class Vocabulary:
    """Subword pieces with their natural log probabilities. Must include every single byte."""

    def __init__(self, scores: Mapping[bytes, float]) -> None:
        self.pieces: Sequence[bytes] = list(scores)
        self.log_probs = np.fromiter(scores.values(), float, len(scores))

    @classmethod
    def from_sentencepiece(cls, model_path: str) -> Vocabulary:
        """Load pieces and scores from a SentencePiece model, adding any missing single bytes.

        A unigram model's scores are log probabilities. A BPE model's scores are negated ranks,
        which are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        raw_scores = {
            model.id_to_piece(piece_id)
            .replace("▁", " ")
            .encode(): model.get_score(piece_id)
            for piece_id in range(model.get_piece_size())
            if not any(check(piece_id) for check in special_token_checks)
        }
        scores = {
            piece: score for piece, score in raw_scores.items() if b" " not in piece[1:]
        }
        if all(score.is_integer() for score in scores.values()):
            ranks = np.minimum(np.abs(list(scores.values())), len(raw_scores))
            scores = dict(zip(scores, -np.log1p(ranks), strict=True))
        single_bytes = (bytes([byte]) for byte in range(256))
        scores = dict.fromkeys(single_bytes, min(scores.values())) | scores
        log_total = np.logaddexp.reduce(list(scores.values()))
        return cls({piece: score - log_total for piece, score in scores.items()})

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The node-by-byte transition table (0 if no child) and each node's piece id (-1 if none)."""
        nodes = {b"": 0}
        for piece in self.pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        children = np.zeros((len(nodes), 256), np.min_scalar_type(len(nodes)))
        for prefix, node in nodes.items():
            if prefix:
                children[nodes[prefix[:-1]], prefix[-1]] = node
        node_to_piece = np.full(len(nodes), -1, np.int32)
        node_to_piece[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        return children, node_to_piece


class Lattice:
    """Segmentation lattice for a batch of words: nodes are byte boundaries and edges are pieces."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array) -> None:
        data, offsets = flatten_binary_array(words.cast(pa.binary()))
        text = np.insert(data, offsets, ord(" "))
        sizes = np.diff(offsets) + 1
        starts, ends, piece_ids = _find_piece_matches(vocabulary, text)
        # Each word has one more node than it has bytes, so offset its node ids by the word index.
        word_idx = np.repeat(np.arange(len(words), dtype=np.int32), sizes)[starts]
        depth = concat_ranges(np.zeros_like(sizes), sizes).astype(
            np.min_scalar_type(sizes.max(initial=0))
        )
        order = np.argsort(depth[starts], kind="stable")
        self._word = word_idx[order]
        self._piece = piece_ids[order]
        self._source, self._target = (
            starts[order] + self._word,
            ends[order] + self._word,
        )
        self._steps = np.append(run_starts(depth[starts[order]]), len(order))
        self._first = offsets[:-1] + 2 * np.arange(len(words))
        self._last = self._first + sizes
        self._n_nodes = len(text) + len(words)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        return self._forward(log_probs[self._piece])[self._last]

    def expected_counts(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts by forward-backward, weighted by word frequency."""
        weights = log_probs[self._piece]
        forward = self._forward(weights)
        reversed_steps = (
            slice(start, end) for end, start in pairwise(self._steps[::-1])
        )
        backward = self._sweep(
            self._last, self._target, self._source, weights, reversed_steps
        )
        edge_log_mass = forward[self._source] + weights + backward[self._target]
        posteriors = np.exp(edge_log_mass - forward[self._last][self._word])
        return np.bincount(
            self._piece, posteriors * frequencies[self._word], len(log_probs)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        steps = (slice(start, end) for start, end in pairwise(self._steps))
        return self._sweep(self._first, self._source, self._target, weights, steps)

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        steps: Iterable[slice],
    ) -> np.ndarray:
        """Compute the log mass of all paths from a start node to each node, vectorised over words."""
        log_mass = np.full(self._n_nodes, -np.inf)
        log_mass[start_nodes] = 0
        for step in steps:
            np.logaddexp.at(
                log_mass, targets[step], log_mass[sources[step]] + weights[step]
            )
        return log_mass


def _find_piece_matches(vocabulary: Vocabulary, text: np.ndarray) -> np.ndarray:
    """Return the start offsets, end offsets and piece ids of all vocabulary matches.

    The trie is traversed from all byte offsets at once. The space after each word ends traversal.
    """
    children, node_to_piece = vocabulary.trie
    starts = np.arange(len(text) - 1, dtype=np.int32)
    nodes = np.zeros(len(starts), children.dtype)
    matches, length = [np.empty((3, 0), np.int32)], 0
    while len(starts):
        nodes = children[nodes, text[starts + length]]
        active = np.flatnonzero(nodes)
        starts = starts[active]
        nodes = nodes[active]
        length = length + 1
        piece_ids = node_to_piece[nodes]
        terminal = np.flatnonzero(piece_ids >= 0)
        matches.append(
            np.stack([starts[terminal], starts[terminal] + length, piece_ids[terminal]])
        )
    return np.concatenate(matches, axis=1)
