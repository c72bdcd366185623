"""Re-Pair grammar compression of a shard's token ids, with random-access decoding.

See Larsson and Moffat, "Off-line dictionary-based compression", 2000. The original algorithm
replaces the single most frequent pair at each step. A pair more frequent than both pairs it overlaps
would be replaced before them, so this version replaces all such occurrences in one vectorized pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerwatch.llm.arrays import sizes_to_offsets, run_starts

_STORAGE_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbols below ``len(alphabet)`` are terminals; the rest each have a rule.

    Attributes:
        alphabet: the token id of each terminal.
        rules: the two symbols that each nonterminal expands to.
        expansion_lengths: the number of tokens in each nonterminal's full expansion.
        sequence: the compressed symbol sequence.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, token_ids: np.ndarray, min_uses: int = 5) -> Grammar:
        """Replace frequent pairs until no new rule would be used at least ``min_uses`` times."""
        is_present = np.bincount(token_ids) > 0
        alphabet = np.flatnonzero(is_present)
        symbols = (np.cumsum(is_present) - 1)[token_ids]
        lengths = np.ones(len(alphabet), np.int64)
        rules = [np.empty((0, 2), np.int64)]
        keep_mask = np.ones(len(token_ids), bool)
        # Left and right positions of each candidate pair. A rare pair can never become frequent.
        left_pos = np.arange(len(token_ids) - 1)
        right_pos = np.arange(1, len(token_ids))
        while len(left_pos):
            pairs = symbols[left_pos] * len(lengths) + symbols[right_pos]
            frequent_pairs, ranks = _ranks(pairs, min_uses)
            overlaps = right_pos[:-1] == left_pos[1:]
            selected = _select_non_overlapping(ranks, overlaps)
            meets_min_uses = (
                np.bincount(ranks[selected], minlength=len(frequent_pairs) + 1)
                >= min_uses
            )
            selected = selected[meets_min_uses[ranks[selected]]]
            if not len(selected):
                break
            rules.append(
                np.column_stack(
                    np.divmod(frequent_pairs[meets_min_uses[1:]], len(lengths))
                )
            )
            symbols[left_pos[selected]] = (
                len(lengths) - 1 + np.cumsum(meets_min_uses)
            )[ranks[selected]]
            keep_mask[right_pos[selected]] = False
            lengths = np.append(lengths, lengths[rules[-1]].sum(axis=1))

            overlapping_next = selected[np.append(overlaps, False)[selected]]
            left_pos[overlapping_next + 1] = left_pos[overlapping_next]
            ranks[selected] = 0
            candidates = np.flatnonzero(ranks > 0)
            left_pos = left_pos[candidates]
            right_pos = right_pos[candidates]
        sequence = symbols[np.flatnonzero(keep_mask)]
        return cls(alphabet, np.concatenate(rules), lengths[len(alphabet) :], sequence)

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        n_terminals = len(self.alphabet)
        lengths = np.append(np.ones(n_terminals, np.int64), self.expansion_lengths)
        left_children, right_children = np.pad(
            self.rules.T.astype(np.intp), ((0, 0), (n_terminals, 0))
        )
        offsets = sizes_to_offsets(lengths[self.sequence])
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.empty(0, _STORAGE_DTYPE)
        low = np.searchsorted(offsets, start, "right") - 1
        high = np.searchsorted(offsets, stop)
        symbols = self.sequence[low:high].astype(np.intp)
        positions = offsets[low:high] - offsets[low]
        decoded = np.empty(offsets[high] - offsets[low], np.intp)
        while len(symbols):
            decoded[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            symbols = symbols[nonterminal_indices]
            positions = positions[nonterminal_indices]
            left_symbols = left_children[symbols]
            symbols = np.concatenate([left_symbols, right_children[symbols]])
            positions = np.concatenate([positions, positions + lengths[left_symbols]])
        return self.alphabet.astype(_STORAGE_DTYPE)[
            decoded[start - offsets[low] : stop - offsets[low]]
        ]

    def to_bytes(self) -> list[bytes]:
        """Serialize the four arrays as little-endian integers, using the smallest symbol dtype."""
        symbol_dtype = _symbol_dtype(len(self.alphabet) + len(self.rules))
        return [
            self.alphabet.astype(_STORAGE_DTYPE).tobytes(),
            self.rules.astype(symbol_dtype).tobytes(),
            self.expansion_lengths.astype(_STORAGE_DTYPE).tobytes(),
            self.sequence.astype(symbol_dtype).tobytes(),
        ]

    @classmethod
    def from_bytes(
        cls, alphabet: bytes, rules: bytes, lengths: bytes, sequence: bytes
    ) -> Grammar:
        """Deserialize a grammar from the output of :meth:`to_bytes`."""
        symbol_dtype = _symbol_dtype(
            (len(alphabet) + len(lengths)) // _STORAGE_DTYPE.itemsize
        )
        return cls(
            np.frombuffer(alphabet, _STORAGE_DTYPE),
            np.frombuffer(rules, symbol_dtype).reshape(-1, 2),
            np.frombuffer(lengths, _STORAGE_DTYPE),
            np.frombuffer(sequence, symbol_dtype),
        )


def _symbol_dtype(n_symbols: int) -> np.dtype:
    return np.min_scalar_type(n_symbols).newbyteorder("<")


def _ranks(pairs: np.ndarray, min_count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return frequent pairs by ascending count, and each occurrence's 1-based rank (0 if rare)."""
    index_bits = len(pairs).bit_length()
    if int(pairs.max()).bit_length() + index_bits < 64:
        # Sorting values with their indices packed in is several times faster than argsort.
        packed = pairs << index_bits
        packed |= np.arange(len(pairs))
        packed.sort()
        sorted_pairs = packed >> index_bits
        order = packed & (2**index_bits - 1)
    else:
        order = np.argsort(pairs)
        sorted_pairs = pairs[order]
    starts = run_starts(sorted_pairs)
    counts = np.diff(starts, append=len(pairs))
    frequent_runs = np.flatnonzero(counts >= min_count)
    frequent_runs = frequent_runs[np.argsort(counts[frequent_runs], kind="stable")]
    run_ranks = np.zeros(len(starts), np.int32)
    run_ranks[frequent_runs] = np.arange(1, len(frequent_runs) + 1)
    ranks = np.empty(len(pairs), np.int32)
    ranks[order] = np.repeat(run_ranks, counts)
    return sorted_pairs[starts[frequent_runs]], ranks


def _select_non_overlapping(ranks: np.ndarray, overlaps: np.ndarray) -> np.ndarray:
    """Select occurrences that outrank those they overlap, alternating within runs like ``aaaa``."""
    is_selected = ranks > 0
    repeats = np.flatnonzero(overlaps & (ranks[1:] == ranks[:-1]) & is_selected[1:]) + 1
    is_selected[:-1] &= ~overlaps | (ranks[:-1] >= ranks[1:])
    is_selected[1:] &= ~overlaps | (ranks[1:] >= ranks[:-1])
    repeat_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    is_selected[repeats[(repeats - repeat_starts) % 2 == 0]] = False
    return np.flatnonzero(is_selected)
