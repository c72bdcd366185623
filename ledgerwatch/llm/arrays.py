"""Helpers for Arrow's variable-length layout: a flat data array plus offsets."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_binary_array(
    values: pa.Array, dtype: np.dtype | str = "u1"
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and offsets of a string or binary array as NumPy arrays."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array without copying ``items``. Inverse of :func:`flatten_binary_array`."""
    offsets_buffer = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(items)]
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each value, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into dictionary-encoded words.

    Attributes:
        distinct: the vocabulary of unique words.
        codes: the index into ``distinct`` of each word, in input order.
        texts: the index of the text that each word belongs to.
        counts: the number of words in each text.
    """

    distinct: pa.StringArray
    codes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        """Tokenize the texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(pc.binary_length(tokens.values), 0)
        words = tokens.values.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(words.dictionary, words.indices.to_numpy(), text_indices, counts)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text. ``values`` must be aligned with ``distinct``."""
        return np.bincount(self.texts, values[self.codes], len(self.counts))
