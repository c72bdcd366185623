"""Tokenize text using a ``tokenizers`` file, encoding each distinct word only once per worker.

The library takes about a second per megabyte, nearly all of it spent on repeated words. Texts are
therefore split at its pre-tokenizer's boundaries, and only uncached fragments are passed to it.
Fragments that are plain words go directly to its model, which avoids most of the overhead.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerwatch.llm.arrays import to_binary_array, flatten_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")
TEXT_BYTES = 8 * 2**20

_MEMO_BYTES = 64 * 2**20
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Special tokens matching this pattern are never split or mistaken for a word.
_BRACKETED = re.compile(r"[<\[][^\s.,]*")
_PROBE_TEXT = "One, two.\nIt's  3.5 café,\n\n  words.and,more \n x  y... (z)"


class Encoder:
    """Encodes texts without special tokens, and appends ``end_id`` to each.

    Broadcast the encoder so that each worker reuses its cache across tasks. If splitting changes
    the token ids of a probe text, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_path: str, end_id: int) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end = pa.array([np.array([end_id], TOKEN_ID_DTYPE).tobytes()])
        self._fragments = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of all token ids, and the offsets at which each text's ids start."""
        data, text_offsets = flatten_binary_array(texts.cast(pa.binary()))
        splits = (
            _find_split_points(data, text_offsets)
            if self._ignores_cuts
            else np.unique(text_offsets)
        )
        fragments = to_binary_array(data, splits).dictionary_encode()
        lookup = pa.concat_arrays([self._recall(fragments.dictionary), self._end])
        text_starts = np.searchsorted(splits, text_offsets)
        indices = np.insert(
            fragments.indices.to_numpy(), text_starts[1:], len(lookup) - 1
        )
        ids, offsets = flatten_binary_array(lookup.take(indices), TOKEN_ID_DTYPE)
        return ids, offsets[text_starts + np.arange(len(text_starts))]

    def _recall(self, fragments: pa.BinaryArray) -> pa.BinaryArray:
        """Look up the token ids of distinct fragments, encoding and storing any cache misses."""
        while self._fragments.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Evict the newest entries, since the earliest tend to be the most frequent.
            n_retained = len(self._ids) * 3 // 4
            self._fragments, self._ids = (
                self._fragments[:n_retained],
                self._ids[:n_retained],
            )
        hits = pc.index_in(self._fragments, value_set=fragments)
        indices = np.full(len(fragments), -1)
        indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = fragments.filter(indices < 0)
        indices[indices < 0] = len(self._ids) + np.arange(len(misses))
        self._fragments = pa.concat_arrays([self._fragments, misses])
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(misses, self._ignores_cuts)]
        )
        return self._ids.take(indices)

    def _tokenize(self, fragments: pa.BinaryArray, by_words: bool) -> pa.BinaryArray:
        texts = fragments.cast(pa.string())
        word_mask = pc.and_(
            pc.match_substring_regex(texts, f"^ ?[{_LETTERS}]+$"), by_words
        )
        tokenize_word = self._tokenizer.model.tokenize
        char_map = self._spelling
        ids, offsets = array("I"), array("q", [0])
        for text, is_word in zip(np.asarray(texts), np.asarray(word_mask), strict=True):
            if is_word:
                ids.fromlist(
                    [token.id for token in tokenize_word(text.translate(char_map))]
                )
            else:
                (encoding,) = self._tokenizer.encode_batch_fast(
                    [text], add_special_tokens=False
                )
                ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return to_binary_array(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to a single thread, since Spark allocates the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Map each letter, and a word's leading space, to its normalised, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            text = normalizer.normalize_str(text) if normalizer is not None else text
            parts = (
                splitter.pre_tokenize_str(text)
                if splitter is not None
                else [(text, None)]
            )
            return "".join(part for part, _ in parts)

        return str.maketrans(
            {" ": preprocess(" a")[:-1], **{c: preprocess(c) for c in _LETTERS}}
        )

    @cached_property
    def _ignores_cuts(self) -> bool:
        for token in self._tokenizer.get_added_tokens_decoder().values():
            if token.lstrip or token.rstrip or not _BRACKETED.fullmatch(token.content):
                return False
        data, offsets = flatten_binary_array(pa.array([_PROBE_TEXT]))
        unsplit_ids = self._tokenize(to_binary_array(data, offsets), by_words=False)
        split_ids = self._tokenize(
            to_binary_array(data, _find_split_points(data, offsets)), by_words=True
        )
        return np.array_equal(
            flatten_binary_array(unsplit_ids)[0], flatten_binary_array(split_ids)[0]
        )


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split texts into fragments.

    Splits fall between texts, before a word's trailing full stop or comma, and before the first or
    last character of a whitespace run.
    """
    before, after = data[:-1], data[1:]
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    # In UTF-8, non-ASCII whitespace has a leading byte of C2, E1, E2 or E3.
    is_letter = _in_char_range(after | 0x20, "a", "z") | (
        (after > 0xC2) & ~_in_char_range(after, "\xe1", "\xe3")
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = is_whitespace[:-1] & is_letter
    # Trailing whitespace in a text has no following word to attach to.
    is_split[text_offsets - 1] = False
    is_split[1:-1] |= _in_char_range(before, "!", "~") & is_whitespace[1:]
    is_split[1:-1] |= _in_char_range(before, "a", "z") & (
        (after == ord(".")) | (after == ord(","))
    )
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _in_char_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))
