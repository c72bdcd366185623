"""Detect short license notices with fuzzy string matching.

A passage within k edits of a notice contains at least one of its k + 1 segments (seeds) unchanged.
One Aho-Corasick pass finds the seeds, and the slower fuzzy matcher runs only on the text near them.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import regex
from pyspark.sql import DataFrame

from ledgerwatch.llm.tasks import map_texts
from ledgerwatch.settings import SettingsError

# Words are runs of ASCII letters, digits and non-ASCII characters.
_WORD = regex.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else 0x20 for byte in range(256)
).lower()
_MATCHES_SCHEMA = """n_words long, matches array<struct<label: string, phrase: string, max_edits: int,
               edits: int, score: double, word: long, start: long, end: long, passage: string>>"""


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALISATION_TABLE).split()


@dataclass(frozen=True)
class Notice:
    """A phrase that identifies a license, with the maximum edit distance allowed for a match.

    Differences in ASCII case and word separators never count as edits. An exact notice
    (``max_edits=0``) must start and end at word boundaries, since it may be short.
    """

    label: str
    phrase: str
    max_edits: int = 0

    def __post_init__(self) -> None:
        if not _split_words(self.phrase) or not 0 <= 2 * self.max_edits < len(
            self.needle
        ):
            raise SettingsError(
                f"{self.phrase!r} cannot be sought with {self.max_edits} edits"
            )

    @property
    def needle(self) -> str:
        """The normalised search phrase, padded with spaces if it must match exactly."""
        normalised = b" ".join(_split_words(self.phrase)).decode()
        return normalised if self.max_edits else f" {normalised} "

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Yield the ``max_edits + 1`` segments of the search phrase with their end offsets."""
        length = len(self.needle)
        n_seeds = self.max_edits + 1
        for i in range(n_seeds):
            end = (i + 1) * length // n_seeds
            yield self.needle[i * length // n_seeds : end], end


# The names and opening words of widely used licenses.
NOTICES = (
    Notice("agpl", "affero general public license", 2),
    Notice("apache", "apache license version", 2),
    Notice("apache", "under the apache license", 2),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("cc-by", "cc by"),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("cc-by-nc", "cc by nc"),
    Notice("cc-by-nc", "attribution noncommercial", 2),
    Notice("cc-by-sa", "cc by sa"),
    Notice("cc-by-sa", "attribution sharealike", 2),
    Notice("gpl", "general public license"),
    Notice("gpl", "gnu general public license", 3),
    Notice("lgpl", "lesser general public license", 2),
    Notice("mit", "mit license"),
    Notice("mit", "under the mit license", 2),
    Notice("mit", "permission is hereby granted free of charge", 4),
    Notice("mpl", "mozilla public license", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("reserved", "all rights reserved"),
    Notice("reserved", "all rights reserved", 2),
)


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Search full texts, returning ``doc_id``, ``n_words`` and ``matches`` for each input row.

    Each match has its notice's fields, the number of ``edits``, a ``score`` (the fraction of the
    phrase left unchanged), the index of its first ``word``, its ``start`` and ``end`` code point
    offsets in the original text, and the matched ``passage``. Matches are sorted by position.
    Every occurrence of an exact notice is reported; overlapping fuzzy matches of the same notice
    are deduplicated, keeping the best.

    A null or empty text has no words and no matches. Duplicate rows get identical results, and
    empty input produces empty output.
    """
    finder_bc = docs.sparkSession.sparkContext.broadcast(NoticeFinder(notices))
    return map_texts(
        docs,
        lambda texts: zip(*map(finder_bc.value.scan, texts.to_pylist()), strict=True),
        _MATCHES_SCHEMA,
    )


class NoticeFinder:
    """Finds candidate notices by exact seed matching and verifies them with fuzzy regexes."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        if not notices:
            raise SettingsError("name at least one notice")
        self._notices = list(dict.fromkeys(notices))
        self._sizes = [len(notice.needle) for notice in self._notices]
        self._patterns = [
            regex.compile(
                f"(?b)(?:{regex.escape(notice.needle)}){{e<={notice.max_edits}}}"
            )
            for notice in self._notices
        ]
        self._seeds = ahocorasick.Automaton()
        for notice_idx, notice in enumerate(self._notices):
            for seed, end in notice.seeds():
                self._seeds.add_word(
                    seed, [*self._seeds.get(seed, []), (notice_idx, end)]
                )
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and notice matches for a text."""
        words = _split_words(text)
        normalised = f" {b' '.join(words).decode()} "
        if not (hits := self._verified(normalised)):
            return len(words), []
        word_spans = [word.span() for word in _WORD.finditer(text)]
        normalised_starts = list(
            accumulate((end - start + 1 for start, end in word_spans), initial=1)
        )

        def to_original_position(offset: int) -> tuple[int, int]:
            word_idx = bisect_right(normalised_starts, offset) - 1
            return (
                word_idx,
                word_spans[word_idx][0] + offset - normalised_starts[word_idx],
            )

        matches = []
        for hit_start, hit_end, edits, notice_idx in hits:
            word_idx, start = to_original_position(
                hit_start + (normalised[hit_start] == " ")
            )
            end = (
                to_original_position(hit_end - 1 - (normalised[hit_end - 1] == " "))[1]
                + 1
            )
            notice = self._notices[notice_idx]
            score = 1 - edits / self._sizes[notice_idx]
            span = word_idx, start, end, text[start:end]
            matches.append(
                (notice.label, notice.phrase, notice.max_edits, edits, score, *span)
            )
        return len(words), matches

    def _verified(self, normalised: str) -> list[tuple[int, int, int, int]]:
        """Return verified matches in the normalised text as (start, end, edits, notice index)."""
        candidates = {
            (notice_idx, last + 1 - end)
            for last, entries in self._seeds.iter(normalised)
            for notice_idx, end in entries
        }
        hits = []
        for notice_idx, start in sorted(candidates):
            max_edits = self._notices[notice_idx].max_edits
            window = (
                max(start - max_edits, 0),
                start + self._sizes[notice_idx] + max_edits,
            )
            if not (match := self._patterns[notice_idx].search(normalised, *window)):
                continue
            hit = (*match.span(), sum(match.fuzzy_counts), notice_idx)
            if (
                max_edits
                and hits
                and hits[-1][3] == notice_idx
                and hits[-1][1] > match.start() + max_edits
            ):
                hits[-1] = min(hits[-1], hit, key=lambda candidate: candidate[2])
            else:
                hits.append(hit)
        return sorted(hits)
