"""Test seed-based fuzzy matching against full-text edit distance, using synthetic typos."""

from random import Random

import pytest

from ledgerwatch.llm.licenses import Notice, NoticeFinder, find_notices
from ledgerwatch.settings import SettingsError
from tests.llm.brute_force import license_words
from tests.llm.corpus import to_sorted_tuples, documents, make_edge_case_docs, prose


def min_substring_edit_distance(pattern, text):
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(phrase, rng):
    for _ in range(rng.randrange(6)):
        position = rng.randrange(len(phrase))
        suffix = phrase[position + rng.randrange(2) :]
        phrase = phrase[:position] + rng.choice(["", "x", "é", "l", " "]) + suffix
    return phrase


def test_seeded_search_finds_all_matches_with_minimum_edit_distance():
    notice = Notice("gpl", "general public license", 3)
    rng = Random(0)
    finder = NoticeFinder([notice])
    for i in range(600):
        text = f"{prose(i, i % 3)} {apply_random_edits(notice.phrase, rng)} {prose(i, i % 2)}"
        distance = min_substring_edit_distance(
            notice.phrase, f" {' '.join(license_words(text))} "
        )
        assert [match[3] for match in finder.scan(text)[1]] == [distance] * (
            distance <= 3
        ), text


def test_exact_notice_matches_all_whole_word_occurrences():
    _, matches = NoticeFinder([Notice("cc-by", "cc by")]).scan(
        "CC-BY cc\n by, acc by cc bye ÇC BY"
    )
    assert [match[5:] for match in matches] == [
        (0, 0, 5, "CC-BY"),
        (2, 6, 12, "cc\n by"),
    ]


def test_match_offsets_index_original_text_at_end_of_long_document(spark):
    text = f"🙂 {prose(1, 50_000)} -- Licensed under the  (Apahce) LICENSE!"
    docs = [*make_edge_case_docs(), (99, text, None)]
    notices_df = find_notices(documents(spark, docs))
    expected = [(doc_id, len(license_words(text))) for doc_id, text, _ in docs]
    assert to_sorted_tuples(notices_df.select("doc_id", "n_words")) == to_sorted_tuples(
        expected
    )
    (match,) = notices_df.selectExpr("inline(matches)").collect()
    assert (match.label, match.edits, match.word) == ("apache", 2, 50_002)
    assert (
        text[match.start : match.end] == match.passage == "under the  (Apahce) LICENSE"
    )


def test_handles_invalid_utf8(spark):
    docs_df = spark.sql("SELECT 1 AS doc_id, concat(string(X'FF'), ' CC BY') AS text")
    assert find_notices(docs_df).selectExpr("n_words", "matches.start").first() == (
        3,
        [2],
    )


def test_empty_input_returns_no_notices(spark):
    assert find_notices(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("phrase", "max_edits"), [("...", 0), ("mit", 2), ("mit license", -1)]
)
def test_notice_rejects_invalid_phrase_or_max_edits(phrase, max_edits):
    with pytest.raises(SettingsError, match="cannot be sought"):
        Notice("any", phrase, max_edits)
