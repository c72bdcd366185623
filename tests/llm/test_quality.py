"""Test quality metrics against a Python reference, and each rule against a synthetic violation."""

import re
from collections import Counter
from random import Random

import pytest

from ledgerwatch.llm.quality import PROSE_RULES, Rule, assess_quality, filter_by_quality
from ledgerwatch.settings import SettingsError
from tests.llm.corpus import (
    to_sorted_tuples,
    documents,
    make_numbered_docs,
    make_edge_case_docs,
    prose,
    split_words,
)
from tests.support import get_physical_plan, collect_values

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LOW_QUALITY_TEXTS = {
    "n_words": prose(1, 49),
    "mean_word_length": prose(2) + " " + "x" * 2000,
    "symbols_per_word": prose(3).replace(" ", " | "),
    "exclamations_per_word": prose(4) + "!" * 60,
    "stop_word_share": re.sub(r"\b(the|of|and)\b", "", prose(5)),
    "repeat_word_share": " ".join([prose(6, 30)] * 3),
    "dup_line_share": prose(7) + "\nmenu" * 5,
    "bullet_line_share": "\n".join(f" • {prose(seed, 9)}" for seed in range(9)),
    "ellipsis_line_share": "\n".join(f"{prose(seed, 9)}… \r" for seed in range(9)),
}


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark):
    parts = ["a", "b", "ab", "#", "é", " ", " ", " ", "\n", "\r\n"]
    random_docs = [
        (100 + i, "".join(Random(i).choices(parts, k=i)), None) for i in range(200)
    ]
    docs = [*make_edge_case_docs(), *random_docs, (99, "again " * 100_000, None)]
    expected = [(doc_id, *compute_expected_counts(text)) for doc_id, text, _ in docs]
    assert to_sorted_tuples(
        assess_quality(documents(spark, docs)).select("doc_id", *COUNT_COLUMNS)
    ) == to_sorted_tuples(expected)


def test_each_rule_flags_only_its_own_violation(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.measure for rule in PROSE_RULES]
    quality_df = assess_quality(
        make_numbered_docs(spark, [*LOW_QUALITY_TEXTS.values(), prose(1, 50)])
    )
    expected = [([name], False) for name in LOW_QUALITY_TEXTS] + [([], True)]
    assert collect_values(quality_df, "failed_rules", "kept", by="doc_id") == expected


def test_rules_and_stop_words_are_configurable(spark):
    docs = make_numbered_docs(spark, ["C'est ça", "it is"])
    rules = [Rule("stop_word_share", 0.5, 0.5)]
    assert collect_values(
        filter_by_quality(docs, rules, ["c'est"]), "doc_id", by="doc_id"
    ) == [0]
    assert filter_by_quality(docs, [], []).count() == 2
    with pytest.raises(SettingsError, match="no measure"):
        Rule("charm", low=1)


@pytest.mark.parametrize("rows", [make_edge_case_docs(), []])
def test_filter_returns_passing_rows_unchanged(spark, rows):
    docs = documents(spark, rows)
    assert to_sorted_tuples(filter_by_quality(docs)) == to_sorted_tuples(
        row for row in docs.collect() if compute_expected_counts(row.text)[0] >= 50
    )


def test_plan_prunes_columns_and_has_no_shuffle_join_or_python_udf(
    spark, generated_dir
):
    plan = get_physical_plan(
        assess_quality(spark.read.parquet(str(generated_dir / "documents.parquet")))
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert not re.search("Exchange|Python|Arrow|Join", plan)
