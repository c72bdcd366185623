"""Document quality checks: threshold rules compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.tables import TEXT, WORD, number
from ledgerwatch.settings import SettingsError

# Stop words for English, German, French and Spanish.
STOP_WORDS = (
    *"the of and to a in is that it for was with as on be by this are from have".split(),
    *"der die und den von zu das mit sich des auf für ist im dem nicht ein eine".split(),
    *"de la le et les en un du une que est pour qui dans par pas au sur".split(),
    *"el y los del se las por con no una su para es al lo como".split(),
)

# Metrics available to rules, as SQL over the counts struct ``c``. A 0 / 0 ratio evaluates to 0.
METRICS = {
    "n_words": "c.n_words",
    "mean_word_length": "c.word_chars / greatest(c.n_words, 1)",
    "symbols_per_word": "c.n_symbols / greatest(c.n_words, 1)",
    "exclamations_per_word": "c.n_exclamations / greatest(c.n_words, 1)",
    "stop_word_share": "c.n_stop_words / greatest(c.n_words, 1)",
    "repeat_word_share": "c.n_repeat_words / greatest(c.n_words, 1)",
    "dup_line_share": "c.n_dup_lines / greatest(c.n_lines, 1)",
    "bullet_line_share": "c.n_bullet_lines / greatest(c.n_lines, 1)",
    "ellipsis_line_share": "c.n_ellipsis_lines / greatest(c.n_lines, 1)",
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that passes when a document's metric is within the inclusive bounds."""

    measure: str
    low: float | None = None
    high: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in METRICS:
            raise SettingsError(
                f"no measure {self.measure!r}; choose from {', '.join(METRICS)}"
            )

    def failure(self) -> str:
        """Return SQL that evaluates to the metric name if the rule fails, and null otherwise."""
        bounds = (("<", self.low), (">", self.high))
        metric_sql = METRICS[self.measure]
        conditions = [
            f"{metric_sql} {op} {number(bound)}"
            for op, bound in bounds
            if bound is not None
        ]
        return f"if({' OR '.join(conditions) or 'false'}, '{self.measure}', NULL)"


PROSE_RULES = (
    Rule("n_words", low=50),
    Rule("mean_word_length", low=3, high=12),
    Rule("symbols_per_word", high=0.2),
    Rule("exclamations_per_word", high=0.3),
    Rule("stop_word_share", low=0.02),
    Rule("repeat_word_share", high=0.5),
    Rule("dup_line_share", high=0.5),
    Rule("bullet_line_share", high=0.9),
    Rule("ellipsis_line_share", high=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the text counts, ``failed_rules`` and ``kept`` for each input row.

    All counts are 0 for null or empty text. Texts are processed without truncation, in O(n log n)
    time. Duplicate rows get identical results, and empty input returns no rows.

    Words are separated by ASCII whitespace, and only lines that contain a word are counted.
    ``n_dup_lines`` counts lines that duplicate an earlier line; ``n_repeat_words`` counts words in
    any trigram that occurs more than once.
    """
    return docs.select("doc_id", F.inline(_evaluate_rules(rules, stop_words)))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged and without a shuffle."""
    return docs.filter(_evaluate_rules(rules, stop_words)[0]["kept"])


def case_variants(words: Sequence[str]) -> tuple[str, ...]:
    """Return the lowercase, capitalised and uppercase forms used to match stop words."""
    return tuple(
        case(word) for word in words for case in (str.lower, str.capitalize, str.upper)
    )


def _evaluate_rules(rules: Sequence[Rule], stop_words: Sequence[str]) -> Column:
    """Return an array column containing a single struct of counts and rule results."""
    stop_words_sql = (
        ", ".join(map(_quote_sql_string, case_variants(stop_words))) or "''"
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
        "n_exclamations": "octet_length(body) - octet_length(replace(body, '!'))",
        "n_stop_words": f"size(filter(words, word -> word IN ({stop_words_sql})))",
        "n_repeat_words": f"if(size(words) < 4, 0, {_repeated_word_count_sql()})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_bullet_lines": r"size(filter(lines, line -> line RLIKE r'\A\s*+[-*•]\s'))",
        "n_ellipsis_lines": r"""size(filter(transform(lines, line -> rtrim(' \t\r', line)),
                                line -> endswith(line, '...') OR endswith(line, '…')))""",
    }
    counts_sql = f"struct({', '.join(f'bigint({sql}) AS {name}' for name, sql in counts.items())})"
    counts_sql = _let(
        "lines", rf"filter(split(body, '\n'), line -> line RLIKE {WORD})", counts_sql
    )
    counts_sql = _let("words", f"regexp_extract_all(body, {WORD}, 0)", counts_sql)
    failures = ", ".join(rule.failure() for rule in rules) or "string(NULL)"
    fields = ", ".join(f"c.{name} AS {name}" for name in counts)
    result_sql = _let(
        "failed",
        f"array_compact(array({failures}))",
        f"struct({fields}, failed AS failed_rules, size(failed) = 0 AS kept)",
    )
    return F.expr(
        f"transform(array({_let('body', TEXT, counts_sql)}), c -> {result_sql})"
    )


def _repeated_word_count_sql() -> str:
    """Return SQL that counts the words in repeated trigrams, counting overlaps only once.

    Sorting makes duplicate trigrams adjacent. Integers sort much faster than strings, so only
    trigrams with a repeated hash are compared as strings.
    """
    key_expr = "shiftleft(xxhash64(words[i], words[i + 1], words[i + 2]), 32) + i"
    keys = f"sort_array(transform(sequence(0, size(words) - 3), i -> {key_expr}))"
    is_dup_hash = " OR ".join(
        f"shiftright(key ^ get(keys, i {op} 1), 32) = 0" for op in "-+"
    )
    candidates = _let("keys", keys, f"filter(keys, (key, i) -> {is_dup_hash})")
    trigrams = f"""sort_array(transform(transform({candidates}, key -> int(key & {2**32 - 1})),
        i -> struct(concat_ws(' ', words[i], words[i + 1], words[i + 2]) AS gram, i AS first)))"""
    is_dup_trigram = (
        "(w, i) -> w.gram IN (get(windows, i - 1).gram, get(windows, i + 1).gram)"
    )
    starts = _let(
        "windows", trigrams, f"sort_array(filter(windows, {is_dup_trigram}).first)"
    )
    span_lengths = (
        "transform(firsts, (first, i) -> least(3, get(firsts, i + 1) - first))"
    )
    return _let(
        "firsts", starts, f"aggregate({span_lengths}, 0, (total, n) -> total + n)"
    )


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated only once.

    The optimizer may inline a column expression into a loop, but does not inline this binding.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
