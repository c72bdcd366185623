"""Parse exported strings into typed values. Missing or unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwatch.functions.numbers import finite_or_null
from ledgerwatch.schema import quoted

# Missing-value placeholders written by spreadsheets and data tools. Only exact matches count.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Spark's casts alone are too lenient: they accept '12f', 'inf' and a date without a time.
_NUMBER_REGEX = (
    r"\A\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\s*+\z"
)
_TIMESTAMP_REGEX = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)

# Auto-detected date formats. Each Spark pattern maps to a regex that matches the format and a
# replacement that rewrites it as yyyy-MM-dd HH:mm:ss.
DATE_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": ("(....-..-..) (..:..:..)", "$1 $2"),
    "yyyy-MM-dd'T'HH:mm:ss": ("(....-..-..)T(..:..:..)", "$1 $2"),
    "yyyy-MM-dd": ("(....-..-..)", "$1 00:00:00"),
    "MM/dd/yyyy HH:mm": ("(..)/(..)/(....) (..:..)", "$3-$1-$2 $4:00"),
    "MM/dd/yyyy": ("(..)/(..)/(....)", "$3-$1-$2 00:00:00"),
}


def null_if_missing(text: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"if({text} IN ({markers}), NULL, {text})"


def strict_timestamp(text: str) -> str:
    """Return SQL that strictly parses ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``."""
    return f"if({text} RLIKE r'{_TIMESTAMP_REGEX}', try_cast({text} AS timestamp_ntz), NULL)"


def normalise_date_format(text: str) -> str:
    """Return SQL for a struct of the matched format's index (``form``) and normalised ``text``."""
    cases = (
        rf"WHEN {text} RLIKE r'\A{regex}\z' "
        f"THEN struct({index} AS form, regexp_replace({text}, '{regex}', '{replacement}') AS text)"
        for index, (regex, replacement) in enumerate(DATE_FORMATS.values())
    )
    return f"CASE {' '.join(cases)} END"


def parse_text(col_name: str) -> Column:
    """Return a string column with missing-value markers replaced by null."""
    return F.expr(null_if_missing(quoted(col_name)))


def parse_number(col_name: str) -> Column:
    """Parse a decimal string as a finite double, allowing an exponent and surrounding whitespace."""
    text = quoted(col_name)
    return F.expr(
        finite_or_null(
            f"if({text} RLIKE r'{_NUMBER_REGEX}', try_cast({text} AS double), NULL)"
        )
    )


def parse_timestamp(col_name: str, pattern: str | None = None) -> Column:
    """Parse a ``timestamp_ntz`` with a Spark pattern, defaulting to strict ``yyyy-MM-dd HH:mm:ss``."""
    text = quoted(col_name)
    if pattern is None:
        return F.expr(strict_timestamp(text))
    # Round-trip through JSON: only the file format parsers apply a pattern without a time zone
    # and return null for invalid values.
    json_col = F.expr(f"to_json(named_struct('time', {text}))")
    return F.from_json(json_col, "time timestamp_ntz", {"timestampNTZFormat": pattern})[
        "time"
    ]
