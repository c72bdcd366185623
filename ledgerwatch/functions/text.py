"""SQL expression builders for normalising transaction types and column names."""

from __future__ import annotations

_OUTER_SPACE = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"


def strip(text: str) -> str:
    """Strip Unicode whitespace from both ends; ``trim`` would keep tabs and non-breaking spaces."""
    return f"regexp_replace({text}, r'{_OUTER_SPACE}', '')"


def title_case(text: str) -> str:
    """Capitalise every run of letters: ``atm-debit 2nd`` becomes ``Atm-Debit 2Nd``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    """
    spaced = rf"regexp_replace({text}, r'\pL+', ' $0')"
    return rf"regexp_replace(initcap({spaced}), r' (?=\pL)', '')"


def standardise_transaction_type(text: str) -> str:
    """Strip and title-case a transaction type, with a fast path for ``Debit`` and ``Credit``."""
    return f"if({text} IN ('Debit', 'Credit'), {text}, {title_case(strip(text))})"


def debit_indicator(transaction_type: str) -> str:
    """Return 1 if the standardised transaction type is exactly ``Debit``, otherwise 0."""
    return f"int({transaction_type} <=> 'Debit')"


def normalise_column_name(text: str) -> str:
    """Strip and lowercase a CSV header field, replacing spaces with underscores."""
    return f"translate(lower({strip(text)}), ' ', '_')"
