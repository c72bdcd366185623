"""SQL expression builders for parsing entire CSV files stored in a string column.

Spark's CSV reader requires the same header in all files and silently repairs malformed quoting.
Each upload has its own header and must be rejected if malformed, so uploads are parsed with regexes.
All quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
"""

from __future__ import annotations

from ledgerwatch.functions.text import normalise_column_name

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED = f'"{_QUOTED_CONTENT}"'
_FIELD = rf'(?>{_QUOTED}|(?!")[^,\r\n]*+)'
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: str) -> str:
    """Remove the leading byte order mark (BOM) that some editors add."""
    return f"if(startswith({text}, '\N{BYTE ORDER MARK}'), substr({text}, 2), {text})"


def has_records(text: str) -> str:
    """Check whether the text has at least one non-empty line."""
    return rf"coalesce({text} RLIKE r'[^\r\n]', false)"


def first_record(text: str) -> str:
    """Extract the header record."""
    return f"regexp_extract({text}, r'{_RECORD}', 0)"


def records(text: str) -> str:
    """Split a well-formed file into records, skipping empty lines."""
    return f"regexp_extract_all({text}, r'{_RECORD}', 0)"


def is_well_formed(text: str, max_fields: str) -> str:
    """Check that quoted fields end at a closing quote and no record exceeds ``max_fields``."""
    prefix = rf"\A[\r\n]*+(?:{_FIELD}(?:,{_FIELD}){{0,"
    suffix = r"}+(?:[\r\n]++|\z))*+\z"
    return f"regexp_like({text}, concat(r'{prefix}', string({max_fields} - 1), r'{suffix}'))"


def is_one_record(text: str, max_fields: int) -> str:
    """Check whether the text is a single well-formed record with no line terminator."""
    return rf"({text} RLIKE r'\A{_FIELD}(?:,{_FIELD}){{0,{max_fields - 1}}}+\z')"


def ends_inside_quotes(line: str, starts_in_quotes: bool) -> str:
    """Check whether a quoted field is still open at the end of a line."""
    unclosed_field = rf'(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z'
    pattern = (
        rf'{_QUOTED_CONTENT}(?:\z|",{unclosed_field})'
        if starts_in_quotes
        else unclosed_field
    )
    return rf"""if(contains({line}, '"'), {line} RLIKE r'\A{pattern}', {starts_in_quotes})"""


def split_fields(record: str) -> str:
    """Split a record into fields, preserving their quotes."""
    return f"regexp_extract_all(concat(',', {record}), r',({_FIELD})', 1)"


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def parse_column_names(header: str) -> str:
    """Parse a header record into normalised column names."""
    return f"transform({split_fields(header)}, field -> {normalise_column_name(unquote_field('field'))})"
