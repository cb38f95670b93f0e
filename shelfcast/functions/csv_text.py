"""SQL expressions that parse RFC 4180 CSV text into records and fields inside the JVM.

A quote is special only at the start of a field, backslashes are literal and nothing is trimmed.
The parsing regexes use possessive quantifiers, so any field takes linear time and constant stack.
"""

NULL_TOKENS = ("", "NA", "NaN")

NUMBER_PATTERNS = {
    "BIGINT": r"\A-?[0-9]{1,18}\z",
    "DOUBLE": r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z",
}

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+\z'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def records_of(text: str) -> str:
    """Split file contents into records, dropping the BOM, line terminators and empty lines."""
    body = f"IF(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"
    return f"regexp_extract_all(coalesce({body}, ''), r'{_RECORD_PATTERN}', 0)"


def ends_inside_quotes(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    pattern = rf"\A{BYTE_ORDER_MARK}?+(?:(?!{_UNCLOSED_QUOTE_PATTERN}){_FIELD_PATTERN},)*+{_UNCLOSED_QUOTE_PATTERN}"
    return f"""contains({line}, '"') AND {line} RLIKE r'{pattern}'"""


def split_fields(record: str) -> str:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = (
        f"regexp_extract_all({record} || ',', r'({_QUOTED_PATTERN}[^,]*+),', 1)"
    )
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF({field} LIKE '"%"', {unquoted}, {field})"""


def null_if_missing(text: str) -> str:
    """Replace any of the ``NULL_TOKENS`` with null."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"IF({text} IN ({tokens}), NULL, {text})"


def matches_numeric_type(text: str, sql_type: str) -> str:
    """Check whether ``text`` is a valid number of the given SQL type. Null input yields null."""
    return f"({text} RLIKE r'{NUMBER_PATTERNS[sql_type]}')"
