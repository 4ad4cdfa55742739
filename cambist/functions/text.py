"""CSV parsing with built-in Spark expressions.

Spark's CSV reader applies one header to all files and does not expose line numbers. Column order
varies between raw files, and a rejected record must be traceable to its source line.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    translate,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN})?+[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)'


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_lines(payload: Column) -> Column:
    """Strip any leading byte-order mark and split the file contents on LF or CRLF."""
    content = when(
        payload.startswith(_BYTE_ORDER_MARK), substr(payload, lit(2))
    ).otherwise(payload)
    return split(replace(content, lit("\r\n"), lit("\n")), "\n")


def first_non_empty_line(lines: Column) -> Column:
    """Return the first non-empty line, or null if there is none."""
    return get(array_remove(lines, ""), 0)


def split_fields(line: Column) -> Column:
    """Split a line on unquoted commas, preserving quotes. An unterminated quoted field extends to the end of the line."""
    quote_aware_fields = regexp_extract_all(
        concat(lit(","), line), lit(_COMMA_AND_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes within them."""
    unescaped = replace(
        regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return when(field.startswith('"'), concat(unescaped, suffix)).otherwise(field)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)
