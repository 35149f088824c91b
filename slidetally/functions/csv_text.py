"""Parse whole CSV documents stored in a string column, each with its own header.

``from_csv`` parses a single line against a fixed schema and tolerates unclosed quotes, so it can
neither parse nor validate these documents.

The dialect is comma-delimited with LF or CRLF line endings. A field that starts with a double quote
extends to its closing quote and may contain commas, line breaks and doubled quotes. Backslashes are
literal, whitespace is not trimmed, and a leading byte order mark and empty lines are ignored.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from slidetally.functions.evaluation import let

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long input.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UNQUOTED}'
_LINE = rf'[^"\r\n]++(?=\r?\n|\z)|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+'
_LINE_WITH_OPEN_QUOTE = rf'\A(?:{_FIELD},)*+"{_INSIDE_QUOTES}\z'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def split_csv_lines(text: Column) -> Column:
    """Split a document into lines, header first. Null if it has no lines or an unclosed quote."""
    without_bom = when(
        text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))
    ).otherwise(text)

    def null_if_unclosed_quote(lines: Column) -> Column:
        return when(~has_unclosed_quote(try_element_at(lines, lit(-1))), lines)

    return let(regexp_extract_all(without_bom, lit(_LINE), 0), null_if_unclosed_quote)


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted field."""
    return line.contains('"') & line.rlike(_LINE_WITH_OPEN_QUOTE)


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)


def _unquote_field(field: Column) -> Column:
    without_quotes = replace(field, lit('"'))
    unescaped = replace(regexp_extract(field, _QUOTED_FIELD, 1), lit('""'), lit('"'))
    return (
        when(~field.startswith('"'), field)
        .when(octet_length(field) - octet_length(without_quotes) == 2, without_quotes)
        .otherwise(concat(unescaped, regexp_extract(field, _QUOTED_FIELD, 2)))
    )


def csv_fields(line: Column) -> Column:
    """Parse a line from ``split_csv_lines`` into values. Text after a closing quote is kept as is."""
    unquoted = transform(_split_raw_fields(line), _unquote_field)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def _count_commas(line: Column) -> Column:
    return octet_length(line) - octet_length(replace(line, lit(",")))


def count_csv_fields(line: Column) -> Column:
    """Count the fields that ``csv_fields`` would return, without parsing their values."""
    return when(line.contains('"'), size(_split_raw_fields(line))).otherwise(
        _count_commas(line) + 1
    )


def exceeds_field_count(line: Column, max_fields: Column) -> Column:
    """Check whether a line has over ``max_fields`` fields, short-circuiting on the comma count."""
    return (_count_commas(line) >= max_fields) & (
        size(_split_raw_fields(line)) > max_fields
    )
