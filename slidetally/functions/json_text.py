"""Strict JSON (RFC 8259) parsing on top of ``from_json``.

By default, ``from_json`` accepts single quotes and NaN, ignores content after the first value, and
does not distinguish ``7`` from ``"7"``. Any of these could let a corrupt manifest pass validation.
To verify that the parser consumed all input, a sentinel is appended and checked for in the result.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    from_json,
    get,
    get_json_object,
    lit,
    map_keys,
    octet_length,
    regexp_replace,
    replace,
    substr,
    substring,
    substring_index,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process to avoid collisions with input data.
_END_SENTINEL = secrets.token_hex(8)
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_TAG = "s"
# Spark serializes a number that overflows as "Infinity", including the quotes.
_FIRST_CHARACTERS_OF_OTHER_TYPES = '-0123456789{[tf"'


def parse_object(text: Column) -> Column:
    """Parse a JSON object (the expensive step). Pass the result to ``object_fields``."""
    with_sentinel = concat(lit('{"":'), text, lit(f',"{_END_SENTINEL}":null}}'))
    return from_json(
        with_sentinel, "map<string,map<string,string>>", _STRICT_JSON_OPTIONS
    )


def object_fields(parsed: Column) -> Column:
    """Return a map of top-level keys to values as text, or null if the input is not a valid object.

    Unlike a struct, the map distinguishes a missing key from a null value.
    """
    return when(get(map_keys(parsed), 1) == _END_SENTINEL, parsed[""])


def string_field(fields: Column, text: Column, key: str) -> Column:
    """Return the decoded string for ``key``, or null if it is missing or not a string.

    ``fields`` must come from ``text``, which is reparsed only in the rare case that the value's
    type is ambiguous.
    """
    value = fields[key]
    is_ambiguous = contains(
        lit(_FIRST_CHARACTERS_OF_OTHER_TYPES), substring(value, 1, 1)
    )
    tagged = get_json_object(tag_strings(text), f"$.{_STRING_TAG}{key}")
    return when(is_ambiguous, when(tagged.startswith(_STRING_TAG), value)).otherwise(
        value
    )


def tag_strings(text: Column) -> Column:
    """Prefix every JSON string with a tag, so that value types can be identified after parsing."""
    return regexp_replace(text, _STRING_LITERAL, f'"{_STRING_TAG}$1')


def strip_string_tag(tagged: Column) -> Column:
    """Remove the tag that ``tag_strings`` added to a key or string value."""
    return substr(tagged, lit(2))


def tagged_type(value: Column) -> Column:
    """Return the JSON type of a field value parsed from the output of ``tag_strings``."""
    first_char = substring(value, 1, 1)
    return (
        when(first_char == _STRING_TAG, "string")
        .when(first_char.isNull(), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def scan_nesting_to_brace(fragment: Column) -> tuple[Column, Column]:
    """Return whether the ``}`` after ``fragment`` is in a string, and the depth change through it."""
    without_strings = regexp_replace(fragment, r'(?s)"(?:[^"\\]++|\\.)*+"', "")
    in_string = without_strings.contains('"')
    structure = substring_index(without_strings, '"', 1)

    def count(bracket: str) -> Column:
        return octet_length(structure) - octet_length(replace(structure, lit(bracket)))

    depth_delta = count("{") + count("[") - count("]") - (~in_string).cast("int")
    return in_string, depth_delta
