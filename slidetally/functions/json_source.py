"""JSON operations that preserve the source text of every value.

Spark's JSON functions reserialize values, which rounds long numbers and turns ``1e999`` into a
string. These two helpers therefore run as Python Arrow UDFs and slice the source text instead.
"""

import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ACCEPTED = "accepted"

_ARRAY_START = re.compile(r"[ \t\r\n]*\[[ \t\r\n]*")
_COMMA = re.compile(r"[ \t\r\n]*,[ \t\r\n]*")
_ARRAY_END = re.compile(r"[ \t\r\n]*\][ \t\r\n]*\Z")
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"|\{\s*\}|\[\s*\]|[^\s"{}\[\],:]+|\S')


def parse_object_array(text: Column) -> Column:
    """Parse a document into a ``status`` and, if accepted, the source text of its ``elements``.

    Only a single, strictly valid JSON array of objects is ``accepted``. Any other input gets the
    status ``not_found`` (null input), ``bad_json``, ``not_array`` or ``bad_element``.
    """

    def parse_batch(bodies: pa.Array) -> pa.Array:
        statuses, elements = zip(*[_split_array(body.as_py()) for body in bodies])
        columns = [pa.array(statuses), pa.array(elements, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(columns, ["status", "elements"])

    return arrow_udf(parse_batch, "status string, elements array<string>")(
        text.cast("binary")
    )


def indent_json(text: Column, depth: int = 0) -> Column:
    """Pretty-print valid JSON, one member per line, with two-space indents starting at ``depth``."""

    def indent_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_indent(value or "", depth) for value in texts.to_pylist()], pa.string()
        )

    return arrow_udf(indent_batch, "string")(text)


def _split_array(body: bytes | None) -> tuple[str, list[str] | None]:
    if body is None:
        return "not_found", None
    # Numeric values are unused, so skip converting them. int() rejects NaN and Infinity.
    decoder = json.JSONDecoder(parse_float=len, parse_int=len, parse_constant=int)
    try:
        text, elements = body.decode(), []
        if not (delimiter := _ARRAY_START.match(text)):
            decoder.decode(text)
            return "not_array", None
        end = delimiter.end()
        while not _ARRAY_END.match(text, end):
            if not delimiter:
                return "bad_json", None
            end = decoder.raw_decode(text, delimiter.end())[1]
            elements.append(text[delimiter.end() : end])
            delimiter = _COMMA.match(text, end)
    except (ValueError, RecursionError):
        return "bad_json", None
    if all(element.startswith("{") for element in elements):
        return ACCEPTED, elements
    return "bad_element", None


def _indent(text: str, depth: int) -> str:
    parts = ["  " * depth]
    for token in _TOKEN.findall(text):
        if token in ("{", "[", ","):
            depth += token != ","
            token = f"{token}\n{'  ' * depth}"
        elif token in ("}", "]"):
            depth -= 1
            token = f"\n{'  ' * depth}{token}"
        elif token == ":":
            token = ": "
        elif token[0] in "{[":
            token = token[0] + token[-1]
        parts.append(token)
    return "".join(parts)
