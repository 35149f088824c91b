"""Validate and parse submitted sheets, each stored as CSV text in the ``content`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    exists,
    get,
    is_valid_utf8,
    lit,
    nullif,
    posexplode_outer,
    size,
    transform,
    when,
)

from slidetally.functions.csv_text import (
    csv_fields,
    split_csv_lines,
    exceeds_field_count,
)
from slidetally.functions.evaluation import let, evaluate_once

# Columns the renderer requires in every sheet.
REQUIRED_COLUMNS = ("id", "image")

VALID = "valid"
NOT_FOUND = "not_found"


def _parse_sheets(sheets: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Add ``_lines``, ``_header``, ``status``, ``missing`` and ``row_count``."""
    content = col("content")
    lines = col("_lines")
    status = col("status")
    header = col("_header")
    missing_cols = array_except(lit(list(required_cols)), header)
    has_extra_fields = exists(
        lines, lambda line: exceeds_field_count(line, size(header))
    )
    validation_status = (
        when(content.isNull(), NOT_FOUND)
        .when(~is_valid_utf8(content) | lines.isNull() | has_extra_fields, "unparsable")
        .when(size(missing_cols) > 0, "missing_columns")
        .when(size(lines) == 1, "empty")
        .otherwise(VALID)
    )
    return (
        sheets.withColumn("_lines", evaluate_once(split_csv_lines(content)))
        .withColumn("_header", csv_fields(lines[0]))
        .withColumn("status", evaluate_once(validation_status))
        .withColumn(
            "missing", when(status == "missing_columns", array_join(missing_cols, ","))
        )
        .withColumn("row_count", when(status == VALID, size(lines) - 1).cast("long"))
    )


def validate_sheets(
    sheets: DataFrame, required_cols: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Add each sheet's ``status``, ``header``, ``missing`` columns and, if valid, ``row_count``.

    The status is the first match among ``not_found``, ``unparsable`` (invalid UTF-8, no header, an
    unclosed quote or a row with too many fields), ``missing_columns``, ``empty`` and ``valid``.
    Validation is structural only: short rows, empty values, duplicates and extra columns pass.
    """
    header = array_join("_header", ",")
    return (
        _parse_sheets(sheets, required_cols)
        .withColumn("header", header)
        .drop("_lines", "_header")
    )


def explode_sheets(
    sheets: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Explode valid sheets into data rows with a 1-based ``row_no`` and the requested ``columns``.

    A field is null if it is empty, the row is short or the sheet lacks the column. An invalid sheet
    produces a single row with its ``status`` and ``content``.
    """
    lines = col("_lines")
    is_valid = col("status") == VALID
    col_positions = array(*[array_position("_header", name) for name in columns]).cast(
        "array<int>"
    )
    data_lines = posexplode_outer(when(is_valid, F.slice(lines, 2, size(lines))))

    def get_field(index: int) -> Column:
        return nullif(get("_fields", col("_places")[index] - 1), lit(""))

    return (
        _parse_sheets(sheets, REQUIRED_COLUMNS)
        .withColumns(
            {
                "content": when(~is_valid, col("content")),
                "_places": evaluate_once(col_positions),
            }
        )
        .select(
            *sheets.columns, "status", "_places", data_lines.alias("_index", "_line")
        )
        .withColumn("_fields", csv_fields(col("_line")))
        .select(
            *sheets.columns,
            "status",
            (col("_index").cast("long") + 1).alias("row_no"),
            *[get_field(index).alias(name) for index, name in enumerate(columns)],
        )
    )


def extract_sheet_rows(
    sheets: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the data rows from ``explode_sheets``, excluding invalid sheets."""
    return (
        explode_sheets(sheets, columns)
        .filter(col("status") == VALID)
        .drop("status", "content")
    )


def extract_sheet_ids(sheets: DataFrame) -> DataFrame:
    """Return the valid sheets, replacing ``content`` with their distinct non-empty ``ids``."""
    lines = col("_lines")

    def extract_column(position: Column) -> Column:
        data_lines = F.slice(lines, 2, size(lines))
        return transform(data_lines, lambda line: get(csv_fields(line), position - 1))

    raw_ids = let(array_position("_header", "id").cast("int"), extract_column)
    ids = array_distinct(array_remove(array_compact(raw_ids), ""))
    valid_sheets = _parse_sheets(sheets, REQUIRED_COLUMNS).filter(
        col("status") == VALID
    )
    return valid_sheets.select(*sheets.columns, ids.alias("ids")).drop("content")
