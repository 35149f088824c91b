"""Read, write and validate samplesheets, the CSV lists of images passed to the renderer.

A sheet is a single named CSV file regardless of size. Spark sorts, formats, validates and reads it
in parallel. Only concatenating the part files is sequential, after which a single rename replaces
the previous sheet. Use ``write_sheet_parts`` to skip the concatenation.
"""

import posixpath
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    assert_true,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    is_valid_utf8,
    isnull,
    left,
    length,
    lit,
    min_by,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StructType

from slidetally.functions.csv_text import (
    csv_fields,
    count_csv_fields,
    has_unclosed_quote,
)
from slidetally.functions.evaluation import evaluate_once
from slidetally.operators.backlog import sort_backlog
from slidetally.operators.sampling import SAMPLE_SIZE, check_sample_size, sample_exact
from slidetally.operators.sheets import REQUIRED_COLUMNS
from slidetally.sources import files
from slidetally.sources.files import (
    StoragePath,
    to_path_list,
    literal_path,
    create_local_df,
)
from slidetally.sources.scratch import materialize
from slidetally.sources.split_text import split_records
from slidetally.sources.versions import VersionedFolder

# The schema and file names that the renderer expects.
SHEET_SCHEMA = (
    "id string, image string, he boolean, convert boolean, type string, center string, "
    "miniature boolean, minerva boolean, cloud_provider string"
)
SHEET_FOLDER = "samplesheet"
SHEET_NAME = "samplesheet.csv"
SAMPLE_SHEET_NAME = "samplesheet-sample{size}.csv"
PARTS_FOLDER = "parts"
SHEET_LIST_NAME = "sheets.txt"

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}


class InvalidSheet(ValueError):
    """Raised when a sheet exists but fails the launcher's validation."""


class SheetSummary(NamedTuple):
    """Header and row count of a sheet that passed the launcher's validation."""

    header: str
    row_count: int


def sheet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a sheet CSV writer: ``True``/``False``, empty nulls, doubled quotes, no trimming."""
    bool_columns = [name for name, dtype in df.dtypes if dtype == "boolean"]
    formatted = {
        name: when(col(name), "True").when(~col(name), "False") for name in bool_columns
    }
    return (
        df.withColumns(formatted)
        .write.format("csv")
        .options(**_CSV_OPTIONS, emptyValue="")
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    )


def write_csv_file(df: DataFrame, path: str) -> None:
    """Overwrite the file at ``path`` with ``df`` in the sheet CSV dialect, preserving row order."""
    write_parts = sheet_writer(df).option("header", False).save
    files.publish_concatenated(
        df.sparkSession, path, write_parts, head=",".join(df.columns) + "\n"
    )


def write_sheet(sheet: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``sheet``, sorted by id descending. Input rows may carry counts."""
    write_csv_file(sort_backlog(sheet), path)


def write_sheet_parts(sheet: DataFrame, out_dir: str, rows_per_part: int) -> str:
    """Write sorted part files that are each a valid sheet, and return the path of their listing."""
    spark = sheet.sparkSession
    with VersionedFolder(
        spark, posixpath.join(out_dir, PARTS_FOLDER)
    ).publish() as folder:
        sheet_writer(sort_backlog(sheet)).save(folder, maxRecordsPerFile=rows_per_part)
    return publish_sheet_list(spark, out_dir, folder)


def publish_sheet_list(spark: SparkSession, out_dir: str, folder: str) -> str:
    """Overwrite the listing in ``out_dir`` with the sheet paths under ``folder``, in natural order.

    Downstream tools use this listing to distinguish current sheets from those of earlier runs.
    """
    path = posixpath.join(out_dir, SHEET_LIST_NAME)
    files_df = files.list_files(spark, [literal_path(folder)])
    natural_sort_key = regexp_replace(
        regexp_replace("uri", r"(\d+)", "0" * 12 + "$1"), r"\d*(\d{12})", "$1"
    )
    paths = files_df.orderBy(natural_sort_key).select(files.uri_to_path(col("uri")))
    files.publish_concatenated(spark, path, paths.write.text)
    return path


def write_samplesheet(sheet: DataFrame, out_dir: str) -> str | None:
    """Write the full sheet and return its path. If empty, keep any existing file and return None."""
    if sheet.isEmpty():
        return None
    path = posixpath.join(out_dir, SHEET_NAME)
    write_sheet(sheet, path)
    return path


def write_sample_sheet(
    sheet: DataFrame, out_dir: str, size: int = SAMPLE_SIZE, seed: int | None = None
) -> str | None:
    """Write a random sample of ``size`` rows and return its path, if ``sheet`` has more than that.

    One extra row is sampled so that checking the row count needs no second pass.
    """
    check_sample_size(size)
    sample = sample_exact(sheet, size + 1, seed).drop("pick").toArrow()
    if len(sample) <= size:
        return None
    path = posixpath.join(out_dir, SAMPLE_SHEET_NAME.format(size=size))
    write_csv_file(
        sheet.sparkSession.createDataFrame(sample).limit(size).coalesce(1), path
    )
    return path


def _read_raw_lines(
    spark: SparkSession, paths: Sequence[str], strict: bool = True
) -> DataFrame:
    """Read the ``text`` of each non-empty line, with its ``uri`` and record number.

    An unclosed quote raises an error if ``strict``, and otherwise yields a null ``text``.
    """

    def get_state_change(chunk: Column) -> tuple[Column, Column]:
        return has_unclosed_quote(chunk), lit(0)

    lines_df = split_records(spark, map(literal_path, paths), "\n", get_state_change)
    text = col("text")
    stripped = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    if strict:
        stripped = coalesce(
            stripped, raise_error(concat("uri", lit(" leaves a quote open")))
        )
    return lines_df.withColumn("text", stripped).filter(~text.eqNullSafe(""))


def _read_parsed_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with ``_read_raw_lines`` and parse each into a ``fields`` array."""
    return _read_raw_lines(spark, paths).withColumn(
        "fields", evaluate_once(csv_fields(col("text")))
    )


def read_numbered_sheets(
    spark: SparkSession, paths: str | Sequence[str] | None, schema: str = SHEET_SCHEMA
) -> DataFrame:
    """Read sheets written by this module as typed rows, with ``uri`` and a 1-based ``row_no``.

    Returns an empty DataFrame if there are no paths. Empty fields are read as null. A header that
    does not match ``schema`` raises an error; use ``read_sheet_columns`` for external sheets.
    """
    if not paths:
        return create_local_df(spark, [], f"{schema}, uri string, row_no bigint")
    struct_type = StructType.fromDDL(schema)
    error_message = concat(
        "uri", lit(f" lacks the header {','.join(struct_type.names)}")
    )
    header_matches = assert_true(
        col("fields") == lit(struct_type.names), error_message
    ).isNull()
    df = _read_parsed_lines(spark, to_path_list(paths)).filter(
        (col("record_no") > 1) | ~header_matches
    )
    select_exprs = [
        f"CAST(nullif(get(fields, {index}), '') AS {field.dataType.simpleString()}) {field.name}"
        for index, field in enumerate(struct_type)
    ]
    return df.selectExpr(*select_exprs, "uri", "record_no - 1 AS row_no")


def read_samplesheet(
    spark: SparkSession, paths: str | Sequence[str] | None, schema: str = SHEET_SCHEMA
) -> DataFrame:
    """Read sheets with ``read_numbered_sheets``, dropping the ``uri`` and ``row_no`` columns."""
    return read_numbered_sheets(spark, paths, schema).drop("uri", "row_no")


def read_sheet_columns(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read ``uri`` and the given ``columns`` as strings from valid sheets with any schema.

    A value is null if the field is empty, the row has too few fields or the sheet lacks the column.
    The parsed lines are materialized eagerly, so reusing the result does not parse them again.
    """
    lines_df = materialize(_read_parsed_lines(spark, paths).drop("text"), "sheets")
    header_no = F.min("record_no").alias("header_no")
    # Blank lines may precede a header. This upper bound lets the scan skip rows past all headers.
    max_header_no = (
        lines_df.groupBy("uri").agg(header_no).agg(F.max("header_no")).first()[0] or 0
    )
    header_candidates = lines_df.filter(col("record_no") <= max_header_no).groupBy(
        "uri"
    )
    headers_df = header_candidates.agg(
        header_no, min_by("fields", "record_no").alias("header")
    )
    indices = array(
        *[array_position("header", name).cast("int") - 1 for name in columns]
    )
    # Broadcast the layouts (one per sheet). Shuffling by sheet would put all its rows in one task.
    layouts_df = broadcast(
        headers_df.select("uri", "header_no", indices.alias("places"))
    )
    select_exprs = [
        f"nullif(get(fields, places[{i}]), '') AS {name}"
        for i, name in enumerate(columns)
    ]
    return (
        lines_df.join(layouts_df, "uri")
        .filter("record_no > header_no")
        .selectExpr("uri", *select_exprs)
    )


def read_sheet_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read one row per file (``uri``, ``content``) as input for the sheet submission operators."""
    return files.read_documents(spark, paths, "content")


def validate_samplesheet(
    spark: SparkSession, path: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> SheetSummary:
    """Validate that the literal ``path`` exists, parses, has the required columns and has rows.

    Applies the same checks as ``validate_sheets`` to a file of any size. Raises
    ``FileNotFoundError`` for a missing sheet and ``InvalidSheet`` for any other failure.
    """
    if not StoragePath(spark, path).is_file():
        raise FileNotFoundError(f"There is no sheet at {path}")
    is_malformed = isnull("text") | ~is_valid_utf8("text")
    summary_df = _read_raw_lines(spark, [path], strict=False).agg(
        min_by("text", "record_no").alias("header"),
        F.max(count_csv_fields(col("text"))).alias("widest"),
        bool_or(is_malformed).alias("unreadable"),
        count("*").alias("lines"),
    )
    summary_df = summary_df.withColumn("header", csv_fields(col("header")))
    header, max_field_count, has_malformed_lines, line_count = summary_df.first()
    if not line_count or has_malformed_lines or max_field_count > len(header):
        failure_reason = "unparsable"
    elif missing := [name for name in required if name not in header]:
        failure_reason = f"missing_columns ({','.join(missing)})"
    elif line_count == 1:
        failure_reason = "empty"
    else:
        return SheetSummary(",".join(header), line_count - 1)
    raise InvalidSheet(f"{path} is not a usable sheet: {failure_reason}")
