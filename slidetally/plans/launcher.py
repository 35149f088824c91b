"""Validate a samplesheet, store it under a run id, and record the launch parameters.

No external service is called. The interface to the renderer is two parameters: ``input``, the
stored samplesheet, and ``outdir``, the output directory.
"""

import json
import re
import secrets
import string
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    left,
    lit,
    max_by,
    md5,
    regexp_replace,
    struct,
)

from slidetally.operators.backlog import (
    PROVIDER_OPTIONS,
    counted_sheet,
    filter_provider,
)
from slidetally.operators.sheets import (
    NOT_FOUND,
    VALID,
    validate_sheets,
    extract_sheet_rows,
)
from slidetally.session import run_concurrently
from slidetally.sources import files, sheets
from slidetally.sources.launch_log import DATASET_PREFIX, LaunchLog
from slidetally.sources.merge_table import MergeTable, keep_latest_per_key
from slidetally.sources.scratch import materialized, scratch_path
from slidetally.sources.tables import Tables

# Generated run ids have four alphanumeric characters. The output directory name is the prefix
# followed by the run id.
RUN_ID_LENGTH = 4
OUTDIR_PREFIX = "run_"

DEFAULT_SHEET = f"{sheets.SHEET_FOLDER}/{sheets.SHEET_NAME}"
DEFAULT_REVISION = "main"
DEFAULT_COMPUTE_ENV = "default"


class Launch(NamedTuple):
    """Launch parameters and summary of a samplesheet that is ready for the renderer."""

    run_id: str
    input: str
    outdir: str
    params_file: str
    header: str
    row_count: int


def launch_sheet(
    spark: SparkSession,
    launch_dir: str,
    output_bucket: str,
    sheet: str = DEFAULT_SHEET,
    run_id: str | None = None,
    revision: str = DEFAULT_REVISION,
    compute_env: str = DEFAULT_COMPUTE_ENV,
) -> Launch:
    """Validate a samplesheet and, if it passes, store it, write its parameters and log the launch.

    The launch reads an exact copy in ``launch_dir``, since the next shortlist overwrites the
    original. Reusing a ``run_id``, for example after an interruption, overwrites that launch.
    """
    if run_id is not None and not re.fullmatch(r"[\w-]+", run_id, re.ASCII):
        raise ValueError(
            f"A run label may hold only letters, digits, _ and -: {run_id!r}"
        )
    summary = sheets.validate_samplesheet(spark, sheet)
    launch_log = LaunchLog(spark, launch_dir)
    run_id = run_id or _generate_unique_run_id(launch_log)
    stored_path = launch_log.sheet_file(run_id)
    outdir = f"{output_bucket}/{OUTDIR_PREFIX}{run_id}"
    files.publish_copy(spark, stored_path, sheet)
    params = f"input: {json.dumps(stored_path)}\noutdir: {json.dumps(outdir)}\n"
    files.publish_text(spark, launch_log.params_file(run_id), params)
    launch_log.add(
        run_id,
        datetime.now(UTC),
        sheet_path=str(sheet),
        output_bucket=str(output_bucket),
        revision=revision,
        compute_env=compute_env,
    )
    return Launch(run_id, stored_path, outdir, launch_log.params_file(run_id), *summary)


def _generate_unique_run_id(launch_log: LaunchLog) -> str:
    alphabet = string.ascii_letters + string.digits
    while True:
        run_id = "".join(secrets.choice(alphabet) for _ in range(RUN_ID_LENGTH))
        if not launch_log.has(run_id):
            return run_id


class SheetRegistry:
    """A registry of launches for a table of submissions, stored under ``path``.

    Executors write each valid samplesheet to a file. The ``input`` for each run id is its latest
    file, ordered by ``submitted_at`` and then ``submission_id``. Registration is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._files = files.StoragePath(spark, f"{path}/files").absolute()
        self.launches = MergeTable(
            spark,
            f"{path}/launches",
            "submission_id bigint, dataset_name string, run_id string, submitted_at timestamp, "
            "input string, outdir string, revision string, compute_env string, row_count bigint",
            keep_latest_per_key("submission_id", "submitted_at", "input"),
        )

    def register(self, submissions: DataFrame) -> None:
        """Upsert valid submissions and ignore invalid ones."""
        dataset_name = concat(lit(DATASET_PREFIX), "run_id")
        # The content hash keeps file names unique when run ids collide or differ only in case.
        sanitized_name = left(regexp_replace(dataset_name, r"[^\w-]", "_"), lit(64))
        file_name = concat_ws(".", sanitized_name, md5("content"), lit("csv"))
        parameters = {
            "dataset_name": dataset_name,
            "input": files.write_file_per_row(self._files, file_name, col("content")),
            "outdir": concat("output_bucket", lit(f"/{OUTDIR_PREFIX}"), "run_id"),
        }
        valid = validate_sheets(submissions).filter(col("status") == VALID)
        self.launches.merge(valid.withColumns(parameters))

    def read(self) -> DataFrame:
        """Return the latest submission per run id; ``replaced`` counts earlier valid ones."""
        launches = self.launches.read()
        latest = max_by(
            struct(*launches.columns), struct("submitted_at", "submission_id")
        )
        replaced_count = (count("*") - 1).alias("replaced")
        by_name = launches.groupBy("dataset_name").agg(
            latest.alias("newest"), replaced_count
        )
        return by_name.select("newest.*", "replaced")


def launch_validate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Run launcher validation on every submitted samplesheet."""
    validated = validate_sheets(Tables(spark, folder).submissions)
    return validated.select("submission_id", "status", "missing", "row_count")


def samplesheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all valid submitted samplesheets into one table, regardless of column order."""
    submissions = Tables(spark, folder).submissions.select("submission_id", "content")
    return extract_sheet_rows(submissions, ["id", "image", "type", "center"])


def launch_register_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Register all valid samplesheets and return the latest entry for each run id."""
    registry = SheetRegistry(spark, scratch_path(spark, "register"))
    registry.register(Tables(spark, folder).submissions)
    return registry.read().select(
        "run_id", "submission_id", "dataset_name", "outdir", "row_count", "replaced"
    )


def shortlist_to_launch(spark: SparkSession, folder: str) -> DataFrame:
    """Write and launch a samplesheet for each provider option."""
    tables = Tables(spark, folder)

    def write_and_launch(pending: DataFrame, provider: str) -> tuple:
        out_dir = scratch_path(spark, f"launch-{provider}")
        sheets.write_samplesheet(filter_provider(pending, provider), out_dir)
        try:
            launch = launch_sheet(
                spark,
                f"{out_dir}/launches",
                f"{out_dir}/outputs",
                f"{out_dir}/{sheets.SHEET_NAME}",
            )
        except FileNotFoundError:
            return provider, NOT_FOUND, None, None
        return provider, VALID, launch.header, launch.row_count

    with materialized(
        counted_sheet(tables.catalog, tables.records), "backlog"
    ) as pending:
        tasks = [
            partial(write_and_launch, pending, provider)
            for provider in PROVIDER_OPTIONS
        ]
        outcomes = run_concurrently(spark, *tasks)
    schema = "provider_option string, status string, header string, row_count bigint"
    return files.create_local_df(spark, outcomes, schema)
