"""Jobs that depend on launch history: recurring launch cycles and revision recalls."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slidetally.operators.backlog import (
    ALL_PROVIDERS,
    NEED_FLAGS,
    counted_sheet,
    filter_provider,
)
from slidetally.operators.revisions import build_recall_sheet
from slidetally.operators.skew import lookup_join
from slidetally.plans.launcher import (
    DEFAULT_COMPUTE_ENV,
    DEFAULT_REVISION,
    Launch,
    launch_sheet,
)
from slidetally.sources import sheets
from slidetally.sources.launch_log import LAUNCH_FOLDER, LaunchLog
from slidetally.sources.scratch import materialized, scratch_path
from slidetally.sources.tables import Tables

log = logging.getLogger(__name__)

RECALL_SHEET_NAME = "recall.csv"
RECALL_SCHEMA = (
    "id string, image string, miniature boolean, minerva boolean, submission_id bigint"
)


class Turn(NamedTuple):
    """Settings for one launch in a cycle. A random ``run_id`` is generated if none is given."""

    run_id: str | None = None
    provider: str = ALL_PROVIDERS
    revision: str = DEFAULT_REVISION
    compute_env: str = DEFAULT_COMPUTE_ENV


# Canary the next renderer revision on one provider, run the rest on the current revision, then
# check for any remaining rows.
STAGED_ROLLOUT = (
    Turn("Aa01", "gs", "next", "spot-large"),
    Turn("Aa02", ALL_PROVIDERS, "main", "reserved"),
    Turn("Aa03", ALL_PROVIDERS, "main", "reserved"),
)


def launch_pending_rows(
    pending: DataFrame,
    out_dir: str,
    launch_dir: str | LaunchLog,
    output_bucket: str,
    config: Turn = Turn(),
) -> Launch | None:
    """Write and launch a samplesheet of the ``pending`` rows whose ids are not in the launch log.

    Rows without an id are dropped. Nothing is written or logged if no rows remain or the run id
    is already logged, so an interrupted cycle is safe to rerun. Pass a shared ``LaunchLog``
    instead of its directory to parse each logged samplesheet only once across calls.
    """
    spark = pending.sparkSession
    launches = (
        launch_dir
        if isinstance(launch_dir, LaunchLog)
        else LaunchLog(spark, launch_dir)
    )
    if config.run_id and launches.has(config.run_id):
        return None
    with_id = filter_provider(pending, config.provider).filter(col("id") != "")
    launched = launches.rows("id").select("id").distinct()
    with materialized(
        lookup_join(with_id, launched, "id", "left_anti"), "unlaunched"
    ) as to_launch:
        sheet = sheets.write_samplesheet(to_launch, out_dir)
    settings = config.run_id, config.revision, config.compute_env
    return (
        launch_sheet(spark, launches.folder, output_bucket, sheet, *settings)
        if sheet
        else None
    )


def write_recall_sheet(
    submissions: DataFrame, records: DataFrame, revision: str, path: str
) -> str | None:
    """Overwrite ``path`` with a samplesheet that re-renders the current assets from ``revision``.

    Returns the path, or None without writing anything if there are no assets to recall.
    """
    with materialized(
        build_recall_sheet(submissions, records, revision), "recalled"
    ) as recalled:
        if recalled.isEmpty():
            log.info("No current asset comes from revision %s", revision)
            return None
        sheets.write_sheet(recalled, path)
    summary = sheets.validate_samplesheet(records.sparkSession, path)
    log.info(
        "Recalled %d files of revision %s in %s", summary.row_count, revision, path
    )
    return path


def launch_cycle_job(
    spark: SparkSession,
    folder: str,
    store: str | None = None,
    turns: Sequence[Turn] = STAGED_ROLLOUT,
) -> DataFrame:
    """Launch the backlog in stages, skipping ids already launched, and return the launch log."""
    tables = Tables(spark, folder)
    store = store or scratch_path(spark, "cycle")
    launches = LaunchLog(spark, f"{store}/{LAUNCH_FOLDER}")
    with materialized(
        counted_sheet(tables.catalog, tables.records), "backlog"
    ) as pending:
        for config in turns:
            launch_pending_rows(pending, store, launches, f"{store}/outputs", config)
    flags = [col(flag).cast("boolean") for flag in NEED_FLAGS.values()]
    logged_rows = launches.rows("id", "image", *NEED_FLAGS.values())
    return logged_rows.select(
        "run_id", "revision", "compute_env", "id", "image", *flags
    )


def revision_recall_job(
    spark: SparkSession, folder: str, store: str | None = None, revision: str = "next"
) -> DataFrame:
    """Write a samplesheet to re-render a bad revision's assets, which the shortlist skips."""
    tables = Tables(spark, folder)
    path = f"{store or scratch_path(spark, 'recall')}/{RECALL_SHEET_NAME}"
    written_path = write_recall_sheet(
        tables.submissions, tables.records, revision, path
    )
    return sheets.read_samplesheet(spark, written_path, RECALL_SCHEMA)
