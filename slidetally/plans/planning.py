"""Launch planning: backlog prioritization, batching and workload sizing."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    desc,
    regexp_extract,
)

from slidetally.operators import aliases, backlog, launches, workload
from slidetally.operators.catalog import Catalog, project_candidates
from slidetally.operators.sampling import stratified_sample
from slidetally.operators.sheets import VALID, explode_sheets
from slidetally.operators.skew import count_copies, repeat_rows_without_shuffle
from slidetally.sources.files import literal_path
from slidetally.sources.scratch import materialize, materialized, scratch_path
from slidetally.sources.sheets import InvalidSheet, publish_sheet_list, sheet_writer
from slidetally.sources.tables import Tables
from slidetally.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

IDS_PER_SHEET = 500
TRIALS_PER_KIND = 3

_BATCH_KEYS = ["provider", "sheet_no"]
_BATCH_FILE_PATTERN = r"/provider=(\w+)/sheet_no=(\d+)/[^/]+$"


def write_sheet_batches(
    catalog: Catalog,
    records: DataFrame,
    out_dir: str,
    ids_per_sheet: int = IDS_PER_SHEET,
) -> DataFrame:
    """Publish the backlog in batches, replacing earlier ones, and summarize the written files.

    Each batch is a single sorted samplesheet under ``provider=<name>/sheet_no=<n>`` in the current
    version of ``out_dir``. ``sheets.txt`` in ``out_dir`` lists exactly the current batches. Nothing
    is published unless every samplesheet passes launcher validation.
    """
    spark = records.sparkSession
    with (
        materialized(
            count_copies(backlog.counted_sheet(catalog, records)), "backlog"
        ) as pending,
        VersionedFolder(spark, out_dir).publish() as path,
    ):
        # Shuffle duplicates as counts and expand them into rows only at write time.
        assigned = workload.assign_sheets(pending, ids_per_sheet).repartition(
            *_BATCH_KEYS
        )
        rows = repeat_rows_without_shuffle(assigned).sortWithinPartitions(
            *_BATCH_KEYS, desc("id")
        )
        sheet_writer(rows).save(path, partitionBy=_BATCH_KEYS)
        batches = materialize(_describe_batches(spark, path), "batches")
        if failed := batches.filter("NOT valid").first():
            raise InvalidSheet(
                f"Batch {failed.sheet_no} for {failed.provider} fails the check"
            )
    log.info(
        "Wrote the batches that %s lists", publish_sheet_list(spark, out_dir, path)
    )
    return batches.drop("valid")


def _describe_batches(spark: SparkSession, path: str) -> DataFrame:
    def extract_partition_value(group: int) -> Column:
        return regexp_extract("_metadata.file_path", _BATCH_FILE_PATTERN, group)

    files = spark.read.text(
        literal_path(path), wholetext=True, recursiveFileLookup=True
    ).select(
        extract_partition_value(1).alias("provider"),
        extract_partition_value(2).cast("long").alias("sheet_no"),
        col("value").alias("content"),
    )
    rows = explode_sheets(files, ["id"]).fillna({"id": ""})
    return rows.groupBy(*_BATCH_KEYS).agg(
        F.max("id").alias("first_id"),
        F.min("id").alias("last_id"),
        count_distinct("id").alias("ids"),
        count("*").alias("row_count"),
        bool_and(col("status") == VALID).alias("valid"),
    )


def backlog_sheet_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write the backlog as samplesheets of up to 500 ids, partitioned by storage provider."""
    tables = Tables(spark, folder)
    return write_sheet_batches(
        tables.catalog, tables.records, scratch_path(spark, "batches")
    )


def backlog_balanced_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Distribute pending files across 16 launches of roughly equal size in bytes."""
    tables = Tables(spark, folder)
    return workload.assign_balanced_launches(tables.catalog, tables.records)


def backlog_one_row_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the backlog to one samplesheet row per file, using its latest metadata."""
    tables = Tables(spark, folder)
    return backlog.deduplicate_backlog(tables.catalog, tables.records)


def backlog_not_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Exclude files launched in the last two weeks from the backlog to avoid duplicate runs."""
    tables = Tables(spark, folder)
    return launches.backlog_not_in_flight(
        tables.catalog, tables.records, tables.submissions
    )


def stratified_trial_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three trial files per assay type and conversion flag, including rare strata."""
    tables = Tables(spark, folder)
    candidates = project_candidates(
        backlog.counted_backlog(tables.catalog, tables.records)
    )
    return stratified_sample(candidates, ["type", "convert"], TRIALS_PER_KIND)


def oldest_backlog_per_center(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten released files that have been pending longest for each center."""
    tables = Tables(spark, folder)
    return workload.get_oldest_per_center(tables.catalog, tables.records)


def conversion_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Total the files and bytes pending format conversion, by assay type and file suffix."""
    tables = Tables(spark, folder)
    return workload.compute_conversion_workload(tables.catalog, tables.records)


def backlog_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Total the objects and bytes that the renderer must read from each storage bucket."""
    tables = Tables(spark, folder)
    return workload.compute_bucket_workload(tables.catalog, tables.records)


def image_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group ids that refer to the same image, so that it is rendered only once."""
    return aliases.alias_groups(Tables(spark, folder).imaging)


def backlog_reusable_assets(spark: SparkSession, folder: str) -> DataFrame:
    """For each pending file, find the nearest alias of the same image that has both assets."""
    tables = Tables(spark, folder)
    return aliases.reusable_assets(tables.catalog, tables.records)
