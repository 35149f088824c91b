"""A stored backlog, updated incrementally from new releases, metadata and manifest records."""

import posixpath
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from slidetally.functions.times import known_before
from slidetally.operators.backlog import (
    NEED_FLAGS,
    filter_needs_processing,
    project_sheet,
)
from slidetally.operators.catalog import Catalog
from slidetally.operators.manifest import get_identified_records
from slidetally.operators.skew import COPIES, count_copies, lookup_join, repeat_rows
from slidetally.session import run_concurrently
from slidetally.sources.files import StoragePath, literal_path
from slidetally.sources.merge_table import MergeTable, id_part, part_pruning_filter
from slidetally.sources.scratch import scratch_path
from slidetally.sources.sheets import SHEET_SCHEMA
from slidetally.sources.tables import Tables

LOAD_STARTS = (datetime(2025, 7, 1, tzinfo=UTC), datetime(2025, 10, 1, tzinfo=UTC))

PENDING_ASSETS_SCHEMA = "id string, miniature boolean, minerva boolean, copies bigint"


def init_pending_assets(files: DataFrame) -> DataFrame:
    """Map files (``id``, ``copies``) to ``PENDING_ASSETS_SCHEMA`` rows with all assets pending."""
    return files.select(
        "id", *[lit(True).alias(flag) for flag in NEED_FLAGS.values()], COPIES
    )


def build_pending_asset_updates(records: DataFrame) -> DataFrame:
    """Build ``PENDING_ASSETS_SCHEMA`` rows that clear the flags for each record's assets.

    ``copies`` is zero, so merging these rows leaves the counts unchanged.
    """
    flags = [(~col(f"has_{asset}")).alias(flag) for asset, flag in NEED_FLAGS.items()]
    zero_copies = lit(0).cast("long").alias(COPIES)
    return get_identified_records(records).select(
        col("synid").alias("id"), *flags, zero_copies
    )


def merge_needs(needs: DataFrame) -> DataFrame:
    """Aggregate to one row per id, summing ``copies``. A cleared pending flag stays cleared."""
    flags = [bool_and(flag).alias(flag) for flag in NEED_FLAGS.values()]
    return needs.groupBy("id").agg(*flags, F.sum(COPIES).alias(COPIES))


class StoredBacklog:
    """An incrementally maintained backlog, stored with its state tables under ``path``.

    Each load retracts the stored rows for the affected ids and inserts their current rows,
    reading only the partitions that contain those ids. Unchanged rows cancel out, so only
    inserts, flag updates and deletes are written.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._loads = f"{path}/loads"
        metadata_schema = (
            "id string, filename string, image string, type string, center string"
        )

        def open_table(name: str, *args) -> MergeTable:
            return MergeTable(spark, f"{path}/{name}", *args, part=id_part())

        self.files = open_table("files", PENDING_ASSETS_SCHEMA, merge_needs)
        self.metadata = open_table(
            "metadata", f"{metadata_schema}, copies bigint", count_copies
        )
        backlog_schema = f"{SHEET_SCHEMA}, copies bigint"
        self.backlog = open_table("backlog", backlog_schema, count_copies, "copies > 0")

    def _admit(self, load_no: int) -> None:
        """Write the start marker for a load if it does not exist yet.

        To prevent data loss, a new load raises ValueError if it is out of order or the previous
        load is incomplete.
        """
        marker = StoragePath(self.spark, f"{self._loads}/{load_no:012d}")
        if marker.exists():
            return
        marker_paths = StoragePath(
            self.spark, f"{literal_path(self._loads)}/*"
        ).matches()
        latest = int(posixpath.basename(marker_paths[-1])) if marker_paths else -1
        if load_no <= latest or self.backlog.has_merged(load_no):
            raise ValueError(
                f"Load {load_no} comes too late: number it above all earlier ones"
            )
        if not self.backlog.has_merged(latest):
            raise ValueError(
                f"Load {latest} was interrupted and must be applied again first"
            )
        marker.write_text("")

    def apply_load(self, load_no: int, catalog: Catalog, records: DataFrame) -> None:
        """Merge new releases, metadata and manifest records. Load numbers increase from 0.

        A completed load is skipped and an interrupted load is resumed. A new load numbered below
        an earlier one raises ValueError.
        """
        self._admit(load_no)
        if self.backlog.has_merged(load_no):
            return
        catalog_files = (
            catalog.releases()
            .select("id", lit(1).alias(COPIES))
            .union(catalog.metadata().select("id", lit(0)))
        )
        updates = init_pending_assets(catalog_files).union(
            build_pending_asset_updates(records)
        )
        run_concurrently(
            self.spark,
            lambda: self.files.merge(updates, load_no),
            lambda: self.metadata.merge(
                catalog.metadata().withColumn(COPIES, lit(1)), load_no
            ),
        )
        affected_ids = self.files.last_written().select("id")
        partition_filter = part_pruning_filter(affected_ids)

        def read_affected(table: MergeTable) -> DataFrame:
            return lookup_join(
                table.uncombined(partition_filter), affected_ids, "id", "left_semi"
            )

        pending = filter_needs_processing(
            merge_needs(read_affected(self.files))
        ).filter(col(COPIES) > 0)
        joined = lookup_join(
            self.metadata.uncombined(partition_filter),
            pending.withColumnRenamed(COPIES, "releases"),
            "id",
        )
        current = project_sheet(joined, (col(COPIES) * col("releases")).alias(COPIES))
        retractions = read_affected(self.backlog).withColumn(COPIES, -col(COPIES))
        changes = count_copies(current.unionByName(retractions)).filter(
            col(COPIES) != 0
        )
        self.backlog.merge(changes, load_no)

    def read(self) -> DataFrame:
        """Return the backlog as samplesheet rows, repeating each row ``copies`` times."""
        return repeat_rows(self.backlog.read())


def backlog_incremental_refresh(
    spark: SparkSession, folder: str, load_starts: Sequence[datetime] = LOAD_STARTS
) -> DataFrame:
    """Build and return a stored backlog by applying incremental loads in chronological order."""
    tables = Tables(spark, folder)
    backlog = StoredBacklog(spark, scratch_path(spark, "stored"))

    def filter_to_load(df: DataFrame, timestamp_col: str, load_no: int) -> DataFrame:
        if load_no > 0:
            df = df.filter(col(timestamp_col) >= lit(load_starts[load_no - 1]))
        if load_no < len(load_starts):
            df = df.filter(known_before(col(timestamp_col), load_starts[load_no]))
        return df

    for load_no in range(len(load_starts) + 1):
        catalog = replace(
            tables.catalog,
            entities=filter_to_load(tables.catalog.entities, "released_at", load_no),
            imaging=filter_to_load(tables.imaging, "updated_at", load_no),
        )
        backlog.apply_load(
            load_no, catalog, filter_to_load(tables.records, "rendered_at", load_no)
        )
    return backlog.read()
