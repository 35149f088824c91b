"""Streaming jobs that ingest documents and sheets, quarantining invalid ones with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, max_by, struct

from slidetally.operators.manifest import (
    get_accepted_records,
    get_rejected_documents,
    explode_documents,
)
from slidetally.operators.sheets import VALID, explode_sheets
from slidetally.plans.manifest import AssetLookup
from slidetally.session import run_concurrently
from slidetally.sources.merge_table import MergeTable
from slidetally.sources.scratch import materialized
from slidetally.sources.tables import SCHEMAS, Tables
from slidetally.streaming.job import StreamJob


class LiveAssetLookup(StreamJob):
    """Upsert asset URIs from published documents. A late document never overwrites a newer one."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.lookup = AssetLookup(spark, f"{job_dir}/lookup")
        schema = f"{SCHEMAS['manifest_files']}, status string"
        self.rejected = MergeTable(spark, f"{job_dir}/rejected", schema)

    def follow(self, tables: Tables) -> DataFrame:
        return explode_documents(tables.stream("manifest_files"))

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with materialized(batch_df, "documents") as exploded_df:
            run_concurrently(
                self.spark,
                lambda: self.rejected.merge(
                    get_rejected_documents(exploded_df), batch_no
                ),
                lambda: self.lookup.merge_fetched(
                    get_accepted_records(exploded_df), batch_no
                ),
            )

    def read(self) -> DataFrame:
        return self.lookup.read().drop("position")


class SheetGate(StreamJob):
    """Merge valid sheets into one render queue, keeping the latest submission for each id."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.queue = MergeTable(
            spark,
            f"{job_dir}/queue",
            "id string, submitted_at timestamp, submission_id bigint, image string, "
            "submissions bigint, first_submitted_at timestamp",
            self._merge_listings,
        )
        schema = f"{SCHEMAS['sheet_submissions']}, status string"
        self.quarantine = MergeTable(spark, f"{job_dir}/quarantine", schema)

    @staticmethod
    def _merge_listings(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("id").agg(
            F.max(struct("submitted_at", "submission_id", "image")).alias("newest"),
            F.sum("submissions").alias("submissions"),
            F.min("first_submitted_at").alias("first_submitted_at"),
        )
        return merged_df.select("id", "newest.*", "submissions", "first_submitted_at")

    def follow(self, tables: Tables) -> DataFrame:
        return explode_sheets(tables.stream("sheet_submissions"))

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with materialized(batch_df, "sheets") as exploded_df:
            queue_updates_df = (
                exploded_df.filter(isnotnull("id"))
                .groupBy("id", "submitted_at", "submission_id")
                .agg(max_by("image", "row_no").alias("image"))
                .withColumns(
                    {"submissions": lit(1), "first_submitted_at": col("submitted_at")}
                )
            )
            run_concurrently(
                self.spark,
                lambda: self.quarantine.merge(
                    exploded_df.filter(col("status") != VALID), batch_no
                ),
                lambda: self.queue.merge(queue_updates_df, batch_no),
            )

    def read(self) -> DataFrame:
        return self.queue.read().drop("submitted_at")


def stream_asset_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Update the asset URI lookup table as manifest documents are published."""
    return LiveAssetLookup.catch_up(spark, folder)


def stream_sheet_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate sheets as they are submitted and merge the valid ones into one render queue."""
    return SheetGate.catch_up(spark, folder)
