"""Streaming jobs that track pending, newly released and overdue files in the backlog."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, unix_date, unix_micros, when

from slidetally.functions.times import to_microseconds, shift_timestamp, utc_day
from slidetally.operators.backlog import (
    flag_missing_assets,
    filter_needs_processing,
    project_sheet,
)
from slidetally.operators.manifest import parse_records
from slidetally.operators.skew import lookup_join
from slidetally.plans.incremental import (
    PENDING_ASSETS_SCHEMA,
    merge_needs,
    init_pending_assets,
    build_pending_asset_updates,
)
from slidetally.sources.files import StoragePath, literal_path
from slidetally.sources.merge_table import (
    PART,
    MergeTable,
    id_part,
    part_pruning_filter,
    keep_latest_per_key,
    write_clustered,
)
from slidetally.sources.scratch import materialized, scratch_path
from slidetally.sources.sheets import read_samplesheet, write_sheet
from slidetally.sources.tables import Tables
from slidetally.streaming.job import StreamJob, deduplicate_stream

THUMBNAIL_DEADLINE = timedelta(days=7)

_MIN_TIMESTAMP = -(2**62)


class LiveBacklog(StreamJob):
    """Maintain one row per pending id, clearing missing-asset flags as manifest records arrive."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        is_pending = "copies > 0 AND (miniature OR minerva)"
        self.backlog = MergeTable(
            spark, f"{job_dir}/backlog", PENDING_ASSETS_SCHEMA, merge_needs, is_pending
        )

    def follow(self, tables: Tables) -> DataFrame:
        self.backlog.merge(
            init_pending_assets(tables.catalog.candidate_files()), batch_no=0
        )
        return build_pending_asset_updates(tables.stream("asset_records"))

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.backlog.merge(batch_df, batch_no + 1)

    def read(self) -> DataFrame:
        return self.backlog.read()


class ReleaseSheets(StreamJob):
    """Write a sheet per batch of releases with new work, queuing each id on first release only."""

    def follow(self, tables: Tables) -> DataFrame:
        metadata_df = tables.catalog.metadata()
        files_df = flag_missing_assets(
            metadata_df.select("id").distinct(), tables.records
        )
        sheet_df = project_sheet(
            lookup_join(metadata_df, filter_needs_processing(files_df), "id")
        )
        self._due_on_release = write_clustered(
            sheet_df, scratch_path(self.spark, "due"), id_part()
        )
        return deduplicate_stream(tables.streamed_catalog().releases().select("id"))

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        # Materializing consumes the whole batch, which the state store needs even if no id matches.
        with materialized(batch_df, "released") as released_df:
            pruned_df = self._due_on_release.filter(
                part_pruning_filter(released_df)
            ).drop(PART)
            with materialized(
                lookup_join(pruned_df, released_df, "id"), "due"
            ) as due_df:
                if not due_df.isEmpty():
                    write_sheet(
                        due_df, f"{self.job_dir}/sheets/batch-{batch_no:08d}.csv"
                    )

    def sheets(self) -> list[str]:
        """Return the paths of the sheets written so far, oldest first."""
        return StoragePath(
            self.spark, f"{literal_path(self.job_dir)}/sheets/batch-*.csv"
        ).matches()

    def read(self) -> DataFrame:
        return read_samplesheet(self.spark, self.sheets())


class OverdueReleases(StreamJob):
    """Track candidate files that had no thumbnail within ``THUMBNAIL_DEADLINE`` of their release.

    The event-time clock is the latest render timestamp seen. Each batch evaluates the files it
    contains and those whose deadline has just passed, so a late record can retract an overdue
    result. Newly expired deadlines are looked up in a table of releases partitioned by day, and
    only the relevant days and state partitions are read.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        times_schema = "id string, released_at timestamp, first_thumbnail_at timestamp"
        self.firsts = MergeTable(
            spark, f"{job_dir}/firsts", times_schema, self._earliest, part=id_part()
        )
        release_day = unix_date(utc_day(col("released_at")))
        self.calendar = MergeTable(
            spark,
            f"{job_dir}/calendar",
            "id string, released_at timestamp",
            part=release_day,
        )
        self.clock = MergeTable(
            spark, f"{job_dir}/clock", "now timestamp", self._latest
        )
        overdue_schema = f"{times_schema}, overdue boolean, batch_no bigint"
        self.overdue = MergeTable(
            spark,
            f"{job_dir}/overdue",
            overdue_schema,
            keep_latest_per_key("id", "batch_no"),
            keep="overdue",
        )

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        return df.agg(F.max("now").alias("now"))

    @staticmethod
    def _earliest(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        min_aggs = [
            F.min(name).alias(name) for name in ("released_at", "first_thumbnail_at")
        ]
        return df.groupBy("id").agg(*min_aggs, *extra_aggs)

    def follow(self, tables: Tables) -> DataFrame:
        metadata_ids_df = tables.catalog.metadata().select("id").distinct()
        path = scratch_path(self.spark, "described")
        self._described = write_clustered(metadata_ids_df, path, id_part())
        records_df = parse_records(
            tables.stream("asset_records").filter(isnotnull("rendered_at"))
        )
        # A record without a thumbnail gets a null id but still advances the event-time clock.
        renders_df = records_df.select(
            when(col("has_thumbnail") & (col("synid") != ""), col("synid")).alias("id"),
            col("rendered_at").alias("first_thumbnail_at"),
            col("rendered_at").alias("now"),
        )
        releases_df = tables.streamed_catalog().releases().select("id", "released_at")
        return releases_df.unionByName(renders_df, allowMissingColumns=True)

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        per_file_df = self._earliest(batch_df, F.max("now").alias("now"))
        with materialized(per_file_df, "arrivals") as updates_df:
            self.firsts.merge(updates_df, batch_no)
            self.calendar.merge(updates_df.filter(isnotnull("released_at")), batch_no)
            clock_df = self.clock.uncombined()
            old_cutoff, new_cutoff = map(
                self._due_before, (clock_df, clock_df.union(updates_df.select("now")))
            )
            ids_df = self._released_between(old_cutoff, new_cutoff).union(
                updates_df.select("id")
            )
            with materialized(ids_df.distinct(), "affected") as affected_df:
                status_df = self._verdicts(affected_df, new_cutoff)
                self.overdue.merge(
                    status_df.withColumn("batch_no", lit(batch_no)), batch_no
                )
            # Advance the clock last so that a retried batch sees the same time range.
            self.clock.merge(updates_df, batch_no)

    @staticmethod
    def _due_before(event_times_df: DataFrame) -> int:
        """Return the cutoff, in epoch microseconds, before which releases are past deadline."""
        (now,) = event_times_df.agg(unix_micros(F.max("now"))).first()
        return (
            _MIN_TIMESTAMP if now is None else now - to_microseconds(THUMBNAIL_DEADLINE)
        )

    def _released_between(self, start: int, end: int) -> DataFrame:
        day_filter = col(PART).between(
            *[micros // to_microseconds(timedelta(days=1)) for micros in (start, end)]
        )
        releases_df = self.calendar.uncombined(day_filter)
        return releases_df.filter(
            unix_micros("released_at").between(start, end - 1)
        ).select("id")

    def _verdicts(self, affected_df: DataFrame, cutoff_micros: int) -> DataFrame:
        released_at = col("released_at")
        partition_filter = part_pruning_filter(affected_df)
        candidates_df = affected_df.join(
            self._described.filter(partition_filter), "id", "left_semi"
        )
        files_df = self._earliest(
            self.firsts.uncombined(partition_filter).join(
                candidates_df, "id", "left_semi"
            )
        )
        files_df = files_df.filter(unix_micros(released_at) < cutoff_micros)
        met_deadline = col("first_thumbnail_at") <= shift_timestamp(
            released_at, THUMBNAIL_DEADLINE
        )
        return files_df.withColumn("overdue", ~met_deadline.eqNullSafe(True))

    def read(self) -> DataFrame:
        return self.overdue.read().drop("overdue", "batch_no")


def stream_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Update the backlog table from the manifest stream, removing completed files."""
    return LiveBacklog.catch_up(spark, folder)


def stream_release_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Write sheets from the release stream, queuing each file once, and return their rows."""
    return ReleaseSheets.catch_up(spark, folder)


def stream_overdue_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Match the release and manifest streams to flag files without a thumbnail after a week."""
    return OverdueReleases.catch_up(spark, folder)
