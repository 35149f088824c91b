"""Streaming jobs that derive daily render throughput and activity sessions from the manifest."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
)

from slidetally.functions.times import shift_timestamp, utc_day, floor_div_duration
from slidetally.operators.manifest import (
    has_any_asset,
    get_identified_records,
    parse_records,
)
from slidetally.sources.merge_table import MergeTable
from slidetally.sources.scratch import materialized
from slidetally.sources.tables import Tables
from slidetally.streaming.job import StreamJob, deduplicate_stream

SESSION_GAP = timedelta(minutes=60)

_DAILY_COUNTS = ("results", "thumbnails", "stories", "without_assets", "ids")


class RenderThroughput(StreamJob):
    """Count results and distinct files per UTC day, deduplicating redelivered records."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = ", ".join(["day date", *[f"{name} bigint" for name in _DAILY_COUNTS]])
        self.days = MergeTable(spark, f"{job_dir}/days", schema, self._add_up)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("day").agg(
            *[F.sum(name).alias(name) for name in _DAILY_COUNTS]
        )

    def follow(self, tables: Tables) -> DataFrame:
        """Emit a result event and a file event for each record, deduplicated within each day."""

        def build_event(dedup_key: Column, **counts: Column) -> Column:
            digest = unhex(sha2(to_json(dedup_key), 256)).alias("fact")
            increments = [
                counts.get(name, lit(0)).cast("long").alias(name)
                for name in _DAILY_COUNTS
            ]
            return struct(digest, *increments)

        result_event = build_event(
            struct("record", "run_id", unix_micros("rendered_at").alias("at")),
            results=lit(1),
            thumbnails=col("has_thumbnail"),
            stories=col("has_minerva"),
            without_assets=~has_any_asset(),
        )
        events = inline(array(result_event, build_event(struct("synid"), ids=lit(1))))
        records_df = tables.stream("asset_records").filter(isnotnull("rendered_at"))
        events_df = get_identified_records(records_df).select(
            utc_day(col("rendered_at")).alias("day"), events
        )
        return deduplicate_stream(events_df)

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with materialized(self._add_up(batch_df), "days") as new_counts_df:
            self.days.merge(new_counts_df, batch_no)

    def read(self) -> DataFrame:
        return self.days.read()


def merge_bursts(bursts: DataFrame) -> DataFrame:
    """Merge each run's sessions (bursts) that overlap or are at most ``SESSION_GAP`` apart.

    Sessions that start in the same time bucket of that length always merge. Pre-aggregating them
    limits the window input to one row per run and bucket, however many records a run has.
    """
    session_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("records").alias("records"),
        F.sum("with_assets").alias("with_assets"),
    ]
    time_bucket = floor_div_duration(unix_micros("started_at"), SESSION_GAP).alias(
        "slot"
    )
    run_window = Window.partitionBy("run_id").orderBy("slot")
    previous_end = F.max("ended_at").over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.groupBy("run_id", time_bucket)
        .agg(*session_aggs)
        .withColumn(
            "after_gap", col("started_at") > shift_timestamp(previous_end, SESSION_GAP)
        )
        .withColumn("burst", count_if("after_gap").over(run_window))
        .groupBy("run_id", "burst")
        .agg(*session_aggs)
        .drop("burst")
    )


class RunSessions(StreamJob):
    """Sessionize each run's results, including open sessions. A late row may merge two sessions."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = (
            "run_id string, started_at timestamp, ended_at timestamp, "
            "records bigint, with_assets bigint"
        )
        self.bursts = MergeTable(spark, f"{job_dir}/bursts", schema, merge_bursts)

    def follow(self, tables: Tables) -> DataFrame:
        run_records_df = tables.stream("asset_records").dropna(
            subset=["run_id", "rendered_at"]
        )
        return parse_records(run_records_df).select(
            "run_id",
            col("rendered_at").alias("started_at"),
            col("rendered_at").alias("ended_at"),
            lit(1).alias("records"),
            has_any_asset().cast("int").alias("with_assets"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        self.bursts.merge(batch_df, batch_no)

    def read(self) -> DataFrame:
        return self.bursts.read()


def stream_render_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily render throughput from the manifest stream, ignoring redelivered records."""
    return RenderThroughput.catch_up(spark, folder)


def stream_run_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Group each run's results into activity sessions to reveal stalls and stragglers."""
    return RunSessions.catch_up(spark, folder)
