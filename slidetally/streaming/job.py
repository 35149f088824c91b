"""Shared support for streaming jobs: job directories, checkpoints and exactly-once processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from slidetally.sources.scratch import scratch_path
from slidetally.sources.tables import Tables

_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation
    combines them map-side first. A row is new if it has been seen with only one batch timestamp.

    Spark commits a batch's state as the batch is read. Jobs must therefore fully consume every
    batch of this stream, including batches they have already applied.
    """
    timestamped_df = stream_df.withColumn("_batch", current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in ``job_dir`` on shared storage.

    On restart, Spark replays an unfinished batch with the same batch number. Tables skip batches
    they have already merged, so restarting from the same directory never loses or duplicates data.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.job_dir = str(job_dir)

    @abstractmethod
    def follow(self, tables: Tables) -> DataFrame:
        """Prepare static inputs and return the streaming DataFrame that feeds ``apply_batch``."""

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the last processed batch."""

    def start(self, tables: Tables, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an interval such as ``5 minutes``."""
        writer = (
            self.follow(tables)
            .writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.job_dir}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        if self.spark.conf.get(_STATE_STORE_PROVIDER_CONF, None):
            return writer.start()
        # Use RocksDB to keep unbounded state on disk. The query copies this setting when it starts.
        self.spark.conf.set(_STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            self.spark.conf.unset(_STATE_STORE_PROVIDER_CONF)

    @classmethod
    def catch_up(cls, spark: SparkSession, folder: str) -> DataFrame:
        """Run a new job over all available table data in ``folder`` and return its result."""
        job = cls(spark, scratch_path(spark, "stream"))
        job.start(Tables(spark, folder)).awaitTermination()
        return job.read()
