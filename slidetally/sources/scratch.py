"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, gives the optimizer accurate size statistics and
truncates lineage. Each application uses one scratch directory, which is deleted when it exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from slidetally.sources.files import OwnFolder, literal_path

# Small row groups let many tasks read one task's output, such as the records of a huge document.
_ROW_GROUP_BYTES = 8 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

_application_folders: dict[str, str] = {}


def _checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path on shared storage."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = OwnFolder(
            spark, f"{_checkpoint_dir(spark).rstrip('/')}/slidetally-{uuid4().hex}"
        )
        folder.remove_at_exit()
        _application_folders[app_id] = folder.uri
    return f"{_application_folders[app_id]}/{label}-{uuid4().hex[:12]}"


def store_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a new Parquet directory and read them back."""
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(path, partitionBy=partition_by, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def _write_partitioned_by_flag(
    rows: DataFrame, path: str, flag: str, compression: str | None
) -> DataFrame:
    """Call ``store_table`` with a boolean partition column, avoiding the per-task sort."""
    conf = rows.sparkSession.conf
    previous_max_writers = conf.get(_MAX_FILE_WRITERS_CONF)
    # Spark sorts once a task has this many open writers. True, false and null need only three.
    conf.set(_MAX_FILE_WRITERS_CONF, 4)
    try:
        return store_table(rows, path, flag, compression)
    finally:
        conf.set(_MAX_FILE_WRITERS_CONF, previous_max_writers)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly materialize ``rows`` as a table that lasts until the application exits."""
    return store_table(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, for jobs that run indefinitely."""
    spark = rows.sparkSession
    with OwnFolder(spark, scratch_path(spark, label)) as folder:
        yield store_table(rows, f"{folder.uri}/rows")


class Workspace:
    """Context manager for the intermediate tables of a multi-step job.

    Inside the block, Spark deletes each step's shuffle files when the step finishes, so peak disk
    usage depends on the largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._label = spark, label
        self._folders: dict[DataFrame, OwnFolder] = {}

    def __enter__(self) -> "Workspace":
        self._root = OwnFolder(self._spark, scratch_path(self._spark, self._label))
        self._changed_setting = (
            self._spark.conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "false"
        )
        self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        return self

    def __exit__(self, *exc_info) -> None:
        if self._changed_setting:
            self._spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
        self._root.remove()

    def path(self) -> str:
        """Return a unique path for output that ``store`` cannot write."""
        return f"{self._root.uri}/{uuid4().hex[:12]}"

    def store(
        self, rows: DataFrame, apart: str | None = None, compression: str | None = None
    ) -> DataFrame:
        """Eagerly materialize ``rows`` as a table in this workspace.

        ``apart`` optionally names a boolean column to partition by, enabling partition pruning.
        """
        folder = OwnFolder(self._spark, self.path())
        write_table = _write_partitioned_by_flag if apart else store_table
        table = write_table(rows, f"{folder.uri}/rows", apart, compression)
        self._folders[table] = folder
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete tables created by ``store``. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).remove()


class AppendOnlyTable:
    """A ``Workspace`` table that each iteration of a job appends to without rewriting data."""

    def __init__(self, workspace: Workspace):
        self._path = workspace.path()

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return only that batch. All batches must have the same columns."""
        self._latest = store_table(rows, f"{self._path}/{uuid4().hex[:12]}")
        return self._latest

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        reader = self._latest.sparkSession.read.schema(self._latest.schema)
        return reader.parquet(literal_path(self._path), recursiveFileLookup=True)
