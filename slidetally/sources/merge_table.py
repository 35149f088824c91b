"""Upserts into Parquet, for clusters without a table format that supports ``MERGE``."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from slidetally.sources.files import StoragePath, literal_path, create_local_df
from slidetally.sources.versions import Version, VersionedFolder

CombineFn = Callable[[DataFrame], DataFrame]

PART = "_part"

_NUM_ID_PARTS = 1024
_PAGE_ROWS = 2048
# Opening an additional version takes about as long as reading this many bytes.
_OPENING_COST_BYTES = 4 * 2**20


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. This is the combine function for append-only tables."""
    return rows


def keep_latest_per_key(key: str, *order_by: Column | str) -> CombineFn:
    """Return a combine function that keeps each key's last row by ``order_by``, nulls first."""

    def combine(rows: DataFrame) -> DataFrame:
        values = struct(*[name for name in rows.columns if name != key])
        latest_df = rows.groupBy(key).agg(
            max_by(values, struct(*order_by)).alias("_latest")
        )
        return latest_df.select(key, "_latest.*")

    return combine


def id_part() -> Column:
    """Return the hash bucket for a row's ``id``."""
    return pmod(xxhash64("id"), lit(_NUM_ID_PARTS)).cast("int")


def write_clustered(rows: DataFrame, path: str, part: Column) -> DataFrame:
    """Write ``rows`` sorted by ``part`` within each file to enable Parquet page skipping."""
    sorted_df = rows.withColumn(PART, part).sortWithinPartitions(PART)
    sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS).parquet(path)
    return rows.sparkSession.read.schema(sorted_df.schema).parquet(literal_path(path))


def part_pruning_filter(keys_df: DataFrame) -> Column:
    """Return a predicate selecting the ``id_part`` buckets of the IDs in ``keys_df``."""
    buckets = ", ".join(
        str(bucket) for (bucket,) in keys_df.select(id_part()).distinct().collect()
    )
    return expr(f"{PART} IN ({buckets or 'NULL'})")


class MergeTable:
    """A merge-on-read table whose rows are combined by an aggregation.

    ``combine`` takes rows of ``schema`` and returns one row per key with the same schema. Its
    result must not depend on how the input is batched, as with sum, min and
    ``keep_latest_per_key``. Merged rows that fail the SQL predicate ``keep`` are deleted.

    Each merge writes only a delta, and reads combine the deltas with the base data. The table is
    compacted once there are at least ``max_deltas`` deltas and they cost as much to read as the
    base, so compaction costs no more than the deltas did. Append-only tables are never compacted.
    If ``part`` is an integer bucket expression, such as ``id_part``, reads can filter by bucket and
    scan only the matching pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: CombineFn = keep_all,
        keep: str = "true",
        part: Column | None = None,
        max_deltas: int = 16,
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.combine = combine
        self.keep = keep
        self.part = part
        self.max_deltas = max_deltas

    def has_merged(self, batch_no: int) -> bool:
        return batch_no < self.folder.next_number()

    def merge(self, changes_df: DataFrame, batch_no: int | None = None) -> None:
        """Merge ``changes_df`` atomically. Batches with increasing numbers apply exactly once."""
        if batch_no is not None and self.has_merged(batch_no):
            return
        changes_df = changes_df.to(StructType.fromDDL(self.schema))
        versions = self.folder.live()
        should_compact = not versions or self._is_due_for_rewrite(versions)
        if should_compact:
            rows = self.combine(self._scan(versions).unionByName(changes_df)).filter(
                self.keep
            )
        else:
            rows = self.combine(changes_df)
        with self.folder.publish(batch_no, full=should_compact) as path:
            if self.part is None:
                rows.write.parquet(path)
            else:
                write_clustered(rows, path, self.part)

    def read(self, bucket_filter: Column | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned by ``bucket_filter``."""
        versions = self.folder.live()
        rows = self._scan(versions, bucket_filter)
        return self.combine(rows).filter(self.keep) if len(versions) > 1 else rows

    def uncombined(self, bucket_filter: Column | None = None) -> DataFrame:
        """Read the base and delta rows without combining them, for lookups that avoid a shuffle."""
        return self._scan(self.folder.live(), bucket_filter)

    def last_written(self) -> DataFrame:
        """Read the last merge's output, which includes every key it changed and did not delete."""
        return self._scan(self.folder.live()[-1:])

    def _is_due_for_rewrite(self, versions: list[Version]) -> bool:
        if self.combine is keep_all or len(versions) <= self.max_deltas:
            return False
        base_size, *delta_sizes = (
            StoragePath(self.spark, version.path).size() for version in versions
        )
        return sum(size + _OPENING_COST_BYTES for size in delta_sizes) >= base_size

    def _scan(
        self, versions: list[Version], bucket_filter: Column | None = None
    ) -> DataFrame:
        if not versions:
            return create_local_df(self.spark, [], self.schema)
        paths = [literal_path(version.path) for version in versions]
        rows = self.spark.read.schema(f"{self.schema}, {PART} int").parquet(*paths)
        # Rows written without a bucket could belong to any bucket, so they cannot be pruned.
        return (
            rows if bucket_filter is None else rows.filter(bucket_filter | isnull(PART))
        ).drop(PART)
