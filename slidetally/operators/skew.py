"""Skew-resistant joins and row replication.

The catalog join multiplies duplicate rows. Jobs therefore work on *counted* rows, where a
``copies`` column holds each row's multiplicity, and expand them only when a result needs every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

COPIES = "copies"
COPY_NO = "copy_no"

_COPIES_PER_CHUNK = 4096
_BROADCAST_BYTES = 32 * 2**20

# Minimum row count for a hot key, and a sampling fraction that detects such keys reliably.
_HOT_KEY_ROWS = 20_000
_SAMPLED_SHARE = 0.002
# Only the hottest keys are salted; any key beyond this limit has under 0.05% of the rows.
_MAX_SALTED_KEYS = 2_000
_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def get_shuffle_partition_count(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` with one row per join key.

    Adaptive query execution (AQE) detects skew from shuffle statistics at no extra cost. Hot keys
    are salted only when that is disabled, as in a stateful stream. ``how`` must be an inner or
    left join type.
    """
    aqe_skew_enabled = all(
        rows.sparkSession.conf.get(name).lower() == "true" for name in _SKEW_SETTINGS
    )
    return (split_join if aqe_skew_enabled else _salted_join)(rows, lookup, keys, how)


def _join_with_extra_key(
    rows: DataFrame,
    other: DataFrame,
    keys: list[str],
    how: str,
    left_key: Column,
    right_key: Column,
) -> DataFrame:
    """Join on ``keys`` plus an extra key: ``left_key`` in ``rows``, ``right_key`` in ``other``."""
    output_cols = [*rows.columns, *[name for name in other.columns if name not in keys]]
    rows, other = rows.withColumn("_spread", left_key), other.withColumn(
        "_spread", right_key
    )
    joined = rows.join(other, [*keys, "_spread"], how)
    return joined.select([name for name in output_cols if name in joined.columns])


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str
) -> DataFrame:
    """Salt hot keys with the input partition id and replicate their lookup rows for each salt.

    Hot keys are detected by sampling, which affects only the partitioning and not the result.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = xxhash64(*[col(name).cast("string") for name in keys])
    sample_counts = (
        rows.sample(_SAMPLED_SHARE, seed=0).groupBy(key_hash.alias("key")).count()
    )
    hot_keys = sample_counts.filter(
        col("count") >= _HOT_KEY_ROWS * _SAMPLED_SHARE
    ).orderBy(desc("count"))
    is_hot = key_hash.isin([row.key for row in hot_keys.take(_MAX_SALTED_KEYS)])
    salt_count = when(is_hot, get_shuffle_partition_count(rows)).otherwise(1)
    lookup_salt = explode(sequence(lit(0), salt_count - 1))
    return _join_with_extra_key(
        rows, lookup, keys, how, spark_partition_id() % salt_count, lookup_salt
    )


def split_join(
    rows: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that AQE can split skewed partitions of ``rows`` across tasks.

    Spark does not split a skewed partition if an upstream or downstream operator relies on the same
    partitioning, such as the aggregate that produced ``other``. Adding a hash of the keys as an
    extra join key gives the join its own partitioning. ``how`` must be an inner or left join type.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*[col(name).cast(rows.schema[name].dataType) for name in keys])
    return _join_with_extra_key(rows, other, keys, how, key_hash, key_hash)


def broadcast_if_small(
    table: DataFrame, max_bytes: int = _BROADCAST_BYTES
) -> DataFrame:
    """Mark a materialized ``table`` for broadcast if its in-memory size is at most ``max_bytes``.

    A larger table is returned unchanged and falls back to a shuffle join.
    """

    def estimate_field_bytes(field: StructField) -> Column:
        value = col(field.name)
        if not isinstance(field.dataType, AtomicType):
            value = to_json(value)
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            return lit(8)
        return coalesce(octet_length(value), lit(0)) + 16

    row_bytes = sum(
        (estimate_field_bytes(field) for field in table.schema), lit(32).cast("long")
    )
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(table) if total_bytes <= max_bytes else table


def row_weight(rows: DataFrame) -> Column:
    """Return each row's weight: ``copies`` if that column exists, otherwise 1."""
    return col(COPIES) if COPIES in rows.columns else lit(1).cast("long")


def count_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, recording each distinct row's total count in ``copies``."""
    value_cols = [name for name in rows.columns if name != COPIES]
    return rows.groupBy(*value_cols).agg(F.sum(row_weight(rows)).alias(COPIES))


def explode_numbered_copies(counted_rows: DataFrame) -> DataFrame:
    """Expand each counted row, replacing ``copies`` with a 1-based ``copy_no``.

    A row's first chunk of copies is generated in its current partition. Only overflow chunks are
    repartitioned, so typical rows avoid a shuffle and a row with billions of copies uses all tasks.
    """
    oversized_rows = counted_rows.filter(col(COPIES) > _COPIES_PER_CHUNK)
    overflow = _split_into_chunks(oversized_rows, _COPIES_PER_CHUNK + 1).repartition(
        get_shuffle_partition_count(counted_rows)
    )
    return _explode_chunks(
        counted_rows.withColumn("_first", lit(1).cast("long")).union(overflow)
    )


def _split_into_chunks(counted_rows: DataFrame, first: int) -> DataFrame:
    chunk_starts = sequence(lit(first), col(COPIES), lit(_COPIES_PER_CHUNK))
    return counted_rows.withColumn("_first", explode(chunk_starts))


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    chunk_end = least(col("_first") + (_COPIES_PER_CHUNK - 1), col(COPIES))
    return chunks.withColumn(COPY_NO, explode(sequence("_first", chunk_end))).drop(
        COPIES, "_first"
    )


def repeat_rows_without_shuffle(counted_rows: DataFrame) -> DataFrame:
    """Expand like ``repeat_rows`` without a shuffle, for input already partitioned as required."""
    return _explode_chunks(_split_into_chunks(counted_rows, 1)).drop(COPY_NO)


def repeat_rows(counted_rows: DataFrame) -> DataFrame:
    """Expand each counted row into ``copies`` identical rows."""
    return explode_numbered_copies(counted_rows).drop(COPY_NO)


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a hash that, unlike ``rand()``, is stable across partitionings and task retries."""
    null_flags = expr(f"array({', '.join(f'`{name}` IS NULL' for name in columns)})")
    return xxhash64(lit(seed).cast("long"), *columns, null_flags)


def with_tie_breaker(rows: DataFrame, name: str) -> DataFrame:
    """Add a hash column that breaks sort ties, expanding the rows first if they are counted.

    Duplicate rows in different partitions get different hashes, so sorting does not add skew.
    """
    expanded = explode_numbered_copies(rows) if COPIES in rows.columns else rows
    tie_breaker = xxhash64(row_hash(expanded.columns), spark_partition_id())
    return expanded.withColumn(name, tie_breaker).drop(COPY_NO)
