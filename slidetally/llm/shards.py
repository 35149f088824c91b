"""Group all word windows in a corpus by hash, shuffling only a few bytes per window.

Texts are partitioned into *shards* of bounded size, and the hash range into *buckets*. Each shard
deduplicates its window keys and sends them to each bucket as a single row holding an array. This
avoids skew: even a window that makes up a third of the corpus reaches its bucket once per shard.
Buckets respond in the same format, and each shard is cogrouped with its responses for the next pass.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod

from slidetally.llm.arrays import (
    flatten_lists,
    list_array,
    list_lengths,
    release_memory,
    run_offsets,
)

SHARD_BYTES = 4 * 2**20
KEY_BITS = 30

_SHARDS_PER_BUCKET = 4
_ROW_BYTES = 64


def pack_by_destination(
    destinations: np.ndarray, sender: int, **columns: np.ndarray
) -> pa.Table:
    """Pack ``columns`` into one row of arrays per destination, preserving element order."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    offsets = run_offsets(destinations[order])
    return pa.table(
        {
            "to": destinations[order[offsets[:-1]]].astype(np.int32),
            "sender": np.full(len(offsets) - 1, sender, np.int32),
            **{
                name: list_array(values[order], offsets)
                for name, values in columns.items()
            },
        }
    )


def unpack_rows(rows: pa.Table, *columns: str) -> list[np.ndarray]:
    """Return each element's sender, followed by the flattened ``columns`` of packed ``rows``."""
    senders = np.repeat(rows["sender"].to_numpy(), list_lengths(rows[columns[0]]))
    return [senders, *[flatten_lists(rows[name]) for name in columns]]


def hashes_to_slots(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce hashes to slots, each encoding a bucket and a key. A few per thousand collide."""
    return (hashes % np.uint64(n_buckets << KEY_BITS)).view(np.int64)


def split_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each slot into its bucket and key."""
    return slots >> KEY_BITS, (slots & (2**KEY_BITS - 1)).astype(np.int32)


def join_slots(buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Combine buckets and keys into slots. The inverse of ``split_slots``."""
    return buckets.astype(np.int64) << KEY_BITS | keys


def _apply_to_group(
    func: Callable[..., pa.Table], key: tuple, *tables: pa.Table
) -> pa.Table:
    result = func(key[0].as_py(), *tables)
    release_memory()
    return result


class Shards:
    """``rows`` partitioned by ``shard_hash`` into shards of about ``shard_bytes`` of ``text``.

    Shard and bucket counts scale with the measured input size, so their sizes stay bounded as the
    corpus grows. Multiple passes over the shards in one query reuse a single shuffle of the rows.
    """

    def __init__(
        self, rows: DataFrame, text: Column, shard_hash: Column, shard_bytes: int
    ):
        row_bytes = coalesce(octet_length(text), lit(0)).cast("long") + _ROW_BYTES
        total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
        n_shards = (
            total_bytes // shard_bytes
            + rows.sparkSession.sparkContext.defaultParallelism
        )
        self.buckets = -(-n_shards // _SHARDS_PER_BUCKET)
        self._rows = rows.withColumn(
            "shard", pmod(shard_hash, lit(n_shards)).cast("int")
        )

    def apply(
        self, func: Callable[[int, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard's id and rows."""
        groups = self._rows.groupBy("shard")
        return groups.applyInArrow(
            lambda key, rows: _apply_to_group(func, key, rows), schema
        )

    def resume(
        self,
        responses: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each shard's id, rows and cogrouped ``responses``."""
        groups = self._rows.groupBy("shard").cogroup(responses.groupBy("to"))
        return groups.applyInArrow(
            lambda key, rows, received: _apply_to_group(func, key, rows, received),
            schema,
        )


def map_buckets(
    packed_rows: DataFrame, func: Callable[[int, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each bucket's id and the ``packed_rows`` sent to it."""
    return packed_rows.groupBy("to").applyInArrow(
        lambda key, received: _apply_to_group(func, key, received), schema
    )
