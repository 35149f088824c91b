"""Row numbers and running totals that scale to arbitrarily large groups.

A window function processes each group in a single task. These operators instead range-partition
the rows into similarly sized blocks, process them in parallel, and exchange only block summaries.
"""

from collections.abc import Callable, Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from slidetally.operators.skew import get_shuffle_partition_count
from slidetally.sources.files import part_file_sort_key
from slidetally.sources.scratch import materialize, materialized

BLOCK = "_block"

_HASH_UPPER_BOUND = 2**31
_ROWS_PER_BLOCK = 500_000


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a group's preceding blocks, given one row per group and block."""
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def summarize_blocks(
    df: DataFrame,
    block: Column,
    position: Column,
    groups: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute the minimum ``position``, row count and extra ``aggregates`` per group and block."""
    blocks_df = df.withColumns({BLOCK: block, "_seen": position})
    return blocks_df.groupBy(*groups, BLOCK).agg(
        F.min("_seen").alias("_first"), count("*").alias("_rows"), *aggregates
    )


def add_presorted_row_numbers(
    df: DataFrame,
    block: Column,
    position: Column,
    output_col: str,
    groups: Sequence[str] = (),
    block_summary: DataFrame | None = None,
) -> DataFrame:
    """Add 1-based row numbers to already sorted rows, partitioned by ``groups``.

    ``block`` must increase with the sort order, ``position`` must increase by one per row within a
    block, and each group's rows must be contiguous. One scan counts the rows per block and a second
    numbers them; nothing is materialized. Pass the output of ``summarize_blocks`` as
    ``block_summary`` to skip the first scan.
    """
    blocks_df = df.withColumns({BLOCK: block, "_seen": position})
    # The window below runs only on this summary (one row per group and block), not the full data.
    if block_summary is None:
        block_summary = summarize_blocks(df, block, position, groups)
    preceding_rows = coalesce(
        F.sum("_rows").over(_preceding_blocks_window(groups)), lit(0)
    )
    join_key = struct(*groups, BLOCK)
    offsets = block_summary.select(
        join_key.alias("_span"), (preceding_rows - col("_first") + 1).alias("_shift")
    )
    # Without groups there is one row per scanned file block, which bounds the broadcast size.
    joined = blocks_df.join(
        offsets if groups else broadcast(offsets), join_key == col("_span")
    )
    return joined.select(*df.columns, (col("_seen") + col("_shift")).alias(output_col))


def add_stored_row_numbers(
    table: DataFrame, output_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Apply ``add_presorted_row_numbers`` to a Parquet table that was written in sorted order."""
    return add_presorted_row_numbers(
        table, part_file_sort_key(), col("_metadata.row_index"), output_col, groups
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add ``row_number()`` as a long, partitioned by ``groups`` and ordered by ``order_by``."""
    return add_stored_row_numbers(
        materialize(df.orderBy(*groups, *order_by), "ordered"), output_col, groups
    )


def _block_count(table: DataFrame) -> int:
    """Return a materialized ``table``'s block count: one per task, or more to limit block size."""
    return max(
        get_shuffle_partition_count(table), ceil(table.count() / _ROWS_PER_BLOCK)
    )


def assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` by ``keys`` and ``order_by``, adding the partition id as ``BLOCK``.

    The input is materialized and counted so that larger inputs get more blocks, not larger ones.
    Range boundaries are sampled, so the result is materialized to keep them stable across reads.
    """
    with materialized(df, "unsorted") as table:
        partitioned = table.repartitionByRange(_block_count(table), *keys, *order_by)
        return materialize(
            partitioned.withColumn(BLOCK, spark_partition_id()), "blocks"
        )


def _repartition_by_block(blocks_df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by block id for a per-block window. Hashing would distribute blocks unevenly."""
    return blocks_df.repartitionById(num_partitions, BLOCK)


def _get_boundary_groups(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows of groups that come last in a block. Only these groups can span blocks."""
    group_key = struct(*keys)
    # There is only one key per block, which keeps the broadcast small.
    boundary_keys = (
        blocks_df.groupBy(BLOCK).agg(F.max(group_key).alias("_group")).select("_group")
    )
    return blocks_df.join(
        broadcast(boundary_keys), group_key == col("_group"), "left_semi"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each column in ``aggregations`` with its running ``F.sum``, ``F.min`` or ``F.max``.

    The ``order_by`` columns are sorted ascending and must not be null.
    """
    blocks_df = assign_range_blocks(df, keys, order_by)
    preceding_window = _preceding_blocks_window(keys)
    carryover = (
        _get_boundary_groups(blocks_df, keys)
        .groupBy(*keys, BLOCK)
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()])
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in aggregations.items()
            }
        )
    )
    # A carryover row has null sort keys, so it sorts first and seeds its block's running totals.
    running_window = (
        Window.partitionBy(*keys, BLOCK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        _repartition_by_block(
            blocks_df.unionByName(carryover, allowMissingColumns=True),
            _block_count(blocks_df),
        )
        .withColumns(
            {
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregations.items()
            }
        )
        .filter(col(order_by[0]).isNotNull())
        .drop(BLOCK)
    )


def asof_join_totals(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """For each probe row, aggregate events with the same keys and a strictly earlier ``time_col``.

    This as-of join unions probes and events into one timeline, so the cost per key is the sum of
    their row counts rather than the product. Aggregates are null when no events match.
    """
    event_totals = (
        events.filter(col(time_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(*[agg_fn(name).alias(name) for name, agg_fn in aggregations.items()])
        .withColumn("_turn", lit(_HASH_UPPER_BOUND))
    )
    # Probes sort before events with the same timestamp. The hash lets a hot timestamp span blocks.
    hashed_probes = probes.withColumn("_turn", F.hash(*probes.columns))
    timeline = hashed_probes.unionByName(event_totals, allowMissingColumns=True)
    with_totals = running_totals(timeline, keys, [time_col, "_turn"], aggregations)
    return with_totals.filter(col("_turn") < _HASH_UPPER_BOUND).drop("_turn")


def collapse_runs(
    df: DataFrame, keys: Sequence[str], position_col: str, value_col: str
) -> DataFrame:
    """Run-length encode ``value_col`` within each group, ordered by the unique ``position_col``.

    Each run has a 1-based ``run_no``, a ``length``, its ``first`` position and the ``next`` run's.
    """
    blocks_df = assign_range_blocks(df, keys, [position_col])
    block_count = _block_count(blocks_df)

    def equals_previous(window: WindowSpec) -> Column:
        previous = lag(value_col).over(window)
        return (row_number().over(window) > 1) & col(value_col).eqNullSafe(previous)

    def collapse_block_runs(blocks_df: DataFrame) -> DataFrame:
        """Derive each run from its first row and the next run's, so only one sort is needed."""
        ordered_window = Window.partitionBy(*keys, BLOCK).orderBy(position_col)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        helper_cols = {
            "_row": row_number().over(ordered_window),
            "_end": count("*").over(full_window) + 1,
            "_repeats": equals_previous(ordered_window),
        }
        run_starts = (
            _repartition_by_block(blocks_df, block_count)
            .withColumns(helper_cols)
            .filter("NOT _repeats")
        )
        return run_starts.select(
            *[*keys, BLOCK, value_col],
            row_number().over(ordered_window).cast("long").alias("_run"),
            col(position_col).alias("first"),
            lead(position_col).over(ordered_window).alias("next"),
            (coalesce(lead("_row").over(ordered_window), "_end") - col("_row")).alias(
                "length"
            ),
        )

    is_first_in_block = col("_run") == 1
    is_last_in_block = isnull("next")
    group_window = Window.partitionBy(*keys).orderBy(BLOCK, "_run")
    run_window = Window.partitionBy(*keys, "run_no")
    run_increment = when(
        is_first_in_block, (~col("_continues")).cast("long")
    ).otherwise(col("_run") - 1)
    # Only a block's first and last groups can be boundary groups, which bounds the broadcast size.
    boundary_summary = (
        collapse_block_runs(_get_boundary_groups(blocks_df, keys))
        .filter(is_first_in_block | is_last_in_block)
        .withColumn("_continues", is_first_in_block & equals_previous(group_window))
        .withColumn("_next", coalesce("next", lead("first").over(group_window)))
        .withColumn("run_no", F.sum(run_increment).over(group_window))
        .withColumn("_next", max_by("_next", BLOCK).over(run_window))
        .withColumn("_length", F.sum("length").over(run_window))
        .groupBy(*keys, BLOCK)
        .agg(
            (F.min("run_no") - 1).alias("_earlier_runs"),
            bool_or("_continues").alias("_continues"),
            max_by("_next", "_run").alias("_next"),
            max_by("_length", "_run").alias("_length"),
        )
    )
    # A run that spans blocks is emitted once, in full, by the block where it starts.
    return (
        collapse_block_runs(blocks_df)
        .join(broadcast(boundary_summary), [*keys, BLOCK], "left")
        .filter(~(is_first_in_block & col("_continues").eqNullSafe(True)))
        .select(
            *keys,
            (coalesce("_earlier_runs", lit(0)) + col("_run")).alias("run_no"),
            value_col,
            "first",
            coalesce("next", "_next").alias("next"),
            coalesce(when(is_last_in_block, col("_length")), "length").alias("length"),
        )
    )
