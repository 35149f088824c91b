"""Approximate aggregations using sketches that are built per task and merged losslessly."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    trunc,
    unix_micros,
    when,
    xxhash64,
)

from slidetally.functions.times import utc_day, floor_div_duration
from slidetally.operators.catalog import Catalog, first_release
from slidetally.operators.manifest import (
    ASSETS,
    has_any_asset,
    get_identified_records,
    explode_assets,
)
from slidetally.operators.skew import lookup_join

# 2**14 registers take 8 kB and have a standard error below 1%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Each Bloom filter block has four 64-bit words, and an id sets two bits per word. At 16 ids per
# block, this uses two bytes per id and gives a false positive rate of about 1 in 700.
_WORDS_PER_BLOCK = 4
_IDS_PER_BLOCK = 16


def build_monthly_sketches(records: DataFrame) -> DataFrame:
    """Count records with an asset and build a HyperLogLog ``sketch`` of their ids per UTC month."""
    rendered = get_identified_records(records.filter(isnotnull("rendered_at"))).filter(
        has_any_asset()
    )
    month = trunc(utc_day(col("rendered_at")), "month").alias("month_start")
    sketch = hll_sketch_agg("synid", _HLL_PRECISION).alias("sketch")
    return rendered.groupBy(month).agg(count("*").alias("records"), sketch)


def merge_monthly_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``build_monthly_sketches`` results for disjoint record sets into one row per month."""
    aggregates = [
        F.sum("records").alias("records"),
        hll_union_agg("sketch").alias("sketch"),
    ]
    return sketches.groupBy("month_start").agg(*aggregates)


def estimate_monthly_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct file counts."""
    # An unpartitioned window is safe here because there is only one row per calendar month.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("month_start"))
    return sketches.select(
        "month_start",
        "records",
        hll_sketch_estimate("sketch").alias("files_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("files_so_far_estimate"),
    )


def estimate_total_distinct(sketches: DataFrame) -> DataFrame:
    """Return a single row estimating the distinct file count across the given months."""
    return sketches.agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("files_estimate")
    )


def estimate_wait_quantiles(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 time from release to first thumbnail for each center."""
    percentiles = (50, 90, 99)
    first_thumbnails = (
        get_identified_records(records.filter(isnotnull("rendered_at")))
        .filter("has_thumbnail")
        .groupBy(col("synid").alias("id"))
        .agg(F.min("rendered_at").alias("rendered_at"))
    )
    elapsed_micros = unix_micros("rendered_at") - unix_micros("released_at")
    wait_seconds = greatest(
        floor_div_duration(elapsed_micros, timedelta(seconds=1)), lit(0)
    )
    wait_times = (
        catalog.released_files(first_release())
        .filter(isnotnull("released_at"))
        .join(first_thumbnails, "id")
        .select("id", wait_seconds.alias("wait"))
    )
    quantiles = percentile_approx(
        "wait", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    percentile_cols = [
        col("waits")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    ]
    return (
        lookup_join(catalog.metadata().select("center", "id"), wait_times, "id")
        .distinct()
        .groupBy("center")
        .agg(count("*").alias("files"), quantiles.alias("waits"))
        .select("center", "files", *percentile_cols)
    )


def find_most_rerendered(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the files that account for at least ``min_share`` of the identified records.

    Uses one pass and no shuffle by id. The frequent-items sketch is accurate to a quarter of
    ``min_share``, so a threshold of three quarters of it gives no false negatives and includes no
    file below half of it.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(12 / min_share)
    summary = get_identified_records(records).agg(
        expr(f"approx_top_k(synid, {top_k}, {max_tracked})").alias("top"),
        count("*").alias("total_records"),
    )
    top_files = summary.select(
        inline("top").alias("synid", "records_estimate"), "total_records"
    )
    return top_files.filter(
        col("records_estimate") >= 0.75 * min_share * col("total_records")
    )


def _bloom_block_index(id_col: str, block_count: int) -> Column:
    return pmod(xxhash64(id_col), lit(block_count)).alias("block")


def _bloom_bit_mask(id_col: str, word: int) -> Column:
    id_hash = xxhash64(lit("bits"), id_col)

    def select_bit(offset: int) -> Column:
        bit_index = shiftrightunsigned(id_hash, offset).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("long"), bit_index)

    return select_bit(12 * word).bitwiseOR(select_bit(12 * word + 6))


def build_asset_bloom_filter(presence: DataFrame) -> DataFrame:
    """Build a Bloom filter of the files that have each asset, from materialized ``asset_presence``.

    The filter is a table with one row per block, so it is built and probed with ordinary shuffles
    and never has to fit on one machine. It is sized by counting the files first.
    """
    max_file_count = presence.agg(
        greatest(*[count_if(f"has_{asset}") for asset in ASSETS])
    ).first()[0]
    block_count = max_file_count // _IDS_PER_BLOCK + 1

    def build_bitset(asset: str) -> Column:
        return array(
            *[
                bit_or(
                    when(col(f"has_{asset}"), _bloom_bit_mask("synid", word)).otherwise(
                        0
                    )
                )
                for word in range(_WORDS_PER_BLOCK)
            ]
        ).alias(asset)

    bloom_filter = presence.groupBy(_bloom_block_index("synid", block_count)).agg(
        *map(build_bitset, ASSETS)
    )
    return bloom_filter.withColumn("blocks", lit(block_count).cast("long"))


def find_missing_assets(files: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return the (``id``, ``asset``) pairs definitely absent from ``build_asset_bloom_filter``."""
    block_count_row = bloom_filter.select("blocks").first()

    def might_contain(asset: str) -> list[Column]:
        masks = [_bloom_bit_mask("id", word) for word in range(_WORDS_PER_BLOCK)]
        is_set = [
            col(asset)[word].bitwiseAND(mask) == mask for word, mask in enumerate(masks)
        ]
        return [least(*is_set).eqNullSafe(True).alias("may_exist")]

    file_blocks = files.select(
        "id", _bloom_block_index("id", block_count_row[0] if block_count_row else 1)
    )
    probed = file_blocks.join(bloom_filter, "block", "left").select(
        "id", explode_assets(might_contain)
    )
    return probed.filter("NOT may_exist").drop("may_exist")
