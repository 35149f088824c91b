"""Tests that approximate results match exact results within their error bounds."""

from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, struct, to_json, xxhash64

from slidetally import Tables
from slidetally.operators import sketches
from slidetally.plans import estimates, planning
from tests.support import query_with_shared_ctes, rows

RENDERED_SQL = """
    SELECT date_trunc('month', timezone('UTC', rendered_at))::DATE, synid FROM identified
    WHERE rendered_at IS NOT NULL AND (has_thumbnail OR has_minerva)
"""
WAIT_TIMES_SQL = """
    SELECT center, greatest(0, (epoch_us(min(rendered_at)) - epoch_us(min(released_at))) // 1000000)
    FROM candidates JOIN identified ON id = synid AND has_thumbnail
    GROUP BY center, id HAVING count(rendered_at) > 0 AND count(released_at) > 0
"""


@pytest.fixture(params=["medium", "messy"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_and_cumulative_rendered_file_counts_are_within_tolerance(
    spark, folder
):
    rendered = query_with_shared_ctes(folder, RENDERED_SQL)
    monthly_counts = rows(estimates.approx_rendered_files(spark, folder))
    assert {
        month: record_count for month, record_count, *_ in monthly_counts
    } == Counter(m for m, _ in rendered)
    for month, _, file_count, cumulative_count in monthly_counts:
        assert file_count == approx_count(
            len({synid for m, synid in rendered if m == month})
        )
        assert cumulative_count == approx_count(
            len({synid for m, synid in rendered if m <= month})
        )


def test_monthly_sketches_merge_incrementally_and_support_range_queries(
    spark, medium, tmp_path
):
    records_df = Tables(spark, medium).records
    sketch_table = estimates.monthly_sketch_table(spark, tmp_path)
    for parity in (0, 1):
        sketch_table.merge(
            sketches.build_monthly_sketches(
                records_df.filter(col("record_pos") % 2 == parity)
            )
        )
    start, end = date(2024, 6, 1), date(2025, 2, 1)
    in_range_df = sketch_table.read().filter(col("month_start").between(start, end))
    rendered_ids = [
        synid
        for month, synid in query_with_shared_ctes(medium, RENDERED_SQL)
        if start <= month <= end
    ]
    assert in_range_df.agg(F.sum("records")).first()[0] == len(rendered_ids)
    assert sketches.estimate_total_distinct(in_range_df).first()[0] == approx_count(
        len(set(rendered_ids))
    )


def test_wait_quantiles_are_observed_values_within_rank_error(spark, folder):
    waits_by_center = defaultdict(list)
    for center, wait in sorted(query_with_shared_ctes(folder, WAIT_TIMES_SQL)):
        waits_by_center[center].append(wait)
    actual = rows(estimates.approx_wait_quantiles(spark, folder))
    assert {center: n for center, n, *_ in actual} == {
        c: len(waits) for c, waits in waits_by_center.items()
    }
    for center, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, wait in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, observed in enumerate(waits_by_center[center], 1)
                if observed == wait
            ]
            assert any(abs(rank - probability * n) <= 0.01 * n + 1 for rank in ranks)


def assert_heavy_hitters(actual: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    assert {synid for synid, n in exact_counts.items() if n >= 0.001 * total} <= {
        row[0] for row in actual
    }
    for synid, estimate, reported_total in actual:
        assert (
            exact_counts[synid] >= 0.0005 * total >= abs(estimate - exact_counts[synid])
        )
        assert reported_total == total


def test_most_rerendered_finds_heavy_hitters(spark, folder):
    exact_counts = dict(
        query_with_shared_ctes(
            folder, "SELECT synid, count(*) FROM identified GROUP BY synid"
        )
    )
    assert_heavy_hitters(
        rows(estimates.approx_most_rerendered(spark, folder)), exact_counts
    )


def test_most_rerendered_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id_expr = "if(id % 4 = 0, floor(1 / (rand(1) + 1e-4)), id + 100000)"
    files_df = spark.range(0, 300_000, 1, 7).selectExpr(
        f"concat('s', {skewed_id_expr}) AS synid"
    )
    records_df = files_df.select(to_json(struct("synid")).alias("record"))
    exact_counts = dict(rows(files_df.groupBy("synid").count()))
    assert_heavy_hitters(rows(sketches.find_most_rerendered(records_df)), exact_counts)


def test_backlog_screen_excludes_rendered_assets_and_misses_few_pending(spark, folder):
    actual = rows(estimates.approx_backlog_screen(spark, folder))
    assert len(actual) == len(set(actual))
    for asset, flag in (("thumbnail", "miniature"), ("minerva", "minerva")):
        pending_ids = {
            file_id
            for (file_id,) in query_with_shared_ctes(
                folder, f"SELECT id FROM backlog WHERE {flag}"
            )
        }
        queued_ids = {file_id for file_id, asset_type in actual if asset_type == asset}
        assert queued_ids <= pending_ids
        assert len(pending_ids - queued_ids) <= max(5, 0.02 * len(pending_ids))


def test_stored_bloom_filter_uses_under_three_bytes_per_id(spark, tmp_path):
    files_df = spark.range(200_000).select(
        concat(lit("syn"), xxhash64("id")).alias("id")
    )
    rendered_df = files_df.filter(F.hash("id") > 0)
    pending_df = files_df.filter(F.hash("id") <= 0)
    record_json = to_json(struct(col("id").alias("synid"), lit("t").alias("thumbnail")))
    bloom_filter = estimates.write_asset_bloom_filter(
        rendered_df.select(record_json.alias("record")), tmp_path
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 3 * rendered_df.count()
    )
    queued_df = sketches.find_missing_assets(files_df, bloom_filter).filter(
        "asset = 'thumbnail'"
    )
    assert queued_df.join(rendered_df, "id").isEmpty()
    assert queued_df.count() > 0.995 * pending_df.count()


def test_balanced_batch_sizes_differ_by_at_most_largest_file(spark, folder):
    file_sizes = query_with_shared_ctes(
        folder, "SELECT id, greatest(max(file_size), 0) FROM backlog GROUP BY id"
    )
    assignments = rows(planning.backlog_balanced_batches(spark, folder))
    assert sorted(assignment[:2] for assignment in assignments) == sorted(file_sizes)
    bytes_by_launch = dict.fromkeys(range(1, 17), 0)
    for _, size, launch_no in assignments:
        bytes_by_launch[launch_no] += size
    assert max(bytes_by_launch.values()) - min(bytes_by_launch.values()) <= max(
        size for _, size in file_sizes
    )
