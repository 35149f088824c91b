"""Tests for backlog invariants, using the edge-case tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import rand

from slidetally import Tables, build_backlog
from slidetally.operators.manifest import compact_records
from tests.support import row_multiset, rows


@pytest.fixture(scope="module")
def tables(spark, messy) -> Tables:
    return Tables(spark, messy)


@pytest.fixture(scope="module")
def backlog(tables) -> list[tuple]:
    return rows(build_backlog(tables.catalog, tables.records))


def test_ids_are_sorted_descending_by_code_point(backlog):
    ids = [row[0] for row in backlog]
    assert ids == sorted(ids, reverse=True)


@pytest.mark.parametrize(
    "rewrite",
    [lambda df: df.union(df.orderBy(rand(1))), compact_records],
    ids=["repeated and shuffled", "compacted"],
)
def test_manifest_rewrite_preserves_backlog(tables, backlog, rewrite):
    assert row_multiset(
        build_backlog(tables.catalog, rewrite(tables.records))
    ) == Counter(backlog)


def test_adding_records_never_grows_backlog(tables, backlog):
    partial_manifest_backlog = build_backlog(
        tables.catalog, tables.records.filter("record_pos > 0")
    )
    assert Counter(row[:6] for row in backlog) < Counter(
        row[:6] for row in rows(partial_manifest_backlog)
    )


def test_provider_backlogs_plus_null_provider_rows_equal_full_backlog(tables, backlog):
    s3_rows, gs_rows = (
        row_multiset(build_backlog(tables.catalog, tables.records, provider))
        for provider in ("s3", "gs")
    )
    assert s3_rows + gs_rows + Counter(
        row for row in backlog if row[-1] is None
    ) == Counter(backlog)
