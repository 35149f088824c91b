"""Tests for joining the two catalog tables, using synthetic rows."""

import re

import pytest

from slidetally import Catalog
from slidetally.operators.catalog import normalize_catalog_table, join_catalog
from tests.made_up import IMAGE_COMPONENT
from tests.support import row_multiset, get_final_plan


@pytest.fixture
def catalog(spark, configure) -> Catalog:
    """Build a catalog with duplicate, null and unmatched join keys on both sides.

    Broadcast joins are disabled to get the plan used for large tables.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entities_df = spark.range(900).selectExpr(
        "string(nullif(id % 400, 7)) AS entity_id",
        f"if(id % 9 = 0, 'Other', '{IMAGE_COMPONENT}') component",
    )
    imaging_df = spark.range(700).selectExpr(
        "string(nullif(200 + id % 300, 211)) AS entity_id",
        *[
            f"string(nullif(id % 3, 0)) AS {column}"
            for column in ("filename", "cloud_storage_path")
        ],
        *[
            f"if(id % 2 = 0, '', NULL) AS {column}"
            for column in ("imaging_assay_type", "center")
        ],
    )
    return Catalog(entities_df, imaging_df)


def test_join_catalog_matches_left_join(catalog):
    releases_df = catalog.entities.filter(
        f"component = '{IMAGE_COMPONENT}'"
    ).selectExpr("entity_id AS id")
    joined_df = releases_df.join(
        normalize_catalog_table(catalog.imaging).selectExpr("*", "true AS found"),
        "id",
        "left",
    )
    expected_df = joined_df.selectExpr(
        "id", "found <=> true", "filename", "image", "type", "center"
    )
    assert row_multiset(join_catalog(catalog)) == row_multiset(expected_df)


def test_join_catalog_plan_has_one_sort_merge_join_and_no_aggregates(catalog):
    operators = re.findall(
        r"\w+Aggregate|\w+Join", get_final_plan(join_catalog(catalog))
    )
    assert operators == ["SortMergeJoin"]
