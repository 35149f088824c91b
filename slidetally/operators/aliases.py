"""Resolve image aliases: ids that share a storage path, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct

from slidetally.operators.catalog import Catalog, normalize_catalog_table
from slidetally.operators.graph import connected_components, nearest_source
from slidetally.operators.manifest import asset_presence
from slidetally.operators.skew import lookup_join


def _build_id_path_edges(imaging: DataFrame) -> DataFrame:
    """Build edges from ids (``node``) to paths (``hub``), skipping placeholders like ``pending``."""
    with_uri = normalize_catalog_table(imaging).filter(col("image").contains("://"))
    return with_uri.select("id", "image").toDF("node", "hub")


def alias_groups(imaging: DataFrame) -> DataFrame:
    """Return each id that has aliases, with its group's minimum id, id count and path count."""
    edges = _build_id_path_edges(imaging)
    components = connected_components(edges)
    component_sizes = (
        lookup_join(edges, components, "node")
        .groupBy("component")
        .agg(count_distinct("node"), count_distinct("hub"))
        .toDF("component", "group_ids", "group_paths")
    )
    with_sizes = lookup_join(components, component_sizes, "component")
    return with_sizes.withColumnsRenamed({"node": "id", "component": "group_id"})


def reusable_assets(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return backlog files that have an alias with both assets, with the nearest as ``donor_id``."""
    complete = asset_presence(records).filter("has_thumbnail AND has_minerva")
    source_nodes = complete.select(col("synid").alias("node"))
    nearest = nearest_source(_build_id_path_edges(catalog.imaging), source_nodes).toDF(
        "id", "donor_id", "hops"
    )
    return nearest.filter(col("hops") > 0).join(
        catalog.candidate_files(), "id", "left_semi"
    )
