"""Approximate queries with stated error bounds, and the stored sketches that back them."""

from pyspark.sql import DataFrame, SparkSession

from slidetally.operators import sketches
from slidetally.operators.manifest import asset_presence
from slidetally.sources.merge_table import MergeTable
from slidetally.sources.scratch import materialized, scratch_path, store_table
from slidetally.sources.tables import Tables
from slidetally.sources.versions import VersionedFolder


def monthly_sketch_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the monthly sketch table, updated by merging ``build_monthly_sketches`` output."""
    schema = "month_start date, records bigint, sketch binary"
    return MergeTable(spark, path, schema, sketches.merge_monthly_sketches)


def write_asset_bloom_filter(records: DataFrame, out_dir: str) -> DataFrame:
    """Publish a Bloom filter of the existing assets and return the stored table."""
    with (
        materialized(asset_presence(records).drop("records"), "presence") as presence,
        VersionedFolder(records.sparkSession, out_dir).publish() as path,
    ):
        return store_table(sketches.build_asset_bloom_filter(presence), path)


def approx_rendered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of rendered files from stored sketches."""
    sketch_table = monthly_sketch_table(spark, scratch_path(spark, "months"))
    sketch_table.merge(sketches.build_monthly_sketches(Tables(spark, folder).records))
    return sketches.estimate_monthly_distinct(sketch_table.read())


def approx_wait_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of the time from release to first thumbnail for each center."""
    tables = Tables(spark, folder)
    return sketches.estimate_wait_quantiles(tables.catalog, tables.records)


def approx_most_rerendered(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequently re-rendered files (heavy hitters), which inflate the manifest."""
    return sketches.find_most_rerendered(Tables(spark, folder).records)


def approx_backlog_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Find definitely missing assets with a Bloom filter; about 1 in 700 goes undetected."""
    tables = Tables(spark, folder)
    bloom_filter = write_asset_bloom_filter(
        tables.records, scratch_path(spark, "finished")
    )
    return sketches.find_missing_assets(tables.catalog.candidate_files(), bloom_filter)
