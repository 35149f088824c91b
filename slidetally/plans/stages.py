"""Standalone jobs for each shortlist stage, to trace where a file is included or filtered out."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from slidetally.functions.imaging import cloud_provider, record_label
from slidetally.operators import backlog, catalog, manifest, report
from slidetally.operators.skew import COPIES, repeat_rows
from slidetally.sources.tables import Tables


def image_releases(spark: SparkSession, folder: str) -> DataFrame:
    """Filter releases to image files."""
    source = Tables(spark, folder).catalog
    return catalog.filter_component(source.entities, source.component)


def qualifying_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return metadata rows whose assay type and center are neither excluded nor missing."""
    source = Tables(spark, folder).catalog
    return catalog.exclude_imaging(
        source.imaging, source.excluded_types, source.excluded_centers
    )


def released_image_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Left join released images to their metadata, without applying exclusions."""
    return catalog.join_catalog(Tables(spark, folder).catalog)


def catalog_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return released image files eligible for rendering, with stain and conversion flags."""
    return catalog.list_candidates(Tables(spark, folder).catalog)


def image_traits(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the samplesheet values of each eligible metadata row, for review before release."""
    provider = cloud_provider(col("image")).alias("cloud_provider")
    label = record_label(col("id"), col("type"), col("center")).alias("label")
    return catalog.project_candidates(
        Tables(spark, folder).catalog.metadata(), provider, label
    )


def identified_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return manifest records that have a file id, with their asset presence flags."""
    identified = manifest.get_identified_records(Tables(spark, folder).records)
    return identified.select("record_pos", "synid", "has_thumbnail", "has_minerva")


def flagged_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return all candidates as samplesheet rows, including completed files."""
    tables = Tables(spark, folder)
    flagged = backlog.flagged_candidates(tables.catalog, tables.records)
    return repeat_rows(backlog.project_sheet(flagged, COPIES))


def waiting_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each id that is missing at least one asset, with its backlog row count."""
    tables = Tables(spark, folder)
    return backlog.backlog_files(tables.catalog, tables.records)


def sorted_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sorted rows of the full samplesheet without writing it."""
    tables = Tables(spark, folder)
    return backlog.build_backlog(tables.catalog, tables.records)


def backlog_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count backlog rows in total and per missing asset."""
    tables = Tables(spark, folder)
    return report.backlog_totals(
        backlog.counted_backlog(tables.catalog, tables.records)
    )


def counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Count backlog rows per assay type, sorted by descending count."""
    tables = Tables(spark, folder)
    return report.counts_by_type(
        backlog.counted_backlog(tables.catalog, tables.records)
    )


def counts_by_center(spark: SparkSession, folder: str) -> DataFrame:
    """Count backlog rows per center, sorted by descending count."""
    tables = Tables(spark, folder)
    return report.counts_by_center(
        backlog.counted_backlog(tables.catalog, tables.records)
    )
