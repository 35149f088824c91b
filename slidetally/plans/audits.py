"""Data quality audits of the catalog, manifest and launches for issues the shortlist misses."""

from pyspark.sql import DataFrame, SparkSession

from slidetally.operators import catalog_audits, launches, manifest_audits
from slidetally.sources.tables import Tables


def exclusion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report why image files are excluded from samplesheets, including for missing values."""
    return catalog_audits.exclusion_reasons(Tables(spark, folder).catalog)


def catalog_duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find ids that fan out in the catalog join, separating harmless duplicates from conflicts."""
    return catalog_audits.find_duplicate_ids(Tables(spark, folder).catalog)


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find assay type and center spelling variants, which split reports and bypass exclusions."""
    catalog = Tables(spark, folder).catalog
    exclusions = catalog.excluded_types, catalog.excluded_centers
    return catalog_audits.find_spelling_variants(catalog.imaging, *exclusions)


def image_path_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find backlog rows whose image path is likely to cause a render failure."""
    tables = Tables(spark, folder)
    return catalog_audits.find_path_problems(tables.catalog, tables.records)


def orphan_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find manifest assets for unknown, unreleased or ineligible files."""
    tables = Tables(spark, folder)
    return manifest_audits.find_orphan_assets(tables.catalog, tables.records)


def hollow_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that are never queued because an asset key exists without a URI."""
    tables = Tables(spark, folder)
    return manifest_audits.find_assets_without_uri(tables.catalog, tables.records)


def stale_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Find assets rendered from an outdated image, which count as done and are never requeued."""
    tables = Tables(spark, folder)
    return manifest_audits.find_stale_assets(tables.catalog, tables.records)


def near_miss_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find pending files whose missing asset appears to exist under a malformed id."""
    tables = Tables(spark, folder)
    return manifest_audits.find_near_miss_ids(tables.catalog, tables.records)


def asset_uri_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find asset URIs shared by multiple files, indicating placeholders or misassigned outputs."""
    return manifest_audits.find_uri_conflicts(Tables(spark, folder).records)


def asset_uri_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's asset URI history, to trace overwrites and superseded outputs."""
    return manifest_audits.build_uri_history(Tables(spark, folder).records)


def manifest_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile manifest keys and their value types to detect misspelled keys and schema drift."""
    return manifest_audits.profile_keys(Tables(spark, folder).records)


def sheet_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find invalid rows in samplesheets that passed the launcher's structural validation."""
    tables = Tables(spark, folder)
    return launches.find_sheet_row_problems(tables.catalog, tables.submissions)


def repeatedly_failing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that are still pending after three or more launches and need manual review."""
    tables = Tables(spark, folder)
    return launches.find_repeated_failures(
        tables.catalog, tables.records, tables.submissions
    )


def redundant_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Find files that already had both assets when they were launched."""
    tables = Tables(spark, folder)
    return launches.redundant_attempts(tables.submissions, tables.records)
