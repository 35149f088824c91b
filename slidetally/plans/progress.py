"""Progress reports: asset coverage, backlog history and launch outcomes."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from slidetally.operators import launches, progress, revisions
from slidetally.sources.tables import Tables

EARLIER_RUN = datetime(2025, 7, 1, tzinfo=UTC)


def asset_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute asset coverage of eligible catalog files, by center and assay type."""
    tables = Tables(spark, folder)
    return progress.compute_asset_coverage(tables.catalog, tables.records)


def release_completion(spark: SparkSession, folder: str) -> DataFrame:
    """For each data release, count files complete at release and within 7, 30 and 90 days."""
    tables = Tables(spark, folder)
    return progress.compute_release_completion(tables.catalog, tables.records)


def backlog_burndown(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files entering, leaving and remaining in the backlog each day."""
    tables = Tables(spark, folder)
    return progress.compute_burndown(tables.catalog, tables.records)


def backlog_change_between_runs(
    spark: SparkSession, folder: str, cutoff: datetime = EARLIER_RUN
) -> DataFrame:
    """Classify files as new, complete, partially complete or stalled since an earlier run."""
    tables = Tables(spark, folder)
    return progress.compute_backlog_change(tables.catalog, tables.records, cutoff)


def backlog_clearance_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast when each center's backlog will clear from its recent release and render rates."""
    tables = Tables(spark, folder)
    return progress.forecast_clearance(tables.catalog, tables.records)


def launch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """For each launch, count the submitted files whose assets were rendered."""
    tables = Tables(spark, folder)
    return launches.launch_outcomes(tables.submissions, tables.records)


def renderer_revision_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare failure rate and render time by revision and compute environment to similar files."""
    tables = Tables(spark, folder)
    return revisions.compare_revisions(
        tables.submissions, tables.records, tables.imaging
    )
