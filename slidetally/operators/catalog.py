"""Select the released image files in the catalog that qualify for rendering.

A *candidate* pairs a release of an image file with a qualifying metadata row for that file.
Neither table has a unique key, so duplicates on both sides fan out in the join.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnotnull

from slidetally.functions.imaging import is_he, needs_conversion
from slidetally.operators.skew import COPIES, lookup_join, repeat_rows
from slidetally.sources.scratch import materialize

# Default filters: the image file component, and the assay types and centers excluded from rendering.
IMAGE_COMPONENT = "ImagingLevel2"
EXCLUDED_TYPES = ("MERFISH",)
EXCLUDED_CENTERS = ("Pilot Center",)

_SHEET_NAMES = {
    "entity_id": "id",
    "cloud_storage_path": "image",
    "imaging_assay_type": "type",
}


def filter_component(
    entities: DataFrame, component: str = IMAGE_COMPONENT
) -> DataFrame:
    """Keep the releases for the given ``component``."""
    return entities.filter(col("component") == component)


def _passes_exclusions(assay_types: Sequence[str], centers: Sequence[str]) -> Column:
    def is_allowed(col_name: str, excluded: Sequence[str]) -> Column:
        return isnotnull(col_name) & ~col(col_name).isin(list(excluded))

    return is_allowed("imaging_assay_type", assay_types) & is_allowed("center", centers)


def exclude_imaging(
    imaging: DataFrame,
    assay_types: Sequence[str] = EXCLUDED_TYPES,
    centers: Sequence[str] = EXCLUDED_CENTERS,
) -> DataFrame:
    """Drop metadata rows with an excluded or null assay type or center.

    Nulls are dropped even if the exclusion list is empty.
    """
    return imaging.filter(_passes_exclusions(assay_types, centers))


def normalize_catalog_table(table: DataFrame) -> DataFrame:
    """Drop rows with a null id and rename columns to match the sheet schema."""
    return table.filter(isnotnull("entity_id")).withColumnsRenamed(_SHEET_NAMES)


@dataclass(frozen=True)
class Catalog:
    """The two catalog tables and the rules for selecting candidates from them."""

    entities: DataFrame
    imaging: DataFrame
    component: str = IMAGE_COMPONENT
    excluded_types: Sequence[str] = EXCLUDED_TYPES
    excluded_centers: Sequence[str] = EXCLUDED_CENTERS

    def qualifies(self) -> Column:
        """Return a predicate, never null, for ``imaging`` rows that pass the exclusion filters."""
        return _passes_exclusions(self.excluded_types, self.excluded_centers)

    def releases(self) -> DataFrame:
        """Return all image file releases."""
        return normalize_catalog_table(filter_component(self.entities, self.component))

    def metadata(self) -> DataFrame:
        """Return all qualifying metadata rows, including those for unreleased files."""
        return normalize_catalog_table(
            exclude_imaging(self.imaging, self.excluded_types, self.excluded_centers)
        )

    def released_files(self, *aggregates: Column) -> DataFrame:
        """Return one row per released id, with its release count (``copies``) and ``aggregates``."""
        return self.releases().groupBy("id").agg(count("*").alias(COPIES), *aggregates)

    def candidate_files(self, *aggregates: Column) -> DataFrame:
        """Return the ``released_files`` that have a candidate; ``copies`` counts the candidates."""
        metadata_counts = (
            self.metadata().groupBy("id").agg(count("*").alias("_descriptions"))
        )
        files = self.released_files(*aggregates).join(metadata_counts, "id")
        candidate_count = col(COPIES) * col("_descriptions")
        return files.withColumn(COPIES, candidate_count).drop("_descriptions")

    def candidates(self) -> DataFrame:
        """Return each candidate metadata row once, with its file's release count as ``copies``."""
        return lookup_join(self.metadata(), self.released_files(), "id")


def first_release() -> Column:
    """Return the aggregate expression for a file's earliest release timestamp."""
    return F.min("released_at").alias("released_at")


def project_candidates(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the six columns that describe a file to the renderer, followed by ``extra_cols``."""
    he = is_he(col("type")).alias("he")
    convert = needs_conversion(col("filename")).alias("convert")
    return df.select("id", "image", he, convert, "type", "center", *extra_cols)


def list_candidates(catalog: Catalog) -> DataFrame:
    """Return one row per candidate, regardless of its existing assets."""
    return repeat_rows(project_candidates(catalog.candidates(), COPIES))


def join_catalog(catalog: Catalog) -> DataFrame:
    """Left join image releases to their metadata rows, without applying exclusions."""
    metadata_cols = ["filename", "image", "type", "center"]
    metadata = normalize_catalog_table(catalog.imaging).select("id", *metadata_cols)
    releases = filter_component(catalog.entities, catalog.component)
    tagged_ids = releases.selectExpr("entity_id AS id", "true AS is_release").union(
        metadata.selectExpr("id", "false AS is_release")
    )
    file_stats = tagged_ids.groupBy("id").agg(
        bool_or(~col("is_release")).alias("has_metadata"),
        count_if("is_release").alias(COPIES),
    )
    # Materialize: alongside the join's wide rows, Spark would process all ids in very few tasks.
    files = materialize(file_stats.filter(col(COPIES) > 0), "released")
    # Use an inner join, because a hot id cannot be split on the nullable side of an outer join.
    matched = lookup_join(metadata, files.filter("has_metadata"), "id")
    return repeat_rows(
        matched.select("id", "has_metadata", *metadata_cols, COPIES).unionByName(
            files.filter("NOT has_metadata"), allowMissingColumns=True
        )
    )
