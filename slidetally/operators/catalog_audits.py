"""Data quality checks for catalog issues that cause missing, duplicate or failing sheet rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    exists,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from slidetally.functions.imaging import (
    HE_ASSAY,
    cloud_provider,
    folded_spelling,
    is_ome_tiff,
)
from slidetally.operators.backlog import waiting_files
from slidetally.operators.catalog import EXCLUDED_CENTERS, EXCLUDED_TYPES, Catalog
from slidetally.operators.skew import COPIES, lookup_join, repeat_rows


def exclusion_reasons(catalog: Catalog) -> DataFrame:
    """Return image files with no candidate, with the first matching reason and per-table row counts."""

    def aggregate_by_id(
        table: DataFrame, count_col: str, **checks: Column
    ) -> DataFrame:
        flags = [
            bool_or(condition.eqNullSafe(True)).alias(name)
            for name, condition in checks.items()
        ]
        grouped = table.filter(isnotnull("entity_id")).groupBy(
            col("entity_id").alias("id")
        )
        return grouped.agg(count("*").alias(count_col), *flags)

    release_stats = aggregate_by_id(
        catalog.entities, "entity_rows", is_image=col("component") == catalog.component
    )
    metadata_stats = aggregate_by_id(
        catalog.imaging,
        "metadata_rows",
        qualifies=catalog.qualifies(),
        excluded_type=col("imaging_assay_type").isin(list(catalog.excluded_types)),
        excluded_center=col("center").isin(list(catalog.excluded_centers)),
        null_type=isnull("imaging_assay_type"),
    )
    reason = (
        when(isnull("metadata_rows"), when(col("is_image"), "no_metadata"))
        .when(isnull("entity_rows"), "not_released")
        .when(~col("is_image"), "other_component")
        .when(col("qualifies"), None)
        .when(col("excluded_type"), "excluded_type")
        .when(col("excluded_center"), "excluded_center")
        .when(col("null_type"), "null_type")
        .otherwise("null_center")
    )
    return (
        release_stats.join(metadata_stats, "id", "full")
        .select("id", reason.alias("reason"), "entity_rows", "metadata_rows")
        .filter(isnotnull("reason"))
        .fillna(0)
    )


def find_duplicate_ids(catalog: Catalog) -> DataFrame:
    """Find files with multiple candidates and flag those with conflicting metadata."""
    metadata_stats = (
        catalog.metadata()
        .groupBy("id")
        .agg(
            count("*").alias("metadata_rows"),
            (count_distinct("image") + bool_or(isnull("image")).cast("long")).alias(
                "paths"
            ),
            count_distinct("type").alias("types"),
            count_distinct("center").alias("centers"),
        )
    )
    files = catalog.released_files().join(metadata_stats, "id")
    return files.select(
        "id",
        col(COPIES).alias("entity_rows"),
        "metadata_rows",
        (col(COPIES) * col("metadata_rows")).alias("candidates"),
        "paths",
        "types",
        "centers",
        (greatest("paths", "types", "centers") > 1).alias("conflicting"),
    ).filter(col("candidates") > 1)


def find_spelling_variants(
    imaging: DataFrame,
    excluded_types: Sequence[str] = EXCLUDED_TYPES,
    excluded_centers: Sequence[str] = EXCLUDED_CENTERS,
) -> DataFrame:
    """Find spelling variants of assay types and centers, each with the most frequent spelling.

    ``escapes_rule`` marks a misspelling that bypasses an exclusion filter or the stain flag.
    """
    rule_values = {
        "type": [HE_ASSAY, *excluded_types],
        "center": list(excluded_centers),
    }
    spelling = col("spelling")
    spelling_counts = (
        imaging.select(col("imaging_assay_type").alias("type"), "center")
        .unpivot([], list(rule_values), "field", "spelling")
        .filter(spelling.isNotNull())
        .groupBy("field", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", folded_spelling(spelling))
    )
    most_frequent = min_by(spelling, struct(-col("row_count"), spelling))
    variant_groups = spelling_counts.groupBy("field", "folded").agg(
        most_frequent.alias("usual"), count("*").alias("spellings")
    )

    def bypasses_rule(field: str) -> Column:
        values = lit(rule_values[field]).cast("array<string>")
        matches_normalized = exists(
            values, lambda value: folded_spelling(value) == col("folded")
        )
        return (
            (col("field") == field)
            & matches_normalized
            & ~array_contains(values, spelling)
        )

    variants = spelling_counts.join(
        variant_groups.filter("spellings > 1"), ["field", "folded"]
    )
    escapes_rule = (bypasses_rule("type") | bypasses_rule("center")).alias(
        "escapes_rule"
    )
    return variants.select("field", "spelling", "row_count", "usual", escapes_rule)


def find_path_problems(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Find backlog rows whose path is missing, invalid, or inconsistent with the conversion flag."""
    image = col("image")
    provider = cloud_provider(image)
    problem = (
        when(image.isNull() | (image == ""), "missing")
        .when(provider.isNull(), "no_provider")
        .when(~image.startswith(concat(provider, lit("://"))), "provider_inside")
        .when(is_ome_tiff(col("filename")) != is_ome_tiff(image), "suffix_mismatch")
    )
    metadata = catalog.metadata().select("id", "image", "filename", "center")
    invalid_metadata = metadata.withColumn("problem", problem).filter(
        isnotnull("problem")
    )
    pending_files = waiting_files(catalog, records).select("id", COPIES)
    return repeat_rows(lookup_join(invalid_metadata, pending_files, "id"))
