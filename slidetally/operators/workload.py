"""Measure and rank the backlog, and distribute it across launches."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    when,
)

from slidetally.functions.imaging import (
    cloud_provider,
    file_suffix,
    needs_conversion,
    storage_bucket,
)
from slidetally.operators.backlog import NEED_FLAGS, counted_backlog, waiting_files
from slidetally.operators.catalog import Catalog, first_release
from slidetally.operators.ordering import add_row_numbers
from slidetally.operators.report import rows_where
from slidetally.operators.skew import COPIES, lookup_join

NO_PROVIDER = "none"


def compute_conversion_workload(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Aggregate the backlog rows and bytes that need conversion by assay type and file suffix."""
    to_convert = counted_backlog(catalog, records).filter(
        needs_conversion(col("filename"))
    )
    return to_convert.groupBy("type", file_suffix(col("filename")).alias("suffix")).agg(
        F.sum(COPIES).alias("files"),
        rows_where(to_convert, isnull("file_size")).alias("unsized"),
        coalesce(F.sum(col("file_size") * col(COPIES)), lit(0)).alias("bytes"),
        F.max("file_size").alias("largest"),
    )


def compute_bucket_workload(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Count backlog rows, centers, distinct objects and bytes to fetch per storage bucket."""
    image = col("image")
    backlog = counted_backlog(catalog, records).withColumns(
        {"provider": cloud_provider(image), "bucket": storage_bucket(image)}
    )
    bucket_cols = ["provider", "bucket"]
    objects_and_centers = (
        backlog.filter(isnotnull("provider"))
        .groupingSets(
            [[*bucket_cols, "image"], [*bucket_cols, "center"]],
            *bucket_cols,
            "image",
            "center",
        )
        .agg(
            F.sum(COPIES).alias("rows"),
            coalesce(F.max("file_size"), lit(0)).alias("size"),
        )
    )
    return objects_and_centers.groupBy(*bucket_cols).agg(
        F.sum(when(image.isNotNull(), col("rows"))).alias("files"),
        count("center").alias("centers"),
        count("image").alias("objects"),
        F.sum(when(image.isNotNull(), col("size"))).alias("bytes"),
    )


def get_oldest_per_center(
    catalog: Catalog, records: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` earliest-released backlog files for each center."""
    backlog = waiting_files(catalog, records, first_release()).filter(
        isnotnull("released_at")
    )
    center_files = lookup_join(
        catalog.metadata().select("center", "id"), backlog, "id"
    ).distinct()
    # Spark also applies the rank limit before the shuffle, so no task receives an entire center.
    rank = row_number().over(Window.partitionBy("center").orderBy("released_at", "id"))
    waiting_since = col("released_at").alias("waiting_since")
    ranked = center_files.select(
        "center", rank.alias("place"), "id", waiting_since, *NEED_FLAGS.values()
    )
    return ranked.filter(col("place") <= limit)


def assign_balanced_launches(
    catalog: Catalog, records: DataFrame, launch_count: int = 16
) -> DataFrame:
    """Assign each backlog file a ``launch_no``, balancing total bytes across launches.

    Files are assigned largest first in serpentine (snake) order, so the totals of any two launches
    differ by no more than the size of the largest file.
    """
    if launch_count < 1:
        raise ValueError(f"The number of launches must be positive: {launch_count}")
    size = greatest(F.max("file_size"), lit(0)).alias("bytes")
    file_sizes = catalog.metadata().groupBy("id").agg(size)
    files = file_sizes.join(waiting_files(catalog, records), "id", "left_semi")
    cycle_offset = (col("place") - 1) % (2 * launch_count)
    launch_no = least(cycle_offset + 1, 2 * launch_count - cycle_offset).cast("int")
    ranked = add_row_numbers(files, [desc("bytes"), "id"], "place")
    return ranked.select("id", "bytes", launch_no.alias("launch_no"))


def assign_sheets(sheet: DataFrame, ids_per_sheet: int) -> DataFrame:
    """Split each provider's rows into batches of ``ids_per_sheet`` ids, in descending id order.

    Adds ``provider`` and a 1-based ``sheet_no``.
    """
    if ids_per_sheet < 1:
        raise ValueError(
            f"The number of ids per sheet must be positive: {ids_per_sheet}"
        )
    sheet_rows = sheet.withColumn(
        "provider", coalesce("cloud_provider", lit(NO_PROVIDER))
    )
    files = sheet_rows.select("provider", "id").distinct()
    ranked = add_row_numbers(files, [desc("id")], "place", groups=["provider"])
    assignments = ranked.withColumn(
        "sheet_no", expr(f"(place - 1) div {ids_per_sheet} + 1")
    )
    return lookup_join(sheet_rows, assignments.drop("place"), ["provider", "id"])
