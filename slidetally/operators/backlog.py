"""Build the backlog of candidates that are missing a thumbnail or a story.

The flags mark *missing* assets: ``miniature`` for a thumbnail and ``minerva`` for a story. The
manifest and the releases are each aggregated to one row per file before they are joined, so only
pending files reach the join with the wide metadata rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    unix_micros,
)

from slidetally.functions.imaging import PROVIDERS, cloud_provider
from slidetally.operators.catalog import Catalog, project_candidates
from slidetally.operators.manifest import asset_presence, last_record_agg
from slidetally.operators.skew import COPIES, lookup_join, repeat_rows, with_tie_breaker

ALL_PROVIDERS = "all"
PROVIDER_OPTIONS = (*PROVIDERS, ALL_PROVIDERS)

# Maps each asset to the sheet column that requests it from the renderer.
NEED_FLAGS = {"thumbnail": "miniature", "minerva": "minerva"}


def with_missing_asset_flags(files: DataFrame, presence: DataFrame) -> DataFrame:
    """Left join ``files`` (one row per ``id``) to ``asset_presence`` output and add both flags."""
    joined = files.join(presence.withColumnRenamed("synid", "id"), "id", "left")
    return joined.withColumns(
        {
            flag: ~coalesce(f"has_{asset}", lit(False))
            for asset, flag in NEED_FLAGS.items()
        }
    )


def flag_missing_assets(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add the ``miniature`` and ``minerva`` flags to ``files`` (one row per ``id``).

    Duplicate manifest records do not add rows.
    """
    return with_missing_asset_flags(files, asset_presence(records)).select(
        *files.columns, *NEED_FLAGS.values()
    )


def filter_needs_processing(flagged: DataFrame) -> DataFrame:
    """Keep rows that are missing at least one asset."""
    return flagged.filter("miniature OR minerva")


def waiting_files(
    catalog: Catalog, records: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return the ``released_files`` missing an asset, whether or not their metadata qualifies."""
    return filter_needs_processing(
        flag_missing_assets(catalog.released_files(*aggregates), records)
    )


def backlog_files(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return one row per backlog id, with its flags and its backlog row count as ``copies``."""
    return filter_needs_processing(
        flag_missing_assets(catalog.candidate_files(), records)
    )


def flagged_candidates(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return all candidates with their metadata, flags and a ``copies`` count."""
    files = flag_missing_assets(catalog.released_files(), records)
    return lookup_join(catalog.metadata(), files, "id")


def counted_backlog(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return the backlog with all metadata columns and a ``copies`` count."""
    return lookup_join(catalog.metadata(), waiting_files(catalog, records), "id")


def project_sheet(flagged: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the nine sheet columns, followed by ``extra_cols``."""
    provider = cloud_provider(col("image")).alias("cloud_provider")
    return project_candidates(flagged, *NEED_FLAGS.values(), provider, *extra_cols)


def check_provider(provider: str) -> None:
    if provider not in PROVIDER_OPTIONS:
        raise ValueError(
            f"Provider must be one of {', '.join(PROVIDER_OPTIONS)}: {provider!r}"
        )


def matches_provider(provider: str) -> Column:
    """Return a sheet row predicate for ``provider``. ``all`` also matches rows with no provider."""
    check_provider(provider)
    return lit(True) if provider == ALL_PROVIDERS else col("cloud_provider") == provider


def filter_provider(sheet: DataFrame, provider: str = ALL_PROVIDERS) -> DataFrame:
    """Keep sheet rows whose image is hosted by ``provider``."""
    return sheet.filter(matches_provider(provider))


def counted_sheet(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return one sheet row per backlog metadata row, with the release count as ``copies``."""
    return project_sheet(counted_backlog(catalog, records), COPIES)


def sort_backlog(sheet: DataFrame) -> DataFrame:
    """Sort by ``id`` in descending lexicographic order, spreading hot ids across partitions."""
    return with_tie_breaker(sheet, "_tie").orderBy(desc("id"), "_tie").drop("_tie")


def build_backlog(
    catalog: Catalog, records: DataFrame, provider: str = ALL_PROVIDERS
) -> DataFrame:
    """Build the sorted backlog sheet, with nine columns and one row per candidate."""
    return sort_backlog(filter_provider(counted_sheet(catalog, records), provider))


def attach_asset_uris(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add the missing-asset flags plus ``miniature_uri`` and ``minerva_uri`` (empty if unknown).

    The URIs come from the file's last record, so a URI can be empty even if the asset exists.
    """
    uris = [
        coalesce(f"last.{asset}", lit("")).alias(f"{flag}_uri")
        for asset, flag in NEED_FLAGS.items()
    ]
    joined = with_missing_asset_flags(files, asset_presence(records, last_record_agg()))
    return joined.select(*files.columns, *NEED_FLAGS.values(), *uris)


def backlog_with_uris(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return every backlog row with the URIs of its existing assets."""
    pending_files = filter_needs_processing(
        attach_asset_uris(catalog.released_files(), records)
    )
    metadata = catalog.metadata().select("id", "image", "type", "center")
    return repeat_rows(lookup_join(metadata, pending_files, "id"))


def deduplicate_backlog(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return one sheet row per pending id, using its latest metadata.

    ``copies`` counts the id's backlog rows. Ties are broken by path, file name, type and center in
    ascending order. Nulls always sort last.
    """
    sort_key = struct(
        isnull("updated_at").alias("undated"),
        (-unix_micros("updated_at")).alias("age"),
        isnull("image").alias("no_image"),
        "image",
        isnull("filename").alias("no_filename"),
        "filename",
        "type",
        "center",
    )
    latest_metadata = (
        catalog.metadata()
        .groupBy("id")
        .agg(F.min(sort_key).alias("best"), count("*").alias("descriptions"))
        .select("id", "best.*", "descriptions")
    )
    copies = (col(COPIES) * col("descriptions")).alias(COPIES)
    return project_sheet(
        latest_metadata.join(waiting_files(catalog, records), "id"), copies
    )
