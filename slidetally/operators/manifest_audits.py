"""Audit the manifest for orphan assets, missing or shared URIs, malformed ids and unknown keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    map_keys,
    min_by,
    posexplode_outer,
    struct,
    unix_micros,
    when,
)

from slidetally.functions.imaging import cleaned_id
from slidetally.functions.json_text import tag_strings, tagged_type, strip_string_tag
from slidetally.operators.backlog import NEED_FLAGS, with_missing_asset_flags
from slidetally.operators.catalog import Catalog
from slidetally.operators.manifest import (
    ASSETS,
    asset_presence,
    asset_uri,
    has_any_asset,
    get_identified_records,
    parse_records,
    explode_assets,
    presence_flags,
)
from slidetally.operators.ordering import collapse_runs
from slidetally.operators.skew import lookup_join
from slidetally.sources.scratch import materialize


def find_orphan_assets(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return files that have assets but are not candidates (unqualified, unreleased or unknown)."""
    last_pos = F.max("record_pos").alias("last_pos")
    rendered = (
        get_identified_records(records)
        .filter(has_any_asset())
        .groupBy("synid")
        .agg(count("*").alias("records"), *presence_flags(), last_pos)
    )

    def flag_entities(df: DataFrame, condition: Column, flag_name: str) -> DataFrame:
        return (
            df.groupBy("entity_id")
            .agg(bool_or(condition.eqNullSafe(True)))
            .toDF("synid", flag_name)
        )

    entity_flags = flag_entities(
        catalog.entities, col("component") == catalog.component, "is_image"
    )
    imaging_flags = flag_entities(catalog.imaging, catalog.qualifies(), "qualifies")
    reason = (
        when(col("is_image") & col("qualifies"), None)
        .when(isnotnull("is_image"), "not_qualified")
        .when(isnotnull("qualifies"), "not_released")
        .otherwise("unknown")
    )
    return (
        rendered.join(entity_flags, "synid", "left")
        .join(imaging_flags, "synid", "left")
        .select("synid", reason.alias("reason"), *rendered.columns[1:])
        .filter(isnotnull("reason"))
    )


def find_assets_without_uri(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return candidates' assets that count as rendered because the key exists, but have no URI."""

    def aggregate_stats(asset: str) -> Column:
        has_asset = col(f"has_{asset}")
        return struct(
            count_if(has_asset).alias("records"),
            count_if(has_asset & col("fields")[asset].isNull()).alias("null_values"),
            F.max(when(has_asset, col("record_pos"))).alias("last_pos"),
            count(asset_uri(asset)).alias("uris"),
        ).alias(asset)

    assets_without_uri = (
        asset_presence(records, *map(aggregate_stats, ASSETS))
        .select("synid", explode_assets(lambda asset: [col(asset).alias("mentions")]))
        .select(col("synid").alias("id"), "asset", "mentions.*")
        .filter("records > 0 AND uris = 0")
    )
    return assets_without_uri.drop("uris").join(
        catalog.candidate_files(), "id", "left_semi"
    )


def find_near_miss_ids(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Match backlog files to malformed manifest ids that have an asset the file is missing."""
    presence = materialize(asset_presence(records), "presence")
    files = with_missing_asset_flags(catalog.candidate_files(), presence).select(
        "id", *NEED_FLAGS.values()
    )
    malformed_ids = presence.withColumn("id", cleaned_id(col("synid"))).filter(
        "id != synid"
    )
    match_flags = [
        (col(flag) & col(f"has_{asset}")).alias(f"gives_{asset}")
        for asset, flag in NEED_FLAGS.items()
    ]
    matches = lookup_join(malformed_ids, files, "id").select(
        "id", "synid", *match_flags, "records"
    )
    return matches.filter("gives_thumbnail OR gives_minerva")


def _extract_uris(records: DataFrame) -> DataFrame:
    uris = [asset_uri(asset).alias(asset) for asset in ASSETS]
    return get_identified_records(records).select("synid", "record_pos", *uris)


def _unpivot_uris(uris: DataFrame) -> DataFrame:
    exploded_assets = explode_assets(lambda asset: [col(asset).alias("uri")])
    return uris.select("synid", "record_pos", exploded_assets).filter(isnotnull("uri"))


def find_uri_conflicts(records: DataFrame) -> DataFrame:
    """Return asset URIs referenced by multiple files, with the first file to reference each."""
    return (
        _unpivot_uris(_extract_uris(records))
        .groupBy("asset", "uri", "synid")
        .agg(count("*").alias("records"), F.min("record_pos").alias("first_pos"))
        .groupBy("asset", "uri")
        .agg(
            count("*").alias("ids"),
            F.sum("records").alias("records"),
            min_by("synid", "first_pos").alias("first_synid"),
        )
        .filter(col("ids") > 1)
    )


def build_uri_history(records: DataFrame) -> DataFrame:
    """Return each asset's URI versions, with their validity ranges as manifest positions."""
    asset_uris = _unpivot_uris(_extract_uris(records))
    return collapse_runs(
        asset_uris, ["synid", "asset"], "record_pos", "uri"
    ).withColumnsRenamed(
        {
            "run_no": "version_no",
            "first": "from_pos",
            "next": "until_pos",
            "length": "records",
        }
    )


def profile_keys(records: DataFrame) -> DataFrame:
    """Return the record count, share and first/last position per top-level key and JSON type."""
    total_records = records.agg(count("*")).scalar()
    tagged = parse_records(records.withColumn("record", tag_strings(col("record"))))
    key, value = col("key"), col("value")
    is_first_occurrence = array_position(map_keys("fields"), key) == col("pos") + 1
    return (
        tagged.select("record_pos", "fields", posexplode_outer("fields"))
        .filter(is_first_occurrence)
        .groupBy(
            strip_string_tag(key).alias("key_name"),
            tagged_type(value).alias("json_type"),
        )
        .agg(
            count("*").alias("records"),
            (count("*") / total_records).alias("share"),
            F.min("record_pos").alias("first_pos"),
            F.max("record_pos").alias("last_pos"),
        )
    )


def find_stale_assets(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return assets last rendered before their file's image path changed to its current value.

    Only metadata rows with a timestamp and a URI path are used. ``image`` comes from the latest row
    and ``previous_image`` from the latest earlier row with a different path, with ties broken by
    the smallest path. ``changed_at`` is when ``image`` first appears after that earlier row.
    """
    valid_metadata = catalog.metadata().filter(
        col("image").contains("://") & isnotnull("updated_at")
    )
    history = valid_metadata.select("id", col("image").alias("path"), "updated_at")
    latest_first = struct(-unix_micros("updated_at"), "path")

    def aggregate_latest_path(alias: str) -> list[Column]:
        return [
            min_by("path", latest_first).alias(alias),
            F.max("updated_at").alias("since"),
        ]

    current_paths = history.groupBy("id").agg(
        *aggregate_latest_path("image"), expr("min(path) < max(path) AS moved")
    )
    current_paths = current_paths.filter("moved").join(
        catalog.released_files(), "id", "left_semi"
    )
    before_change = lookup_join(history, current_paths, "id").filter(
        "updated_at < since AND path != image"
    )
    previous_paths = before_change.groupBy("id", "image").agg(
        *aggregate_latest_path("previous_image")
    )
    after_change = lookup_join(history, previous_paths, "id").filter(
        "updated_at > since AND path = image"
    )
    changes = after_change.groupBy("id", "image", "previous_image").agg(
        F.min("updated_at").alias("changed_at")
    )

    last_render_times = [
        F.max(when(col(f"has_{a}"), col("rendered_at"))).alias(a) for a in ASSETS
    ]
    rendered = asset_presence(records, *last_render_times).withColumnRenamed(
        "synid", "id"
    )
    exploded_assets = explode_assets(
        lambda asset: [col(asset).alias("last_rendered_at")]
    )
    assets = changes.join(rendered, "id").select(*changes.columns, exploded_assets)
    stale = assets.filter("last_rendered_at < changed_at")
    return stale.select(
        "id", "asset", "image", "previous_image", "changed_at", "last_rendered_at"
    )
