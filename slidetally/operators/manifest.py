"""Parse and aggregate the manifest, which tracks the assets rendered for each file.

Operators take a ``records`` DataFrame with the raw JSON text in ``record`` and, where order
matters, a sortable ``record_pos`` that is greater for later records. An asset counts as present if
its key exists, even with a null or empty value.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_from_entries,
    max_by,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from slidetally.functions import json_text
from slidetally.functions.evaluation import evaluate_once
from slidetally.functions.json_source import ACCEPTED, parse_object_array
from slidetally.operators.skew import get_shuffle_partition_count

# Manifest keys for the image file's id and the two assets rendered from it.
ID_KEY = "synid"
ASSETS = ("thumbnail", "minerva")


def parse_records(records: DataFrame) -> DataFrame:
    """Add each record's ``fields``, ``synid`` (null unless a string) and ``has_<asset>`` flags."""
    record = col("record")
    fields = json_text.object_fields(col("_parsed"))
    return records.withColumn(
        "_parsed", evaluate_once(json_text.parse_object(record))
    ).select(
        *records.columns,
        fields.alias("fields"),
        json_text.string_field(fields, record, ID_KEY).alias("synid"),
        *[
            map_contains_key(fields, a).eqNullSafe(True).alias(f"has_{a}")
            for a in ASSETS
        ],
    )


def get_identified_records(records: DataFrame) -> DataFrame:
    """Return the parsed records whose ``synid`` is a non-empty string."""
    return parse_records(records).filter(col("synid") != "")


def has_any_asset() -> Column:
    """Return whether a parsed record has at least one asset key."""
    return col("has_thumbnail") | col("has_minerva")


def get_asset_uri(asset: str) -> Column:
    """Return a parsed record's string value for ``asset``, which may be empty, or null."""
    return json_text.string_field(col("fields"), col("record"), asset)


def asset_uri(asset: str) -> Column:
    """Return a parsed record's non-empty string value for ``asset``, or null."""
    return when(col("fields")[asset] != "", get_asset_uri(asset))


def asset_lookup_columns() -> list[Column]:
    """Return a parsed record's lookup value per asset, using an empty string for a missing key."""
    return [
        when(col(f"has_{asset}"), get_asset_uri(asset)).otherwise("").alias(asset)
        for asset in ASSETS
    ]


def explode_assets(get_columns: Callable[[str], list[Column]]) -> Column:
    """Generate one row per ``asset``, with the columns from ``get_columns(asset)``."""
    structs = [
        struct(lit(asset).alias("asset"), *get_columns(asset)) for asset in ASSETS
    ]
    return inline(array(*structs))


def presence_flags() -> list[Column]:
    """Return one aggregate per asset that is true if any parsed record has that asset."""
    return [bool_or(f"has_{asset}").alias(f"has_{asset}") for asset in ASSETS]


def asset_presence(records: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the record count, asset presence flags and extra ``aggregates`` for each file."""
    return (
        get_identified_records(records)
        .groupBy("synid")
        .agg(F.count("*").alias("records"), *presence_flags(), *aggregates)
    )


def manifest_counts(records: DataFrame) -> DataFrame:
    """Return one row counting total and identified records, plus records and files per asset."""
    per_file = (
        parse_records(records)
        .groupBy("synid")
        .agg(F.count("*").alias("n"), *[count_if(f"has_{a}").alias(a) for a in ASSETS])
    )
    has_id = col("synid") != ""

    def sum_or_zero(count: Column) -> Column:
        return coalesce(F.sum(count), lit(0))

    return per_file.agg(
        sum_or_zero(col("n")).alias("records"),
        sum_or_zero(when(has_id, col("n"))).alias("identified"),
        *[
            sum_or_zero(when(has_id, col(asset))).alias(f"with_{asset}")
            for asset in ASSETS
        ],
        *[
            count_if(has_id & (col(asset) > 0)).alias(f"{asset}_ids")
            for asset in ASSETS
        ],
    )


def last_record_agg() -> Column:
    """Aggregate the last parsed record's position and lookup values into the ``last`` struct."""
    return max_by(struct("record_pos", *asset_lookup_columns()), "record_pos").alias(
        "last"
    )


def latest_asset_uris(records: DataFrame) -> DataFrame:
    """Return both URIs from each file's latest record, without falling back to earlier records."""
    return asset_presence(records, last_record_agg()).select("synid", "last.*")


def compact_records(records: DataFrame) -> DataFrame:
    """Compact the manifest to one record per file without changing the resulting backlog.

    An asset's key is present if any record had it, and holds the last URI given for it, or null.
    """
    last_uris = [
        max_by(asset, when(isnotnull(asset), col("record_pos"))).alias(asset)
        for asset in ASSETS
    ]
    files = (
        get_identified_records(records)
        .withColumns({asset: asset_uri(asset) for asset in ASSETS})
        .groupBy("synid")
        .agg(*presence_flags(), *last_uris)
    )

    def make_entry(key: str) -> Column:
        return struct(lit(key).alias("key"), col(key).alias("value"))

    entries = array(
        make_entry(ID_KEY), *[when(col(f"has_{a}"), make_entry(a)) for a in ASSETS]
    )
    return files.select(
        to_json(map_from_entries(array_compact(entries))).alias("record")
    )


def append_records(records: DataFrame, new_records: DataFrame) -> DataFrame:
    """Append ``new_records`` after ``records``. Their ``record_pos`` types may differ."""
    combined = records.select(col("record_pos").alias("early"), "record").unionByName(
        new_records.select(col("record_pos").alias("late"), "record"),
        allowMissingColumns=True,
    )
    return combined.select(struct("late", "early").alias("record_pos"), "record")


def validate_documents(documents: DataFrame) -> DataFrame:
    """Add each document's ``status``, and replace an accepted ``body`` with its ``elements``.

    Only a single JSON array of objects is accepted. Treating anything else as an empty manifest
    would requeue the entire catalog.
    """
    parsed = documents.withColumn(
        "_split", evaluate_once(parse_object_array(col("body")))
    )
    validated = parsed.select(*documents.columns, "_split.elements", "_split.status")
    return validated.withColumn("body", when(isnull("elements"), col("body")))


def explode_documents(documents: DataFrame) -> DataFrame:
    """Explode accepted documents into one row per ``record``, with a 1-based ``record_no``.

    A rejected or empty document produces one row with its ``status`` and a null record.
    """
    elements = posexplode_outer("elements").alias("record_no", "record")
    exploded = validate_documents(documents).select("*", elements).drop("elements")
    return exploded.withColumn("record_no", col("record_no").cast("long") + 1)


def get_accepted_records(exploded: DataFrame) -> DataFrame:
    """Return accepted records from ``explode_documents``, positioned by ``(uri, record_no)``."""
    records = exploded.filter((col("status") == ACCEPTED) & isnotnull("record"))
    return records.withColumn("record_pos", struct("uri", "record_no")).drop(
        "status", "body"
    )


def get_rejected_documents(exploded: DataFrame) -> DataFrame:
    """Return the rejected documents from the output of ``explode_documents``."""
    return exploded.filter(col("status") != ACCEPTED).drop("record_no", "record")


def summarize_documents(documents: DataFrame, key: str) -> DataFrame:
    """Return each document's status, record count and identified record count per asset.

    Counts are null for rejected documents.
    """

    def count_if_accepted(condition: Column) -> Column:
        return when(col("status") == ACCEPTED, count_if(condition))

    # A document must be split by a single task, so repartition to parse its records in parallel.
    records = explode_documents(documents).repartition(
        get_shuffle_partition_count(documents)
    )
    has_id = col("synid") != ""
    return (
        parse_records(records)
        .groupBy(key, "status")
        .agg(
            count_if_accepted(isnotnull("record")).alias("records"),
            *[
                count_if_accepted(has_id & col(f"has_{a}")).alias(f"with_{a}")
                for a in ASSETS
            ],
        )
    )
