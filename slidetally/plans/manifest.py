"""Jobs that validate, ingest, save, publish, merge and compact the manifest."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    map_keys,
    struct,
    when,
)

from slidetally.operators import manifest
from slidetally.operators.manifest import ASSETS
from slidetally.session import run_concurrently
from slidetally.sources.manifest import (
    read_manifest,
    read_saved_manifest,
    save_manifest,
    write_manifest_file,
    write_manifest_snapshot,
)
from slidetally.sources.merge_table import MergeTable, keep_latest_per_key
from slidetally.sources.scratch import materialized, scratch_path, store_table
from slidetally.sources.sheets import write_csv_file
from slidetally.sources.tables import Tables
from slidetally.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

MANIFEST_NAME = "manifest.json"
REJECTED_NAME = "rejected.csv"


class IngestedDocuments(NamedTuple):
    """Records from accepted documents, and rejected documents with their ``status``."""

    records: DataFrame
    rejected: DataFrame


def ingest_documents(documents: DataFrame, out_dir: str) -> IngestedDocuments:
    """Validate documents (``uri``, ``body``) and publish their records as a table in ``out_dir``.

    The table preserves the other document columns and each record's raw text. It is partitioned by
    ``status``, so rejected documents are stored alongside the records, grouped by reason.
    """
    with VersionedFolder(documents.sparkSession, out_dir).publish() as path:
        stored = store_table(
            manifest.explode_documents(documents), path, partition_by="status"
        )
    log.info("Stored the records of the documents in %s", path)
    rejected = manifest.get_rejected_documents(stored)
    _report_rejected(rejected.drop("body"), f"{out_dir}/{REJECTED_NAME}")
    return IngestedDocuments(manifest.get_accepted_records(stored), rejected)


def _report_rejected(rejected: DataFrame, path: str) -> None:
    """Overwrite the CSV at ``path`` with all ``rejected`` rows and log the count per reason."""
    per_reason = rejected.groupBy("status").agg(F.count("*"), F.max("uri"))
    _, counts = run_concurrently(
        rejected.sparkSession,
        lambda: write_csv_file(rejected, path),
        per_reason.collect,
    )
    for status, count, example in sorted(counts):
        log.warning(
            "Rejected %d like %s (%s); %s lists all", count, example, status, path
        )


def publish_manifest(records: DataFrame, documents: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON array of the stored records followed by the fetched ones.

    Documents are ordered by ``published_at`` (nulls first), then ``file_id``. Rejected documents
    and records that are not JSON objects are written to a sidecar CSV with their reasons.
    """
    stored = manifest.parse_records(records).select(
        lit("asset_records").alias("uri"),
        col("record_pos").alias("record_no"),
        when(isnull("fields"), "not_object")
        .otherwise(manifest.ACCEPTED)
        .alias("status"),
        "record",
    )
    fetched = manifest.explode_documents(documents).drop("body")
    with materialized(
        fetched.unionByName(stored, allowMissingColumns=True), "sources"
    ) as combined:
        is_accepted = col("status") == manifest.ACCEPTED
        _report_rejected(
            combined.filter(~is_accepted).drop("record"), f"{path}.{REJECTED_NAME}"
        )
        sort_key = struct(isnotnull("file_id"), "published_at", "file_id", "record_no")
        valid_records = combined.filter(is_accepted & isnotnull("record"))
        write_manifest_file(
            valid_records.select(sort_key.alias("record_pos"), "record"), path
        )


class AssetLookup(MergeTable):
    """A stored lookup from file id to both asset URIs. The latest record replaces the whole row.

    Stored records are ordered by position. Fetched records take precedence and are ordered by
    ``published_at`` (nulls first), ``file_id`` and position. Each row stores its sort key, so
    merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            "synid string, thumbnail string, minerva string, "
            "file_id bigint, published_at timestamp, position bigint"
        )
        order_by = [isnotnull("file_id"), "published_at", "file_id", "position"]
        super().__init__(spark, path, schema, keep_latest_per_key("synid", *order_by))

    def merge_stored(self, records: DataFrame) -> None:
        """Merge manifest records (``record_pos``, ``record``)."""
        position = col("record_pos").alias("position")
        self._merge_records(records.select(position, "record"))

    def merge_fetched(self, records: DataFrame, batch_no: int | None = None) -> None:
        """Merge records from accepted documents."""
        position = col("record_no").alias("position")
        self._merge_records(
            records.select("file_id", "published_at", position, "record"), batch_no
        )

    def _merge_records(self, records: DataFrame, batch_no: int | None = None) -> None:
        identified = manifest.get_identified_records(records)
        self.merge(identified.select("*", *manifest.asset_lookup_columns()), batch_no)


def merge_documents(records: DataFrame, documents: DataFrame, store: str) -> DataFrame:
    """Upsert ``records`` and the accepted documents into the lookup in ``store``.

    Returns the merged lookup. Each row's ``outcome`` describes how it changed relative to a lookup
    built from ``records`` alone.
    """
    lookup = AssetLookup(records.sparkSession, f"{store}/lookup")
    _, ingested = run_concurrently(
        records.sparkSession,
        lambda: lookup.merge_stored(records),
        lambda: ingest_documents(documents, f"{store}/documents"),
    )
    lookup.merge_fetched(ingested.records)
    return _with_outcome(manifest.latest_asset_uris(records), lookup.read())


def _with_outcome(before: DataFrame, after: DataFrame) -> DataFrame:
    previous = before.select("synid", struct(*ASSETS).alias("earlier"))
    outcome = (
        when(isnull("file_id"), "untouched")
        .when(isnull("earlier"), "inserted")
        .when(struct(*ASSETS).eqNullSafe(col("earlier")), "unchanged")
        .otherwise("updated")
    )
    joined = after.join(previous, "synid", "left")
    return joined.select("synid", *ASSETS, "file_id", outcome.alias("outcome"))


def _asset_uri_columns() -> list[Column]:
    return [manifest.get_asset_uri(asset).alias(asset) for asset in ASSETS]


def _key_count() -> Column:
    num_keys = array_size(array_distinct(map_keys("fields")))
    return coalesce(num_keys, lit(0)).alias("key_count")


def manifest_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validation status and record count of each fetched document."""
    return manifest.summarize_documents(Tables(spark, folder).documents, "file_id")


def manifest_ingest(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Ingest records from valid documents in order, distinguishing missing keys from nulls."""
    documents = Tables(spark, folder).documents
    ingested = ingest_documents(documents, store or scratch_path(spark, "ingest"))
    return manifest.parse_records(ingested.records).select(
        "file_id",
        "record_no",
        "synid",
        *_asset_uri_columns(),
        "has_thumbnail",
        "has_minerva",
    )


def manifest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot the manifest for a later run, then read it back and summarize each record."""
    out_dir = scratch_path(spark, "snapshot")
    write_manifest_snapshot(Tables(spark, folder).records, out_dir)

    def get_asset_state(asset: str) -> Column:
        value = col("fields")[asset]
        return (
            when(~col(f"has_{asset}"), "absent")
            .when(value.isNull(), "null")
            .when(value == "", "empty")
            .otherwise("set")
        )

    snapshot = manifest.parse_records(
        read_saved_manifest(spark, out_dir, numbered=True)
    )
    state_cols = [get_asset_state(asset).alias(f"{asset}_state") for asset in ASSETS]
    return snapshot.select("record_no", "synid", *state_cols, _key_count())


def manifest_publish(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Publish the stored and fetched records as a single JSON file and read it back."""
    tables = Tables(spark, folder)
    path = f"{store or scratch_path(spark, 'published')}/{MANIFEST_NAME}"
    publish_manifest(tables.records, tables.documents, path)
    return manifest.parse_records(read_manifest(spark, path)).select(
        "record_pos.record_no",
        "synid",
        *_asset_uri_columns(),
        "has_thumbnail",
        "has_minerva",
        _key_count(),
    )


def manifest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count total records, records with each asset, and distinct files in the manifest."""
    return manifest.manifest_counts(Tables(spark, folder).records)


def asset_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Return thumbnail and Minerva story presence flags for each file in the manifest."""
    return manifest.asset_presence(Tables(spark, folder).records)


def latest_asset_uris(spark: SparkSession, folder: str) -> DataFrame:
    """Return both asset URIs from the latest record for each file id."""
    return manifest.latest_asset_uris(Tables(spark, folder).records)


def manifest_merge(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Store the URI lookup, upsert the fetched documents, and report the changes."""
    tables = Tables(spark, folder)
    return merge_documents(
        tables.records, tables.documents, store or scratch_path(spark, "merge")
    )


def manifest_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the manifest to one record per file and read it back. The backlog is unaffected."""
    out_dir = scratch_path(spark, "compacted")
    save_manifest(manifest.compact_records(Tables(spark, folder).records), out_dir)
    compacted = manifest.parse_records(read_saved_manifest(spark, out_dir))
    return compacted.select(
        "synid", "has_thumbnail", "has_minerva", *_asset_uri_columns()
    )
