"""Compare renderer revisions and trace current assets to the revision that produced them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    length,
    lit,
    ltrim,
    max_by,
    struct,
    try_divide,
)

from slidetally.functions.imaging import is_ome_tiff
from slidetally.functions.times import shift_timestamp
from slidetally.operators.backlog import NEED_FLAGS
from slidetally.operators.catalog import normalize_catalog_table
from slidetally.operators.launches import RESULT_WINDOW, minutes_to_first_asset
from slidetally.operators.manifest import (
    asset_uri,
    get_identified_records,
    explode_assets,
)
from slidetally.operators.ordering import asof_join_totals
from slidetally.operators.sheets import extract_sheet_rows
from slidetally.operators.skew import lookup_join
from slidetally.sources.scratch import materialize


def compare_revisions(
    submissions: DataFrame, records: DataFrame, imaging: DataFrame
) -> DataFrame:
    """Compute actual and expected failure rate and mean minutes per revision and environment.

    Raw metrics penalize revisions that process harder files. Expected values adjust for this by
    using, for each attempt, the mean over all attempts in the same stratum (``kind``): assay type,
    number of digits in the file size, and OME-TIFF or not. Null types and sizes form strata too.
    """
    files = (
        normalize_catalog_table(imaging)
        .groupBy("id")
        .agg(
            F.min("type").alias("type"),
            length(ltrim(F.max("file_size").cast("string"), lit("-"))).alias("digits"),
            bool_or(is_ome_tiff(col("filename"))).alias("ome"),
        )
    )
    group_cols = ["revision", "compute_env"]
    metric_cols = ["attempts", "successes", "minutes"]
    durations = minutes_to_first_asset(submissions, records, *group_cols)
    stratum = struct("type", "digits", col("ome").eqNullSafe(True).alias("ome")).alias(
        "kind"
    )
    by_stratum = lookup_join(durations, files, "id", "left").groupBy(
        *group_cols, stratum
    )
    stratum_stats = by_stratum.agg(count("*"), count("minutes"), F.sum("minutes"))
    stratum_stats = materialize(
        stratum_stats.toDF(*group_cols, "kind", *metric_cols), "revision-cells"
    )

    attempts, successes, minutes = map(F.sum, metric_cols)
    failure_rate = (attempts - successes) / attempts
    mean_minutes = try_divide(minutes, successes)
    baselines = stratum_stats.groupBy("kind").agg(
        failure_rate.alias("usual_rate"), mean_minutes.alias("usual_minutes")
    )
    return (
        lookup_join(stratum_stats, baselines, "kind")
        .groupBy(*group_cols)
        .agg(
            attempts.alias("attempts"),
            (attempts - successes).alias("failed"),
            failure_rate.alias("failure_rate"),
            (expr("sum(attempts * usual_rate)") / attempts).alias(
                "expected_failure_rate"
            ),
            mean_minutes.alias("mean_minutes"),
            try_divide(expr("sum(successes * usual_minutes)"), successes).alias(
                "expected_minutes"
            ),
        )
    )


def attribute_assets_to_launches(
    submissions: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each current ``asset`` of an ``id`` traceable to a launch, with it as ``maker``.

    The current asset is the last record with a URI. It is attributed to the latest valid submission
    that has the record's run label and listed the id less than ``RESULT_WINDOW`` before rendering.
    If the submission lists the id more than once, the last row is used.
    """
    uris = explode_assets(lambda asset: [asset_uri(asset).alias("uri")])
    asset_records = (
        get_identified_records(records).select("*", uris).filter(isnotnull("uri"))
    )
    last_record = max_by(struct("run_id", "rendered_at"), "record_pos").alias("last")
    current_assets = asset_records.groupBy(col("synid").alias("id"), "asset").agg(
        last_record
    )
    exclusive_cutoff = shift_timestamp(col("rendered_at"), timedelta(microseconds=1))
    probes = (
        current_assets.select("id", "asset", "last.*")
        .dropna()
        .withColumn("at", exclusive_cutoff)
    )

    launch_info = struct("submitted_at", "submission_id", "row_no", "revision", "image")
    sheet_rows = (
        extract_sheet_rows(submissions)
        .filter(isnotnull("id"))
        .withColumn("maker", launch_info)
    )
    events = sheet_rows.selectExpr("run_id", "id", "submitted_at AS at", "maker")
    attributed = asof_join_totals(
        probes, events, ["run_id", "id"], "at", {"maker": F.max}
    )
    in_window = col("rendered_at") < shift_timestamp(
        col("maker.submitted_at"), RESULT_WINDOW
    )
    return attributed.filter(in_window).select("id", "asset", "maker")


def build_recall_sheet(
    submissions: DataFrame, records: DataFrame, revision: str
) -> DataFrame:
    """Build a sheet, one row per file, requesting only the current assets made by ``revision``."""
    recalled = attribute_assets_to_launches(submissions, records).filter(
        col("maker.revision") == revision
    )
    flags = [
        bool_or(col("asset") == asset).alias(flag) for asset, flag in NEED_FLAGS.items()
    ]
    files = recalled.groupBy("id").agg(F.max("maker").alias("maker"), *flags)
    return files.select(
        "id", "maker.image", *NEED_FLAGS.values(), "maker.submission_id"
    )
