"""Reconcile submitted sheets with the manifest and the catalog.

An *attempt* is a valid submission together with one distinct id on its sheet. Its *results* are the
manifest records with that id and run label that were rendered within ``RESULT_WINDOW`` of it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    unix_micros,
    when,
)

from slidetally.functions.times import to_microseconds, shift_timestamp
from slidetally.operators.backlog import NEED_FLAGS, backlog_files, waiting_files
from slidetally.operators.catalog import Catalog
from slidetally.operators.manifest import (
    ASSETS,
    asset_uri,
    has_any_asset,
    get_identified_records,
)
from slidetally.operators.ordering import asof_join_totals
from slidetally.operators.sheets import extract_sheet_ids, extract_sheet_rows
from slidetally.operators.skew import lookup_join, repeat_rows
from slidetally.sources.scratch import materialize

RESULT_WINDOW = timedelta(hours=24)
IN_FLIGHT_WINDOW = timedelta(days=14)


def attempts(submissions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per attempt with ``submission_id``, ``id`` and the given ``columns``."""
    return _attempts_with_empty_sheets(submissions, *columns).filter(isnotnull("id"))


def _attempts_with_empty_sheets(submissions: DataFrame, *columns: str) -> DataFrame:
    """Return all attempts, plus a row with a null id for each valid sheet that lists no ids."""
    exploded_id = explode_outer("ids").alias("id")
    return extract_sheet_ids(submissions).select("submission_id", exploded_id, *columns)


def _launch_results(records: DataFrame) -> DataFrame:
    run_records = records.filter(isnotnull("run_id") & isnotnull("rendered_at"))
    return get_identified_records(run_records).withColumnRenamed("synid", "id")


def launch_outcomes(submissions: DataFrame, records: DataFrame) -> DataFrame:
    """Count, per valid submission, the files with a URI for each asset and those with none."""
    rendered_at = col("rendered_at")
    results = _launch_results(records).select(
        "run_id",
        "id",
        rendered_at.alias("at"),
        rendered_at.alias("result"),
        *[
            when(asset_uri(asset).isNotNull(), rendered_at).alias(asset)
            for asset in ASSETS
        ],
    )
    windows = _attempts_with_empty_sheets(
        submissions, "run_id", "submitted_at"
    ).withColumn("at", shift_timestamp(col("submitted_at"), RESULT_WINDOW))
    # A window contains a result iff the latest result before its end is at or after its start.
    aggregations = {name: F.max for name in ("result", *ASSETS)}
    joined = asof_join_totals(windows, results, ["run_id", "id"], "at", aggregations)

    def keep_if_in_window(timestamp: Column) -> Column:
        return when(timestamp >= col("submitted_at"), timestamp)

    return joined.groupBy("submission_id", "run_id").agg(
        count("id").alias("listed"),
        *[
            count(keep_if_in_window(col(asset))).alias(f"got_{asset}")
            for asset in ASSETS
        ],
        (count("id") - count(keep_if_in_window(greatest(*ASSETS)))).alias(
            "got_nothing"
        ),
        F.max(keep_if_in_window(col("result"))).alias("last_result_at"),
    )


def minutes_to_first_asset(
    submissions: DataFrame, records: DataFrame, *columns: str
) -> DataFrame:
    """Return each attempt with the ``minutes`` to its first result with a URI, or null if none."""
    # Negate the timestamps so the backward as-of join finds the first result at or after submission.
    negated_time = -unix_micros("rendered_at")
    results = (
        _launch_results(records)
        .filter(coalesce(*map(asset_uri, ASSETS)).isNotNull())
        .select(
            "run_id", "id", negated_time.alias("at"), col("rendered_at").alias("first")
        )
    )
    attempt_starts = attempts(
        submissions, "run_id", "submitted_at", *columns
    ).withColumn("at", 1 - unix_micros("submitted_at"))
    latency_us = unix_micros("first") - unix_micros("submitted_at")
    minutes = when(
        latency_us < to_microseconds(RESULT_WINDOW),
        latency_us / to_microseconds(timedelta(minutes=1)),
    )
    joined = asof_join_totals(
        attempt_starts, results, ["run_id", "id"], "at", {"first": F.min}
    )
    return joined.withColumn("minutes", minutes).drop("at", "first")


def redundant_attempts(submissions: DataFrame, records: DataFrame) -> DataFrame:
    """Return attempts for files that already had both assets at submission time."""
    rendered_at = col("rendered_at")
    renders = (
        get_identified_records(records)
        .filter(has_any_asset())
        .select(
            col("synid").alias("id"),
            rendered_at.alias("at"),
            *[when(col(f"has_{asset}"), rendered_at).alias(asset) for asset in ASSETS],
            rendered_at.alias("last_rendered_at"),
            lit(1).alias("earlier_records"),
        )
    )
    aggregations = {
        **dict.fromkeys(ASSETS, F.min),
        "last_rendered_at": F.max,
        "earlier_records": F.sum,
    }
    attempt_starts = attempts(submissions, "submitted_at").withColumnRenamed(
        "submitted_at", "at"
    )
    redundant = asof_join_totals(
        attempt_starts, renders, ["id"], "at", aggregations
    ).dropna(subset=ASSETS)
    complete_since = greatest(*ASSETS).alias("complete_since")
    return redundant.select(
        "submission_id", "id", complete_since, "last_rendered_at", "earlier_records"
    )


def find_repeated_failures(
    catalog: Catalog, records: DataFrame, submissions: DataFrame, min_launches: int = 3
) -> DataFrame:
    """Return files still in the backlog that at least ``min_launches`` valid sheets listed."""
    launch_stats = (
        attempts(submissions, "submitted_at")
        .groupBy("id")
        .agg(
            count("*").alias("launches"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
        .filter(col("launches") >= min_launches)
    )
    return launch_stats.join(
        backlog_files(catalog, records).select("id", *NEED_FLAGS.values()), "id"
    )


def backlog_not_in_flight(
    catalog: Catalog,
    records: DataFrame,
    submissions: DataFrame,
    window: timedelta = IN_FLIGHT_WINDOW,
) -> DataFrame:
    """Return the backlog, excluding files on valid sheets within ``window`` of the latest sheet."""
    window_start = submissions.agg(
        shift_timestamp(F.max("submitted_at"), -window)
    ).scalar()
    in_flight = (
        attempts(submissions.filter(col("submitted_at") >= window_start))
        .select("id")
        .distinct()
    )
    idle_files = waiting_files(catalog, records).join(in_flight, "id", "left_anti")
    metadata = catalog.metadata().select("id", "image", "type", "center")
    return repeat_rows(lookup_join(metadata, idle_files, "id"))


def find_sheet_row_problems(catalog: Catalog, submissions: DataFrame) -> DataFrame:
    """Return rows of valid sheets that are incomplete, duplicated or don't match the catalog."""
    rows = materialize(
        extract_sheet_rows(submissions.select("submission_id", "content")), "sheet-rows"
    )
    known_ids = catalog.candidate_files().select("id", lit(True).alias("known_id"))
    known_paths = (
        catalog.metadata()
        .select("id", "image", lit(True).alias("known_path"))
        .distinct()
    )
    id_counts = rows.groupBy("submission_id", "id").agg(F.min("row_no"), count("*"))
    duplicates = id_counts.toDF("submission_id", "id", "first_row", "listed").filter(
        "listed > 1"
    )
    problem = (
        when(isnull("id"), "no_id")
        .when(isnull("image"), "no_image")
        .when(col("row_no") > col("first_row"), "repeated_id")
        .when(isnull("known_id"), "not_candidate")
        .when(isnull("known_path"), "path_differs")
    )
    rows = lookup_join(rows, duplicates, ["submission_id", "id"], "left")
    rows = lookup_join(rows, known_ids, "id", "left")
    rows = lookup_join(rows, known_paths, ["id", "image"], "left")
    validated = rows.select("submission_id", "row_no", "id", problem.alias("problem"))
    return validated.filter(isnotnull("problem"))
