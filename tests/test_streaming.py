"""Tests for streaming jobs with out-of-order events, multiple micro-batches and mid-batch failures."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from slidetally import Tables
from slidetally.streaming import backlog, intake, renderer
from tests.made_up import (
    IMAGE_COMPONENT,
    add_file,
    parse_utc,
    make_edge_case_tables,
    write_tables,
)
from tests.support import (
    query_with_shared_ctes,
    assert_matches_sql,
    read_csv_rows,
    rows,
    count_scanned_rows,
)

JOBS = [
    (backlog.LiveBacklog, backlog.stream_backlog, ["asset_records"]),
    (backlog.ReleaseSheets, backlog.stream_release_sheets, ["entities"]),
    (
        backlog.OverdueReleases,
        backlog.stream_overdue_releases,
        ["entities", "asset_records"],
    ),
    (intake.LiveAssetLookup, intake.stream_asset_lookup, ["manifest_files"]),
    (intake.SheetGate, intake.stream_sheet_gate, ["sheet_submissions"]),
    (renderer.RenderThroughput, renderer.stream_render_throughput, ["asset_records"]),
    (renderer.RunSessions, renderer.stream_run_sessions, ["asset_records"]),
]
START = parse_utc("2025-03-05")


@pytest.fixture
def resume(spark, tmp_path):
    """Provide a helper that runs a job from the test's checkpoint until all input is processed."""

    def run_job(job_type, setup=lambda job: None):
        job = job_type(spark, tmp_path / "job")
        setup(job)
        job.start(Tables(spark, tmp_path, files_per_batch=1)).awaitTermination()
        return job

    return run_job


def stop_before_spark_notes_the_batch(job) -> None:
    apply_batch = job.apply_batch
    job.apply_batch = lambda batch_df, batch_no: (
        apply_batch(batch_df, batch_no),
        1 / 0,
    )


def make_asset_record(position: int, time_offset: timedelta, **fields) -> tuple:
    return position, json.dumps(fields), "run1", START + time_offset


@pytest.mark.parametrize("job_type, query, streamed", JOBS)
def test_result_is_independent_of_batching_order_and_restarts(
    tmp_path, resume, job_type, query, streamed
):
    table_data = make_edge_case_tables(seed=8)

    def append_batch(batch_no: int) -> None:
        for name in streamed:
            add_file(tmp_path, name, table_data[name][batch_no::3])

    first_batch = {name: table_data[name][::3] for name in streamed}
    folder = write_tables(tmp_path, **(table_data | first_batch))
    assert_matches_sql(resume(job_type).read(), query, folder)
    append_batch(1)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        resume(job_type, stop_before_spark_notes_the_batch)
    append_batch(2)
    assert_matches_sql(resume(job_type).read(), query, folder)


def test_file_becomes_overdue_by_event_time_and_late_record_retracts_it(
    tmp_path, resume
):
    week = timedelta(days=7)
    write_tables(
        tmp_path,
        entities=[("a", IMAGE_COMPONENT, "R1", START)],
        imaging_level2=[("a", "a.svs", "s3://b/a", "H&E", "Alder")],
        asset_records=[make_asset_record(1, week)],
    )
    assert rows(resume(backlog.OverdueReleases).read()) == []

    add_file(
        tmp_path,
        "asset_records",
        [make_asset_record(2, week + timedelta(microseconds=1))],
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        resume(
            backlog.OverdueReleases,
            lambda job: setattr(job.overdue, "merge", lambda *_: 1 / 0),
        )
    assert rows(resume(backlog.OverdueReleases).read()) == [("a", START, None)]

    add_file(
        tmp_path,
        "asset_records",
        [make_asset_record(3, 2 * week, synid="a", thumbnail="t")],
    )
    assert rows(resume(backlog.OverdueReleases).read()) == [
        ("a", START, START + 2 * week)
    ]
    add_file(
        tmp_path,
        "asset_records",
        [make_asset_record(4, week, synid="a", thumbnail=None)],
    )
    assert rows(resume(backlog.OverdueReleases).read()) == []


def test_late_record_merges_two_sessions(tmp_path, resume):
    hour = timedelta(hours=1)
    write_tables(
        tmp_path,
        asset_records=[
            make_asset_record(1, 0 * hour),
            make_asset_record(2, 2 * hour, minerva=None),
        ],
    )
    assert resume(renderer.RunSessions).read().count() == 2
    add_file(tmp_path, "asset_records", [make_asset_record(3, hour)])
    assert rows(resume(renderer.RunSessions).read()) == [
        ("run1", START, START + 2 * hour, 3, 1)
    ]


def test_long_running_job_ingests_new_files_across_compactions(spark, tmp_path):
    job = renderer.RenderThroughput(spark, tmp_path / "job")
    job.days.max_deltas = 1
    query = job.start(Tables(spark, write_tables(tmp_path)), every="100 milliseconds")
    try:
        for n in range(1, 5):
            records = [
                make_asset_record(10 * n + k, timedelta(minutes=k), synid="a")
                for k in range(n)
            ]
            add_file(tmp_path, "asset_records", records)
            # Wait twice: the first call may return on a directory listing that predates the file.
            for _ in range(2):
                query.processAllAvailable()
            assert rows(job.read()) == [(START.date(), n, 0, 0, n, 1)]
    finally:
        query.stop()


def test_sheet_is_written_only_for_batches_with_new_candidates(tmp_path, resume):
    metadata = [(file_id, "a.svs", "s3://b/a", "H&E", "Alder") for file_id in "abb"]
    write_tables(
        tmp_path,
        entities=[("a", IMAGE_COMPONENT), ("a", IMAGE_COMPONENT)],
        imaging_level2=metadata,
    )
    resume(backlog.ReleaseSheets)
    for releases in (
        [("a", IMAGE_COMPONENT), ("b", "Other")],
        [("b", IMAGE_COMPONENT), ("a", IMAGE_COMPONENT)],
    ):
        add_file(tmp_path, "entities", releases)
        job = resume(backlog.ReleaseSheets)
    ids_per_sheet = [
        [row[0] for row in read_csv_rows(path.removeprefix("file:"))]
        for path in job.sheets()
    ]
    assert ids_per_sheet == [["a"], ["b", "b"]]


def test_rejected_documents_are_quarantined_with_reason(tmp_path, resume):
    folder = write_tables(tmp_path, **make_edge_case_tables())
    rejected_df = (
        resume(intake.LiveAssetLookup)
        .rejected.read()
        .select("file_id", "status", "body")
    )
    expected_sql = (
        "SELECT file_id, status, body FROM checked_documents WHERE status <> 'accepted'"
    )
    assert sorted(rows(rejected_df)) == sorted(
        query_with_shared_ctes(folder, expected_sql)
    )


def test_invalid_sheets_are_quarantined_with_failed_check(tmp_path, resume):
    folder = write_tables(tmp_path, **make_edge_case_tables())
    quarantined_df = (
        resume(intake.SheetGate)
        .quarantine.read()
        .select("submission_id", "status", "content")
    )
    expected_sql = "SELECT submission_id, status, content FROM checked_sheets WHERE status <> 'valid'"
    assert sorted(rows(quarantined_df)) == sorted(
        query_with_shared_ctes(folder, expected_sql)
    )


def test_missing_source_table_raises_file_not_found(resume):
    with pytest.raises(FileNotFoundError, match="asset_records"):
        resume(renderer.RunSessions)


def test_single_id_batch_avoids_full_state_scan(spark, tmp_path):
    num_files = 100_000
    files_df = spark.range(0, num_files, 1, 1).selectExpr(
        "string(id) AS id", "timestamp_seconds(1000 * id) AS released_at"
    )
    ids = [str(n) for n in range(num_files)]
    job = backlog.OverdueReleases(spark, tmp_path / "job")
    metadata = [(file_id, "a", "s3://b/a", "H&E", "Alder") for file_id in ids]
    job.follow(Tables(spark, write_tables(tmp_path, imaging_level2=metadata)))

    def make_batch(releases_df, now: int):
        time_exprs = (
            "timestamp(NULL) AS first_thumbnail_at",
            f"timestamp_seconds({now}) AS now",
        )
        return releases_df.selectExpr("*", *time_exprs)

    week_seconds = 7 * 86_400
    job.apply_batch(make_batch(files_df, week_seconds + 1), 0)
    single_row_df = spark.createDataFrame(files_df.limit(1).toArrow())
    scanned_rows = count_scanned_rows(
        spark,
        lambda: job.apply_batch(make_batch(single_row_df, week_seconds + 2001), 1),
    )
    assert sorted(row.id for row in job.read().collect()) == ["0", "1", "2"]
    assert scanned_rows < 0.25 * 3 * num_files
