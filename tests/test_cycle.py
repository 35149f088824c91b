"""Tests for the launch log, recurring launch cycle and revision recall, using synthetic tables."""

import json
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from slidetally import Tables, launch_sheet, validate_samplesheet
from slidetally.cli import main
from slidetally.plans import cycle, planning
from slidetally.sources import sheets
from slidetally.sources.launch_log import LaunchLog
from tests.made_up import IMAGE_COMPONENT, parse_utc, make_submission, write_tables
from tests.support import assert_matches_sql, read_csv_rows, rows, count_scanned_rows

START = parse_utc("2025-03-05")
SOURCES = {
    "entities": "entities",
    "imaging": "imaging_level2",
    "manifest": "asset_records",
}


@pytest.fixture
def folder(tmp_path) -> str:
    return write_tables(
        tmp_path / "my tables",
        entities=[(file_id, IMAGE_COMPONENT) for file_id in "abc"],
        imaging_level2=[
            (file_id, "a.svs", f"s3://b/{file_id}", "H&E", "Alder") for file_id in "abc"
        ],
    )


def test_launch_is_logged_as_submission_visible_to_other_jobs(spark, folder, tmp_path):
    (sheet_path := tmp_path / "sheet.csv").write_text("image,id\nx,a\n")
    path_args = [
        f"--samplesheet={sheet_path}",
        f"--launch-dir={folder}/launches",
        "--output-bucket=s3://o",
    ]
    assert (
        main(
            [
                "launch",
                *path_args,
                "--run-id=R1",
                "--revision=next",
                "--compute-env=spot",
            ]
        )
        == 0
    )
    (submission,) = rows(
        Tables(spark, folder).submissions.drop("submission_id", "submitted_at")
    )
    assert submission == (
        "R1",
        str(sheet_path),
        "s3://o",
        "next",
        "spot",
        sheet_path.read_text(),
    )
    assert {
        row.id for row in planning.backlog_not_in_flight(spark, folder).collect()
    } == {"b", "c"}

    source_args = [
        f"--{option}={folder}/{table}.parquet" for option, table in SOURCES.items()
    ]
    command = [
        "cycle",
        *source_args,
        "--manifest-format=parquet",
        path_args[1],
        f"--output-dir={tmp_path}",
    ]
    assert main(command) == main(command) == 0
    assert [row[0] for row in read_csv_rows(tmp_path / "samplesheet.csv")] == ["c", "b"]
    assert sorted(rows(Tables(spark, folder).submissions.select("revision"))) == [
        ("main",),
        ("next",),
    ]


def test_rerunning_interrupted_cycle_logs_each_launch_once(
    spark, messy, tmp_path, monkeypatch
):
    original_add = LaunchLog.add

    def fail_on_second_launch(log, run_id, *args, **kwargs):
        return 1 / 0 if run_id == "Aa02" else original_add(log, run_id, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LaunchLog, "add", fail_on_second_launch)
        cycle.launch_cycle_job(spark, messy, tmp_path)
    assert_matches_sql(
        cycle.launch_cycle_job(spark, messy, tmp_path), cycle.launch_cycle_job, messy
    )
    assert len(list((tmp_path / "launches").iterdir())) == 6


def test_cycle_parses_each_stored_sheet_once(spark, messy, tmp_path, monkeypatch):
    original_split_records = sheets.split_records
    parsed_files = []

    def spy_split_records(session, paths, *args):
        paths = list(paths)
        parsed_files.extend(Path(path).name for path in paths)
        return original_split_records(session, paths, *args)

    monkeypatch.setattr(sheets, "split_records", spy_split_records)
    assert_matches_sql(
        cycle.launch_cycle_job(spark, messy, tmp_path), cycle.launch_cycle_job, messy
    )
    validated_file = "samplesheet.csv"
    assert parsed_files == [
        validated_file,
        "samplesheet_Aa01.csv",
        validated_file,
        "samplesheet_Aa02.csv",
    ]


def test_large_sheet_is_validated_in_two_scans_and_stays_partitioned(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "20000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    sheet_path = tmp_path / "sheet.csv"
    launch_dir = tmp_path / "launches"
    sheet_path.write_text(
        "id,image\n" + "".join(f"{n},s3://b/{n}\n" for n in range(9999))
    )
    assert (
        count_scanned_rows(
            spark, lambda: launch_sheet(spark, launch_dir, "s3://o", sheet_path)
        )
        == 20_000
    )
    logged_df = LaunchLog(spark, launch_dir).rows("id")
    partition_sizes = [
        count for _, count in rows(logged_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9999
    assert max(partition_sizes) < 2500


def test_log_reflects_added_and_replaced_sheets_with_different_schemas(spark, tmp_path):
    log = LaunchLog(spark, tmp_path / "a+b [50%] é")

    def launch_and_read_log(run_id: str, content: str, *columns: str) -> list[tuple]:
        (sheet_path := tmp_path / "sheet.csv").write_text(content)
        launch_sheet(spark, log.folder, "s3://o", sheet_path, run_id)
        return sorted(rows(log.rows(*columns).select("run_id", *columns)))

    assert rows(log.rows("id")) == []
    assert launch_and_read_log("A", "id,image\na,x\n", "id") == [("A", "a")]
    assert launch_and_read_log("B", '\n\nnote,image,id\n"1\n2",y,b\n', "id") == [
        ("A", "a"),
        ("B", "b"),
    ]
    assert launch_and_read_log("A", "id,image\nc,x\n", "id") == [("A", "c"), ("B", "b")]
    assert sorted(rows(log.rows("note")["run_id", "note"])) == [
        ("A", None),
        ("B", "1\n2"),
    ]


def test_rejects_path_traversal_in_run_id(spark, tmp_path):
    with pytest.raises(ValueError, match="run label"):
        launch_sheet(spark, tmp_path, "s3://o", run_id="../x")


def test_recall_overwrites_sheet_and_skips_write_when_empty(spark, tmp_path):
    def make_asset_record(position: int, hours: int, **fields) -> tuple:
        return position, json.dumps(fields), "r", START + timedelta(hours=hours)

    folder = write_tables(
        tmp_path / "tables",
        sheet_submissions=[
            make_submission(1, "r", START, 'id,image\na,old\nb,y\nc,z\na," x""1"'),
            make_submission(3, "r", START + timedelta(hours=2), "id,image\nb,"),
        ],
        asset_records=[
            make_asset_record(1, 0, synid="a", thumbnail="t", minerva=""),
            make_asset_record(2, 1, synid="b", thumbnail="t", minerva="m"),
            make_asset_record(3, 2, synid="b", thumbnail="redone"),
            make_asset_record(4, 24, synid="c", thumbnail="t"),
        ],
    )

    def run_recall(revision: str) -> Path:
        sheet_path = tmp_path / "recall.csv"
        options = [
            f"--tables={folder}",
            f"--revision={revision}",
            f"--sheet={sheet_path}",
        ]
        assert main(["recall", *options]) == 0
        return sheet_path

    assert not run_recall("unknown").exists()
    header = "id,image,miniature,minerva,submission_id\n"
    assert (
        run_recall("next").read_text()
        == f'{header}b,y,False,True,1\na," x""1",True,False,1\n'
    )
    assert run_recall("main").read_text() == f"{header}b,,True,False,3\n"
    assert validate_samplesheet(spark, tmp_path / "recall.csv").row_count == 1
