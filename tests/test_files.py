"""Tests for sheet, manifest and table file I/O. All data, valid or malformed, is synthetic."""

import csv
import gzip
import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import explode, expr

from slidetally import InvalidSheet, Tables, launch_sheet
from slidetally.cli import main
from slidetally.operators.manifest import compact_records, latest_asset_uris
from slidetally.operators.sheets import validate_sheets, extract_sheet_rows
from slidetally.operators.skew import count_copies
from slidetally.plans.manifest import (
    ingest_documents,
    manifest_publish,
    manifest_snapshot,
)
from slidetally.plans.planning import write_sheet_batches
from slidetally.sources import scratch, sheets
from slidetally.sources.files import (
    OwnFolder,
    create_local_df,
    publish_text,
    read_documents,
)
from slidetally.sources.tables import ENTITY_COLUMNS, read_table
from tests.made_up import IMAGE_COMPONENT, write_tables
from tests.support import row_multiset, read_csv_rows, rows, count_scanned_rows

CSV_EDGE_CASES = ["a,b", 'a"b', '"', " a ", "a\nb", "a\r\nb", "a\rb", "a\\", '\\"']
CSV_EDGE_CASES += ["#a", "é😀", "NULL", None]


def make_sheet(spark, ids: list[str], images: list[str | None]):
    values = [
        (*id_and_image, True, False, "H&E", "Alder", True, False, None)
        for id_and_image in zip(ids, images)
    ]
    return create_local_df(spark, values, sheets.SHEET_SCHEMA)


def test_csv_edge_cases_round_trip(spark, tmp_path):
    sheet_df = make_sheet(spark, CSV_EDGE_CASES, CSV_EDGE_CASES)
    path = sheets.write_samplesheet(sheet_df, tmp_path)
    assert row_multiset(sheets.read_samplesheet(spark, path)) == row_multiset(sheet_df)
    assert sorted(row[1] for row in read_csv_rows(path)) == sorted(
        text or "" for text in CSV_EDGE_CASES
    )
    assert sheets.validate_samplesheet(spark, path) == (
        ",".join(sheet_df.columns),
        len(CSV_EDGE_CASES),
    )


@pytest.mark.parametrize("count", [10, 100_001])
def test_sheet_is_written_as_single_file_regardless_of_size(
    spark, tmp_path, many_blocks, count
):
    template_df = make_sheet(spark, ["a"], ["a\nb"])
    sheet_df = template_df.withColumn(
        "id", explode(expr(f"sequence(1, {count})").cast("array<string>"))
    )
    path = sheets.write_samplesheet(sheet_df, tmp_path / "out[1]")
    assert [entry.name for entry in Path(path).parent.iterdir()] == ["samplesheet.csv"]
    with open(path, newline="") as file:
        written_rows = [(row["id"], row["image"]) for row in csv.DictReader(file)]
    ids = sorted(map(str, range(1, count + 1)), reverse=True)
    assert written_rows == [(file_id, "a\nb") for file_id in ids]

    numbered_df = sheets.read_numbered_sheets(spark, path).select("row_no", "id")
    assert sorted(rows(numbered_df)) == list(enumerate(ids, 1))
    launch = launch_sheet(spark, tmp_path / "launches", "s3://out", path)
    assert launch.row_count == count
    assert (
        Path(launch.input.removeprefix("file:")).read_bytes() == Path(path).read_bytes()
    )


def test_sheet_parts_are_sorted_and_listing_excludes_stale_parts(
    spark, tmp_path, many_blocks
):
    ids = [f"syn{n}" for n in range(200)] + ["syn5"] * 100
    sheet_df = count_copies(make_sheet(spark, ids, ["a\nb"] * len(ids)))

    def write_parts(df) -> list[Path]:
        listing = Path(
            sheets.write_sheet_parts(df, tmp_path / "a b+c", rows_per_part=20)
        )
        return [
            Path(line.removeprefix("file:"))
            for line in listing.read_text().splitlines()
        ]

    parts = write_parts(sheet_df)
    assert max(len(read_csv_rows(part)) for part in parts) <= 20
    assert [row[0] for part in parts for row in read_csv_rows(part)] == sorted(
        ids, reverse=True
    )
    tasks_with_hot_key = {
        part.name[:10] for part in parts if "syn5," in part.read_text()
    }
    assert len(tasks_with_hot_key) > 1

    (single_part,) = write_parts(sheet_df.filter("id = 'syn7'"))
    assert (
        launch_sheet(spark, tmp_path / "launches", "s3://out", single_part).row_count
        == 1
    )


def test_batch_with_many_duplicates_is_written_as_single_sheet(
    spark, tmp_path, many_blocks
):
    ids = [f"syn{n}" for n in range(10, 40)]
    folder = write_tables(
        tmp_path / "tables",
        entities=[(file_id, IMAGE_COMPONENT) for file_id in ids + ["syn25"] * 100_000],
        imaging_level2=[(file_id, "a", "s3://b/a", "H&E", "Alder") for file_id in ids],
    )
    tables = Tables(spark, folder)
    out_dir = tmp_path / "batches"
    batches_df = write_sheet_batches(tables.catalog, tables.records, out_dir, 10)
    assert sorted(rows(batches_df["sheet_no", "row_count"])) == [
        (1, 10),
        (2, 100_010),
        (3, 10),
    ]
    sheet_paths = (out_dir / "sheets.txt").read_text().splitlines()
    rows_by_sheet = [read_csv_rows(path.removeprefix("file:")) for path in sheet_paths]
    assert list(map(len, rows_by_sheet)) == [10, 100_010, 10]
    written_ids = [row[0] for sheet_rows in rows_by_sheet for row in sheet_rows]
    assert written_ids == sorted(written_ids, reverse=True)


def test_single_path_is_not_treated_as_glob(spark, tmp_path):
    (tmp_path / "sheet1.csv").write_text("id,image\nother,x\n")
    with pytest.raises(FileNotFoundError):
        sheets.validate_samplesheet(spark, tmp_path / "sheet[1].csv")
    content = "\ufeffimage,id\r\nx,a\r\n\r\ny,b".encode()
    (tmp_path / "sheet[1].csv").write_bytes(content)
    launch = launch_sheet(
        spark, tmp_path / "launches[1]", "out", tmp_path / "sheet[1].csv"
    )
    assert (
        launch.row_count,
        Path(launch.input.removeprefix("file:")).read_bytes(),
    ) == (2, content)


def test_read_samplesheet_rejects_unexpected_header(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("image,id\nx,a\n")
    with pytest.raises(Exception, match="lacks the header"):
        sheets.read_samplesheet(spark, tmp_path / "sheet.csv").collect()


def test_written_sheet_validates_after_manual_edit(spark, tmp_path):
    path = sheets.write_samplesheet(make_sheet(spark, ["a"], ["x"]), tmp_path)
    Path(path).write_text("id,image\nb,y\nc,z\n")
    assert sheets.validate_samplesheet(spark, path).row_count == 2


@pytest.mark.parametrize(
    "content, complaint",
    [
        ("", "unparsable"),
        ("id,image\na,x\nb,y,z\n", "unparsable"),
        ("id,path\na,x\n", r"missing_columns \(image\)"),
        ("id,image\n", "empty"),
    ],
)
def test_invalid_sheet_is_not_launched(spark, tmp_path, content, complaint):
    path = tmp_path / "sheet.csv"
    with pytest.raises(FileNotFoundError):
        sheets.validate_samplesheet(spark, path)
    path.write_text(content)
    with pytest.raises(InvalidSheet, match=f"{complaint}$"):
        launch_sheet(spark, tmp_path / "launches", "s3://out", path)
    assert not (tmp_path / "launches").exists()


def test_each_sheet_file_is_parsed_with_its_own_header(spark, tmp_path):
    contents = {
        "a [1].csv": "\ufeffid,image\r\n1,x\r\n",
        "b.csv": 'image,id\n"y\n",2',
        "c.csv": "",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    files_df = sheets.read_sheet_files(spark, [f"{tmp_path}/*.csv", tmp_path / "gone"])
    assert sorted(rows(extract_sheet_rows(files_df).select("id", "image"))) == [
        ("1", "x"),
        ("2", "y\n"),
    ]
    statuses = [row.status for row in validate_sheets(files_df).collect()]
    assert sorted(statuses) == ["not_found", "unparsable", "valid", "valid"]


def test_snapshot_is_scanned_once_for_validation_and_once_for_records(spark, tmp_path):
    count = 1000
    folder = write_tables(
        tmp_path, asset_records=[(n, '{"synid": "a"}') for n in range(count)]
    )
    # The sort also scans the source twice (sampling and shuffle), for four scans in total.
    assert (
        count_scanned_rows(spark, lambda: manifest_snapshot(spark, folder).collect())
        <= 4 * count
    )


def test_publish_needs_no_extra_scan_for_last_record_or_validation(spark, tmp_path):
    count = 1000
    folder = write_tables(
        tmp_path, asset_records=[(n, '{"synid": "a"}') for n in range(count)]
    )
    # Six scans: source, sort sampling, sort shuffle, file split boundaries, file records, result.
    assert (
        count_scanned_rows(spark, lambda: manifest_publish(spark, folder).collect())
        < 6.5 * count
    )


def test_ingest_job_persists_full_list_of_rejected_documents(spark, tmp_path):
    invalid_documents = [
        (n, f"s3://m/{n}", None, "[{" if n % 2 else None) for n in range(50)
    ]
    tables_arg = f"--tables={write_tables(tmp_path / 'tables', manifest_files=invalid_documents)}"
    assert (
        main(["query", "manifest_ingest", tables_arg, f"--store={tmp_path}/kept"]) == 0
    )
    assert {row[1] for row in read_csv_rows(tmp_path / "kept/rejected.csv")} == {
        row[1] for row in invalid_documents
    }


def test_ingest_reports_rejected_files_and_is_idempotent(spark, tmp_path, caplog):
    record = {"synid": "a", "minerva": None, "other": {"k": [1]}}
    bodies = {"good": json.dumps([record]), "none": "[]", "cut": "[{", "blank": ""}
    for name, body in bodies.items():
        (tmp_path / f"{name}.json").write_text(body)
    documents_df = read_documents(
        spark, [f"{tmp_path}/*.json", tmp_path / "gone"], "body"
    )
    for _ in range(2):
        result = ingest_documents(documents_df, tmp_path / "table")
        assert [json.loads(row.record) for row in result.records.collect()] == [record]
    rejected = {Path(row.uri).stem: row.status for row in result.rejected.collect()}
    assert rejected == {"cut": "bad_json", "blank": "bad_json", "gone": "not_found"}
    assert "cut.json (bad_json)" in caplog.text


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_read_table_supports_each_format(spark, tmp_path, format):
    values = [(1, 'a,"b"\n', "007"), (2, None, "8")]
    source_df = create_local_df(
        spark, values, "extra int, Component string, entity_id string"
    )
    writer = source_df.write.options(
        header=True, escape='"', ignoreTrailingWhiteSpace=False
    )
    writer.save(f"{tmp_path}/table", format)
    actual_df = read_table(spark, tmp_path / "table", ENTITY_COLUMNS, format)
    assert actual_df.columns == ["entity_id", "component"]
    assert sorted(rows(actual_df)) == [("007", 'a,"b"\n'), ("8", None)]
    with pytest.raises(ValueError, match="lacks the columns center"):
        read_table(spark, tmp_path / "table", "entity_id string, center string", format)


def test_publish_text_overwrites_on_non_local_file_system(spark, tmp_path):
    viewfs_session = spark.newSession()
    viewfs_session.conf.set("fs.viewfs.mounttable.shared.link./data", tmp_path.as_uri())
    for text in ("first", "second"):
        publish_text(viewfs_session, "viewfs://shared/data/note.txt", text)
        assert (tmp_path / "note.txt").read_text() == text


def test_unmanaged_directories_are_not_reused_or_overwritten(spark, tmp_path):
    (tmp_path / "samplesheet.csv").mkdir()
    with pytest.raises(FileExistsError):
        OwnFolder(spark, tmp_path)
    with pytest.raises(IsADirectoryError):
        sheets.write_samplesheet(make_sheet(spark, ["a"], ["x"]), tmp_path)
    assert [path.name for path in tmp_path.rglob("*")] == ["samplesheet.csv"]


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    with scratch.materialized(spark.range(3), "test") as materialized_df:
        checkpoint_dir = spark.conf.get(
            "spark.checkpoint.dir", spark.sparkContext.getCheckpointDir()
        )
        files = [
            Path(uri.removeprefix("file:")) for uri in materialized_df.inputFiles()
        ]
        assert files and all(
            file.is_relative_to(checkpoint_dir.removeprefix("file:")) for file in files
        )
    assert not any(file.exists() for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(
            SimpleNamespace(sparkContext=fake_context, conf={}), "test"
        )
