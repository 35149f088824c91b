"""CLI tests for the shortlist job and launcher, using synthetic data with hand-computed results."""

import json
import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
import yaml

from slidetally import Tables, build_backlog
from slidetally.cli import main
from slidetally.operators import manifest
from slidetally.operators.catalog import list_candidates
from slidetally.plans import audits, stages
from slidetally.sources.files import StoragePath
from slidetally.sources.versions import VersionedFolder
from tests.made_up import IMAGE_COMPONENT, add_file, write_tables
from tests.support import read_csv_rows, rows

ENTITIES = [
    (f"syn{n}", IMAGE_COMPONENT) for n in (*range(1, 8), *range(9, 14), 100, 100)
]
ENTITIES += [("syn8", "ImagingLevel1")]
IMAGING = [
    ("syn1", "a.ome.tif", "s3://b/a", "CyCIF", "Center A"),
    ("syn2", "b.ome.tiff", "gs://b/b", "CyCIF", "Center A"),
    ("syn3", "c.svs", "s3://b/c", "H&E", "Center B"),
    ("syn4", "d.OME.TIF", "s3a://b/d", "h&e", "Center B"),
    ("syn5", "e.ome.tif", "s3://b/e", "CODEX", "Center A"),
    ("syn6", "f.tif", "s3://b/f", "MERFISH", "Center A"),
    ("syn7", "g.tif", "s3://b/g", "CODEX", "Pilot Center"),
    ("syn8", "h.tif", "s3://b/h", "CODEX", "Center A"),
    ("syn9", None, None, "H&E", "Center A"),
    ("syn10", "j.ome.tif.gz", "logs://b/j", "CODEX", "Center B"),
    ("syn11", "k.tif", "s3://b/k", None, "Center A"),
    ("syn12", "l.tif", "s3://b/l", "CODEX", None),
    ("syn14", "n.tif", "s3://b/n", "CODEX", "Center A"),
    ("syn100", "m.ome.tif", "s3://b/m", "CyCIF", "Center B"),
]
MANIFEST = [
    {"synid": "syn1", "thumbnail": "t1", "minerva": "m1"},
    {"synid": "syn2", "thumbnail": "t2-old"},
    {"synid": "syn2", "thumbnail": "t2-new"},
    {"synid": "syn3", "minerva": "m3"},
    {"synid": "syn4", "thumbnail": None},
    {"synid": "syn5", "thumbnail": "t5"},
    {"synid": "syn5", "minerva": "m5"},
    {"synid": "", "thumbnail": "tx"},
    {"synid": None, "minerva": "mx"},
    {"synid": "syn9", "extra": {"k": 1}},
    {"synid": "syn999", "thumbnail": "t999"},
    {"thumbnail": "t"},
]
EXPECTED_SHEET = """\
id,image,he,convert,type,center,miniature,minerva,cloud_provider
syn9,,True,True,H&E,Center A,True,True,
syn4,s3a://b/d,False,True,h&e,Center B,False,True,
syn3,s3://b/c,True,True,H&E,Center B,True,False,s3
syn2,gs://b/b,False,False,CyCIF,Center A,False,True,gs
syn100,s3://b/m,False,False,CyCIF,Center B,True,True,s3
syn100,s3://b/m,False,False,CyCIF,Center B,True,True,s3
syn10,logs://b/j,False,True,CODEX,Center B,True,True,gs
"""
COMPLETE_MANIFEST = [
    {"synid": file_id, "thumbnail": "", "minerva": None} for file_id, _ in ENTITIES
]


@pytest.fixture
def tables(spark, tmp_path) -> Tables:
    records = [
        (position, json.dumps(record)) for position, record in enumerate(MANIFEST)
    ]
    inputs = {"entities": ENTITIES, "imaging_level2": IMAGING, "asset_records": records}
    return Tables(spark, write_tables(tmp_path / "tables", **inputs))


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "new folder" / "samplesheet"


@pytest.fixture
def manifest_file(tmp_path) -> Path:
    path = tmp_path / "assets.json"
    path.write_text(json.dumps(MANIFEST, indent=2))
    return path


@pytest.fixture
def run(tables, manifest_file, out):
    """Provide a helper that runs a CLI command on the test data and returns its exit code."""

    def run_command(*options: str, name: str = "shortlist") -> int:
        sources = [
            f"--entities={tables.folder}/entities.parquet",
            f"--imaging={tables.folder}/imaging_level2.parquet",
            f"--manifest={manifest_file}",
        ]
        return main([name, *sources, f"--output-dir={out}", *options])

    return run_command


def list_file_names(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir())


def test_default_run_writes_expected_sheet_and_logs_summary(run, out, caplog):
    assert run() == 0
    assert (out / "samplesheet.csv").read_bytes() == EXPECTED_SHEET.encode()
    assert list_file_names(out) == ["samplesheet.csv"]
    lines = [" ".join(message.split()) for message in caplog.messages]
    summary_start = lines.index("7 files")
    sample_start = lines.index("Drawn at random:")
    assert lines[summary_start:sample_start] == [
        *["7 files", "5 thumbnail", "6 minerva"],
        *["By assay type:", "3 CyCIF", "2 H&E", "1 CODEX", "1 h&e"],
        *["By center:", "5 Center B", "2 Center A"],
    ]
    assert sum(" from Center " in line for line in lines[sample_start:]) == 5


@pytest.mark.parametrize(
    "provider, ids", [("s3", ["syn3", "syn100", "syn100"]), ("gs", ["syn2", "syn10"])]
)
def test_cloud_provider_option_filters_rows(run, out, caplog, provider, ids):
    assert run(f"--cloud-provider={provider}") == 0
    assert [row[0] for row in read_csv_rows(out / "samplesheet.csv")] == ids
    assert f"7 backlog rows, {len(ids)} with provider {provider}" in caplog.messages


@pytest.mark.parametrize(
    "size, written", [(0, True), (6, True), (7, False), (8, False)]
)
def test_sample_is_written_only_if_backlog_exceeds_sample_size(run, out, size, written):
    assert run(f"--sample-size={size}") == 0
    sample_path = out / f"samplesheet-sample{size}.csv"
    assert sample_path.exists() == written
    if written:
        sampled_lines = Counter(sample_path.read_text().splitlines())
        assert sampled_lines.total() == size + 1
        assert sampled_lines <= Counter(EXPECTED_SHEET.splitlines())


def test_rerun_overwrites_sheet_unless_backlog_is_empty(
    run, out, manifest_file, caplog
):
    assert run() == 0
    manifest_file.write_text(
        json.dumps(
            [record for record in COMPLETE_MANIFEST if record["synid"] != "syn9"]
        )
    )
    assert run() == 0
    assert [row[0] for row in read_csv_rows(out / "samplesheet.csv")] == ["syn9"]

    caplog.clear()
    manifest_file.write_text(json.dumps(COMPLETE_MANIFEST))
    assert run() == 0
    assert [row[0] for row in read_csv_rows(out / "samplesheet.csv")] == ["syn9"]
    assert "By center:" not in caplog.messages


def test_failed_write_preserves_previous_sheet(run, out, monkeypatch):
    assert run() == 0
    with monkeypatch.context() as patch:
        patch.setattr(StoragePath, "publish_as", lambda *_: 1 / 0)
        assert run("--cloud-provider=gs") == 1
    assert (out / "samplesheet.csv").read_text() == EXPECTED_SHEET
    assert run("--cloud-provider=gs") == 0
    assert list_file_names(out) == ["samplesheet.csv"]
    assert len(read_csv_rows(out / "samplesheet.csv")) == 2


# Synthetic bad inputs: missing file, empty file, error page, truncated JSON and wrong JSON structures.
@pytest.mark.parametrize(
    "body", [None, "", "<html>busy</html>", '[{"synid": "s', "{}", "[{}, 7]"]
)
def test_invalid_manifest_fails_before_any_write(run, out, manifest_file, caplog, body):
    invalid_path = manifest_file.with_name("damaged.json")
    if body is not None:
        invalid_path.write_text(body)
    assert run(f"--manifest={invalid_path}", "--save-assets") == 1
    assert "damaged.json" in caplog.text
    assert not out.exists()


def test_compacted_manifest_produces_same_sheet(run, out, manifest_file, tmp_path):
    assert (
        main(
            ["compact", f"--manifest={manifest_file}", f"--output-dir={tmp_path}/small"]
        )
        == 0
    )
    assert run(f"--manifest={tmp_path}/small") == 0
    assert (out / "samplesheet.csv").read_text() == EXPECTED_SHEET
    assert json.loads(manifest_file.read_text()) == MANIFEST


def test_ingest_command_preserves_record_order(spark, manifest_file, out):
    assert main(["ingest", f"--documents={manifest_file}", f"--output-dir={out}"]) == 0
    stored_df = spark.read.parquet(VersionedFolder(spark, out).current()).orderBy(
        "record_no"
    )
    assert [json.loads(row.record) for row in stored_df.collect()] == MANIFEST


def test_reads_named_tables_with_column_mapping(run, out, tables):
    column_mapping = {"entity_id": "fileId", "center": "Site", "filename": "FileName"}
    tables.catalog.entities.withColumnsRenamed(column_mapping).createOrReplaceTempView(
        "releases"
    )
    tables.imaging.withColumnsRenamed(column_mapping).createOrReplaceTempView("images")
    tables.records.createOrReplaceTempView("renders")
    sources = ["--entities=releases", "--imaging=images", "--manifest=renders"]
    formats = ["--catalog-format=table", "--manifest-format=table"]
    assert run(*sources, *formats, "--rename=fileId=entity_id") == 1
    assert (
        run(*sources, *formats, "--rename=fileId=entity_id", "--rename=Site=center")
        == 0
    )
    assert (out / "samplesheet.csv").read_text() == EXPECTED_SHEET


def test_dry_run_prints_counts_without_writing(run, out, capsys):
    assert run("--dry-run", "--sample-size=2") == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|s3|9|7|3|3|2|false|true|" in stdout
    assert "|gs|9|7|2|1|2|false|false|" in stdout
    assert not out.exists()


def test_refresh_command_writes_full_sheet_idempotently(run, out, tmp_path):
    for _ in range(2):
        assert run(f"--store={tmp_path}/store", "--load=1", name="refresh") == 0
        assert (out / "samplesheet.csv").read_text() == EXPECTED_SHEET


def test_batches_rerun_does_not_publish_stale_sheets(spark, run, out):
    def read_published_ids() -> dict[str, list[str]]:
        current_dir = Path(VersionedFolder(spark, out).current())
        sheet_paths = [
            Path(line[5:]) for line in (out / "sheets.txt").read_text().splitlines()
        ]
        assert set(sheet_paths) == set(current_dir.glob("*/*/*.csv"))
        return {
            str(path.parent.relative_to(current_dir)): [
                row[0] for row in read_csv_rows(path)
            ]
            for path in sheet_paths
        }

    assert run("--ids-per-sheet=1", name="batches") == 0
    assert len(read_published_ids()) == 6
    assert run("--ids-per-sheet=2", name="batches") == 0
    assert read_published_ids() == {
        "provider=s3/sheet_no=1": ["syn3", "syn100", "syn100"],
        "provider=gs/sheet_no=1": ["syn2", "syn10"],
        "provider=none/sheet_no=1": ["syn9", "syn4"],
    }


def test_launch_snapshots_sheet_and_writes_params(run, out, tmp_path):
    launch_dir = tmp_path / "launches"
    launch_args = [
        "launch",
        f"--samplesheet={out}/samplesheet.csv",
        f"--launch-dir={launch_dir}",
    ]
    assert main(launch_args) == 1
    assert run() == 0
    assert main([*launch_args, "--check-only"]) == 0
    assert not launch_dir.exists()

    assert main([*launch_args, "--output-bucket=s3://renders/out"]) == 0
    assert run("--cloud-provider=gs") == 0
    (params_file,) = launch_dir.glob("params_????.yaml")
    params = yaml.safe_load(params_file.read_text())
    assert params["outdir"] == f"s3://renders/out/run_{params_file.stem[-4:]}"
    assert Path(params["input"].removeprefix("file:")).read_text() == EXPECTED_SHEET


def test_query_and_stream_commands_write_complete_results(spark, tables, tmp_path):
    source = f"--tables={tables.folder}"
    assert (
        main(["query", "catalog_candidates", source, f"--output={tmp_path}/listed"])
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/listed").count() == 9
    assert (
        main(["query", "catalog_candidates", source, f"--output={tmp_path}/listed"])
        == 1
    )
    assert main(["query", "catalog_candidates", source, "--cutoff=2025-01-01"]) == 1
    assert (
        main(["query", "backlog_change_between_runs", source, "--cutoff=2025-01-01"])
        == 0
    )
    stream_args = ["stream", "backlog", source, f"--job-dir={tmp_path}/job"]
    assert main([*stream_args, f"--output={tmp_path}/live"]) == 0
    assert spark.read.parquet(f"{tmp_path}/live").count() == 6


def test_rules_are_configurable_and_empty_exclusions_still_filter_nulls(tables):
    def get_candidate_ids(**rules) -> set[str]:
        return {
            row.id
            for row in list_candidates(replace(tables.catalog, **rules)).collect()
        }

    assert get_candidate_ids(
        excluded_types=(), excluded_centers=()
    ) - get_candidate_ids() == {"syn6", "syn7"}
    assert get_candidate_ids(component="ImagingLevel1") == {"syn8"}


def test_rules_file_overrides_default_rules(tables):
    Path(tables.folder, "rules.json").write_text(
        '{"excluded_centers": ["Center A", "Center B"]}'
    )
    assert [row.id for row in list_candidates(tables.catalog).collect()] == ["syn7"]


def test_stages_and_spelling_audit_apply_rules_file(spark, tables):
    rules = {
        "component": "ImagingLevel1",
        "excluded_types": ["CyCIF"],
        "excluded_centers": [],
    }
    Path(tables.folder, "rules.json").write_text(json.dumps(rules))
    add_file(
        tables.folder,
        "imaging_level2",
        [("syn1", "a", "s3://b/a", "cycif", "Center A")],
    )
    released_ids, metadata_ids = (
        {row.entity_id for row in stage(spark, tables.folder).collect()}
        for stage in (stages.image_releases, stages.qualifying_metadata)
    )
    assert released_ids & metadata_ids == {
        row.id for row in list_candidates(tables.catalog).collect()
    }
    assert (
        released_ids == {"syn8"}
        and {"syn6", "syn7"} <= metadata_ids
        and "syn2" not in metadata_ids
    )
    unmatched_df = audits.category_spelling_variants(spark, tables.folder).filter(
        "escapes_rule"
    )
    assert {row.spelling for row in unmatched_df.collect()} == {"cycif", "h&e"}


def test_csv_output_uses_samplesheet_dialect(tables, tmp_path):
    options = [
        f"--tables={tables.folder}",
        f"--output={tmp_path}/out",
        "--output-format=csv",
    ]
    assert main(["query", "sorted_backlog", *options]) == 0
    (csv_path,) = (tmp_path / "out").glob("*.csv")
    assert csv_path.read_text() == EXPECTED_SHEET


def test_rows_per_part_option_splits_sheet(run, out):
    assert run("--rows-per-part=3") == 0
    parts = [
        read_csv_rows(line[5:])
        for line in (out / "sheets.txt").read_text().splitlines()
    ]
    assert [
        ",".join(row) for part in parts for row in part
    ] == EXPECTED_SHEET.splitlines()[1:]
    assert list(map(len, parts)) == [3, 3, 1] and not (out / "samplesheet.csv").exists()
