"""Tests for merge tables: idempotent writes and consistency after a failure at any point."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col

from slidetally import Tables, validate_samplesheet
from slidetally.cli import main
from slidetally.operators.manifest import get_accepted_records, explode_documents
from slidetally.operators.skew import count_copies
from slidetally.plans import incremental, launcher
from slidetally.plans.manifest import AssetLookup, manifest_merge
from slidetally.sources import merge_table
from slidetally.sources.files import StoragePath, create_local_df
from slidetally.sources.merge_table import MergeTable, id_part, part_pruning_filter
from tests.made_up import add_file, make_edge_case_tables, write_tables
from tests.support import (
    query_with_shared_ctes,
    assert_matches_sql,
    row_multiset,
    rows,
    count_scanned_rows,
)

COUNTS_SCHEMA = "key string, copies bigint"


def counter_table(spark, path) -> MergeTable:
    return MergeTable(
        spark, path, COUNTS_SCHEMA, count_copies, keep="copies > 0", max_deltas=2
    )


def test_merge_upserts_and_deletes_exactly_once_per_batch(spark, tmp_path):
    table = counter_table(spark, tmp_path)
    assert rows(table.read()) == []
    for batch_no in range(8):
        changes = [("total", 1), (f"n{batch_no}", 1)] + [(f"n{batch_no - 1}", -1)] * (
            batch_no > 0
        )
        for _ in range(2):
            table.merge(create_local_df(spark, changes, COUNTS_SCHEMA), batch_no)
        assert dict(rows(table.read())) == {"total": batch_no + 1, f"n{batch_no}": 1}
        assert len(table.folder.live()) <= 3
    assert len(list(tmp_path.iterdir())) <= 6


def test_versions_from_previous_run_are_retained(spark, tmp_path):
    increment_df = create_local_df(spark, [("total", 1)], COUNTS_SCHEMA)
    counter_table(spark, tmp_path).merge(increment_df)
    (previous_version,) = tmp_path.iterdir()
    reopened_table = counter_table(spark, tmp_path)
    for _ in range(7):
        reopened_table.merge(increment_df)
    assert rows(reopened_table.read()) == [("total", 8)]
    assert Path(previous_version, "data").exists()


def test_data_without_commit_marker_is_ignored(spark, tmp_path, monkeypatch):
    increment_df = create_local_df(spark, [("total", 1)], COUNTS_SCHEMA)
    counter_table(spark, tmp_path).merge(increment_df, 0)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoragePath, "write_text", lambda *_: 1 / 0)
        counter_table(spark, tmp_path).merge(increment_df, 1)
    reopened_table = counter_table(spark, tmp_path)
    assert rows(reopened_table.read()) == [("total", 1)]
    reopened_table.merge(increment_df, 1)
    assert rows(reopened_table.read()) == [("total", 2)]


def test_stored_backlog_recovers_after_each_failed_load(spark, tmp_path):
    table_data = make_edge_case_tables()
    for load_no, failing_table in enumerate(["backlog", "metadata", "files"]):
        new_rows = {name: table[load_no::3] for name, table in table_data.items()}
        load = Tables(spark, write_tables(tmp_path / f"load{load_no}", **new_rows))
        cumulative_dir = write_tables(tmp_path / "so far", **new_rows)

        failing_store = incremental.StoredBacklog(spark, tmp_path / "store")
        getattr(failing_store, failing_table).merge = lambda *_: 1 / 0
        with pytest.raises(ZeroDivisionError):
            failing_store.apply_load(load_no, load.catalog, load.records)

        store = incremental.StoredBacklog(spark, tmp_path / "store")
        for table in (store.files, store.metadata, store.backlog):
            table.max_deltas = 1
        for _ in range(2):
            store.apply_load(load_no, load.catalog, load.records)
        assert_matches_sql(
            store.read(), incremental.backlog_incremental_refresh, cumulative_dir
        )


def test_lookup_merges_are_order_independent_and_idempotent(spark, messy, tmp_path):
    tables = Tables(spark, messy)
    fetched_df = get_accepted_records(explode_documents(tables.documents))
    in_order = AssetLookup(spark, tmp_path / "a")
    out_of_order = AssetLookup(spark, tmp_path / "b")
    in_order.merge_stored(tables.records)
    in_order.merge_fetched(fetched_df)
    out_of_order.merge_fetched(fetched_df.filter("file_id > 30"))
    out_of_order.merge_fetched(fetched_df.filter("file_id < 60"))
    out_of_order.merge_stored(tables.records)
    assert row_multiset(out_of_order.read()) == row_multiset(in_order.read())


def test_registry_keeps_latest_sheet_across_overlapping_batches(spark, messy, tmp_path):
    submissions_df = Tables(spark, messy).submissions
    for batch_filter in (col("submission_id") > 40, col("submission_id") < 80):
        registry = launcher.SheetRegistry(spark, tmp_path)
        registry.register(submissions_df.filter(batch_filter))
    columns = [
        "run_id",
        "submission_id",
        "dataset_name",
        "outdir",
        "row_count",
        "replaced",
    ]
    assert_matches_sql(
        registry.read().select(columns), launcher.launch_register_sheets, messy
    )

    content_by_id = dict(
        query_with_shared_ctes(
            messy, "SELECT submission_id, content FROM sheet_submissions"
        )
    )
    for launch in registry.read().collect():
        stored_content = Path(launch.input.removeprefix("file:")).read_bytes().decode()
        assert stored_content == content_by_id[launch.submission_id]
        assert validate_samplesheet(spark, launch.input).row_count == launch.row_count


@pytest.mark.parametrize("command", ["merge", "register"])
def test_merge_and_register_commands_are_idempotent(spark, messy, tmp_path, command):
    def run_command(name: str):
        path_args = [
            f"--tables={messy}",
            f"--store={tmp_path}/store",
            f"--output={tmp_path}/{name}",
        ]
        assert main([command, *path_args]) == 0
        return row_multiset(spark.read.parquet(f"{tmp_path}/{name}"))

    assert run_command("first") == run_command("second") != {}


def test_incremental_merge_matches_full_merge(spark, tmp_path):
    table_data = make_edge_case_tables()
    records = table_data.pop("asset_records")
    folder = write_tables(tmp_path / "tables", **table_data)
    for batch in (records[::2], records[1::2]):
        add_file(folder, "asset_records", batch)
        assert_matches_sql(
            manifest_merge(spark, folder, tmp_path / "store"), manifest_merge, folder
        )


def test_load_is_rejected_if_out_of_order_or_previous_load_is_incomplete(
    spark, empty, tmp_path
):
    tables = Tables(spark, empty)
    store = incremental.StoredBacklog(spark, tmp_path)
    for load_no in (2, 5, 2):
        store.apply_load(load_no, tables.catalog, tables.records)
    with pytest.raises(ValueError, match="Load 3 comes too late"):
        store.apply_load(3, tables.catalog, tables.records)
    store.backlog.merge = lambda *_: 1 / 0
    with pytest.raises(ZeroDivisionError):
        store.apply_load(6, tables.catalog, tables.records)
    with pytest.raises(ValueError, match="Load 6 was interrupted"):
        store.apply_load(7, tables.catalog, tables.records)


def test_point_lookup_skips_unrelated_parquet_pages(spark, tmp_path):
    table = MergeTable(
        spark, tmp_path, "id string, copies bigint", count_copies, part=id_part()
    )
    for _ in range(2):
        table.merge(
            spark.range(300_000)
            .selectExpr("string(id) AS id", "1 AS copies")
            .coalesce(1)
        )
    pruned_df = table.read(
        part_pruning_filter(create_local_df(spark, [("77",)], "id string"))
    )
    assert count_scanned_rows(spark, pruned_df.collect) < 0.15 * 600_000
    assert ("77", 2) in rows(pruned_df)


def test_table_is_compacted_only_when_deltas_exceed_base_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merge_table, "_OPENING_COST_BYTES", 0)
    large_table = counter_table(spark, tmp_path / "a")
    log_table = MergeTable(spark, tmp_path / "b", COUNTS_SCHEMA)
    log_table.max_deltas = 1
    large_table.merge(
        spark.range(50_000).selectExpr("string(id) AS key", "1 AS copies")
    )
    for table in [large_table, log_table] * 4:
        table.merge(create_local_df(spark, [("total", 1)], COUNTS_SCHEMA))
    assert (len(large_table.folder.live()), len(log_table.folder.live())) == (5, 4)
