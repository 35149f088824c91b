"""Find image files that lack a thumbnail or a story, and prepare their rendering."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from slidetally.operators.backlog import ALL_PROVIDERS, PROVIDER_OPTIONS, counted_sheet
from slidetally.operators.catalog import (
    EXCLUDED_CENTERS,
    EXCLUDED_TYPES,
    IMAGE_COMPONENT,
    Catalog,
)
from slidetally.operators.manifest import append_records, compact_records
from slidetally.operators.sampling import SAMPLE_SIZE
from slidetally.plans.cycle import (
    RECALL_SHEET_NAME,
    Turn,
    launch_pending_rows,
    write_recall_sheet,
)
from slidetally.plans.incremental import StoredBacklog
from slidetally.plans.launcher import (
    DEFAULT_COMPUTE_ENV,
    DEFAULT_REVISION,
    DEFAULT_SHEET,
    Launch,
    SheetRegistry,
    launch_sheet,
)
from slidetally.plans.manifest import (
    MANIFEST_NAME,
    ingest_documents,
    merge_documents,
    publish_manifest,
)
from slidetally.plans.planning import IDS_PER_SHEET, write_sheet_batches
from slidetally.plans.shortlist import ShortlistOptions, dry_run, run_shortlist
from slidetally.queries import QUERIES
from slidetally.session import get_spark_session
from slidetally.sources import sheets
from slidetally.sources.files import read_documents
from slidetally.sources.launch_log import LAUNCH_FOLDER
from slidetally.sources.manifest import document_records, read_manifest, save_manifest
from slidetally.sources.scratch import scratch_path
from slidetally.sources.tables import (
    RECORD_COLUMNS,
    SCHEMAS,
    Tables,
    read_catalog,
    read_table,
)
from slidetally.streaming.backlog import LiveBacklog, OverdueReleases, ReleaseSheets
from slidetally.streaming.intake import LiveAssetLookup, SheetGate
from slidetally.streaming.renderer import RenderThroughput, RunSessions

log = logging.getLogger("slidetally")

STREAMS = {
    "backlog": LiveBacklog,
    "release-sheets": ReleaseSheets,
    "overdue-releases": OverdueReleases,
    "asset-lookup": LiveAssetLookup,
    "sheet-gate": SheetGate,
    "render-throughput": RenderThroughput,
    "run-sessions": RunSessions,
}


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> Catalog:
    sources = args.entities, args.imaging, args.catalog_format
    return replace(
        read_catalog(spark, *sources, dict(args.rename), dict(args.catalog_option)),
        component=args.component,
        excluded_types=args.exclude_types,
        excluded_centers=args.exclude_centers,
    )


def _read_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.manifest_format in ("json", "jsonl"):
        return read_manifest(
            spark, args.manifest, lines=args.manifest_format == "jsonl"
        )
    return read_table(spark, args.manifest, RECORD_COLUMNS, args.manifest_format)


def _read_documents(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.documents_format == "json":
        return read_documents(spark, args.documents, "body")
    return read_table(
        spark, args.documents, SCHEMAS["manifest_files"], args.documents_format
    )


def _ingest_fetched_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if not args.skip_rejected:
        return document_records(_read_documents(spark, args))
    out_dir = scratch_path(spark, "dry-run") if args.dry_run else args.output_dir
    return ingest_documents(
        _read_documents(spark, args), f"{out_dir}/documents"
    ).records


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if not args.output:
        result.show(truncate=False)
    elif args.output_format.lower() == "csv":
        sheets.sheet_writer(result).save(args.output)
    else:
        result.write.save(args.output, args.output_format)


def _shortlist(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report on the backlog and write it as the full and the sample sheet."""
    options = ShortlistOptions(
        provider=args.cloud_provider,
        sample_size=args.sample_size,
        seed=args.seed,
        snapshot_dir=f"{args.output_dir}/manifest" if args.save_assets else None,
        rows_per_part=args.rows_per_part,
    )
    catalog = _load_catalog(spark, args)
    records = _read_records(spark, args)
    if args.documents:
        records = append_records(records, _ingest_fetched_records(spark, args))
    if args.dry_run:
        dry_run(catalog, records, options.sample_size).show()
    else:
        run_shortlist(catalog, records, args.output_dir, options)


def _launch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a sheet, keep it under a run label, write its parameter file and log the launch."""
    if args.check_only:
        log.info(
            "Valid, %d rows",
            sheets.validate_samplesheet(spark, args.samplesheet).row_count,
        )
        return
    settings = args.samplesheet, args.run_id, args.revision, args.compute_env
    _log_launch(launch_sheet(spark, args.launch_dir, args.output_bucket, *settings))


def _cycle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the waiting files that no logged launch lists as a sheet, and launch that."""
    waiting = counted_sheet(_load_catalog(spark, args), _read_records(spark, args))
    turn = Turn(args.run_id, args.cloud_provider, args.revision, args.compute_env)
    _log_launch(
        launch_pending_rows(
            waiting, args.output_dir, args.launch_dir, args.output_bucket, turn
        )
    )


def _log_launch(launch: Launch | None) -> None:
    if launch:
        log.info(
            "Run %s has %d rows; see %s",
            launch.run_id,
            launch.row_count,
            launch.params_file,
        )
    else:
        log.info("There is nothing to launch")


def _recall(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a sheet that redoes the current assets of a bad revision of the renderer."""
    tables = Tables(spark, args.tables)
    write_recall_sheet(tables.submissions, tables.records, args.revision, args.sheet)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the stored records and the fetched documents as one plain JSON file."""
    tables = Tables(spark, args.tables)
    publish_manifest(tables.records, tables.documents, args.file)


def _batches(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the backlog as sheets of limited size for each storage provider."""
    inputs = _load_catalog(spark, args), _read_records(spark, args)
    write_sheet_batches(*inputs, args.output_dir, args.ids_per_sheet)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a load of new releases, metadata and records into a stored backlog."""
    stored = StoredBacklog(spark, args.store)
    stored.apply_load(args.load, _load_catalog(spark, args), _read_records(spark, args))
    if args.output_dir:
        log.info(
            "Wrote %s", sheets.write_samplesheet(stored.backlog.read(), args.output_dir)
        )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Save the manifest as one record per file, to be read in place of the original."""
    log.info(
        "Wrote %s",
        save_manifest(compact_records(_read_records(spark, args)), args.output_dir),
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the records of manifest documents as a table, beside the rejected documents."""
    ingest_documents(_read_documents(spark, args), args.output_dir)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert fetched manifest documents into the stored lookup of asset URIs."""
    tables = Tables(spark, args.tables)
    _output_result(merge_documents(tables.records, tables.documents, args.store), args)


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a table of submitted sheets and store the valid ones under their run labels."""
    register = SheetRegistry(spark, args.store)
    register.register(Tables(spark, args.tables).submissions)
    _output_result(register.read(), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, audit, estimate or prediction on a folder of tables."""
    query = QUERIES[args.name]
    given = {
        name: getattr(args, name) for name in ("cutoff", "store") if getattr(args, name)
    }
    if unknown := given.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    _output_result(query(spark, args.tables, **given), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job on a folder of tables."""
    job = STREAMS[args.name](spark, args.job_dir)
    job.start(Tables(spark, args.tables), args.every).awaitTermination()
    _output_result(job.read(), args)


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an equals sign")
    return name, value


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _catalog_arguments(add: Callable) -> None:
    pairs = {"type": _pair, "action": "append", "default": []}
    add("--entities", required=True, help="path or name of the table of releases")
    add("--imaging", required=True, help="path or name of the table of image metadata")
    add(
        "--catalog-format",
        default="parquet",
        help="a Spark data source, or 'table' for names",
    )
    add(
        "--catalog-option",
        **pairs,
        metavar="NAME=VALUE",
        help="an option of that data source",
    )
    add(
        "--rename",
        **pairs,
        metavar="OLD=NEW",
        help="the expected name for a catalog column",
    )
    add("--component", default=IMAGE_COMPONENT, help="the component of image files")
    add(
        "--exclude-types",
        nargs="*",
        default=EXCLUDED_TYPES,
        help="assay types not to render",
    )
    add(
        "--exclude-centers",
        nargs="*",
        default=EXCLUDED_CENTERS,
        help="centers not to render",
    )


def _manifest_arguments(add: Callable) -> None:
    add(
        "--manifest",
        required=True,
        help="file, folder, pattern, saved manifest or table name",
    )
    add(
        "--manifest-format",
        default="json",
        help="'json', 'jsonl', 'table' or a Spark data source",
    )


def _document_arguments(add: Callable, required: bool = True) -> None:
    add(
        "--documents",
        required=required,
        help="fetched manifest documents, as files or a table",
    )
    add(
        "--documents-format",
        default="json",
        help="'json', 'table' or a Spark data source",
    )


def _launch_arguments(add: Callable) -> None:
    add(
        "--launch-dir",
        default=LAUNCH_FOLDER,
        help="folder for sheets, parameters and the log",
    )
    add(
        "--output-bucket",
        default="outputs",
        help="folder under which the renderer is to write",
    )
    add("--run-id", help="the run label; without it, a new random one")
    add("--revision", default=DEFAULT_REVISION, help="version of the renderer")
    add(
        "--compute-env",
        default=DEFAULT_COMPUTE_ENV,
        help="machines that it is to run on",
    )


def _table_arguments(add: Callable) -> None:
    add(
        "--tables", required=True, help="folder with the input tables as <name>.parquet"
    )


def _result_arguments(add: Callable) -> None:
    _table_arguments(add)
    add(
        "--output",
        help="new folder for the whole result; without it the first rows are shown",
    )
    add("--output-format", default="parquet", help="a Spark data source")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slidetally", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *shared_arguments: Callable) -> Callable:
        sub = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--debug", action="store_true", help="show the traceback of a failure"
        )
        for declare in shared_arguments:
            declare(sub.add_argument)
        return sub.add_argument

    add = command(_shortlist, _catalog_arguments, _manifest_arguments)
    _document_arguments(add, required=False)
    add(
        "--skip-rejected",
        action="store_true",
        help="set unusable documents aside and go on",
    )
    add("--output-dir", default=sheets.SHEET_FOLDER, help="folder for the sheets")
    add("--sample-size", type=int, default=SAMPLE_SIZE, help="rows in the sample sheet")
    add(
        "--cloud-provider",
        choices=PROVIDER_OPTIONS,
        default=ALL_PROVIDERS,
        help="images to keep",
    )
    add(
        "--save-assets",
        action="store_true",
        help="save the manifest in <output-dir>/manifest",
    )
    add("--seed", type=int, help="makes the random draws repeatable")
    add(
        "--rows-per-part",
        type=int,
        help="write sheets of this size and their list, not one file",
    )
    add("--dry-run", action="store_true", help="only show the row counts of each stage")

    add = command(_launch, _launch_arguments)
    add("--samplesheet", default=DEFAULT_SHEET, help="the sheet to hand on")
    add("--check-only", action="store_true", help="write nothing")

    add = command(_cycle, _catalog_arguments, _manifest_arguments, _launch_arguments)
    add("--output-dir", default=sheets.SHEET_FOLDER, help="folder for the sheet")
    add(
        "--cloud-provider",
        choices=PROVIDER_OPTIONS,
        default=ALL_PROVIDERS,
        help="images to keep",
    )

    add = command(_recall, _table_arguments)
    add(
        "--revision",
        required=True,
        help="the version of the renderer whose work is to be redone",
    )
    add("--sheet", default=RECALL_SHEET_NAME, help="the CSV file to write")

    add = command(_publish, _table_arguments)
    add("--file", default=MANIFEST_NAME, help="the JSON file to write")

    add = command(_batches, _catalog_arguments, _manifest_arguments)
    add("--output-dir", required=True, help="folder for the batches")
    add(
        "--ids-per-sheet",
        type=int,
        default=IDS_PER_SHEET,
        help="distinct ids in each sheet",
    )

    add = command(_refresh, _catalog_arguments, _manifest_arguments)
    add("--store", required=True, help="folder of the stored backlog")
    add(
        "--load",
        type=int,
        required=True,
        help="number of this load, above all earlier ones",
    )
    add("--output-dir", help="folder in which to write the full sheet afterwards")

    add = command(_compact, _manifest_arguments)
    add("--output-dir", required=True, help="folder for the compacted manifest")

    add = command(_ingest, _document_arguments)
    add("--output-dir", required=True, help="folder for the table")

    add = command(_merge, _result_arguments)
    add("--store", required=True, help="folder of the lookup")

    add = command(_register, _result_arguments)
    add("--store", required=True, help="folder of the register")

    add = command(_query, _result_arguments)
    add("name", choices=QUERIES, metavar="NAME", help="one of %(choices)s")
    add(
        "--cutoff",
        type=_instant,
        help="end of a model's training, or time of the earlier run",
    )
    add("--store", help="folder in which the files that the query writes are to stay")

    add = command(_stream, _result_arguments)
    add("name", choices=STREAMS)
    add(
        "--job-dir",
        required=True,
        help="shared folder for the job's checkpoint and tables",
    )
    add("--every", help="keep running at an interval such as '5 minutes'")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or get_spark_session(), args)
    except Exception as error:
        log.error("%s: %s", type(error).__name__, error, exc_info=args.debug)
        return 1
    return 0
