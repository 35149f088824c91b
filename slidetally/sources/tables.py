"""Read the input tables from a metastore or from files."""

import json
from collections.abc import Mapping
from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slidetally.operators.catalog import Catalog
from slidetally.sources.files import StoragePath, literal_path
from slidetally.sources.launch_log import LAUNCH_FOLDER, LaunchLog

# Minimum columns required to build the shortlist.
ENTITY_COLUMNS = "entity_id string, component string"
IMAGING_COLUMNS = (
    "entity_id string, filename string, cloud_storage_path string, "
    "imaging_assay_type string, center string"
)
RECORD_COLUMNS = "record_pos bigint, record string"

# Full table schemas, used by the reports, audits and streaming jobs.
SCHEMAS = {
    "entities": f"{ENTITY_COLUMNS}, data_release string, released_at timestamp",
    "imaging_level2": f"{IMAGING_COLUMNS}, file_size bigint, updated_at timestamp",
    "asset_records": f"{RECORD_COLUMNS}, run_id string, rendered_at timestamp",
    "manifest_files": "file_id bigint, uri string, published_at timestamp, body string",
    "sheet_submissions": (
        "submission_id bigint, run_id string, submitted_at timestamp, sheet_path string, "
        "output_bucket string, revision string, compute_env string, content string"
    ),
}

NAMED_TABLE_FORMAT = "table"

_FORMAT_OPTIONS = {
    "csv": {"header": "true", "multiLine": "true", "escape": '"', "mode": "FAILFAST"},
    "json": {"primitivesAsString": "true", "mode": "FAILFAST"},
}
_RULES_MAX_BYTES = 2**20


def read_table(
    spark: SparkSession,
    source: str,
    schema: str,
    format: str = "parquet",
    renames: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the columns in ``schema`` from any Spark data source or a named ``table``.

    Columns are matched case-insensitively after applying ``renames``, and extra columns are
    ignored. A missing column raises an error, whereas passing the schema to Spark's reader would
    fill it with nulls.
    """
    reader = spark.read.options(
        **{**_FORMAT_OPTIONS.get(format, {}), **(options or {})}
    )
    df = (
        reader.table(source)
        if format == NAMED_TABLE_FORMAT
        else reader.load(str(source), format)
    )
    df = df.withColumnsRenamed(dict(renames or {}))
    source_columns = {name.lower() for name in df.columns}
    target_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    if missing := [name for name in target_types if name.lower() not in source_columns]:
        raise ValueError(f"{source} lacks the columns {', '.join(missing)}")
    # A redundant cast leaves an alias in the plan, which can prevent Spark from reusing a shuffle.
    matching = set(df.dtypes) & set(target_types.items())
    casts = {
        name: f"CAST({name} AS {dtype}) AS {name}"
        for name, dtype in target_types.items() - matching
    }
    return df.selectExpr(*[casts.get(name, name) for name in target_types])


def read_catalog(
    spark: SparkSession,
    entities: str,
    imaging: str,
    format: str = "parquet",
    renames: Mapping[str, str] | None = None,
    options: Mapping[str, str] | None = None,
) -> Catalog:
    """Read both catalog tables with the columns required for the shortlist and default rules."""
    return Catalog(
        read_table(spark, entities, ENTITY_COLUMNS, format, renames, options),
        read_table(spark, imaging, IMAGING_COLUMNS, format, renames, options),
    )


class Tables:
    """A directory containing each table in ``SCHEMAS`` as a ``<name>.parquet`` file or directory.

    An optional ``rules.json``, keyed by ``Catalog`` field name, overrides the default rules.
    Streaming reads pick up new files as they arrive, at most ``files_per_batch`` per micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str, files_per_batch: int = 4096):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.launch_dir = f"{self.folder}/{LAUNCH_FOLDER}"
        self.files_per_batch = files_per_batch

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, literal_path(self._path(name)), SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        if not StoragePath(self.spark, self._path(name)).exists():
            raise FileNotFoundError(f"There is no table at {self._path(name)}")
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The streaming file source accepts a directory or a glob, but not a single file path.
        return reader.parquet(f"{literal_path(self.folder)}/{{{name}.parquet}}")

    def streamed_catalog(self) -> Catalog:
        """Return the catalog with streaming releases and static metadata."""
        return replace(self.catalog, entities=self.stream("entities"))

    @cached_property
    def imaging(self) -> DataFrame:
        return self.read("imaging_level2")

    @cached_property
    def catalog(self) -> Catalog:
        rules_file = StoragePath(self.spark, f"{self.folder}/rules.json")
        rules = (
            json.loads(rules_file.head(_RULES_MAX_BYTES)) if rules_file.exists() else {}
        )
        return Catalog(self.read("entities"), self.imaging, **rules)

    @cached_property
    def records(self) -> DataFrame:
        return self.read("asset_records")

    @cached_property
    def documents(self) -> DataFrame:
        return self.read("manifest_files")

    @cached_property
    def submissions(self) -> DataFrame:
        """The union of submitted sheets and any launches logged in the ``launches`` directory."""
        submitted_df = self.read("sheet_submissions")
        log = LaunchLog(self.spark, self.launch_dir)
        return (
            submitted_df.unionByName(log.submissions())
            if log.exists()
            else submitted_df
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
