"""Storage for the launch history: each launch's samplesheet, parameters and log entry."""

import json
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, unix_micros
from pyspark.sql.types import StructType

from slidetally.sources.files import (
    StoragePath,
    list_files,
    literal_path,
    create_local_df,
    uri_to_path,
    publish_text,
)
from slidetally.sources.sheets import SHEET_SCHEMA, read_sheet_columns

LAUNCH_FOLDER = "launches"
DATASET_PREFIX = "samplesheet_"

_ENTRY_GLOB = "launch_*.json"
_ENTRY_SCHEMA = (
    "run_id string, submitted_at timestamp, sheet_path string, output_bucket string, "
    "revision string, compute_env string, input string"
)


class LaunchLog:
    """A log with one small JSON entry per run ID, written last as the launch's commit marker."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = StoragePath(spark, folder).absolute()
        self._parsed: dict[frozenset, DataFrame] = {}

    def sheet_file(self, run_id: str) -> str:
        return f"{self.folder}/{DATASET_PREFIX}{run_id}.csv"

    def params_file(self, run_id: str) -> str:
        return f"{self.folder}/params_{run_id}.yaml"

    def _entry_file(self, run_id: str) -> str:
        return f"{self.folder}/launch_{run_id}.json"

    def exists(self) -> bool:
        """Return whether any launch has been logged."""
        return StoragePath(
            self.spark, f"{literal_path(self.folder)}/{_ENTRY_GLOB}"
        ).has_match()

    def has(self, run_id: str) -> bool:
        return StoragePath(self.spark, self._entry_file(run_id)).exists()

    def add(self, run_id: str, submitted_at: datetime, **details: str) -> None:
        """Log the launch of the stored sheet for ``run_id``, overwriting any previous entry."""
        entry = {"run_id": run_id, "submitted_at": submitted_at.isoformat(), **details}
        entry_json = json.dumps({**entry, "input": self.sheet_file(run_id)})
        publish_text(self.spark, self._entry_file(run_id), f"{entry_json}\n")

    def entries(self) -> DataFrame:
        """Return one row per launch. ``submission_id`` is its timestamp in epoch microseconds."""
        entries_df = create_local_df(self.spark, [], _ENTRY_SCHEMA)
        if self.exists():
            reader = self.spark.read.options(
                mode="FAILFAST", pathGlobFilter=_ENTRY_GLOB
            )
            entries_df = reader.json(literal_path(self.folder), _ENTRY_SCHEMA)
        return entries_df.select(
            unix_micros("submitted_at").alias("submission_id"), "*"
        )

    def rows(self, *columns: str) -> DataFrame:
        """Return ``columns`` of every sheet row joined to its log entry, for sheets of any size.

        Parsed sheets are cached per instance, so later calls parse only new or replaced data.
        """
        column_names = ["uri", *columns]
        empty_df = create_local_df(
            self.spark, [], ", ".join(f"{name} string" for name in column_names)
        )
        sheet_dfs = [df.select(column_names) for df in self._parsed_sheets(columns)]
        return self._with_entries(
            reduce(lambda acc, df: acc.union(df), sheet_dfs, empty_df)
        )

    def submissions(self) -> DataFrame:
        """Return launches as ``sheet_submissions`` rows, with the full sheet in ``content``."""
        text_df = self.spark.read.text(self._sheet_patterns(), wholetext=True)
        content_df = text_df.selectExpr(
            "_metadata.file_path AS uri", "value AS content"
        )
        return self._with_entries(content_df).drop("input")

    def _sheets(self) -> StoragePath:
        return StoragePath(
            self.spark, f"{literal_path(self.folder)}/{DATASET_PREFIX}*.csv"
        )

    def _sheet_patterns(self) -> list[str]:
        return [literal_path(path) for path in self._sheets().matches()]

    def _parsed_sheets(self, columns: Sequence[str]) -> list[DataFrame]:
        """Return DataFrames covering each stored sheet exactly once, with at least ``columns``."""
        current_versions = self._sheets().versions()
        self._parsed = {
            versions: df
            for versions, df in self._parsed.items()
            if versions <= current_versions and set(columns) <= set(df.columns)
        }
        if uncached := frozenset(current_versions.difference(*self._parsed)):
            extra_columns = set(StructType.fromDDL(SHEET_SCHEMA).names) - set(
                map(str.lower, columns)
            )
            paths = sorted(path for path, _, _ in uncached)
            self._parsed[uncached] = read_sheet_columns(
                self.spark, paths, [*columns, *sorted(extra_columns)]
            )
        return list(self._parsed.values())

    def _with_entries(self, df: DataFrame) -> DataFrame:
        """Replace each row's sheet ``uri`` with its log entry, broadcast to avoid a shuffle."""
        sheets_df = list_files(self.spark, self._sheet_patterns())
        entries_df = self.entries()
        launches_df = sheets_df.withColumn("input", uri_to_path(col("uri"))).join(
            entries_df, "input"
        )
        column_names = [
            "input",
            *df.drop("uri").columns,
            *entries_df.drop("input").columns,
        ]
        return df.join(broadcast(launches_df), "uri").select(column_names)
