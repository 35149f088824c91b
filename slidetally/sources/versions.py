"""Versioned output directories with atomic commits.

Overwriting a directory deletes the old output before the new output exists. Instead, each version
is written to its own subdirectory and becomes visible once its commit marker is written::

    batches/000000000001-full-9f2c41d0/data/...
    batches/000000000001-full-9f2c41d0/_PUBLISHED

An interrupted job writes no marker, so readers continue to see the previous version. No renames
are needed, which makes this safe on object stores. Each directory supports one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from slidetally.sources.files import StoragePath, OwnFolder, literal_path

_MARKER = "_PUBLISHED"


class Version(NamedTuple):
    """A published version. A full snapshot supersedes earlier versions; a delta adds to them."""

    number: int
    full: bool
    path: str


class VersionedFolder:
    """A directory of published versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._written: dict[Version, OwnFolder] = {}

    def live(self) -> list[Version]:
        """Return the latest full snapshot and any subsequent deltas, oldest first."""
        versions = []
        for marker in StoragePath(
            self.spark, f"{literal_path(self.path)}/*-*-*/{_MARKER}"
        ).matches():
            name = marker.split("/")[-2]
            number, kind, _ = name.split("-")
            version = Version(int(number), kind == "full", f"{self.path}/{name}/data")
            versions = [version] if version.full else [*versions, version]
        return versions

    def current(self) -> str | None:
        """Return the path of the latest version, or None if nothing has been published."""
        versions = self.live()
        return versions[-1].path if versions else None

    def next_number(self) -> int:
        return max((version.number + 1 for version in self.live()), default=0)

    @contextmanager
    def publish(self, number: int | None = None, full: bool = True) -> Iterator[str]:
        """Yield a new output path and publish it if the ``with`` block exits without an error."""
        number = self.next_number() if number is None else number
        name = f"{number:012d}-{'full' if full else 'delta'}-{uuid4().hex[:8]}"
        folder = OwnFolder(self.spark, f"{self.path}/{name}")
        version = Version(number, full, f"{folder.uri}/data")
        try:
            yield version.path
        except Exception:
            folder.remove()
            raise
        if full and self._written:
            self._remove_superseded()
        StoragePath(self.spark, f"{folder.uri}/{_MARKER}").write_text("")
        self._written[version] = folder

    def _remove_superseded(self) -> None:
        """Delete superseded versions written by this instance.

        Live versions are retained because a reader may be using them. Versions written by other
        runs are also retained.
        """
        for version in self._written.keys() - self.live():
            self._written.pop(version).remove()
