"""File utilities for any storage the session can access: HDFS, object stores or local disk."""

import posixpath
import re
from collections.abc import Callable, Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Extract the task number and the per-task file counter from a part file name.
_PART_COUNTER_PATTERNS = (r"^part-(\d+)-", r"[-.]c(\d+)\.[a-z0-9.]+$")


class StoragePath:
    """Hadoop path wrapper for file system operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = str(uri)
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop.Path(self.uri)
        self._fs = self._path.getFileSystem(self._settings)

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def matches(self) -> list[str]:
        """Return the sorted paths that match this glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        )

    def versions(self) -> set[tuple[str, int, int]]:
        """Return the path, size and modification time of each file matching this glob pattern."""
        return {
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in self._fs.globStatus(self._path) or ()
        }

    def has_match(self) -> bool:
        return bool(self._fs.globStatus(self._path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def head(self, num_bytes: int) -> str:
        """Return the first ``num_bytes`` bytes, decoded as text."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes)).decode(errors="replace")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text``, creating parent directories as needed. The file must not exist yet."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_copies(self, sources: Sequence[str]) -> None:
        """Create this file by concatenating ``sources``, streamed through a fixed-size buffer."""
        output = self._fs.create(self._path, False)
        try:
            for source in (StoragePath(self._spark, uri) for uri in sources):
                stream = source._fs.open(source._path)
                try:
                    stream.transferTo(output)
                finally:
                    stream.close()
        finally:
            output.close()

    def publish_as(self, uri: str) -> None:
        """Rename this completed file to ``uri`` so readers never see a partial write."""
        target = StoragePath(self._spark, uri)
        if target.is_folder():
            raise IsADirectoryError(
                f"Cannot write the file {uri}: a folder has that name"
            )
        if self._fs.getUri().getScheme() != "file":
            rename_enum = getattr(self._hadoop, "Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._settings
            )
            context.rename(self._path, target._path, options)
        # Use the raw file system to skip the checksum file, which a manual edit would invalidate.
        elif not self._fs.getRawFileSystem().rename(self._path, target._path):
            raise OSError(f"Cannot write the file {uri}")


class OwnFolder(StoragePath):
    """A directory created by this run. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(f"{uri} exists already")
        if not self._fs.mkdirs(self._path):
            raise OSError(f"Cannot create the folder {uri}")

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def join_files(self, files: Sequence[str]) -> StoragePath:
        """Concatenate ``files``, which must share a parent under this directory and may be deleted.

        HDFS concatenates their blocks without moving data. Other file systems copy the bytes.
        """
        first, *rest = (StoragePath(self._spark, uri) for uri in files)
        if not rest:
            return first
        if self._fs.getUri().getScheme() != "hdfs":
            target = StoragePath(self._spark, f"{self.uri}/joined")
            target.write_copies(files)
            return target
        paths = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Path, len(rest)
        )
        paths[:] = [source._path for source in rest]
        self._fs.concat(first._path, paths)
        return first


def _sibling_staging_folder(spark: SparkSession, path: str) -> OwnFolder:
    return OwnFolder(
        spark, posixpath.join(posixpath.dirname(path), f"_staging-{uuid4().hex}")
    )


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a short string to ``path``, overwriting any existing file."""
    with _sibling_staging_folder(spark, path) as staging:
        staged_file = StoragePath(spark, f"{staging.uri}/text")
        staged_file.write_text(text)
        staged_file.publish_as(path)


def publish_copy(spark: SparkSession, path: str, source: str) -> None:
    """Atomically copy ``source`` to ``path``, overwriting any existing file."""
    with _sibling_staging_folder(spark, path) as staging:
        staged_file = StoragePath(spark, f"{staging.uri}/copy")
        staged_file.write_copies([source])
        staged_file.publish_as(path)


def publish_concatenated(
    spark: SparkSession,
    path: str,
    write_parts: Callable[[str], None],
    head: str = "",
    tail: str = "",
    separator: str = "",
) -> None:
    """Concatenate ``head``, the part files from ``write_parts`` and ``tail`` into ``path``.

    ``write_parts`` receives an output directory. Spark computes, sorts and formats the parts in
    parallel. They are then concatenated in order, with ``separator`` between non-empty parts.
    """
    with _sibling_staging_folder(spark, path) as staging:
        parts_dir = f"{staging.uri}/parts"
        write_parts(parts_dir)

        def stage_text(text: str) -> str:
            staged_file = StoragePath(spark, f"{parts_dir}/text-{uuid4().hex}")
            staged_file.write_text(text)
            return staged_file.uri

        parts = [
            part
            for part in list_part_files(spark, parts_dir)
            if StoragePath(spark, part).size()
        ]
        files = [stage_text(head)] if head else []
        for index, part in enumerate(parts):
            files += [stage_text(separator), part] if separator and index else [part]
        files += [stage_text(tail)] if tail else []
        staging.join_files(files or [stage_text("")]).publish_as(path)


def write_file_per_row(out_dir: str, name_col: Column, text_col: Column) -> Column:
    """Return a column that writes each row's text verbatim to a file and evaluates to its path.

    The writes run on the executors. ``out_dir`` must be an absolute URI that PyArrow can access.
    A given file name must always map to the same text so that task retries are idempotent.
    """
    scheme, authority, root = re.fullmatch(
        r"(\w+):(//[^/]*)?(.*)", out_dir, re.DOTALL
    ).groups("//")
    fs_uri = f"{'s3' if scheme == 's3a' else scheme}:{authority}/"

    def write_batch(names: pa.Array, texts: pa.Array) -> pa.Array:
        filesystem, bucket = FileSystem.from_uri(fs_uri)
        target_dir = bucket.rstrip("/") + root
        filesystem.create_dir(target_dir)
        for file_name, content in zip(names.to_pylist(), texts):
            temp_path = f"{target_dir}/_{uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, f"{target_dir}/{file_name}")
        return names

    # Mark the UDF as nondeterministic so the optimizer does not reorder or duplicate the call.
    write_udf = arrow_udf(write_batch, "string").asNondeterministic()
    return concat(lit(f"{out_dir}/"), write_udf(name_col, text_col))


def list_part_files(spark: SparkSession, parts_dir: str) -> list[str]:
    """List the part files from a single write to ``parts_dir``, in row order."""

    def parse_counters(uri: str) -> list[int]:
        name = posixpath.basename(uri)
        return [
            int(number)
            for pattern in _PART_COUNTER_PATTERNS
            for number in re.findall(pattern, name)
        ]

    return sorted(
        StoragePath(spark, f"{literal_path(parts_dir)}/part-*").matches(),
        key=parse_counters,
    )


def to_path_list(paths: str | Sequence[str]) -> list[str]:
    """Normalize a path or a sequence of paths to a list of strings."""
    is_sequence = isinstance(paths, Sequence) and not isinstance(paths, str)
    return [str(path) for path in paths] if is_sequence else [str(paths)]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small local relation that is visible to the optimizer and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def resolve_paths(
    spark: SparkSession, paths: str | Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``paths`` into existing paths, as patterns for Spark's readers, and missing paths.

    A path is treated as a glob pattern only if the literal path does not exist.
    """
    found, missing = [], []
    for path in to_path_list(paths):
        location = StoragePath(spark, path)
        if location.exists():
            found.append(literal_path(path))
        else:
            (found if location.has_match() else missing).append(path)
    return found, missing


def list_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Recursively list the ``uri`` of each non-hidden file in ``patterns``, as readers report it.

    Spark parallelizes the listing when there are many directories. Unlike a scan, the listing
    includes empty files.
    """
    files = spark.read.text(list(patterns), recursiveFileLookup=True)._jdf.inputFiles()
    file_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(files)
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    java_dataset = spark._jsparkSession.createDataset(file_seq, encoder)
    uri = regexp_replace("value", "^([^/]*):///", "$1:/").alias("uri")
    return DataFrame(java_dataset.toDF(), spark).select(uri)


def uri_to_path(uri: Column) -> Column:
    """Decode a percent-encoded ``uri`` from Spark's readers into a path."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def read_documents(
    spark: SparkSession, paths: str | Sequence[str], column: str
) -> DataFrame:
    """Read one row per file, with its ``uri`` and its full text in ``column``.

    Spark's readers skip empty files and fail on missing ones. This returns an empty string for an
    empty file and null for a missing one, so validation can report them like any invalid document.
    """
    found, missing = resolve_paths(spark, paths)
    missing_df = create_local_df(
        spark, [(path, None) for path in missing], f"uri string, {column} string"
    )
    if not found:
        return missing_df
    uri = col("_metadata.file_path").alias("uri")
    text_df = spark.read.text(found, wholetext=True, recursiveFileLookup=True).select(
        uri, "value"
    )
    non_empty_df = spark.read.load(
        found, "binaryFile", recursiveFileLookup=True
    ).select(uri)
    empty_df = (
        list_files(spark, found)
        .join(non_empty_df, "uri", "left_anti")
        .withColumn(column, lit(""))
    )
    return missing_df.union(empty_df).union(text_df)


def with_fixed_splits(scan_df: DataFrame) -> DataFrame:
    """Pin the input splits of a file scan so they are the same on every execution.

    Otherwise Spark recomputes the split size each time from the cores currently available.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def part_file_sort_key() -> Column:
    """Return a sort key that orders rows by their source part file.

    Sorting by file name breaks once a counter exceeds its zero-padded width.
    """
    counters = [
        regexp_extract("_metadata.file_name", pattern, 1)
        for pattern in _PART_COUNTER_PATTERNS
    ]
    task_no, file_no = (nullif(counter, lit("")).cast("long") for counter in counters)
    return struct(task_no.alias("task"), file_no.alias("file"))


def literal_path(uri: str) -> str:
    """Escape glob metacharacters so Spark's readers treat ``uri`` as a literal path."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in str(uri))
