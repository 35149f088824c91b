"""Read a large text file in parallel when its separator can also occur inside records.

A CSV row may contain quoted line breaks, and a JSON record may contain braces in strings and nested
objects, so Spark normally reads such a file in a single task. This module uses the text reader to
split the file into blocks, and each block into *pieces* at every separator. Column expressions
compute how each piece changes the quote state and nesting depth, and each task concatenates pieces
until all quotes and nested values are closed.

Each task needs the parser state at the start of its block. One scan of the multi-block files
computes each block's state transition and record count; it is repeated only if a block starts
inside a nested value. Only these summaries are collected to the driver. If records span a block
boundary, another scan extracts their fragments, and only those are shuffled. The summaries are
enough to detect an unterminated record at the end of a file, so that record is never assembled.
"""

import sys
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from slidetally.sources.files import with_fixed_splits

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps a piece that starts outside quotes to (ends inside quotes, change in nesting depth).
StateTransitionFn = Callable[[Column], tuple[Column, Column]]

_Batches = Iterator[pa.RecordBatch]
_Block = tuple[str, int]
_TEXT_SCHEMA = "uri string, file_size long, start long, record_no long, text binary"
# Summary of a block parsed from ``depth``. Arrays are indexed by whether it starts inside quotes.
_BLOCK_SUMMARY_SCHEMA = (
    "uri string, start long, depth long, "
    "quoted array<boolean>, step array<long>, records array<long>"
)


@dataclass
class _Cursor:
    """Parser state at a file position, with the record count and the partial record (``rest``)."""

    separator: bytes
    depth: int
    quoted: bool = False
    records: int = 0
    rest: bytes | None = None
    in_last_block: bool = True
    records_in_file: int = 0

    @property
    def open_record(self) -> int:
        """The number of the record being parsed, or 0 if the cursor is between records."""
        return self.records + 1 if self.quoted or self.depth > 0 else 0

    def skip(self, pieces: pa.RecordBatch) -> np.ndarray:
        """Advance the parser state past ``pieces`` and return the record end offsets."""
        plain, quoted, plain_step, quoted_step = (
            pieces[name].to_numpy(zero_copy_only=False)
            for name in ("plain", "quoted", "plain_step", "quoted_step")
        )
        # A piece preserves, toggles or resets the quote state, so count toggles since the last reset.
        toggles = np.logical_xor.accumulate(np.append(False, plain & ~quoted))
        resets = np.append(True, plain == quoted)
        last_reset = np.maximum.accumulate(resets * np.arange(len(resets)))
        in_quotes = (
            np.append(self.quoted, plain)[last_reset] ^ toggles[last_reset] ^ toggles
        )
        depths = self.depth + np.cumsum(
            np.where(in_quotes[:-1], quoted_step, plain_step)
        )
        self.quoted, self.depth = bool(in_quotes[-1]), int(depths[-1])
        return np.flatnonzero(~in_quotes[1:] & (depths <= 0)) + 1

    def read(self, pieces: pa.RecordBatch) -> pa.Array:
        """Consume ``pieces`` and return the records they complete."""
        buffered = pa.array([] if self.rest is None else [self.rest], pa.binary())
        texts = pa.concat_arrays([buffered, pieces["piece"]])
        offsets = np.concatenate([[0], self.skip(pieces) + len(buffered), [len(texts)]])
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, texts), self.separator
        )
        self.rest = joined[-1].as_py() if offsets[-2] < len(texts) else None
        self.records += len(joined) - 1
        return joined[:-1]


def split_records(
    spark: SparkSession,
    paths: Sequence[str],
    separator: str,
    effect: StateTransitionFn,
    depth: int = 0,
) -> DataFrame:
    """Split files into records at unquoted separators nested at most ``depth`` levels deep.

    Each row has the record's ``text``, its file's ``uri`` and ``file_size``, and a 1-based
    ``record_no`` within the file. An unterminated record at the end of a file is returned with a
    null text. An empty file produces no rows.
    """
    raw_df = spark.read.text(
        list(paths), lineSep=separator, recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS start",
        "_metadata.file_size",
        "_metadata.file_block_length < _metadata.file_size AS is_split",
        "CAST(value AS binary) AS piece",
    )
    pieces_df = with_fixed_splits(raw_df)
    piece = col("piece").cast("string")
    for state, prefix in (("plain", ""), ("quoted", '"')):
        ends_quoted, depth_delta = effect(concat(lit(prefix), piece))
        ends_quoted = when(piece.contains('"'), ends_quoted).otherwise(bool(prefix))
        pieces_df = pieces_df.withColumns(
            {state: ends_quoted, f"{state}_step": depth_delta}
        )
    first = _Cursor(separator.encode(), -depth)
    multi_block_df = pieces_df.filter("is_split")
    starts = _compute_start_cursors(
        multi_block_df.drop("piece", "file_size", "is_split"), first
    )

    def extract_text(df: DataFrame, extract_fn: Callable) -> DataFrame:
        extracted_df = df.mapInArrow(partial(extract_fn, first, starts), _TEXT_SCHEMA)
        return extracted_df.withColumn("text", col("text").cast("string"))

    records_df = extract_text(pieces_df, _extract_complete_records).drop("start")
    if not any(
        0 < cursor.open_record <= cursor.records_in_file for cursor in starts.values()
    ):
        return records_df
    sorted_fragments = sort_array(collect_list(struct("start", "text")))["text"]
    by_record = extract_text(multi_block_df, _extract_boundary_fragments).groupBy(
        "uri", "file_size", "record_no"
    )
    return records_df.unionByName(
        by_record.agg(array_join(sorted_fragments, separator).alias("text"))
    )


def _blocks(batches: _Batches) -> Iterator[tuple[_Block, _Batches]]:
    """Group a task's Arrow batches by file block."""

    def split_at_block_boundaries() -> _Batches:
        for batch in batches:
            changes = [
                pc.not_equal(batch[name][1:], batch[name][:-1])
                for name in ("uri", "start")
            ]
            offsets = [0, *(np.flatnonzero(pc.or_(*changes)) + 1), len(batch)]
            yield from (batch[start:end] for start, end in zip(offsets, offsets[1:]))

    return groupby(
        split_at_block_boundaries(),
        lambda batch: (batch["uri"][0].as_py(), batch["start"][0].as_py()),
    )


def _compute_start_cursors(
    pieces_df: DataFrame, first: _Cursor
) -> dict[_Block, _Cursor]:
    """Compute the starting cursor for each block in ``pieces_df``."""

    def summarise_blocks(
        start_depths: dict[_Block, int], batches: _Batches
    ) -> _Batches:
        for (uri, start), block_batches in _blocks(batches):
            depth = start_depths.get((uri, start), 0 if start else first.depth)
            cursors = [
                replace(first, depth=depth, quoted=quoted) for quoted in (False, True)
            ]
            for batch in block_batches:
                for cursor in cursors:
                    cursor.records += len(cursor.skip(batch))
            summary = {
                "quoted": [c.quoted for c in cursors],
                "step": [c.depth - depth for c in cursors],
                "records": [c.records for c in cursors],
            }
            yield pa.RecordBatch.from_pylist(
                [dict(uri=uri, start=start, depth=depth, **summary)]
            )

    def collect_summaries(start_depths: dict[_Block, int]) -> list:
        return sorted(
            pieces_df.mapInArrow(
                partial(summarise_blocks, start_depths), _BLOCK_SUMMARY_SCHEMA
            ).collect()
        )

    blocks = collect_summaries({})
    starts = {block[:2]: replace(first) for block in blocks}

    def iter_boundaries(summaries: list) -> Iterator[tuple]:
        pairs = (
            (block, next_block)
            for block, next_block in pairwise(summaries)
            if block.uri == next_block.uri
        )
        return (
            (block, starts[block[:2]], starts[next_block[:2]])
            for block, next_block in pairs
        )

    for block, start_cursor, next_cursor in iter_boundaries(blocks):
        start_cursor.in_last_block = False
        next_cursor.quoted = block.quoted[start_cursor.quoted]
        next_cursor.depth = start_cursor.depth + block.step[start_cursor.quoted]
    if any(block.depth != starts[block[:2]].depth for block in blocks):
        blocks = collect_summaries(
            {block: cursor.depth for block, cursor in starts.items()}
        )
    record_counts = Counter()
    for block in blocks:
        cursor = starts[block[:2]]
        cursor.records = record_counts[block.uri]
        record_counts[block.uri] += block.records[cursor.quoted]
    for (uri, _), cursor in starts.items():
        cursor.records_in_file = record_counts[uri]
    return starts


def _build_numbered_batch(
    texts: pa.Array, last_record_no: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    block_columns = {
        name: pa.repeat(batch[name][0], len(texts))
        for name in ("uri", "file_size", "start")
    }
    record_numbers = np.arange(last_record_no - len(texts), last_record_no) + 1
    return pa.record_batch(
        {**block_columns, "record_no": record_numbers, "text": texts}
    )


def _extract_complete_records(
    first: _Cursor, starts: dict[_Block, _Cursor], batches: _Batches
) -> _Batches:
    """Yield records contained in a single block, plus a null text for an unterminated record."""
    for block, block_batches in _blocks(batches):
        cursor = replace(starts.get(block, first))
        continued_record_no = cursor.open_record
        for batch in block_batches:
            completed = _build_numbered_batch(cursor.read(batch), cursor.records, batch)
            yield completed.filter(
                pc.not_equal(completed["record_no"], continued_record_no)
            )
        if cursor.in_last_block and cursor.open_record:
            yield _build_numbered_batch(
                pa.nulls(1, pa.binary()), cursor.open_record, batch
            )


def _extract_boundary_fragments(
    first: _Cursor, starts: dict[_Block, _Cursor], batches: _Batches
) -> _Batches:
    """Yield the fragments of records that span a block boundary, excluding unterminated records."""
    for block, block_batches in _blocks(batches):
        cursor = replace(starts.get(block, first))
        continued_record_no = cursor.open_record
        for batch in block_batches:
            completed = _build_numbered_batch(cursor.read(batch), cursor.records, batch)
            yield completed.filter(
                pc.equal(completed["record_no"], continued_record_no)
            )
        if 0 < cursor.open_record <= cursor.records_in_file:
            yield _build_numbered_batch(
                pa.array([cursor.rest], pa.binary()), cursor.open_record, batch
            )
