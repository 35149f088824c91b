"""Deduplicate substrings across a corpus using fixed-block anchors, keeping the first occurrence.

Each text is split into non-overlapping *blocks* of half the minimum match length, so the first
occurrence of any duplicate contains a whole block.

1. **Probe.** Index the blocks and probe the index with every rolling window of the same length. A
   block and the windows that match it are *anchors*. Text without anchors needs no further work.
2. **Extend.** Extend each anchor to the minimum match length at every possible alignment. Group
   the extensions by fingerprint and use the earliest in each group as the source, so the cost is
   linear rather than quadratic in the number of copies.
3. **Chain.** Merge consecutive extensions with consecutive sources into a maximal duplicate span.

Probes use short keys, since a false positive only wastes an extension. Extensions are compared by
64-bit fingerprint within a bounded-size bucket chosen by an independent hash.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from slidetally.llm import arrays
from slidetally.llm.frames import PassthroughColumns, named
from slidetally.llm.shards import (
    KEY_BITS,
    SHARD_BYTES,
    Shards,
    pack_by_destination,
    map_buckets,
    join_slots,
    hashes_to_slots,
    split_slots,
    unpack_rows,
)
from slidetally.llm.words import Words, window_hashes

_PROBES_SCHEMA = "to int, sender int, probe array<int>"
_HITS_SCHEMA = "to int, sender int, key array<int>"
# ``word`` is a word offset within the shard; adding ``shift`` gives the offset in document ``id``.
_POSITION_FIELDS = "word array<int>, id array<bigint>, shift array<int>"
_EXTENSIONS_SCHEMA = (
    f"to int, sender int, fingerprint array<bigint>, {_POSITION_FIELDS}"
)
_SOURCES_SCHEMA = f"to int, sender int, {_POSITION_FIELDS}"
_RESULT_SCHEMA = (
    "text string, n_words bigint, n_removed bigint, "
    "repeats array<struct<start int, length int, source_id bigint, source_start int>>"
)

# Flags in a probe's two low bits: whether the key is a block, and whether it repeats, in its shard.
_IS_BLOCK, _IS_REPEATED = 1, 2
_NO_ID = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame,
    min_words: int = 20,
    report: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every span of ``min_words`` words that also occurs earlier in ``docs``.

    An occurrence is earlier if it has a smaller integer id or starts earlier in the same text.
    Words are split on ASCII whitespace and compared exactly. Matching always uses the original
    input, not the text left after removal.

    Every row is returned with its text deduplicated; whitespace between retained words is
    unchanged. With ``report``, ``n_words`` and ``n_removed`` count the input and removed words, and
    ``repeats`` lists each maximal span with a single earliest source: its zero-based ``start`` and
    ``length`` in words, ``source_id`` and ``source_start``.

    Null, empty and short texts are unchanged, and long texts are searched in full. Null ids sort
    last. Ties on id are broken deterministically, so one of a set of duplicate rows keeps its
    text. Empty input gives empty output. Other columns pass through, unless an output column has
    the same name.
    """
    if min_words < 1:
        raise ValueError("A repeat must be at least one word long")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    report_cols = result_schema.names[1:] if report else []
    passthrough = PassthroughColumns(docs, text_col, *report_cols)
    rows = passthrough.beside(
        id=named(id_col).cast("long"), text=named(text_col).cast("string")
    )
    shards = Shards(rows, col("text"), xxhash64("id", "text"), shard_bytes)
    settings = (min_words, shards.buckets)

    hits = map_buckets(
        shards.apply(partial(_build_probes, *settings), _PROBES_SCHEMA),
        _match_probes,
        _HITS_SCHEMA,
    )
    extensions = shards.resume(
        hits, partial(_extend_anchors, *settings), _EXTENSIONS_SCHEMA
    )
    sources = map_buckets(extensions, _find_sources, _SOURCES_SCHEMA)
    schema = StructType([*rows.schema.toNullable().fields[:-2], *result_schema.fields])
    deduplicated = shards.resume(
        sources, partial(_deduplicate_shard, min_words), schema
    )
    restored = passthrough.restore(
        deduplicated.withColumnRenamed("text", text_col), text_col, *report_cols
    )
    return restored.select(*map(named, docs.drop(*report_cols).columns), *report_cols)


def _block_words(min_words: int) -> int:
    """Return the largest block size for which any span of ``min_words`` contains a whole block."""
    return (min_words + 1) // 2


def _sort_shard_rows(rows: pa.Table) -> tuple[pa.Table, np.ndarray, Words]:
    """Sort a shard earliest first, identically on every pass. Return its rows, ids and words."""
    rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
    return rows, rows["id"].fill_null(_NO_ID).to_numpy(), Words(rows["text"])


def _build_probes(min_words: int, buckets: int, shard: int, rows: pa.Table) -> pa.Table:
    """Return the distinct keys of a shard's rolling windows, flagging blocks and repeated keys."""
    words = Words(rows["text"])
    block_size = _block_words(min_words)
    starts = words.window_starts(block_size)
    slots = hashes_to_slots(window_hashes(words.hashes(), block_size)[starts], buckets)
    is_block = (starts - words.offsets[words.text_of[starts]]) % block_size == 0

    flagged_slots = np.sort(slots << 1 | is_block)
    group_offsets = arrays.run_offsets(flagged_slots >> 1)
    last_per_slot = flagged_slots[group_offsets[1:] - 1]
    flags = (last_per_slot & 1) * _IS_BLOCK + (
        np.diff(group_offsets) > 1
    ) * _IS_REPEATED
    bucket, key = split_slots(last_per_slot >> 1)
    return pack_by_destination(bucket, shard, probe=key << 2 | flags.astype(np.int32))


def _match_probes(bucket: int, probes: pa.Table) -> pa.Table:
    """Return, for each shard, the keys that match a block and occur more than once."""
    shard, probe = unpack_rows(probes, "probe")
    key = (probe >> 2) & (2**KEY_BITS - 1)
    block_keys = key[probe & _IS_BLOCK > 0]
    block_idx = arrays.lookup_indices(key, block_keys)
    matched_idx = np.flatnonzero(block_idx >= 0)
    occurrences = np.bincount(
        block_idx[matched_idx], 1 + (probe[matched_idx] & _IS_REPEATED > 0)
    )
    hit_idx = matched_idx[occurrences[block_idx[matched_idx]] > 1]
    return pack_by_destination(shard[hit_idx], bucket, key=key[hit_idx])


def _fingerprints(hashes: np.ndarray, min_words: int) -> np.ndarray:
    return window_hashes(hashes, min_words, seed=1).view(np.int64)


def _extend_anchors(
    min_words: int, buckets: int, shard: int, rows: pa.Table, hits: pa.Table
) -> pa.Table:
    """Extend a shard's anchors to spans of ``min_words`` words.

    Only the first two copies of a span are emitted, enough to detect a duplicate and its source.
    """
    _, ids, words = _sort_shard_rows(rows)
    hashes = words.hashes()
    block_size = _block_words(min_words)
    starts = words.window_starts(block_size)
    slots = hashes_to_slots(window_hashes(hashes, block_size)[starts], buckets)
    anchors = starts[
        arrays.lookup_indices(slots, join_slots(*unpack_rows(hits, "key"))) >= 0
    ]

    span_starts = words.window_starts(min_words)
    span_starts = span_starts[
        arrays.span_coverage_mask(anchors - (block_size - 1), block_size, len(words))[
            span_starts
        ]
    ]
    fingerprints = _fingerprints(hashes, min_words)
    by_fingerprint = span_starts[np.argsort(fingerprints[span_starts], kind="stable")]
    _, occurrence_rank = arrays.segment_indices(
        np.diff(arrays.run_offsets(fingerprints[by_fingerprint]))
    )
    span_starts = np.sort(by_fingerprint[occurrence_rank < 2])

    text_idx = words.text_of[span_starts]
    return pack_by_destination(
        window_hashes(hashes, min_words, seed=2)[span_starts] % np.uint64(buckets),
        shard,
        fingerprint=fingerprints[span_starts],
        word=span_starts.astype(np.int32),
        id=ids[text_idx],
        shift=-words.offsets[text_idx].astype(np.int32),
    )


def _find_sources(bucket: int, extensions: pa.Table) -> pa.Table:
    """Map each duplicate extension to the position of its earliest occurrence."""
    shard, fingerprints, span_starts, ids, shift = unpack_rows(
        extensions.sort_by("sender"), "fingerprint", "word", "id", "shift"
    )
    order = np.lexsort((ids, fingerprints))
    group_offsets = arrays.run_offsets(fingerprints[order])
    earliest = np.empty_like(order)
    earliest[order] = np.repeat(order[group_offsets[:-1]], np.diff(group_offsets))
    duplicates = np.flatnonzero(earliest != np.arange(len(order)))
    source = earliest[duplicates]
    source_shift = span_starts[source] + shift[source] - span_starts[duplicates]
    return pack_by_destination(
        shard[duplicates],
        bucket,
        word=span_starts[duplicates],
        id=ids[source],
        shift=source_shift,
    )


def _deduplicate_shard(
    min_words: int, shard: int, rows: pa.Table, sources: pa.Table
) -> pa.Table:
    """Build a shard's deduplicated output rows from the ``sources`` of its duplicate extensions."""
    rows, _, words = _sort_shard_rows(rows)
    span_starts, source_id, source_start = _add_local_duplicates(
        words, min_words, sources
    )
    removed = arrays.span_coverage_mask(span_starts, min_words, len(words))

    text_idx = words.text_of[span_starts]
    span_idx = np.arange(len(span_starts))
    chain_offsets = arrays.run_offsets(
        text_idx, source_id, span_starts - span_idx, source_start - span_idx
    )
    first_span = chain_offsets[:-1]
    repeats = pa.StructArray.from_arrays(
        [
            pa.array(
                span_starts[first_span] - words.offsets[text_idx[first_span]],
                pa.int32(),
            ),
            pa.array(np.diff(chain_offsets) + (min_words - 1), pa.int32()),
            pa.array(source_id[first_span], mask=source_id[first_span] == _NO_ID),
            pa.array(source_start[first_span], pa.int32()),
        ],
        ["start", "length", "source_id", "source_start"],
    )
    passthrough = rows.drop_columns(["id", "text", "shard"])
    return pa.table(
        {
            **dict(zip(passthrough.column_names, passthrough.columns)),
            "text": pc.if_else(
                rows["text"].is_valid(), _remove_words(words, removed), None
            ),
            "n_words": words.counts,
            "n_removed": arrays.segment_sums(removed, words.offsets),
            "repeats": arrays.list_array(
                repeats, np.searchsorted(span_starts[first_span], words.offsets)
            ),
        }
    )


def _add_local_duplicates(
    words: Words, min_words: int, sources: pa.Table
) -> list[np.ndarray]:
    """Return each duplicate span's start, source id and source start, including unsent copies."""
    _, resolved_starts, source_id, shift = unpack_rows(sources, "word", "id", "shift")
    fingerprints = _fingerprints(words.hashes(), min_words)
    span_starts = words.window_starts(min_words)
    source_idx = arrays.lookup_indices(
        fingerprints[span_starts], fingerprints[resolved_starts]
    )
    span_starts = span_starts[source_idx >= 0]
    source_idx = source_idx[source_idx >= 0]
    # An occurrence before the first resolved duplicate is the source itself, so it is not removed.
    is_duplicate = span_starts >= resolved_starts[source_idx]
    span_starts = span_starts[is_duplicate]
    source_idx = source_idx[is_duplicate]
    return [
        span_starts,
        source_id[source_idx],
        resolved_starts[source_idx] + shift[source_idx],
    ]


def _remove_words(words: Words, removed: np.ndarray) -> pa.StringArray:
    """Rebuild the texts, dropping each ``removed`` word and its trailing whitespace."""
    text_ends = words.borders[1:] - 1
    removed_idx = np.flatnonzero(removed)
    next_word_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
    deltas = np.zeros(len(words.data), np.int8)
    deltas[words.starts[removed_idx]] += 1
    deltas[np.minimum(next_word_starts, text_ends[words.text_of[removed_idx]])] -= 1
    keep_mask = np.cumsum(deltas, dtype=np.int8) == 0
    keep_mask[text_ends] = False
    offsets = arrays.offsets_of(arrays.segment_sums(keep_mask, words.borders))
    return arrays.bytes_array(words.data[keep_mask], offsets, pa.string())
