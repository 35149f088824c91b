"""Find near-duplicate documents with a grouped prefix join on their word shingle sets.

The algorithm follows Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012). With
shingles sorted by ascending frequency, two similar sets must share one in their short *prefixes*.
Sets with the same size and prefix form a *group*. Group pairs are pruned by size, position and
bitmap filters (Sandes, Teodoro and Melo, "Bitmap Filter", 2020). Only the remaining pairs are
expanded to their *members* and verified against the full sets.

Shingles unique to one document cannot match. They count toward the prefix length but are never
stored, so most documents need only one pass. Identical sets are deduplicated into one member.
Shingles are compared by 64-bit hashes, and full sets by 128-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from hashlib import blake2b
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    bit_xor,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from slidetally.llm import arrays
from slidetally.llm.frames import named
from slidetally.llm.shards import (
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
from slidetally.operators.graph import components_of_pairs
from slidetally.operators.skew import split_join, get_shuffle_partition_count
from slidetally.sources.scratch import Workspace, materialize

_COUNTS_SCHEMA = "to int, sender int, key array<int>, documents array<int>"
_SETS_SCHEMA = (
    "id bigint, size bigint, n_shared bigint, "
    "set_key binary, prefix array<bigint>, bitmap array<bigint>, shared binary"
)
_LINKS_SCHEMA = "a bigint, b bigint, similarity double"

# Long posting lists are joined in tiles of about this many groups, with one task per tile.
_TILE_GROUPS = 256
_REACH_GROWTH = 32
# Each shared shingle flips one bit, so Hamming distance is a lower bound on differing shingles.
_BITMAP_WORDS = 8


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each id with ``n_shingles`` and ``component_id``, the minimum id in its component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``. A set contains the distinct ``shingle_words``-word n-grams of the untruncated
    text, with ASCII letters lowercased; a shorter text forms a single shingle.

    The result is exact, but avoids comparing all pairs in large near-duplicate clusters. Each
    member is first compared with the most central set of each of its posting lists. After that,
    only candidates still in different components are verified, over growing ranges of their lists.

    Null or blank texts have no shingles and are never linked. Rows with the same id are treated as
    one document with the union of their sets, and rows with a null id are dropped. Empty input
    produces an empty result. Other columns are ignored.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        join = _PrefixJoin(
            workspace, docs, threshold, shingle_words, id_col, text_col, shard_bytes
        )
        members = _assign_components(
            join.members, join.verify(join.pivot_pairs())["a", "b"], workspace
        )
        for tile_limit in (_REACH_GROWTH**step for step in count()):
            pairs, is_exhaustive = join.pairs_across(members, tile_limit)
            new_links = workspace.store(join.verify(pairs)["a", "b"])
            if not new_links.isEmpty():
                links = members["member", "component"].union(new_links)
                members = _assign_components(join.members, links, workspace)
            if is_exhaustive:
                break
        documents = materialize(join.documents(members, "component"), "components")
        return documents.toDF(id_col, "n_shingles", "component_id")


def remove_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row with the minimum id from each of the ``jaccard_components``, with all columns.

    Null and blank texts are never linked, so they are all kept. Rows with a null id are dropped.
    """
    components = jaccard_components(docs, threshold, shingle_words, id_col, text_col)
    min_ids = components.filter(named(id_col) == col("component_id")).select(
        named(id_col)
    )
    deduplicated = docs.join(min_ids, id_col, "left_semi").dropDuplicates([id_col])
    return deduplicated.select(*map(named, docs.columns))


def jaccard_links(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and a mapping from documents to sets.

    The first DataFrame has ``a`` < ``b`` and their ``similarity``. The second has each id with its
    ``n_shingles`` and ``representative_id``, the minimum id with an identical set. Shingling and
    edge cases match ``jaccard_components``. Prefer that function for large near-duplicate
    clusters, as the number of links grows quadratically with cluster size.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace:
        join = _PrefixJoin(
            workspace, docs, threshold, shingle_words, id_col, text_col, shard_bytes
        )
        singletons = join.members.withColumn("component", col("member"))
        links = join.verify(join.pairs_across(singletons)[0])
        links = links.select(least("a", "b"), greatest("a", "b"), "similarity")
        documents = materialize(join.documents(join.members, "member"), "members")
        return (
            materialize(links.toDF("a", "b", "similarity"), "links"),
            documents.toDF(id_col, "n_shingles", "representative_id"),
        )


def _assign_components(
    members: DataFrame, links: DataFrame, workspace: Workspace
) -> DataFrame:
    """Label each member with its connected ``component`` in the graph of ``links``."""
    components = components_of_pairs(links, workspace).toDF("member", "component")
    joined = split_join(members, components, "member", "left")
    return workspace.store(
        joined.withColumn("component", coalesce("component", "member"))
    )


def _meets_threshold(threshold: Fraction, overlap, size, other_size):
    """Return whether the Jaccard similarity meets ``threshold``. Accepts columns or arrays."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return overlap * (denominator + numerator) >= (size + other_size) * numerator


def _other(rows: DataFrame, *keep: str) -> DataFrame:
    """Prefix all columns except ``keep`` with ``other_``, for the second side of a pair."""
    return rows.toDF(
        *[name if name in keep else f"other_{name}" for name in rows.columns]
    )


class _PrefixJoin:
    """Materializes a corpus's sets, members and posting lists, and runs the join steps on them."""

    def __init__(
        self,
        workspace: Workspace,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
        id_col: str,
        text_col: str,
        shard_bytes: int,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle have a word"
            )
        self._work = workspace
        self._threshold = Fraction(threshold).limit_denominator(10**6)

        df = docs.select(named(id_col).cast("long"), named(text_col).cast("string"))
        df = df.toDF("id", "text").filter("id IS NOT NULL")
        shards = Shards(df, col("text"), xxhash64("id"), shard_bytes)
        counts = shards.apply(
            partial(_count_shingles, shingle_words, shards.buckets), _COUNTS_SCHEMA
        )
        build_sets = partial(
            _build_set_records, self._threshold, shingle_words, shards.buckets
        )
        sets = shards.resume(
            map_buckets(counts, _sum_shingle_counts, _COUNTS_SCHEMA),
            build_sets,
            _SETS_SCHEMA,
        )
        # A hash collision between prefixes is harmless: it only produces extra candidates.
        self._sets = workspace.store(
            sets.withColumn("group", xxhash64("size", "prefix"))
        )
        self._candidates = self._sets.filter("set_key IS NOT NULL")
        self._blocks = 4 * shards.buckets + get_shuffle_partition_count(docs)

        identical_sets = self._candidates.groupBy("set_key", "group", "bitmap")
        self.members = workspace.store(identical_sets.agg(F.min("id").alias("member")))
        self._postings = workspace.store(self._posting_lists())

    def _posting_lists(self) -> DataFrame:
        """Build an inverted index from each prefix ``shingle`` to its groups.

        ``rest`` is the number of shingles in the set from that position onward. A posting list is
        dropped if it cannot produce a pair or duplicates the list of an earlier shingle.
        """
        set_hash = xxhash64("set_key")
        groups = self._candidates.groupBy("group", "size", "n_shared", "prefix").agg(
            F.min("id").alias("leader"),
            (F.min(set_hash) < F.max(set_hash)).alias("several"),
        )
        postings = groups.select("*", posexplode("prefix").alias("place", "shingle"))
        postings = postings.withColumn("rest", col("n_shared") - col("place"))
        list_stats = postings.groupBy("shingle").agg(
            ((F.count("*") > 1) | bool_or("several")).alias("has_pairs"),
            struct(bit_xor("group"), F.min("group")).alias("content"),
            F.min("size").alias("least_size"),
            F.max("rest").alias("most_rest"),
        )
        distinct_lists = list_stats.filter("has_pairs").groupBy("content", "least_size")
        selected_shingles = distinct_lists.agg(
            max_by("shingle", "most_rest").alias("shingle")
        )
        can_link = _meets_threshold(
            self._threshold, col("rest"), col("size"), col("least_size")
        )
        filtered_postings = split_join(postings, selected_shingles, "shingle").filter(
            can_link
        )
        return filtered_postings.select(
            "shingle", "group", "leader", "size", "n_shared", "rest"
        )

    def _may_link(self) -> Column:
        """Build the positional filter. Every true match passes it at its first shared shingle."""
        max_overlap = least("rest", "other_rest")
        return _meets_threshold(
            self._threshold, max_overlap, col("size"), col("other_size")
        )

    def _bitmaps_may_link(self) -> Column:
        """Build the bitmap filter from the ``ones`` and ``zeros`` common to a group's members."""
        distance_sql = " + ".join(
            f"bit_count((ones[{n}] & other_zeros[{n}]) | (zeros[{n}] & other_ones[{n}]))"
            for n in range(_BITMAP_WORDS)
        )
        max_overlap = expr(f"(n_shared + other_n_shared - ({distance_sql})) div 2")
        return _meets_threshold(
            self._threshold, max_overlap, col("size"), col("other_size")
        )

    def pivot_pairs(self) -> DataFrame:
        """Pair each member ``b`` with the pivot ``a`` (most central set) of each of its lists."""
        centrality = struct(col("rest") / col("size"), bitwise_not("leader"))
        pivot = max_by(struct("leader", "size", "rest"), centrality).alias("pivot")
        pivots = (
            self._postings.groupBy("shingle").agg(pivot).select("shingle", "pivot.*")
        )
        joined = split_join(self._postings, _other(pivots, "shingle"), "shingle")
        group_pairs = (
            joined.filter(self._may_link()).select("group", "other_leader").distinct()
        )
        pairs = split_join(self.members, group_pairs, "group").select(
            "other_leader", "member"
        )
        return self._work.store(pairs.toDF("a", "b").filter("a != b"))

    def pairs_across(
        self, members: DataFrame, tile_limit: int | None = None
    ) -> tuple[DataFrame, bool]:
        """Return cross-component candidates ``a``, ``b`` and whether the search was exhaustive.

        Each group probes up to ``tile_limit`` tiles of each of its posting lists (all by default).
        Groups in a list's largest component are never compared with each other.
        """
        key_cols = ["group", "component"]
        bitmap_words = [col("bitmap")[i] for i in range(_BITMAP_WORDS)]
        group_bitmaps = members.groupBy(key_cols).agg(
            array(*map(bit_and, bitmap_words)).alias("ones"),
            array(*[bitwise_not(bit_or(word)) for word in bitmap_words]).alias("zeros"),
        )
        postings = self._work.store(
            split_join(group_bitmaps, self._postings.drop("leader"), "group")
        )
        component_counts = postings.groupBy("shingle", "component").count()
        list_stats = component_counts.groupBy("shingle").agg(
            max_by("component", struct("count", "component")).alias("largest"),
            ceil(F.sum("count") / _TILE_GROUPS).cast("int").alias("tiles"),
            (F.count("*") > 1).alias("mixed"),
        )
        mixed_postings = self._work.store(
            split_join(postings, list_stats.filter("mixed"), "shingle")
        )

        max_tiles = mixed_postings.agg(F.max("tiles")).first()[0] or 1
        tile_limit = min(tile_limit or max_tiles, max_tiles)
        tiled_postings = mixed_postings.withColumn(
            "tile", pmod(F.hash(*key_cols), "tiles")
        )
        probe_tiles = expr(
            f"transform(sequence(1, least(tiles, {tile_limit})), n -> (tile + n) % tiles)"
        )
        probes = tiled_postings.filter("component != largest").withColumn(
            "tile", explode(probe_tiles)
        )
        group_pairs = (
            split_join(
                probes, _other(tiled_postings, "shingle", "tile"), ["shingle", "tile"]
            )
            .filter("other_component = largest OR component < other_component")
            .filter(self._may_link() & self._bitmaps_may_link())
            .select(*key_cols, "other_group", "other_component")
            .distinct()
        )
        members = members.select(*key_cols, "member")
        member_group_pairs = split_join(group_pairs, members, key_cols)
        pairs = split_join(
            _other(members), member_group_pairs, ["other_group", "other_component"]
        )
        pairs = self._work.store(pairs.select("member", "other_member").toDF("a", "b"))
        return pairs, tile_limit == max_tiles

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that meet the threshold, with their ``similarity``.

        The ``b`` sets are hash-partitioned into blocks of bounded size. Each ``a`` set is sent once
        to every block that contains its candidates, which avoids shuffling one set per pair.
        """
        blocked_pairs = pairs.withColumn(
            "block", pmod(xxhash64("b"), lit(self._blocks))
        )
        build_side = blocked_pairs.select(col("b").alias("id"), "block").distinct()
        probe_side = blocked_pairs.groupBy(col("a").alias("id"), "block").agg(
            collect_list("b").alias("partners")
        )
        block_assignments = build_side.unionByName(probe_side, allowMissingColumns=True)
        sets = split_join(
            block_assignments, self._candidates.select("id", "size", "shared"), "id"
        )
        sorted_sets = sets.repartition("block").sortWithinPartitions(
            "block", isnotnull("partners")
        )
        return sorted_sets.mapInArrow(
            partial(_compare_candidates, self._threshold), _LINKS_SCHEMA
        )

    def documents(self, members: DataFrame, label: str) -> DataFrame:
        """Return each id with its set size and its member's ``label``, falling back to the id."""
        matched = split_join(
            self._candidates.select("id", "size", "set_key"), members, "set_key"
        )
        singletons = self._sets.filter("set_key IS NULL").select("id", "size", "id")
        return matched.select("id", "size", label).union(singletons)


def _shingle_sets(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's distinct ids, their concatenated sets of sorted hashes, and the offsets."""
    rows = rows.sort_by("id")
    ids = rows["id"].to_numpy()
    words = Words(pc.ascii_lower(rows["text"]))

    # Zero-pad each text so that one shorter than the window still forms a single shingle.
    padding = (width - 1) * np.arange(len(ids) + 1)
    padded = np.zeros(len(words) + padding[-1], np.uint64)
    padded[np.arange(len(words)) + padding[words.text_of]] = words.hashes()
    counts = np.maximum(words.counts - (width - 1), words.counts > 0)
    text_indices, positions = arrays.segment_indices(counts)
    shingles = window_hashes(padded, width)[
        (words.offsets + padding)[text_indices] + positions
    ]

    doc_offsets = arrays.run_offsets(ids)
    offsets = arrays.offsets_of(counts)[doc_offsets]
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    unique_indices = arrays.run_offsets(shingles, ids[text_indices])[:-1]
    return (
        ids[doc_offsets[:-1]],
        shingles[unique_indices],
        np.searchsorted(unique_indices, offsets),
    )


def _count_shingles(width: int, buckets: int, shard: int, rows: pa.Table) -> pa.Table:
    """Count the document frequency of each hash slot within a shard.

    Slot collisions overestimate shingle frequencies, which costs time but never drops a link.
    """
    slots, doc_freqs = arrays.value_counts(
        hashes_to_slots(_shingle_sets(rows, width)[1], buckets)
    )
    bucket, key = split_slots(slots)
    return pack_by_destination(
        bucket, shard, key=key, documents=doc_freqs.astype(np.int32)
    )


def _sum_shingle_counts(bucket: int, counts: pa.Table) -> pa.Table:
    """Sum counts across shards, and send each shard the totals above one for its own keys."""
    shard, key, doc_freqs = unpack_rows(counts, "key", "documents")
    key_indices = pc.dictionary_encode(pa.array(key)).indices.to_numpy()
    totals = np.minimum(np.bincount(key_indices, doc_freqs), 2**31 - 1).astype(
        np.int32
    )[key_indices]
    is_shared = totals > 1
    return pack_by_destination(
        shard[is_shared], bucket, key=key[is_shared], documents=totals[is_shared]
    )


def _build_set_records(
    threshold: Fraction,
    width: int,
    buckets: int,
    shard: int,
    rows: pa.Table,
    totals: pa.Table,
) -> pa.Table:
    """Build a set record per document, fully populated only if its prefix has a shared shingle."""
    ids, shingles, offsets = _shingle_sets(rows, width)
    bucket, key, doc_freqs = unpack_rows(totals, "key", "documents")
    freq_indices = arrays.lookup_indices(
        hashes_to_slots(shingles, buckets), join_slots(bucket, key)
    )
    sizes = np.diff(offsets)
    n_shared = arrays.segment_sums(freq_indices >= 0, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    shared_in_prefix = np.minimum(n_shared - min_overlap + 1, n_shared)

    set_keys, prefixes, bitmaps, shared_bytes = ([None] * len(ids) for _ in range(4))
    num_bits = 64 * _BITMAP_WORDS
    for doc_index in np.flatnonzero(shared_in_prefix > 0):
        doc_slice = slice(offsets[doc_index], offsets[doc_index + 1])
        is_shared = freq_indices[doc_slice] >= 0
        shared = shingles[doc_slice][is_shared]
        freq_order = np.argsort(
            doc_freqs[freq_indices[doc_slice][is_shared]], kind="stable"
        )
        prefixes[doc_index] = shared[freq_order[: shared_in_prefix[doc_index]]].view(
            np.int64
        )
        set_keys[doc_index] = blake2b(shingles[doc_slice], digest_size=16).digest()
        flip_counts = np.bincount(shared.view(np.int64) % num_bits, minlength=num_bits)
        bitmaps[doc_index] = np.packbits(flip_counts % 2).view(np.int64)
        shared_bytes[doc_index] = shared.tobytes()
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "n_shared": n_shared,
            "set_key": pa.array(set_keys, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
            "shared": pa.array(shared_bytes, pa.binary()),
        }
    )


def _compare_candidates(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify pairs one block at a time, buffering the build side and streaming the probe side."""
    build_sets, current_block = {}, None
    for batch in batches:
        links = {"a": [], "b": [], "similarity": []}
        for row in batch.to_pylist():
            if row["block"] != current_block:
                build_sets, current_block = {}, row["block"]
            size = row["size"]
            shared = np.frombuffer(row["shared"], np.uint64)
            if row["partners"] is None:
                build_sets[row["id"]] = size, shared
            for candidate_id in row["partners"] or ():
                other_size, other_shared = build_sets[candidate_id]
                nearest = shared.take(shared.searchsorted(other_shared), mode="clip")
                overlap = np.count_nonzero(nearest == other_shared)
                if _meets_threshold(threshold, overlap, size, other_size):
                    links["a"].append(row["id"])
                    links["b"].append(candidate_id)
                    links["similarity"].append(overlap / (size + other_size - overlap))
        if links["a"]:
            yield pa.record_batch(links)
