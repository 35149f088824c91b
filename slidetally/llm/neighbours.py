"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Every vector gets a key on each of several Hilbert curves (Liao, Lopez and Leutenegger, "High
Dimensional Similarity Search with Space Filling Curves", 2001). Spark range-partitions and sorts
the corpus and query keys together. A query's candidates are the vectors within a window around its
position on each curve. They are scored on compact *codes*, merged, and reranked on the originals.

The required window size depends on the data: small when neighbours are much closer than other
vectors, and a large fraction of the table when all are roughly equidistant. It is therefore tuned
to the smallest size that reaches the target recall on a sample of the queries. The same sample
determines whether 8-bit codes are precise enough; they cannot rank a cluster of near-duplicates.

In intermediate tables, ``point`` is the hash of a vector, ``ask`` is the hash of a query vector,
``asks`` flags query rows, and ``place`` is the position in the sorted index.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    desc,
    explode,
    floor,
    lit,
    mode,
    row_number,
    sequence,
    size,
    sqrt,
    xxhash64,
    zip_with,
)

from slidetally.llm import arrays
from slidetally.llm.frames import named
from slidetally.llm.hilbert import Curves
from slidetally.operators.ordering import add_stored_row_numbers
from slidetally.operators.skew import split_join
from slidetally.sources.files import create_local_df
from slidetally.sources.scratch import Workspace, materialize

_ENTRIES_SCHEMA = "curve int, key binary, point bigint, asks boolean, code binary"
_CANDIDATES_SCHEMA = "ask bigint, point bigint, score double"
_RESULT_SCHEMA = "query_id bigint, rank int, id bigint, score double"

_BLOCK_SIZE = 1024
_VECTOR_BATCH_SIZE = 1024
# Multiplier on k that sets the number of candidates to rerank and the minimum window size.
_SHORTLIST = 4
# Rounding tolerance for comparing single-precision scores.
_SCORE_ROUNDING = 1e-6


@dataclass(frozen=True)
class _SearchParams:
    """The window radius around a query, the candidates kept per block, and the code dtype."""

    window: int
    depth: int
    code_type: type


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    curves: int = 32,
    axes: int = 16,
    sample_rows: int = 4096,
    sample_queries: int = 256,
    curves_at_once: int = 8,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query, excluding its own id.

    The result has ``query_id``, a 1-based ``rank``, the neighbour's id and ``score``, the cosine
    similarity of the original vectors in double precision. Ties go to the smaller id.

    The curves are fitted on ``sample_rows`` vectors. The window and code type are tuned to reach
    ``recall`` on ``sample_queries`` queries against brute force. Every vector is indexed and every
    query is searched. Identical vectors share one index entry, so duplicates add no search cost.
    Only ``curves_at_once`` curves are stored at a time, which bounds disk usage.

    A row is dropped if its id is null, or if its vector is null, is zero, contains a null or
    non-finite value, or does not have the most common length. Rows are deduplicated. The result
    is empty if either input is empty. Other columns are ignored.
    """
    if min(k, curves, curves_at_once) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k and the numbers of curves must be positive, and the recall in (0, 1]"
        )
    spark = vectors.sparkSession
    corpus = _prepare_vectors(vectors, id_col, vector_col)
    queries = _prepare_vectors(queries, id_col, vector_col)
    dimensions = corpus.agg(mode(size("vector"), deterministic=True)).first()[0]
    if dimensions is None:
        return create_local_df(spark, [], _RESULT_SCHEMA).withColumnRenamed(
            "id", id_col
        )

    with Workspace(spark, "neighbours") as workspace:
        # Among identical vectors, only the k + 1 smallest ids can appear in any query's top k.
        has_valid_size = size("vector") == dimensions
        corpus = workspace.store(
            _top_k_per_group(
                corpus.filter(has_valid_size).distinct(), "point", ["id"], k + 1
            )
        )
        queries = workspace.store(queries.filter(has_valid_size).distinct())
        points = corpus.filter("rank = 1").select("point", "vector")
        query_points = workspace.store(queries.select("point", "vector").distinct())
        all_points = points.withColumn("asks", lit(False)).union(
            query_points.withColumn("asks", lit(True))
        )

        sample = points.orderBy("point").limit(sample_rows).toArrow()
        fitted_curves = Curves.fit(_to_unit_vectors(sample["vector"]), curves, axes)
        ground_truth = _exact_neighbours(
            points, query_points.orderBy("point").limit(sample_queries).toArrow(), k
        )
        search_params = _tune_search_params(
            all_points, ground_truth, fitted_curves, k, recall
        )

        shortlist = workspace.store(create_local_df(spark, [], _CANDIDATES_SCHEMA))
        for start in range(0, curves, curves_at_once):
            curve_ids = range(start, min(start + curves_at_once, curves))
            index = workspace.store(
                _build_curve_index(
                    all_points, fitted_curves, curve_ids, search_params.code_type
                )
            )
            candidates = _search(
                add_stored_row_numbers(index, "place"), search_params
            ).union(shortlist)
            merged = candidates.groupBy("ask", "point").agg(
                F.max("score").alias("score")
            )
            top_candidates = _top_k_per_group(
                merged, "ask", [desc("score"), "point"], _SHORTLIST * k + 1
            ).drop("rank")
            previous_shortlist, shortlist = shortlist, workspace.store(top_candidates)
            workspace.release(index, previous_shortlist)
        nearest = materialize(
            _rerank(shortlist["ask", "point"], corpus, queries, k), "nearest"
        )
        return nearest.withColumnRenamed("id", id_col)


def _dot(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return each valid row's ``id``, ``vector``, ``norm`` and vector hash (``point``)."""
    df = df.select(named(id_col).cast("long"), named(vector_col).cast("array<double>"))
    df = df.toDF("id", "vector").withColumn("norm", sqrt(_dot("vector", "vector")))
    valid_df = df.filter("id IS NOT NULL AND norm > 0 AND norm < double('inf')")
    return valid_df.withColumn("point", xxhash64("vector"))


def _top_k_per_group(
    df: DataFrame, group_col: str, order: list, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group with their ``rank``, pruning before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_unit_vectors(vectors) -> np.ndarray:
    return _normalise_rows(arrays.flatten_lists(vectors).reshape(len(vectors), -1))


def _quantise(vectors: np.ndarray, code_type: type) -> np.ndarray:
    if code_type is np.int8:
        vectors = np.rint(127 * vectors / np.abs(vectors).max(axis=1, keepdims=True))
    return vectors.astype(code_type)


def _dequantise(codes: np.ndarray) -> np.ndarray:
    return _normalise_rows(codes.astype(np.promote_types(codes.dtype, np.float32)))


def _as_binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1]
    return arrays.bytes_array(matrix.ravel(), offsets, pa.binary())


def _select_top_candidates(
    asks: np.ndarray, points: np.ndarray, scores: np.ndarray, count: int
) -> pa.RecordBatch:
    """Return the top ``count`` finite ``scores`` per query, with the query and point hashes."""
    top_indices = np.argpartition(-scores, min(count, len(points)) - 1, axis=1)[
        :, :count
    ]
    top_scores = np.take_along_axis(scores, top_indices, axis=1).astype(np.float64)
    row, col = np.nonzero(np.isfinite(top_scores))
    candidates = {
        "ask": asks[row],
        "point": points[top_indices[row, col]],
        "score": top_scores[row, col],
    }
    return pa.record_batch(candidates)


def _exact_neighbours(points: DataFrame, sample: pa.Table, k: int) -> pa.Table:
    """Find each sampled query's top ``k`` points by brute force. ``asked`` is the query vector."""
    if not len(sample):
        return sample
    query_hashes = sample["point"].to_numpy()
    query_vectors = _to_unit_vectors(sample["vector"])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch["point"].to_numpy()
            scores = query_vectors @ _to_unit_vectors(batch["vector"]).T
            yield _select_top_candidates(
                query_hashes,
                hashes,
                np.where(query_hashes[:, None] == hashes, -np.inf, scores),
                k,
            )

    top_k = _top_k_per_group(
        points.mapInArrow(score_batches, _CANDIDATES_SCHEMA),
        "ask",
        [desc("score"), "point"],
        k,
    )
    # Safe to broadcast and collect: at most k rows per sampled query.
    pairs = points.join(broadcast(top_k), "point").toArrow()
    return pairs.append_column(
        "asked",
        sample["vector"].take(arrays.lookup_indices(pairs["ask"], query_hashes)),
    )


def _tune_search_params(
    all_points: DataFrame, ground_truth: pa.Table, curves: Curves, k: int, recall: float
) -> _SearchParams:
    """Return the cheapest search parameters that reach ``recall`` on ``ground_truth``.

    Quantisation may use a third of the error budget (``1 - recall``). The window gets the rest.
    """
    min_window = _SHORTLIST * k
    if not len(ground_truth):
        return _SearchParams(min_window, k + 1, np.int8)
    gaps, ranks = _gaps_and_ranks(all_points, ground_truth, curves)
    depth = max(int(np.quantile(ranks, 1 - (1 - recall) / 3, method="higher")), k + 1)
    if depth <= min_window:
        code_type = np.int8
        gaps = np.where(ranks <= depth, gaps, gaps.max())
    else:
        code_type, depth = np.float64, k + 1
    window = int(np.quantile(gaps, recall, method="higher"))
    return _SearchParams(max(window, min_window), depth, code_type)


def _gaps_and_ranks(
    all_points: DataFrame, pairs: pa.Table, curves: Curves
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's minimum distance along any curve and the neighbour's rank by 8-bit codes.

    Both are counts of vectors, so they can be computed in a single scan without an index.
    """
    queries = _to_unit_vectors(pairs["asked"])
    neighbours = _to_unit_vectors(pairs["vector"])
    curve_ids = range(len(curves.projections))

    def build_sort_keys(
        vectors: np.ndarray, hashes: pa.Array, curve_id: int
    ) -> np.ndarray:
        unsigned = (hashes.to_numpy().view(np.uint64) ^ np.uint64(2**63)).astype(">u8")
        keys = np.hstack(
            [curves.keys(vectors, curve_id), unsigned[:, None].view(np.uint8)]
        )
        return np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel()

    def round_trip_int8(vectors: np.ndarray) -> np.ndarray:
        return _dequantise(_quantise(vectors, np.int8))

    key_ranges = [
        np.sort(
            [
                build_sort_keys(queries, pairs["ask"], n),
                build_sort_keys(neighbours, pairs["point"], n),
            ],
            axis=0,
        )
        for n in curve_ids
    ]
    quantised_queries = round_trip_int8(queries)
    thresholds = (quantised_queries * round_trip_int8(neighbours)).sum(
        axis=1, keepdims=True
    ) - _SCORE_ROUNDING

    def count_gaps_and_ranks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(key_ranges) + 1, len(quantised_queries)), np.int64)
        for batch in batches:
            vectors = _to_unit_vectors(batch["vector"])
            for curve_id in curve_ids:
                keys = np.sort(build_sort_keys(vectors, batch["point"], curve_id))
                start, end = keys.searchsorted(key_ranges[curve_id])
                counts[curve_id] += end - start
            corpus_vectors = round_trip_int8(
                vectors[~batch["asks"].to_numpy(zero_copy_only=False)]
            )
            for chunk in np.array_split(
                corpus_vectors, len(corpus_vectors) // _VECTOR_BATCH_SIZE + 1
            ):
                counts[-1] += np.count_nonzero(
                    quantised_queries @ chunk.T >= thresholds, axis=1
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = all_points.mapInArrow(
        count_gaps_and_ranks, "cell bigint, count bigint"
    )
    sums = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros((len(key_ranges) + 1, len(pairs)), np.int64)
    totals.ravel()[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return totals[:-1].min(axis=0) + 1, totals[-1]


def _build_curve_index(
    all_points: DataFrame, curves: Curves, curve_ids: range, code_type: type
) -> DataFrame:
    """Index corpus and query vectors on the given curves, range-partitioned and sorted by key."""

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_unit_vectors(batch["vector"])
            codes = _as_binary(_quantise(vectors, code_type))
            shared_cols = {
                "point": batch["point"],
                "asks": batch["asks"],
                "code": codes,
            }
            for curve_id in curve_ids:
                curve = np.full(len(batch), curve_id, np.int32)
                keys = curves.keys(vectors, curve_id)
                yield pa.record_batch(
                    {"curve": curve, "key": _as_binary(keys), **shared_cols}
                )

    sort_cols = ["curve", "key", "point", "asks"]
    partitioned = all_points.mapInArrow(
        build_entries, _ENTRIES_SCHEMA
    ).repartitionByRange(*sort_cols)
    return partitioned.sortWithinPartitions(*sort_cols).drop("key")


def _search(index: DataFrame, effort: _SearchParams) -> DataFrame:
    """Return each query's top candidates from every index block that its windows overlap."""

    def decode_vectors(entries: pa.Table | pa.RecordBatch) -> np.ndarray:
        flat = np.frombuffer(b"".join(entries["code"].to_pylist()), effort.code_type)
        return _dequantise(flat.reshape(len(entries), -1))

    def search_block(asks: pa.Table, points: pa.Table) -> pa.Table:
        if not len(asks) or not len(points):
            empty = np.empty(0, np.int64)
            return pa.table({"ask": empty, "point": empty, "score": np.empty(0)})
        hashes = points["point"].to_numpy()
        positions = points["place"].to_numpy()
        vectors, candidates = decode_vectors(points), []
        for batch in asks.to_batches(_VECTOR_BATCH_SIZE):
            in_window = (
                np.abs(batch["place"].to_numpy()[:, None] - positions) <= effort.window
            )
            scores = np.where(in_window, decode_vectors(batch) @ vectors.T, -np.inf)
            candidates.append(
                _select_top_candidates(
                    batch["point"].to_numpy(), hashes, scores, effort.depth
                )
            )
        return pa.Table.from_batches(candidates)

    def get_block_id(offset: int) -> Column:
        return floor((F.col("place") + offset) / _BLOCK_SIZE)

    def group_by_block(entries: DataFrame, block: Column):
        columns = [
            F.col(name).alias(name) for name in ("curve", "point", "place", "code")
        ]
        return entries.select(*columns, block.alias("block")).groupBy("curve", "block")

    window_blocks = explode(
        sequence(get_block_id(-effort.window), get_block_id(effort.window))
    )
    query_groups = group_by_block(index.filter("asks"), window_blocks)
    point_groups = group_by_block(index.filter("NOT asks"), get_block_id(0))
    return query_groups.cogroup(point_groups).applyInArrow(
        search_block, _CANDIDATES_SCHEMA
    )


def _rerank(
    shortlist: DataFrame, corpus: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Rerank the shortlist by exact cosine similarity and return the top ``k`` rows per query."""
    queries = queries.selectExpr(
        "point ask", "id query_id", "vector asked", "norm asked_norm"
    )
    query_points = queries.drop("query_id").distinct()
    pairs = split_join(shortlist, corpus.drop("rank"), "point").join(
        query_points, "ask"
    )
    cosine = _dot("asked", "vector") / (F.col("asked_norm") * F.col("norm"))
    scored = pairs.groupBy("ask", "id").agg(F.max(cosine).alias("score"))
    sort_cols = [desc("score"), "id"]
    top_with_self = _top_k_per_group(scored, "ask", sort_cols, k + 1)
    candidates = split_join(queries["ask", "query_id"], top_with_self, "ask")
    nearest = _top_k_per_group(
        candidates.filter("id != query_id"), "query_id", sort_cols, k
    )
    return nearest.select("query_id", "rank", "id", "score")
