"""Test nearest-neighbour search against brute force and verify Hilbert curve properties."""

import math
from itertools import product

import numpy as np
import pytest

from slidetally.llm import neighbours, queries
from slidetally.llm.corpus import read
from slidetally.llm.hilbert import hilbert_keys
from slidetally.llm.neighbours import nearest_neighbours
from tests.llm import corpora
from tests.llm.corpora import create_df
from tests.support import rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert all(
        score == pytest.approx(unit_vectors[a] @ unit_vectors[b], abs=1e-12)
        for a, _, b, score in results
    )
    assert sorted(results) == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    exact = {
        (n, neighbour)
        for n in query_ids
        for neighbour in np.argsort(-(unit_vectors @ unit_vectors[n]))[1:6]
    }
    return len(
        exact & {(query, neighbour) for query, _, neighbour, _ in results}
    ) / len(exact)


@pytest.mark.parametrize("axes, side", [(2, 256), (3, 16), (5, 4)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(axes, side):
    cells = np.array(list(product(range(side), repeat=axes)))
    keys = [int.from_bytes(key.tobytes()) for key in hilbert_keys(cells.T)]
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("noise, widest", [(0.1, 20), (100, 400)])
def test_search_window_adapts_to_data_and_meets_recall_target(
    spark, monkeypatch, noise, widest
):
    rng = np.random.default_rng(1)
    windows = []
    original_search = neighbours._search

    def search_spy(index, search_params):
        windows.append(search_params.window)
        return original_search(index, search_params)

    monkeypatch.setattr(neighbours, "_search", search_spy)
    vectors = np.tile(rng.normal(size=(500, 48)), (8, 1)) + noise * rng.normal(
        size=(4000, 48)
    )
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), sample_queries=60
    )
    assert (
        compute_recall(rows(neighbours_df), vectors, range(0, 4000, 7)) > 0.92
        and windows[0] <= widest
    )


def test_meets_recall_target_with_near_duplicate_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 32))
    vectors[:500] = vectors[0] + 1e-3 * rng.normal(size=(500, 32))
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 5 = 0"), curves=6, sample_queries=60
    )
    assert compute_recall(rows(neighbours_df), vectors, range(0, 1500, 5)) > 0.92


def test_multi_pass_search_matches_single_pass(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 16))
    vectors_df = create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 9 = 0")
    single_pass, multi_pass = (
        sorted(
            rows(nearest_neighbours(vectors_df, queries_df, curves=5, curves_at_once=n))
        )
        for n in (5, 2)
    )
    assert single_pass == multi_pass and len(single_pass) == 5 * queries_df.count()


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors = [*enumerate(invalid), *[(n, [1.0, 0.0]) for n in range(100, 400)]]
    vectors += [
        (10, [0.0, 2.0]),
        (10, [0.0, 2.0]),
        (11, [3.0, 4.0]),
        (None, [0.0, 1.0]),
    ]
    vectors_df = corpora.with_conflicting_columns(
        create_df(spark, vectors, VECTORS_SCHEMA), "rank", "point"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id <= 10 OR vec_id IN (101, 399)"), k=2
    )
    assert sorted(rows(neighbours_df)) == [
        (10, 1, 11, 0.8),
        (10, 2, 100, 0.0),
        (101, 1, 100, 1.0),
        (101, 2, 102, 1.0),
        (399, 1, 100, 1.0),
        (399, 2, 101, 1.0),
    ]


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_df(spark, [(1, [1.0]), (2, [-2.0])], VECTORS_SCHEMA)
    assert sorted(rows(nearest_neighbours(vectors_df, vectors_df))) == [
        (1, 1, 2, -1.0),
        (2, 1, 1, -1.0),
    ]
    assert rows(nearest_neighbours(vectors_df, vectors_df.limit(0))) == []
    assert rows(nearest_neighbours(vectors_df.limit(0), vectors_df)) == []


def test_query_meets_recall_target(spark, medium):
    vectors = np.array(
        [vector for _, vector in sorted(rows(read(spark, medium, "embeddings")))]
    )
    results = rows(queries.nearest_vectors(spark, medium))
    assert compute_recall(results, vectors, range(0, len(vectors), 50)) >= 0.9
