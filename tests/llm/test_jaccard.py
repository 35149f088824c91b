"""Test the grouped prefix-filter Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from slidetally.llm import jaccard, queries
from slidetally.llm.jaccard import (
    jaccard_components,
    jaccard_links,
    remove_near_duplicates,
)
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_df,
    random_words,
    split_words,
)
from tests.support import assert_matches_sql, rows


def shingle_sets(docs: list[tuple], width: int) -> dict[int, set]:
    shingles = defaultdict(set)
    for doc_id, text in docs:
        words = split_words(ascii_lower(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] |= {tuple(words[start : start + width]) for start in starts}
    return {doc_id: shingles[doc_id] for doc_id in sorted(shingles.keys() - {None})}


def find_similar_pairs(
    shingles: dict[int, set], threshold: float
) -> dict[tuple, float]:
    pairs = ((a, b) for a, b in combinations(shingles, 2) if shingles[a] & shingles[b])
    scores = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


def find_connected_components(
    shingles: dict[int, set], threshold: float
) -> list[tuple]:
    labels = {doc_id: doc_id for doc_id in shingles}
    for pair in find_similar_pairs(shingles, threshold):
        low, high = sorted(labels[node] for node in pair)
        labels = {
            doc_id: low if label == high else label for doc_id, label in labels.items()
        }
    return [(doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles]


def make_near_duplicates(seed: int) -> list[tuple]:
    """Generate documents by repeated copying and editing, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [
        random_words(rng, rng.choice([3, 8, 30, 90, 90]), rng.choice([12, 5000]))
        for _ in range(25)
    ]
    for _ in range(260):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
        texts.append(words)
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    docs = list(zip(rng.sample(range(-999, 999), len(texts)), texts))
    return [*docs, docs[0], (docs[1][0], texts[2]), (None, texts[3])]


@pytest.mark.parametrize("threshold, width", [(0.75, 5), (0.5, 1), (1.0, 2)])
def test_components_match_brute_force(spark, monkeypatch, threshold, width):
    monkeypatch.setattr(jaccard, "_TILE_GROUPS", 4)
    docs = make_near_duplicates(width)
    components_df = jaccard_components(
        create_df(spark, docs), threshold, width, shard_bytes=8000
    )
    assert sorted(rows(components_df)) == find_connected_components(
        shingle_sets(docs, width), threshold
    )


def test_finds_all_links_between_distinct_shingle_sets(spark):
    docs = make_near_duplicates(9)
    shingles = shingle_sets(docs, 5)
    canonical_ids = {
        doc_id: next(
            n
            for n in shingles
            if n == doc_id or shingles[n] == shingles[doc_id] != set()
        )
        for doc_id in shingles
    }
    links_df, members_df = jaccard_links(create_df(spark, docs))
    assert {
        doc_id: canonical_id for doc_id, _, canonical_id in rows(members_df)
    } == canonical_ids
    expected = find_similar_pairs(
        {
            doc_id: shingles[doc_id]
            for doc_id in shingles
            if canonical_ids[doc_id] == doc_id
        },
        0.75,
    )
    assert sorted(rows(links_df)) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each `_PrefixJoin.verify` call."""
    counts = []
    original_verify = jaccard._PrefixJoin.verify

    def verify_spy(join, pairs):
        counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "verify", verify_spy)
    return counts


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, compared):
    base = random_words(random.Random(2), 150)
    docs = [
        (n, " ".join([*base[: n % 150], f"own{n}", *base[n % 150 :]]))
        for n in range(3000)
    ]
    components_df = jaccard_components(create_df(spark, docs))
    assert rows(components_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(compared) < 20 * 3000


def test_sparsely_connected_cluster_avoids_all_pairs_comparison(spark, compared):
    rng = random.Random(3)
    base, docs = random_words(rng, 100), []
    for n in range(2000):
        edit_positions = rng.sample(range(5, 95), 2)
        docs.append(
            (
                n,
                " ".join(
                    f"own{n}" if pos in edit_positions else w
                    for pos, w in enumerate(base)
                ),
            )
        )
    components_df = jaccard_components(create_df(spark, docs))
    assert rows(components_df.groupBy("component_id").count()) == [(0, 2000)]
    assert sum(compared) < 0.1 * 2000**2 / 2


def test_dedup_uses_inclusive_threshold_and_keeps_one_row_per_component(spark):
    docs = [
        (1, "a b c d e f g h"),
        (2, "A B C D E F G"),
        (3, "c d e f g h"),
        (4, None),
        (5, ""),
    ]
    deduped_df = remove_near_duplicates(
        corpora.with_conflicting_columns(create_df(spark, docs * 2), "component_id")
    )
    assert sorted(rows(deduped_df.select("doc_id", "text"))) == [docs[0], *docs[2:]]
    corpora.assert_conflicting_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_components(create_df(spark, []))) == []


def test_query_matches_reference_sql(spark, medium):
    assert_matches_sql(
        queries.jaccard_join(spark, medium), queries.jaccard_join, medium
    )
