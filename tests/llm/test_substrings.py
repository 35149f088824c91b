"""Test substring deduplication against a brute-force index of all word n-grams."""

import random

import pytest

from slidetally.llm import queries
from slidetally.llm.substrings import remove_duplicate_substrings
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, random_words, split_words
from tests.support import assert_matches_sql, get_final_plan, rows


def brute_force(docs: list[tuple], width: int) -> dict:
    first_seen, results = {}, {}
    for doc_id, text in sorted(docs):
        words, removed, repeats = split_words(text), set(), []
        for start in range(len(words) - width + 1):
            source_id, source_start = first_seen.setdefault(
                tuple(words[start : start + width]), (doc_id, start)
            )
            if (source_id, source_start) == (doc_id, start):
                continue
            removed.update(range(start, start + width))
            offset = repeats[-1][1] - width + 1 if repeats else 0
            if repeats and repeats[-1] == (
                start - offset,
                width + offset - 1,
                source_id,
                source_start - offset,
            ):
                repeats[-1] = (
                    start - offset,
                    width + offset,
                    source_id,
                    source_start - offset,
                )
            else:
                repeats.append((start, width, source_id, source_start))
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        results[doc_id] = (len(words), len(removed), remaining_words, repeats)
    return results


def make_overlapping_docs(seed: int) -> list[tuple]:
    """Generate documents with intra- and cross-document repeats of varying length and offset."""
    rng, texts = random.Random(seed), []
    for _ in range(150):
        words = random_words(rng, rng.randrange(60), rng.choice([2, 5000]))
        for _ in range(rng.randrange(4)):
            source = rng.choice([words, *texts])
            start = rng.randrange(len(source) + 1)
            words = (
                words + source[start : start + rng.choice([3, 9, 19, 20, 21, 29, 70])]
            )
            words += random_words(rng, rng.randrange(3))
        texts.append(words)
    texts = [" ".join(words) for words in texts]
    texts += [*EDGE_CASE_TEXTS, "a " * 300, "a b c " * 90, *[texts[5]] * 80]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "width, shard_bytes", [(20, 2**20), (20, 2000), (7, 5000), (1, 9000)]
)
def test_removed_spans_and_maximal_repeats_match_brute_force(spark, width, shard_bytes):
    docs = make_overlapping_docs(width + shard_bytes)
    results = remove_duplicate_substrings(
        create_df(spark, docs), width, shard_bytes=shard_bytes
    ).collect()
    actual = {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            split_words(row.text),
            list(map(tuple, row.repeats)),
        )
        for row in results
    }
    assert actual == brute_force(docs, width)


def test_finds_duplicate_at_end_of_long_document(spark):
    words = random_words(random.Random(1), 300_000)
    docs_df = create_df(
        spark, [(1, " ".join(words)), (2, " ".join(["own", *words[-20:]]))]
    )
    deduped_df = remove_duplicate_substrings(docs_df, shard_bytes=2**18).select(
        "doc_id", "n_removed"
    )
    assert sorted(rows(deduped_df)) == [(1, 0), (2, 20)]


def test_preserves_whitespace_and_edge_case_texts(spark):
    docs = [(-2, "a b c"), (-1, " x\ta\nb  c y\r\nz "), *enumerate(EDGE_CASE_TEXTS)]
    actual = dict(
        rows(remove_duplicate_substrings(create_df(spark, docs), 3, report=False))
    )
    assert actual == {**dict(docs), -1: " x\ty\r\nz "}


def test_null_ids_sort_last_and_only_one_duplicate_row_keeps_text(spark):
    docs = [(None, "a b c"), (7, "a b c"), (7, "a b c"), (None, "d e f")]
    actual = rows(remove_duplicate_substrings(create_df(spark, docs), 3, report=False))
    assert sorted(actual, key=str) == [
        (7, ""),
        (7, "a b c"),
        (None, ""),
        (None, "d e f"),
    ]


def test_other_columns_pass_through(spark):
    docs_df = corpora.with_conflicting_columns(
        create_df(spark, [(1, "a a a")]), "N_Words"
    )
    deduped_df = remove_duplicate_substrings(docs_df, 2)
    corpora.assert_conflicting_columns_preserved(deduped_df)
    assert rows(deduped_df.select("text", "n_words")) == [("a ", 3)]


def test_empty_input_returns_no_rows(spark):
    assert rows(remove_duplicate_substrings(create_df(spark, []))) == []


def test_query_matches_reference_sql_and_shuffles_texts_once(spark, medium):
    assert_matches_sql(
        queries.substring_dedup(spark, medium), queries.substring_dedup, medium
    )
    assert (
        get_final_plan(queries.substring_dedup(spark, medium)).count("ReusedExchange")
        == 2
    )
