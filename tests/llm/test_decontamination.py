"""Test phrase search and decontamination against a brute-force scan."""

import random
import re
from collections import Counter

from slidetally.llm import queries
from slidetally.llm.decontamination import find_contamination, remove_contaminated
from slidetally.llm.postings import build_index, find_phrases
from slidetally.sources.scratch import Workspace
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, create_df, random_words
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    rows,
    collect_stage_metrics,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(
    doc_id: int | None, text: str | None, items: list[tuple], width: int
) -> tuple:
    words = extract_terms(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        terms = extract_terms(item_text)
        size = min(width, len(terms))
        ngrams = {
            tuple(terms[pos : pos + size])
            for pos in range(len(terms) - size + 1)
            if size
        }
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(matched_ids - {None})),
        bool(matched_positions),
    )


def test_contamination_report_matches_brute_force(spark):
    rng = random.Random(3)
    passages = [
        random_words(rng, rng.choice([1, 3, 4, 5, 20]), rng.choice([6, 300]))
        for _ in range(25)
    ]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [items[4], (99, items[4][1]), (None, "one")]
    items += enumerate([None, "?!", "é É", "a a a a"], 50)
    texts = [*EDGE_CASE_TEXTS, "É é", "é-É", "a A a_a a, a", "a a a"]
    for _ in range(120):
        excerpt = rng.choice(passages)[rng.randrange(3) :][: rng.randrange(2, 12)]
        words = random_words(rng, rng.randrange(30), 8) + excerpt
        words += random_words(rng, rng.randrange(2))
        texts.append(rng.choice([" ", ", ", "\n"]).join(words).title())
    docs = [*enumerate(texts), (3, texts[3]), (3, texts[20]), (None, texts[21])]
    docs.append((-1, " ".join(["long"] * 30_000 + passages[0])))
    report_df = find_contamination(
        create_df(spark, docs), create_df(spark, items, ITEMS_SCHEMA), window_words=4
    )
    actual = Counter((*row[:3], tuple(row[3]), row[4]) for row in rows(report_df))
    assert actual == Counter(brute_force(*doc, items, 4) for doc in docs)


def test_phrase_search_allows_position_offsets_within_slop(spark):
    texts = [
        "a b rare c",
        "a b x rare c",
        "x b a rare c",
        "a b x x rare c",
        "a b c a b c",
    ]
    phrases_df = create_df(
        spark, [(1, ["a", "b", "rare", "c"])], "phrase int, terms array<string>"
    )
    with Workspace(spark, "search") as workspace:
        lazy_index_df = build_index(create_df(spark, enumerate(texts)).coalesce(1))
        index_df = workspace.store(lazy_index_df)
        exact_df, proximity_df = (
            find_phrases(index_df, phrases_df, workspace, slop) for slop in (0, 1)
        )
        assert rows(exact_df) == [(1, 0, 0, 3, True)]
        assert sorted(rows(proximity_df)) == [
            (1, 0, 0, 3, True),
            (1, 1, 0, 4, False),
            (1, 2, 1, 4, False),
        ]
        assert not re.search(
            "Python|Arrow|Pandas",
            get_final_plan(lazy_index_df) + get_final_plan(proximity_df),
        )


def test_removes_only_contaminated_rows_regardless_of_ids_and_columns(spark):
    docs = [
        (1, "the Secret answer"),
        (1, "clean"),
        (None, "secret answer!"),
        (None, None),
        (1, "clean"),
    ]
    items_df = corpora.with_conflicting_columns(
        create_df(spark, [(1, "secret answer")], ITEMS_SCHEMA)
    )
    clean_df = remove_contaminated(
        corpora.with_conflicting_columns(create_df(spark, docs), "digest"), items_df
    )
    assert Counter(rows(clean_df.select("doc_id", "text"))) == {
        (1, "clean"): 2,
        (None, None): 1,
    }
    corpora.assert_conflicting_columns_preserved(clean_df)


def test_postings_are_not_buffered_or_scanned_to_list_documents(spark):
    docs_df = create_df(
        spark, [(n, " ".join(f"w{n + k}" for k in range(999))) for n in range(20)]
    )
    items_df = create_df(spark, [(1, "w0 w1 w2")], ITEMS_SCHEMA)
    n_postings = 20 * (999 + 1)
    stages = collect_stage_metrics(spark, lambda: find_contamination(docs_df, items_df))
    (index_stage,) = [stage for stage in stages if stage.outputRecords() == n_postings]
    assert index_stage.peakExecutionMemory() == index_stage.shuffleReadRecords() == 0
    # The search scans the index for posting list lengths, the two rarest terms and the other terms.
    assert sum(stage.inputRecords() for stage in stages) < 4.1 * n_postings


def test_preserves_documents_without_terms_and_session_config(spark, configure):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({max_writers_key: "1"})
    docs_df = create_df(spark, [(1, None), (1, None), (None, ""), (2, "?!")])
    report_df = find_contamination(
        docs_df, create_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    ).drop("items")
    expected = {(1, 0, 0, False): 2, (None, 0, 0, False): 1, (2, 0, 0, False): 1}
    assert Counter(rows(report_df)) == expected
    assert spark.conf.get(max_writers_key) == "1"


def test_handles_empty_input(spark):
    docs_df = create_df(spark, [(1, "a b")])
    items_df = create_df(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert rows(find_contamination(docs_df, items_df.limit(0))) == [
        (1, 2, 0, [], False)
    ]
    assert rows(find_contamination(docs_df.limit(0), items_df)) == []


def test_query_matches_reference_sql(spark, medium):
    assert_matches_sql(
        queries.decontamination(spark, medium), queries.decontamination, medium
    )
