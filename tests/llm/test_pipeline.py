"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from slidetally.llm.corpus import SCHEMAS, read
from slidetally.llm.vocabularies import WORD_TOKENIZER, resolve_vocabulary_path
from slidetally.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import create_df, random_words
from tests.support import rows


def write_corpus(spark, corpus_dir, texts: list[tuple], labels=(), benchmark=()) -> str:
    documents = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    for name, values in {
        "documents": documents,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        create_df(spark, values, SCHEMAS[name]).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)

    def random_text(n_words: int) -> str:
        return " ".join(random_words(rng, n_words))

    clean_docs = {n: f"{random_text(60)}\n{random_text(90)}" for n in range(30)}
    unique_text = random_text(100)
    question = random_text(12)
    dirty_docs = {
        **{n: f"BUY{n}!! NOW!! " * n for n in range(30, 50)},
        50: clean_docs[1],
        51: f"{clean_docs[2]} edited",
        52: f"{clean_docs[3].splitlines()[0]} {unique_text}",
        53: f"{random_text(80)} {question} {random_text(40)}",
    }
    labels = [(n, int(n < 30)) for n in range(10, 45)]
    corpus_dir = write_corpus(
        spark, tmp_path, (clean_docs | dirty_docs).items(), labels, [("q", question)]
    )

    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id: row.text for row in result} == clean_docs | {52: unique_text}
    reference = Tokenizer.from_file(resolve_vocabulary_path(WORD_TOKENIZER))
    for row in result:
        assert row.token_ids == reference.encode(row.text, add_special_tokens=False).ids
        assert (row.n_chars, row.decoded) == (
            len(row.text),
            reference.decode(row.token_ids),
        )


def test_each_stage_handles_edge_cases_and_preserves_columns(spark, tmp_path):
    texts = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "a b " * 50_000),
    ]
    corpus_dir = write_corpus(spark, tmp_path, texts)
    docs_df = corpora.with_conflicting_columns(
        read(spark, corpus_dir, "documents"), "score", "n_words"
    )
    for _, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, corpus_dir), "stage")
        assert docs_df.columns[: len(input_columns)] == input_columns
    corpora.assert_conflicting_columns_preserved(docs_df)
    assert sorted(rows(docs_df["doc_id", "text"])) == [
        (1, None),
        (2, ""),
        (3, "twice"),
        (4, "a b "),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []
