"""Test language identification against brute-force segmentation and on held-out documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from slidetally.llm import queries
from slidetally.llm.corpus import read
from slidetally.llm.language import (
    Lattice,
    PieceVocabulary,
    identify_language,
    train_language_model,
)
from tests.llm import corpora
from tests.llm.corpora import create_df
from tests.support import rows

VOCABULARY = PieceVocabulary(
    [" a", " ab", "ab", "ba", "aba", "bb", "é", "abé", "abbab"]
)
WORDS = ["a", "abab", "abbabé", "baba", "z", "éé"]
LABELLED_SCHEMA = "lang string, text string"


def segmentations(data: bytes) -> Iterator[list[int]]:
    if not data:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if data.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(data[len(piece) :]))


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    probs = np.random.default_rng(1).dirichlet(np.ones(len(VOCABULARY.pieces)), 2).T
    lang_ids = np.arange(len(WORDS)) % 2
    word_counts = np.arange(len(WORDS)) + 1
    likelihoods = []
    expected_counts = np.zeros(probs.shape)
    for word, lang, count in zip(WORDS, lang_ids, word_counts):
        paths = list(segmentations(f" {word}".encode()))
        likelihoods.append(sum(probs[path].prod(axis=0) for path in paths))
        for path in paths:
            np.add.at(
                expected_counts[:, lang],
                path,
                count * probs[path, lang].prod() / likelihoods[-1][lang],
            )
    lattice = Lattice(VOCABULARY, pa.array(WORDS))
    assert lattice.log_likelihoods(np.log(probs)) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(
        np.log(probs), lang_ids, word_counts
    ) == pytest.approx(expected_counts)


def test_handles_edge_case_rows(spark):
    training = [("x", "abab ab"), ("y", "zz éz"), (None, "ab"), ("w", None)] * 2
    model = train_language_model(
        create_df(spark, training, LABELLED_SCHEMA), VOCABULARY
    )
    texts = [None, "", "12 + 3 ½ 😀", "AB", "AB", "É", "ab " * 500 + "z" * 20_000]
    docs_df = corpora.with_conflicting_columns(
        create_df(spark, [(None, text) for text in texts]), "score"
    )
    predictions_df = identify_language(docs_df, model)
    langs, scores = zip(*rows(predictions_df.select("lang_pred", "score")))
    assert langs == ("und", "und", "und", "x", "x", "y", "y")
    assert scores[:3] == (0, 0, 0) and all(0.5 < score <= 1 for score in scores[3:])
    corpora.assert_conflicting_columns_preserved(predictions_df)


@pytest.mark.parametrize(
    "training, expected", [([("y", "ab"), ("x", "ab")], ("x", 0.5)), ([], ("und", 0))]
)
def test_handles_tied_scores_and_empty_training_set(spark, training, expected):
    model = train_language_model(
        create_df(spark, training, LABELLED_SCHEMA), VOCABULARY, iterations=1
    )
    assert rows(identify_language(create_df(spark, [(1, "ab")]), model)) == [
        (1, "ab", *expected)
    ]
    assert rows(identify_language(create_df(spark, []), model)) == []


def test_accuracy_on_held_out_documents(spark, medium):
    predictions_df = queries.language_id(spark, medium).join(
        read(spark, medium, "documents"), "doc_id"
    )
    correct = [
        pred == lang
        for pred, lang in rows(predictions_df.filter("held_out")["lang_pred", "lang"])
    ]
    assert len(correct) > 150 and np.mean(correct) > 0.97
