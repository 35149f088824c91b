"""Test the factorisation machine classifier against reference formulas and on held-out labels."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from slidetally.llm import queries
from slidetally.llm.corpus import read
from slidetally.llm.quality import (
    QualityModel,
    SparseRows,
    remove_low_quality,
    score_quality,
    train_quality_model,
)
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, create_df, random_words
from tests.support import rows

LABELS_SCHEMA = "doc_id bigint, quality int"
MODEL = QualityModel(
    np.random.default_rng(1).normal(size=(7, 4)), np.zeros(0), np.ones(0), ()
)
ROWS = SparseRows(
    np.array([0, 2, 5, 1, 2]), np.array([1, -2, 0.5, 0.3, 1]), np.array([0, 3, 3, 5])
)


def test_linear_time_score_matches_pairwise_sum():
    weights = MODEL.parameters[:, 0]
    factors = MODEL.parameters[:, 1:]
    expected = []
    for start, end in zip(ROWS.offsets, ROWS.offsets[1:]):
        features = list(zip(ROWS.features[start:end], ROWS.values[start:end]))
        interactions = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(features, 2)
        )
        expected.append(
            weights[-1] + sum(weights[i] * x for i, x in features) + interactions
        )
    assert MODEL.log_odds(ROWS)[0] == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 0])

    def loss(delta: np.ndarray) -> float:
        log_odds = replace(MODEL, parameters=MODEL.parameters + delta).log_odds(ROWS)[0]
        return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)

    steps = 1e-6 * np.eye(MODEL.parameters.size).reshape(-1, *MODEL.parameters.shape)
    numerical_gradient = [(loss(step) - loss(-step)) / 2e-6 for step in steps]
    assert MODEL.gradient(ROWS, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_learns_interaction_between_word_and_metadata(spark):
    docs = [
        (n, ["red", "tan"][n % 2], ["news", "shop"][n // 2 % 2]) for n in range(200)
    ]
    labels = [(n, int(n % 4 in (0, 3))) for n in range(200)]
    docs_df = create_df(spark, docs, "doc_id bigint, text string, site string")
    model = train_quality_model(
        docs_df, create_df(spark, labels[:100], LABELS_SCHEMA), metadata=["site"]
    )
    assert rows(score_quality(docs_df, model).select("doc_id", "predicted")) == labels


def test_scores_edge_cases_and_samples_independently_of_partitioning(spark):
    rng = random.Random(5)
    good = [
        " ".join(random_words(rng, rng.randrange(20, 400))) + "." for _ in range(40)
    ]
    # Synthetic spam.
    spam = ["BUY!! NOW!! " * rng.randrange(10, 200) for _ in range(40)]
    texts = [*good, *spam, good[0] + " BUY!! NOW!!" * 50_000, *EDGE_CASE_TEXTS]
    docs_df = create_df(spark, [*enumerate(texts), (0, good[0]), (None, good[1])])
    docs_df = corpora.with_conflicting_columns(
        docs_df.selectExpr("*", "length(text) AS n_chars"), "score"
    )
    labels = [(n, int(n < 40)) for n in range(80)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    labels_df = corpora.with_conflicting_columns(
        create_df(spark, labels, LABELS_SCHEMA)
    )
    model, repartitioned_model = (
        train_quality_model(df, labels_df, ["n_chars"], max_rows=60)
        for df in (docs_df, docs_df.repartition(3))
    )
    assert np.array_equal(model.parameters, repartitioned_model.parameters)

    scored_df = score_quality(docs_df, model)
    scores, predicted = zip(*rows(scored_df.select("score", "predicted")))
    assert predicted[:81] == (1,) * 40 + (0,) * 41 and scores[-2:] == scores[:2]
    assert all(0 <= score <= 1 for score in scores)
    corpora.assert_conflicting_columns_preserved(scored_df)
    assert rows(remove_low_quality(docs_df, model).select("score")) == [
        ("score",)
    ] * sum(predicted)


def test_empty_labels_give_neutral_score_and_positive_prediction(spark):
    docs_df = create_df(spark, [(1, "text")])
    model = train_quality_model(docs_df, create_df(spark, [], LABELS_SCHEMA))
    assert rows(score_quality(docs_df, model)) == [(1, "text", 0.5, 1)]
    assert rows(score_quality(docs_df.limit(0), model)) == []


def test_predicts_held_out_labels(spark, medium):
    scored_df = queries.quality_classifier(spark, medium).join(
        read(spark, medium, "labels"), "doc_id"
    )
    predicted, actual = np.array(
        rows(scored_df.filter("held_out")["predicted", "quality"])
    ).T
    assert predicted[actual == 1].mean() > 0.97 and predicted[actual == 0].mean() < 0.1
