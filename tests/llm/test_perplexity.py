"""Test language model scoring: token counts, normalisation and held-out gain over unigrams."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from slidetally.llm import perplexity, queries
from slidetally.llm.log_bilinear import LogBilinear
from slidetally.llm.perplexity import score_texts, train_text_model
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_df,
    random_words,
    split_words,
)
from tests.support import rows

SEQUENTIAL_TEXTS = [
    " ".join(f"w{n % 40}" for n in range(start, start + 50)) for start in range(80)
]
TRAINING_TEXTS = [
    *SEQUENTIAL_TEXTS,
    " ".join(random_words(random.Random(1), 600)),
    *EDGE_CASE_TEXTS,
    "one",
]


def tokenize_text(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), ""]


@pytest.fixture(scope="module")
def model(spark):
    """Train a model that keeps only frequent tokens in task memory, forcing a join for the rest."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(perplexity, "_HELD_SHARE", 500)
        return train_text_model(
            create_df(spark, [(None, text) for text in TRAINING_TEXTS]), symbols=290
        )


def test_token_counts_and_unigram_score_match_reference(spark, model):
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize_text(text))
    smoothed_total = counts.total() + len(counts) + 1
    docs = [
        *enumerate([*TRAINING_TEXTS, "never seen w1", "w2 " * 100_000 + "ONE"]),
        (0, TRAINING_TEXTS[0]),
    ]
    scored_df = score_texts(
        corpora.with_conflicting_columns(create_df(spark, docs), "score"), model
    )
    corpora.assert_conflicting_columns_preserved(scored_df)
    results = scored_df.collect()
    assert Counter(row.doc_id for row in results) == Counter(
        doc_id for doc_id, _ in docs
    )
    for row in results:
        token_counts = [counts[token] for token in tokenize_text(docs[row.doc_id][1])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.train_tokens == counts.total() and -math.inf < row.score < 0
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / smoothed_total) for c in token_counts)
        )


def test_score_is_sum_of_normalised_log_probabilities(spark, model):
    counts = dict(rows(model.counts.select("token", "count")))
    lexicon, network = model.lexicon, model.network
    token_to_symbol = {
        token: lexicon.read(pa.array([token])).symbols[0] for token in [*counts, "new"]
    }
    masses = Counter({symbol: 1 for symbol in lexicon._ending_symbols})
    for token, count in counts.items():
        masses[token_to_symbol[token]] += count + 1
    assert np.exp(lexicon.log_masses) == pytest.approx(
        [masses[n] for n in range(len(masses))]
    )

    text = "w3 w4 new one"
    expected = 0
    all_symbols = np.arange(network.n_symbols)
    tokens = ["", "", *tokenize_text(text)]
    for prev2, prev1, token in zip(tokens, tokens[1:], tokens[2:]):
        context = network.context_of(token_to_symbol[prev1], token_to_symbol[prev2])
        exp_scores = np.exp(
            network.scores(np.full(len(all_symbols), context), all_symbols)
        )
        emission_prob = (counts.get(token, 0) + 1) / masses[token_to_symbol[token]]
        expected += math.log10(
            exp_scores[token_to_symbol[token]] / exp_scores.sum() * emission_prob
        )
    scored_df = score_texts(
        create_df(spark, [(0, "before"), (1, text)]).coalesce(1), model
    )
    assert scored_df.filter("doc_id = 1").first().score == pytest.approx(
        expected, rel=1e-4
    )


def test_score_depends_on_word_order(spark, model):
    texts = [SEQUENTIAL_TEXTS[3], " ".join(reversed(SEQUENTIAL_TEXTS[3].split()))]
    forwards, backwards = sorted(
        score_texts(create_df(spark, enumerate(texts)), model).collect()
    )
    assert (
        forwards.score > forwards.base_score + 20
        and backwards.score < backwards.base_score
    )


def test_distinguishes_rare_context_words_at_distance_two(spark):
    texts = [f"a{n} and b{n}" for n in range(60)] * 40 + SEQUENTIAL_TEXTS * 2
    trained_model = train_text_model(
        create_df(spark, enumerate(texts)).coalesce(1), stages=1
    )
    eval_texts = ["a58 and b58", "a59 and b59", "a58 and b59", "a59 and b58"]
    scores = dict(
        rows(
            score_texts(create_df(spark, enumerate(eval_texts)), trained_model)[
                "doc_id", "score"
            ]
        )
    )
    assert scores[0] + scores[1] > scores[2] + scores[3] + 1


def test_log_normalisers_cover_all_symbol_pairs():
    rng = np.random.default_rng(3)
    all_symbols = np.arange(700)
    network = LogBilinear(np.log(rng.dirichlet(np.ones(700))), 4)
    network.parameters = rng.normal(size=network.parameters.size)
    normalisers = network.log_normalisers()
    assert len(normalisers) == 700**2
    for context in rng.integers(700**2, size=200):
        expected = np.logaddexp.reduce(
            network.scores(np.full(700, context), all_symbols)
        )
        assert normalisers[context] == pytest.approx(expected, abs=1e-4)


def test_noise_contrastive_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    network = LogBilinear(np.log(np.full(5, 0.2)), 3)
    network.parameters = initial_params = rng.normal(size=network.parameters.size)
    contexts = rng.integers(network.n_contexts, size=16)
    symbols = rng.integers(5, size=16)
    gradient = network.gradient(contexts, symbols)
    network._parts(gradient)[2] *= len(symbols)

    def loss(delta: np.ndarray) -> float:
        network.parameters = initial_params + delta
        scores = network.scores(np.repeat(contexts, 16), np.tile(symbols, 16)).reshape(
            16, 16
        )
        log_odds = scores - np.log(15 * 0.2)
        return np.logaddexp(0, log_odds).sum() - log_odds.trace()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(initial_params))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_handles_empty_input(spark, model):
    assert rows(score_texts(create_df(spark, []), model)) == []
    untrained_model = train_text_model(create_df(spark, []), stages=1)
    (row,) = rows(score_texts(create_df(spark, [(1, "a b")]), untrained_model))
    assert row[:5] == (1, 3, 0, 0, 0) and row[5] == pytest.approx(
        -3 * math.log10(256), abs=0.1
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small):
    held_out_df = queries.lm_scoring(spark, small).filter("held_out")
    n_tokens, base_score, score = np.array(
        rows(held_out_df["n_tokens", "base_score", "score"])
    ).sum(axis=0)
    assert (score - base_score) / n_tokens > 0.05
