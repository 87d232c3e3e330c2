"""Test the recurrent language model's gradients, probabilities and scores against reference calculations."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from blotter.llm import lm_scoring, recurrent_lm
from blotter.llm.gru import GruForwardPass, GruInferenceLayer
from blotter.llm.ragged import sizes_to_offsets
from blotter.llm.recurrent_lm import END, FactoredSoftmax
from blotter.llm.words import WORD_PATTERN
from tests.brute_force import to_sorted_pandas
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_texts,
    random_text,
    create_test_df,
)
from tests.llm.gradients import assert_gradient
from tests.support import assert_rows

NUM_SLOTS = 400
LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str | None]:
    return [*re.findall(WORD_PATTERN, (text or "").translate(LOWER_CASE)), None]


@pytest.fixture
def weights() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(16)
    initial_weights = recurrent_lm.initial_weights(np.ones(NUM_SLOTS), 3, 4, seed=1)
    return {
        name: values + rng.normal(0, 0.4, values.shape)
        for name, values in initial_weights.items()
    }


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(17)
    inputs = rng.normal(size=(5, 2, 3))
    state = rng.normal(size=(2, 4))
    targets = rng.integers(200, size=10)
    carry_mask = rng.random((5, 2, 1)) < 0.8

    def forward() -> tuple[GruForwardPass, FactoredSoftmax]:
        layer = GruForwardPass(weights, "gru", inputs, state, carry_mask)
        return layer, FactoredSoftmax(weights, layer.states.reshape(10, 4), targets)

    layer, softmax = forward()
    d_states, gradients = softmax.backward()
    d_inputs, layer_gradients = layer.backward(d_states.reshape(5, 2, 4))
    gradients |= layer_gradients
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in gradients),
    ]:
        assert_gradient(
            lambda: -forward()[1].log_probabilities.mean(), values, gradient
        )


def test_factored_softmax_sums_to_one(weights):
    softmax = FactoredSoftmax(
        weights,
        np.tile([0.3, -0.8, 0.1, 0.9], (NUM_SLOTS, 1)),
        np.arange(NUM_SLOTS)[::-1],
    )
    assert np.exp(softmax.log_probabilities).sum() == pytest.approx(1)


def test_precomputed_gate_inputs_give_same_states_as_forward_pass(weights):
    rng = np.random.default_rng(19)
    slots = rng.integers(NUM_SLOTS, size=(30, 5))
    initial_state = rng.uniform(-1, 1, (5, 4))
    inference_layer = GruInferenceLayer(weights, "gru", weights["embeddings"])
    for state in (None, initial_state):
        expected = GruForwardPass(
            weights, "gru", weights["embeddings"][slots], state
        ).states
        np.testing.assert_allclose(
            inference_layer.states(slots, state), expected, rtol=0, atol=1e-13
        )


def test_windowed_scoring_matches_full_document_scoring(weights, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "_SCORED_AT_ONCE", 12)
    monkeypatch.setattr(recurrent_lm, "_SCORING_LANES", 3)
    docs = [
        np.append(np.random.default_rng(n).integers(1, NUM_SLOTS, n), END)
        for n in (0, 40, 3, 4, 11, 40, 1)
    ]
    expected = []
    for tokens in docs:
        states = GruForwardPass(
            weights, "gru", weights["embeddings"][np.roll(tokens, 1)][:, None]
        ).states[:, 0]
        expected.append(
            FactoredSoftmax(weights, states, tokens).log_probabilities.sum()
        )
    offsets = sizes_to_offsets(np.array([len(tokens) for tokens in docs]))
    np.testing.assert_allclose(
        recurrent_lm.log_likelihoods(weights, np.concatenate(docs), offsets), expected
    )


def test_counts_are_exact_and_network_beats_unigram_baseline(spark):
    rng = random.Random(18)
    phrase = "One two three four five six".split()
    texts = [
        " ".join([random_text(rng, 150, lang), *phrase * 4])
        for lang in list(SYLLABLES) * 100
    ]
    train_rows = [*enumerate(texts[:270]), *make_edge_case_texts(1_000)]
    eval_rows = [
        *train_rows,
        *enumerate(texts[270:], 270),
        (500, " ".join(phrase * 5)),
        (501, " ".join(phrase[::-1] * 5)),
    ]
    eval_rows.append((502, "unheard " * 300))

    settings = lm_scoring.TrainingSettings(
        rounds=2, shard_tokens=20_000, frequent_words=0
    )
    model = lm_scoring.fit_language_model(
        create_test_df(spark, train_rows), training=settings
    )
    result = lm_scoring.score_documents(
        create_test_df(spark, eval_rows), model, keep=["doc_id", "score"]
    )
    assert result.columns == ["doc_id", *lm_scoring.SCORE_COLUMNS]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    expected = []
    for doc_id, text in eval_rows:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                base_score,
            )
        )
    assert len(counts) > len(model.frequent)
    assert_rows(result.drop("score"), expected, 1e-6)

    scores = to_sorted_pandas(result).set_index("doc_id")
    held_out = scores.loc[range(270, 300)]
    assert (scores.score < 0).all() and (
        (held_out.score - held_out.base_score) / held_out.n_tokens
    ).mean() > 0.15
    assert scores.score[500] > scores.score[501] + 10


def test_model_fitted_on_empty_corpus_still_scores(spark):
    model = lm_scoring.fit_language_model(create_test_df(spark, []))
    (row,) = lm_scoring.score_documents(
        create_test_df(spark, [(1, "two words")]), model
    ).collect()
    assert (
        row[:4] == (1, 3, 0, 0)
        and row.base_score == pytest.approx(0)
        and -12 < row.score < 0
    )
    assert lm_scoring.score_documents(create_test_df(spark, []), model).isEmpty()


def test_counts_are_exact_for_word_skewed_only_at_scoring_time(spark, no_broadcast):
    train_text = " ".join([*(f"w{i}" for i in range(40))] * 2 + ["seldom"])
    settings = lm_scoring.TrainingSettings(classes=4, frequent_words=0)
    model = lm_scoring.fit_language_model(
        create_test_df(spark, [(0, train_text)]), training=settings
    )
    assert "seldom" not in model.frequent.to_pylist()

    scored_df = lm_scoring.score_documents(
        create_test_df(spark, [(n, "seldom never " * n) for n in range(60)]), model
    )
    pair_score = math.log10(1.5 * 0.5 / 103.5**2)
    end_score = math.log10(1.5 / 103.5)
    assert_rows(
        scored_df.drop("score"),
        [(n, 2 * n + 1, n + 1, 82, n * pair_score + end_score) for n in range(60)],
        1e-6,
    )
