"""Test the toxicity network's gradients, windowing and predictions on held-out texts. The insults are made up."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries, toxicity
from blotter.llm.attention_network import STRIDE, WINDOW, Reading, WindowForwardPass
from blotter.llm.gru import init_layer
from blotter.sources.tables import create_dataframe
from tests.brute_force import to_sorted_pandas, pairwise_auc
from tests.llm.corpora import make_edge_case_texts, random_text, create_test_df
from tests.llm.gradients import assert_gradient

INSULTS = ("blorfwit", "blorfhead", "blorfish", "snazzle")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(19)
    insults = [rng.choice(INSULTS) if i % 4 == 0 else "" for i in range(240)]
    texts = [
        f"{random_text(rng, rng.randrange(90))} {insult} {random_text(rng, rng.randrange(90))}"
        for insult in insults
    ]
    labels = [
        *enumerate(int(bool(insult)) for insult in insults),
        (1_000, 0),
        (1_001, None),
        (None, 1),
    ]
    docs = create_test_df(spark, [*enumerate(texts), *make_edge_case_texts(1_000)])
    settings = toxicity.TrainingSettings(max_texts=150, steps=150)
    return toxicity.fit_toxicity(
        docs, create_dataframe(spark, labels, LABEL_SCHEMA), training=settings
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(20)
    layers = init_layer(rng, "forward", 3, 4, 1.0) | init_layer(
        rng, "backward", 3, 4, 1.0
    )
    weights = {name: values.astype(float) for name, values in layers.items()}
    weights |= {"heads": rng.normal(size=(2, 4, 2)), "bias": np.zeros(1)}
    vectors = rng.normal(size=(6, 2, 3))
    mask = np.arange(6)[:, None] < [6, 3]
    d_logits = np.array([0.7, -1.3])
    d_vectors, gradients = WindowForwardPass(weights, vectors, mask).backward(d_logits)
    for values, gradient in [
        (vectors, d_vectors),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        assert_gradient(
            lambda: WindowForwardPass(weights, vectors, mask).logits @ d_logits,
            values,
            gradient,
        )


def test_overlapping_windows_cover_every_word():
    lengths = np.array(
        [0, 1, WINDOW, WINDOW + 1, WINDOW + STRIDE, WINDOW + STRIDE + 1, 500]
    )
    coverage = (
        Reading.of(pa.array(["word " * n for n in lengths])).n_windows() - 1
    ) * STRIDE + WINDOW
    assert (
        STRIDE < WINDOW
        and (coverage >= lengths).all()
        and (coverage - STRIDE < np.maximum(lengths, WINDOW)).all()
    )


def test_detects_single_insult_in_long_text_and_with_unseen_spelling(spark, network):
    long_text = random_text(random.Random(21), 20_000)
    texts = [
        long_text,
        f"{long_text} Snazzle!",
        f"blorfwit {long_text}",
        "skald blorfwits orn",
    ]
    result = to_sorted_pandas(
        toxicity.score_toxicity(create_test_df(spark, list(enumerate(texts))), network),
        "doc_id",
    )
    assert list(result.score >= queries.TOXICITY_THRESHOLD) == [False, True, True, True]
    assert (
        20_000 - WINDOW < result.worst_word[1] <= 20_000 and result.worst_word[2] == 0
    )


def test_edge_case_rows_are_scored_as_non_toxic(spark, network):
    result = to_sorted_pandas(
        toxicity.score_toxicity(create_test_df(spark, make_edge_case_texts(0)), network)
    )
    assert (
        len(result) == len(make_edge_case_texts(0))
        and result.score.between(0, 0.5).all()
    )
    assert toxicity.score_toxicity(create_test_df(spark, []), network).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2, 0)]])
def test_scores_are_low_without_toxic_training_examples(spark, labels):
    docs = create_test_df(spark, [(1, None), (2, "snazzle")])
    settings = toxicity.TrainingSettings(steps=5)
    model = toxicity.fit_toxicity(
        docs, create_dataframe(spark, labels, LABEL_SCHEMA), training=settings
    )
    assert (
        to_sorted_pandas(toxicity.score_toxicity(docs, model))
        .score.between(0, 0.2)
        .all()
    )


def test_predicts_labels_of_held_out_sample_documents(spark, sample_dir):
    result = to_sorted_pandas(
        queries.toxicity_scores(spark, sample_dir).join(
            queries.load(spark, sample_dir, "labels"), "doc_id"
        )
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result.doc_id
    ]
    held_out = result[result.held_out]
    assert (held_out.predicted == held_out.toxic).mean() > 0.93 and pairwise_auc(
        held_out.toxic, held_out.score
    ) > 0.88
