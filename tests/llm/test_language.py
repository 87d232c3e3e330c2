"""Test Kneser-Ney models against a reference implementation, and language identification on held-out texts."""

import random
import string
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from blotter.llm import batches, language, queries
from blotter.llm.kneser_ney import CharacterModel, character_ngrams
from tests.brute_force import to_sorted_pandas
from tests.llm.corpora import make_edge_case_texts, random_text, create_test_df
from tests.support import assert_rows, collect_rows


def kneser_ney(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    backoff_prob = kneser_ney(Counter(seen[1:] for seen in counts), ngram[1:])
    context_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def four_grams(text: str) -> list[str]:
    return [f"   {text} "[start : start + 4] for start in range(len(text) + 1)]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(13)
    rows = [
        (n, random_text(rng, rng.randint(5, 120), lang), lang)
        for n, lang in enumerate(["north", "south"] * 120)
    ]
    return create_test_df(
        spark,
        [
            *rows,
            *make_edge_case_texts(1_000),
            (2_000, None, "silent"),
            (2_001, "123", "silent"),
        ],
    )


@pytest.fixture(scope="module")
def identifier(labelled) -> language.LanguageIdentifier:
    return language.fit_identifier(labelled)


def test_probabilities_match_reference_and_sum_to_one():
    rng = random.Random(14)
    train_text = random_text(rng, 150)
    query_text = random_text(rng, 8) + " " + random_text(rng, 3, "south")
    ngrams, _ = character_ngrams(
        pa.array(["", train_text.upper().replace(" ", ", 7 "), "?"])
    )
    model = CharacterModel.from_counts(*np.unique(ngrams, return_counts=True))
    query_ngrams, _ = character_ngrams(pa.array([query_text]))
    expected = [
        kneser_ney(Counter(four_grams(train_text)), ngram)
        for ngram in four_grams(query_text)
    ]
    np.testing.assert_allclose(model.probabilities(query_ngrams), expected)
    for ngram in query_ngrams[::20]:
        assert model.probabilities(
            ngram >> 16 << 16 | np.arange(2**16, dtype=np.uint64)
        ).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_only_unknown_ones(spark, identifier):
    rng = random.Random(15)
    known_rows = [
        (0, random_text(rng, rng.randint(2, 200), lang), lang)
        for lang in ["north", "south"] * 50
    ]
    known_rows.append(
        (
            0,
            random_text(rng, 150, "south") + " " + random_text(rng, 60, "north"),
            "south",
        )
    )
    unknown_rows = [
        (1, random_text(rng, 30, "east")),
        (1, "".join(rng.choices(string.ascii_lowercase + " ", k=300))),
    ]
    result = to_sorted_pandas(
        language.identify_language(
            create_test_df(spark, known_rows + unknown_rows), identifier
        )
    )
    assert (
        result.rejected.equals(result.doc_id == 1)
        and result.score.between(0.5, 1).all()
    )
    assert (result.lang_pred == result.lang).equals(result.doc_id == 0) and set(
        result.lang_pred
    ) == {"north", "south"}


def test_drop_rejected_serializes_valid_text_once_and_preserves_invalid_utf8(
    spark, identifier, monkeypatch
):
    # The second text is deliberately corrupted with a synthetic invalid UTF-8 byte.
    rng = random.Random(16)
    captured_dfs = []
    map_batches = batches.map_batches
    valid_text = random_text(rng, 60)
    corrupted_text = random_text(rng, 60)
    source_df = create_test_df(spark, [(1, valid_text), (2, corrupted_text), (3, None)])
    docs = source_df.selectExpr(
        "doc_id AS rejected",
        "if(doc_id = 2, concat(text, string(X'FF')), text) AS `the.text`",
    )
    monkeypatch.setattr(
        batches,
        "map_batches",
        lambda df, *args: captured_dfs.append(df) or map_batches(df, *args),
    )

    filtered_df = language.drop_rejected(docs, identifier, "the.text").selectExpr(
        "rejected", "hex(`the.text`)"
    )
    assert_rows(
        filtered_df,
        [
            (1, valid_text.encode().hex().upper()),
            (2, corrupted_text.encode().hex().upper() + "FF"),
        ],
    )
    assert (
        sum(
            row.count(valid_text.encode())
            for (row,) in collect_rows(
                captured_dfs[0].selectExpr("binary(string(struct(*)))")
            )
        )
        == 1
    )


def test_text_without_letters_is_undetermined(spark, identifier):
    rows = [*make_edge_case_texts(0), (20, "\u0301")]
    result = language.identify_language(create_test_df(spark, rows), identifier)
    expected = [
        (doc_id, 0.0, True)
        for doc_id, text in rows
        if not any(map(str.isalpha, text or ""))
    ]
    assert_rows(
        result.where("lang_pred = 'und'").select("doc_id", "score", "rejected"),
        expected,
    )
    assert result.count() == len(rows)


def test_pruned_model_still_identifies_languages(labelled):
    pruned = language.fit_identifier(labelled, max_ngrams=600)
    assert all(len(model.hashes) <= 8 * 300 for model in pruned.models.values())
    assert (
        language.identify_language(labelled, pruned).where("lang = lang_pred").count()
        == 240
    )


def test_learns_rare_ngrams_of_high_volume_language(spark):
    rng = random.Random(16)
    texts = ["ab " * 5_000, random_text(rng, 20, "east")]
    fitted = language.fit_identifier(
        create_test_df(spark, [(0, text, "north") for text in texts]), max_ngrams=1_000
    )
    ngrams, counts = np.unique(character_ngrams(pa.array(texts))[0], return_counts=True)
    expected = CharacterModel.from_counts(ngrams, counts).probabilities(ngrams)
    np.testing.assert_allclose(fitted.models["north"].probabilities(ngrams), expected)


def test_models_too_large_to_broadcast_give_same_results(spark, labelled, identifier):
    rng = random.Random(17)
    join_identifier = language.fit_identifier(labelled, max_ngrams=100)
    rows = [
        (n, random_text(rng, 40, lang))
        for n, lang in enumerate(["north", "south", "east"] * 5)
    ]
    docs = create_test_df(spark, [*rows, *make_edge_case_texts(100)])
    actual, expected = (
        language.identify_language(docs, fitted)
        .toPandas()
        .sort_values(["doc_id", "text"], ignore_index=True)
        for fitted in (join_identifier, identifier)
    )
    pd.testing.assert_frame_equal(actual, expected, rtol=1e-12, atol=0)
    assert join_identifier.calibration == {
        lang: pytest.approx(moments) for lang, moments in identifier.calibration.items()
    }
    assert sum(len(model.hashes) for model in join_identifier.models.values()) == 100


def test_untrained_identifier_rejects_only_texts_without_letters(spark):
    docs = create_test_df(spark, [(1, "a word"), (2, "1")])
    untrained = language.fit_identifier(create_test_df(spark, []))
    assert_rows(
        language.identify_language(docs, untrained).select("lang_pred", "rejected"),
        [("und", False), ("und", True)],
    )
    assert (
        language.drop_rejected(docs, untrained).collect()
        == docs.where("doc_id = 1").collect()
    )


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    result = to_sorted_pandas(
        queries.document_languages(spark, sample_dir).join(
            queries.load(spark, sample_dir), "doc_id"
        )
    )
    assert list(result.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[
        result.held_out
    ].mean() > 0.98 and result.rejected.mean() < 0.005
