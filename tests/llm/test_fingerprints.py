"""Test the edit-distance embedding against a step-by-step walk, and the threshold check against full Levenshtein."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from blotter.llm import edit_bounds, fingerprints
from blotter.llm.fingerprints import (
    embed,
    fingerprint,
    fingerprint_similarity,
    within_edits,
)
from blotter.sources.tables import create_dataframe
from tests.brute_force import to_sorted_pandas
from tests.llm.corpora import (
    make_edge_case_texts,
    random_text,
    replace_random_words,
    create_test_df,
)


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def apply_random_edits(
    rng: random.Random, text: str, alphabet: str, n_edits: int
) -> str:
    # Synthetic corruption for testing: delete, insert or replace short substrings.
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        inserted = "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
        text = text[:position] + inserted + text[position + rng.randint(0, 4) :]
    return text


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 15))
def test_within_edits_matches_levenshtein(first, second, limit):
    assert within_edits(first, second, limit) == (levenshtein(first, second) <= limit)


def test_batched_embedding_matches_per_text_reference_walks():
    rng = random.Random(11)
    texts = ["", *(random_text(rng, rng.randrange(1, 400)) for _ in range(20))]
    moves = fingerprints._Walker(np.zeros(0, np.uint8), 42).by_walk
    for text, level, samples in zip(texts, *embed(pa.array(texts), 42)):
        symbols = [ord(char) % 255 + 1 for char in text] + [0]
        for walk in (0, fingerprints.NUM_WALKS - 1):
            position, emitted = 0, []
            for step in range(fingerprints.SAMPLES_PER_WALK << level):
                emitted.append(symbols[position] and symbols[position] % 63 + 1)
                position += moves[walk][step % len(moves[walk])][symbols[position]]
            assert list(samples[walk]) == emitted[
                (1 << level) - 1 :: 1 << level
            ] and position == len(text)


@pytest.mark.parametrize("alphabet", ["aaaaab", "abcdefgh \0\xfe", "aé語😀"])
@pytest.mark.parametrize("share", [0.02, 0.2])
def test_batch_verification_matches_levenshtein(monkeypatch, alphabet, share):
    rng, texts = random.Random(3), []
    # Generate synthetic texts, each with deliberately corrupted variants near the edit-distance threshold.
    for length in (1, 5, 11, 50, 64):
        original = rng.choices(alphabet, k=length)
        for _ in range(9):
            variant = list(original)
            for _ in range(rng.randint(0, int(share * length) + 1)):
                position = rng.randint(0, len(variant))
                variant[position : position + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            texts.append("".join(variant))
    rng.shuffle(texts)
    left, right = np.triu_indices(len(texts), 1)
    pairs = [(texts[a], texts[b]) for a, b in zip(left, right)]
    expected = [levenshtein(a, b) <= int(share * max(len(a), len(b))) for a, b in pairs]
    verify = fingerprints.EditMatcher(share).verifier(
        pa.array(texts), np.array([0, len(texts)])
    )
    assert verify(left, right).tolist() == expected and not len(
        verify(left[:0], right[:0])
    )

    monkeypatch.setattr(fingerprints, "_FEWEST_VECTORISED", 1)
    monkeypatch.delattr(fingerprints, "within_edits")
    assert verify(left, right).tolist() == expected


def test_skips_alignment_for_most_pairs_in_large_near_duplicate_cluster(monkeypatch):
    rng = random.Random(17)
    alignment_counts = []
    original_align = fingerprints._EditVerifier._together
    original = random_text(rng, 600)[:1_500]
    texts = [
        apply_random_edits(rng, original, "abcdefgh ", rng.randint(2, 16))
        for _ in range(100)
    ]
    left, right = np.triu_indices(len(texts), 1)
    pairs = [(texts[a], texts[b]) for a, b in zip(left, right)]
    expected = [within_edits(a, b, int(0.02 * max(len(a), len(b)))) for a, b in pairs]

    def count_and_align(verifier, shorter, longer, limits):
        alignment_counts.append(len(limits))
        return original_align(verifier, shorter, longer, limits)

    monkeypatch.setattr(fingerprints._EditVerifier, "_together", count_and_align)
    verify = fingerprints.EditMatcher().verifier(
        pa.array(texts), np.array([0, len(texts)])
    )
    assert verify(left, right).tolist() == expected and 0.1 < np.mean(expected) < 0.9
    assert sum(alignment_counts) < len(pairs) / 3


@pytest.mark.parametrize("alphabet", ["aaaaab", "abc", "abcdefgh \0\xfe", "aš語😀"])
@pytest.mark.parametrize("piece", [3, 8, 32])
def test_pivot_bounds_do_not_change_verification_results(monkeypatch, alphabet, piece):
    monkeypatch.setattr(edit_bounds, "_PIECE", piece)
    monkeypatch.setattr(fingerprints, "_PAIRS_PER_BOUND", 0)
    monkeypatch.setattr(fingerprints, "_CELLS_PER_BOUND", 0)
    rng = random.Random(piece)
    for length in (2, 20, 45, 70, 100):
        original = "".join(rng.choices(alphabet, k=length))
        texts = [
            apply_random_edits(rng, original, alphabet, rng.randint(0, 4))
            for _ in range(12)
        ]
        left, right = np.triu_indices(len(texts), 1)
        distances = np.array(
            [levenshtein(texts[a], texts[b]) for a, b in zip(left, right)]
        )
        for pivot in (original, texts[0], original[::-1], ""):
            for limit in (1, 4, 9, 40):
                lower_bounds = edit_bounds.edit_distance_lower_bounds(
                    pivot, pa.array(texts), limit
                )[left, right]
                assert (lower_bounds <= distances)[distances <= limit].all()

        limits = [
            int(0.1 * max(len(texts[a]), len(texts[b]))) for a, b in zip(left, right)
        ]
        verify = fingerprints.EditMatcher(0.1).verifier(
            pa.array(texts), np.array([0, len(texts)])
        )
        for subset in (slice(40, None), slice(None)):
            assert (
                verify(left[subset], right[subset]) == (distances <= limits)[subset]
            ).all()


def test_consensus_recovers_original_from_corrupted_copies():
    rng = random.Random(18)
    original = random_text(rng, 400)
    assert (
        edit_bounds.build_consensus(
            [apply_random_edits(rng, original, "#", 5) for _ in range(20)], 40
        )
        == original
    )


def test_similarity_decreases_with_edit_distance(spark):
    rng, pairs = random.Random(12), []
    for _ in range(60):
        text, other = random_text(rng, n_words := rng.randint(100, 900)), random_text(
            rng, n_words
        )
        midpoint = len(text) // 2
        variants = [
            text,
            replace_random_words(rng, text, 1),
            text[:midpoint] + other[:midpoint],
            other,
        ]
        pairs += [(kind, text, variant) for kind, variant in enumerate(variants)]
    pairs_df = create_dataframe(spark, pairs, "kind int, a string, b string")
    scores = to_sorted_pandas(
        pairs_df.select(
            "kind",
            fingerprint_similarity(fingerprint("a"), fingerprint("b")).alias("near"),
        )
    )
    identical, one_word_changed, half_changed, unrelated = scores.groupby(
        "kind"
    ).near.mean()
    assert (
        identical == 1 > one_word_changed > 0.7 > half_changed > 0.45
        and unrelated < 0.15
    )


def test_edge_case_fingerprints_depend_only_on_text(spark):
    df = (
        create_test_df(spark, make_edge_case_texts(0))
        .select("text", fingerprint("text").alias("f"))
        .fillna("")
    )
    result = to_sorted_pandas(
        df.withColumns(
            {
                "own": fingerprint_similarity("f", "f"),
                "nonsense": fingerprint_similarity("f", lit("x")),
            }
        )
    )
    assert (
        result.f.nunique()
        == result.text.nunique()
        == len(result[["f", "text"]].drop_duplicates())
    )
    assert (
        (result.f.str.len() == 257).all()
        and (result.own == 1).all()
        and result.nonsense.isna().all()
    )
    assert create_test_df(spark, []).select(fingerprint("text")).collect() == []
