"""Test suffix arrays against a naive sort, and substring deduplication against a brute-force sliding window."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import queries
from blotter.llm.ragged import sizes_to_offsets, true_runs
from blotter.llm.substring_dedup import remove_repeats
from blotter.llm.suffix_array import suffix_arrays
from tests.llm.corpora import (
    make_edge_case_texts,
    random_text,
    replace_random_words,
    create_test_df,
)
from tests.support import (
    assert_rows,
    assert_scalable_plan,
    simulate_executor_loss,
    collect_rows,
)


def remove_duplicate_substrings(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: -np.inf if row[0] is None else row[0]
    ):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = True
            seen.add(window)
        starts, ends = (bounds.tolist() for bounds in true_runs(duplicate_mask))
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            int(duplicate_mask.sum()),
            starts,
            ends,
            retained_bytes,
        )
    return [results[row] for row in rows]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab", max_size=60).map(str.encode),
        min_size=1,
        max_size=6,
    )
)
def test_suffix_arrays_match_naive_sort(texts):
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    suffix_order = suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets)
    for text, start in zip(texts, offsets):
        assert list(suffix_order[start : start + len(text)] - start) == sorted(
            range(len(text)), key=lambda i: text[i:]
        )


@pytest.mark.parametrize("length", [100, 25])
def test_removes_exactly_the_bytes_of_later_duplicates(spark, length):
    rng = random.Random(3)
    passage = random_text(rng, 60)
    article = random_text(rng, 200)
    min_match = "".join(rng.choices("abcdefgh", k=length))
    texts = [
        f"{random_text(rng, 30)} {passage} {random_text(rng, 30)}" for _ in range(150)
    ]
    texts += [article] * 250 + [
        replace_random_words(rng, article, 3) for _ in range(20)
    ]
    texts += [
        min_match[:-1],
        min_match[-1:] + "!",
        min_match,
        min_match[1:],
        min_match,
        f"{min_match}{min_match}",
        f"{min_match}é{min_match}",
        "z" * (length + 1),
    ]
    rows = [
        *zip(rng.sample(range(-500, 500), len(texts)), texts),
        *make_edge_case_texts(1_000),
    ]

    deduplicated_df = remove_repeats(create_test_df(spark, rows), length=length)
    assert_scalable_plan(deduplicated_df)
    simulate_executor_loss(spark)
    flattened_df = deduplicated_df.select(
        "doc_id", "n_bytes", "n_removed", "spans.start", "spans.end", "kept"
    )
    assert_rows(flattened_df, remove_duplicate_substrings(rows, length))


def test_sample_corpus_matches_brute_force(spark, small_dir):
    expected = remove_duplicate_substrings(
        collect_rows(queries.load(spark, small_dir).select("doc_id", "text")), 100
    )
    digests = [
        (*fields, len(starts), hashlib.sha256(retained_bytes).hexdigest())
        for *fields, starts, _, retained_bytes in expected
    ]
    assert_rows(queries.repeated_passages(spark, small_dir), digests)


def test_empty_table_returns_no_rows(spark):
    assert remove_repeats(create_test_df(spark, [])).isEmpty()
