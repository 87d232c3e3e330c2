"""Test source mixing against a reference that apportions one block at a time."""

import random
import re
from collections import Counter

import pytest

from blotter.llm import mixing, queries
from blotter.llm.words import WORD_PATTERN
from blotter.sources.tables import create_dataframe
from tests.brute_force import to_sorted_pandas
from tests.llm.corpora import make_edge_case_texts, random_text, create_test_df
from tests.support import (
    assert_rows,
    assert_scalable_plan,
    get_physical_plan,
    collect_rows,
)

SETTINGS = mixing.MixSettings(block_words=16, shard_words=2_000)


def capped_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        weights, capped = {
            source: weights[source] for source in weights.keys() - newly_capped.keys()
        }, capped | newly_capped


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(2)
    sources = ["big"] * 6 + ["Z", "é", "\uffff", "😀", "😀", "", None]
    regular_rows = [
        (doc_id, random_text(rng, rng.randrange(400)), None, rng.choice(sources))
        for doc_id in range(200)
    ]
    return [
        *regular_rows,
        *((*row, None, "big") for row in make_edge_case_texts(200)),
        (300, None, None, "wordless"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows) -> mixing.MixPlan:
    sizes = mixing.compute_document_sizes(create_test_df(spark, rows))
    return mixing.plan_mix(sizes, mixing.cyclic_weights(sizes, (3, 1, 2)), SETTINGS)


def test_quotas_match_sainte_lague_apportionment(spark):
    targets = {"a": 530.0, "b": 240.0, "c": 240.0, "d": 80.0, "e": 1.0, None: 240.0}
    allocated, expected = Counter(), {}
    for block in range(103):
        next_source = max(
            targets, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        expected.setdefault((block // 7, next_source), [allocated[next_source], 0])[
            1
        ] += 1
        allocated[next_source] += 1
    quotas = mixing.apportion_blocks(
        create_dataframe(spark, targets.items(), "source string, target double"), 103, 7
    )
    assert_rows(quotas, [(*key, *blocks) for key, blocks in expected.items()])


def test_each_source_is_within_one_block_of_capped_target(mix, rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(re.findall(WORD_PATTERN, text or ""))
    targets = capped_targets(sizes)
    expected = [
        (doc_id, len(re.findall(WORD_PATTERN, text or "")), sizes[name], targets[name])
        for doc_id, text, _, name in rows
    ]
    assert_rows(mix.documents.drop("taken", "source"), expected, 1e-6)

    docs = to_sorted_pandas(mix.documents)
    per_source = docs.groupby("source", dropna=False).agg(
        {"taken": "sum", "target": "max"}
    )
    assert (per_source.taken - per_source.target).abs().max() <= SETTINGS.block_words
    epochs = (docs.target / docs.source_size).fillna(0)
    assert (docs.taken <= docs["size"] * (1 + (epochs > 0.99))).all()
    assert (docs.taken >= docs["size"] * (epochs > 1.01)).all()


def test_each_shard_meets_its_quotas(mix):
    join_keys = ["shard", "source"]
    shard_totals = to_sorted_pandas(
        mix.pieces.groupBy(*join_keys).sum("n_words")
    ).merge(to_sorted_pandas(mix.quotas), on=join_keys, how="outer")
    shortfall = shard_totals.n_blocks * shard_totals.block_words - shard_totals[
        "sum(n_words)"
    ].fillna(0)
    assert (
        shard_totals.shard.nunique() > 20
        and shortfall.between(0, SETTINGS.block_words).all()
    )
    assert (shortfall > 0).sum() <= shard_totals.source.nunique(dropna=False)


def test_plan_is_deterministic_and_uses_no_python_udfs(spark, mix, rows):
    sizes = mixing.compute_document_sizes(
        create_test_df(spark, rows[::-1]).repartition(5)
    )
    recomputed_mix = mixing.plan_mix(
        sizes, mixing.cyclic_weights(sizes, (3, 1, 2)), SETTINGS
    )
    assert_rows(recomputed_mix.pieces, collect_rows(mix.pieces))
    assert_scalable_plan(recomputed_mix.documents)
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(recomputed_mix.documents)
    )


def test_apply_mix_repeats_whole_documents(spark, mix, rows):
    docs = create_test_df(spark, rows)
    mixed_df = mixing.apply_mix(docs, mix)
    planned = to_sorted_pandas(mix.documents.where("doc_id < 200 AND size > 0"))
    assert mixed_df.columns == docs.columns and set(collect_rows(mixed_df)) <= set(
        collect_rows(docs)
    )
    copy_counts = Counter(doc_id for doc_id, *_ in collect_rows(mixed_df))
    assert [copy_counts[doc_id] for doc_id in planned.doc_id] == list(
        (planned.taken / planned["size"] + 0.5) // 1
    )


@pytest.mark.parametrize("given", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_gets_zero_allocation(spark, given):
    assert_rows(
        queries.default_mix(create_test_df(spark, given)).documents,
        [(doc_id, 0, 0, 0.0, 0, None) for doc_id, _ in given],
    )
