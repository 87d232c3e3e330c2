"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

import random
from collections import Counter

import corpus_pipeline
from blotter.llm import bpe, queries
from blotter.llm.secret_scan import MASK
from tests.llm.corpora import (
    make_edge_case_texts,
    random_text,
    replace_random_words,
    create_test_df,
)
from tests.support import assert_rows, collect_rows


def test_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, out, monkeypatch
):
    rng = random.Random(23)
    clean_rows = [
        (n, random_text(rng, 120, lang), lang, f"source {n % 3}")
        for n, lang in enumerate(["north", "south"] * 100)
    ]
    text_with_secret = (
        f"{random_text(rng, 60)} password=9f86d081884c7d659a {random_text(rng, 60)}"
    )
    dirty_rows = [
        (200, random_text(rng, 80, "east")),
        (201, clean_rows[0][1]),
        (202, replace_random_words(rng, clean_rows[2][1], 1)),
        (203, text_with_secret),
    ]
    docs = create_test_df(
        spark, [*clean_rows, *dirty_rows, *make_edge_case_texts(300)]
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "scratch_path", lambda *_: out)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        Counter(collect_rows(df.select("doc_id", "text"))) for df in stage_dfs
    )
    assert {row[:2] for row in clean_rows + dirty_rows[1:]} <= set(
        filtered
    ) and dirty_rows[0] not in filtered
    assert all(any(map(str.isalpha, text)) for _, text in filtered)
    assert {doc_id for doc_id, _ in filtered - deduplicated} == {
        201,
        202,
        306,
        310,
    } and max(deduplicated.values()) == 1
    assert list(redacted - deduplicated) == [
        (203, text_with_secret.replace("9f86d081884c7d659a", MASK))
    ] and len(redacted) == len(deduplicated)
    assert stage_dfs[2].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) <= set(redacted) and set(mixed.values()) == {1, 2}
    assert_rows(
        encoded_df.select(
            "doc_id", bpe.decode("token_ids", queries.default_tokenizer())
        ),
        list(mixed.elements()),
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_test_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
