"""Tests for BPE encoding and decoding, using the `tokenizers` library as the reference."""

import json
import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import bpe, queries
from blotter.sources.tables import create_dataframe
from tests.llm.corpora import make_edge_case_texts, create_test_df
from tests.support import assert_rows, collect_rows

FRAGMENTS = (
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "'s",
    "'ll",
    "'",
    "<|endoftext|>",
    "<|",
)
FRAGMENTS += (
    "a",
    "the",
    "ing",
    "É",
    "ß",
    "中",
    "😀",
    "1",
    "²",
    "000",
    "!",
    "-",
    "=",
    ".",
)


@pytest.fixture(scope="module")
def library() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return queries.default_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer) -> bpe.Encoder:
    return bpe.Encoder(tokenizer)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_token_ids_match_reference(encoder, library, texts):
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("added", ["the", "a.b", "<x>", "g "])
def test_added_token_is_matched_within_and_across_words(library, tmp_path, added):
    extended = tokenizers.Tokenizer.from_str(library.to_str())
    extended.add_tokens([added])
    extended.save(path := str(tmp_path / "extended.json"))
    texts = ["other things, the a.b sofa.bed", "x<x>x going on.", "the"]
    expected = [
        encoding.ids
        for encoding in extended.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        bpe.Encoder(bpe.Tokenizer(path)).encode(pa.array(texts)).to_pylist() == expected
    )


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_reference_for_every_code_point(library, plane):
    chars = [
        chr(codepoint)
        for codepoint in range(plane << 16, plane + 1 << 16)
        if not 0xD800 <= codepoint < 0xE000
    ]
    for start in range(0, len(chars), 256):
        text = "".join(f"a{char}1" for char in chars[start : start + 256])
        expected = [span for _, span in library.pre_tokenizer.pre_tokenize_str(text)]
        assert [
            match.span() for match in bpe.PRETOKENIZE_PATTERN.finditer(text)
        ] == expected


@pytest.mark.parametrize("seed", range(5))
def test_random_merges_with_ties_and_unreachable_tokens_match_reference(
    library, tmp_path, seed
):
    rng, spec = random.Random(seed), json.loads(library.to_str())
    vocabulary = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 40:
        if (
            merged := "".join(pair := rng.choices(tokens, k=2))
        ) not in vocabulary and len(merged) < 8:
            vocabulary[merged] = len(vocabulary)
            tokens.append(merged)
            merges.append(pair)
    spec |= {
        "added_tokens": [],
        "model": spec["model"] | {"vocab": vocabulary, "merges": merges},
    }
    (path := tmp_path / "tiny.json").write_text(json.dumps(spec))

    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(500)]
    expected = [
        encoding.ids
        for encoding in tokenizers.Tokenizer.from_file(str(path)).encode_batch(texts)
    ]
    assert (
        bpe.Encoder(bpe.Tokenizer(str(path))).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    docs = create_test_df(spark, rows := make_edge_case_texts(0))
    encoded = bpe.encode(docs, tokenizer)
    assert encoded.columns == [*docs.drop("token_ids").columns, "token_ids"]
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert_rows(
        encoded.select("doc_id", "token_ids", bpe.decode("token_ids", tokenizer)),
        expected,
    )
    assert bpe.encode(create_test_df(spark, []), tokenizer).isEmpty()


def test_decoding_arbitrary_ids_matches_reference(spark, tokenizer, library):
    id_lists = [random.Random(n).choices(range(300), k=n) for n in range(30)] + [
        [50_256, 60_000, 5]
    ]
    df = create_dataframe(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1]]], "ids array<int>"
    )
    decoded = df.select(bpe.decode("ids", tokenizer))
    assert_rows(
        decoded,
        [
            (library.decode(ids, skip_special_tokens=False),)
            for ids in [*id_lists, [], []]
        ],
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sample_corpus_checksums_match_reference(spark, small_dir, library):
    expected = []
    for doc_id, text in collect_rows(
        queries.load(spark, small_dir).select("doc_id", "text")
    ):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = b"".join(token_id.to_bytes(4, "little") for token_id in ids)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    assert_rows(queries.token_round_trip(spark, small_dir), expected)
